"""Clean raw listings: deduplicate, parse, repair brands, and validate prices and mileages.

Raw listings have a unique ``record_id`` of any sortable type that defines their arrival order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, when

from forecourt import rules
from forecourt.functions.numbers import (
    finite_or_null,
    parse_mileage,
    parse_price,
    parse_year,
)
from forecourt.functions.text import is_blank, strip
from forecourt.operators.duplicates import deduplicate_rows
from forecourt.operators.outliers import with_fences
from forecourt.operators.repair import repair_brands
from forecourt.runtime import coalesce_if_tiny, stage
from forecourt.schemas import KNOWN_UP_TO

CLEAN_COLUMNS = (
    "record_id",
    "url_annonce",
    "marque",
    "modele",
    "version",
    "annee",
    "carburant",
    "prix_eur",
    "kilometrage_km",
    "source",
)

_VALID_YEAR = f"if(annee BETWEEN {rules.MIN_YEAR} AND {rules.MAX_YEAR}, annee, NULL)"


def is_price_implausible() -> Column:
    """Check whether the price is outside its brand's limits. A missing price is incomplete, not invalid."""
    is_premium = lower(strip("marque")).isin(*rules.PREMIUM_BRANDS)
    max_price = when(is_premium, rules.MAX_PREMIUM_PRICE).otherwise(rules.MAX_PRICE)
    return ~col("prix_eur").between(rules.MIN_PRICE, max_price)


def parse_numbers(listings: DataFrame) -> DataFrame:
    """Parse ``prix_eur``, ``kilometrage_km`` and ``annee`` as numbers from either the current or legacy schema.

    The legacy schema is detected by its string columns ``prix_brut`` and ``kilometrage``.
    """
    dtypes = dict(listings.dtypes)

    def to_numeric(
        legacy_col: str, current_col: str, parse: Callable[[str], Column]
    ) -> Column:
        column = legacy_col if legacy_col in dtypes else current_col
        if column not in dtypes:
            return expr("double(NULL)")
        return (
            parse(column) if dtypes[column] == "string" else expr(f"double({column})")
        )

    numeric_exprs = {
        "prix_eur": to_numeric("prix_brut", "prix_eur", parse_price),
        "kilometrage_km": to_numeric("kilometrage", "kilometrage_km", parse_mileage),
        "annee": (
            expr(_VALID_YEAR)
            if dtypes["annee"] == "int"
            else parse_year(expr("string(annee)"))
        ),
    }
    return listings.withColumns(numeric_exprs).drop("prix_brut", "kilometrage")


def validate_listings(
    raw_df: DataFrame,
    catalog: DataFrame,
    batch_cols: Sequence[str] = (),
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Deduplicate, repair and parse listings, recording the first rule that each fails as ``rejected_by``.

    Nulls pass every rule. Mileage IQR bounds are computed per ``batch_cols`` group, or globally by default. The result
    is backed by a staged table and is cheap to reuse; of the listing fields, it keeps only ``columns`` and the mileage.
    """
    finite_exprs = {
        column: finite_or_null(column)
        for column, dtype in raw_df.dtypes
        if dtype == "double"
    }
    repaired_df = parse_numbers(
        repair_brands(deduplicate_rows(raw_df.withColumns(finite_exprs)), catalog)
    )
    output_cols = dict.fromkeys(
        [
            *columns,
            "kilometrage_km",
            *batch_cols,
            *({KNOWN_UP_TO} & set(raw_df.columns)),
        ]
    )
    reject_reason = when(is_price_implausible(), "price").when(
        col("kilometrage_km") > rules.MAX_MILEAGE, "mileage_cap"
    )
    validated_df = coalesce_if_tiny(
        stage(
            repaired_df.select(
                *output_cols, "_copies", "repaired", reject_reason.alias("rejected_by")
            )
        )
    )
    with_bounds = with_fences(
        validated_df,
        "kilometrage_km",
        batch_cols,
        "rejected_by IS NULL",
        rules.MIN_VALUES_FOR_FENCES,
    )
    outlier_sql = "if(kilometrage_km NOT BETWEEN lower_fence AND upper_fence, 'mileage_iqr', NULL)"
    return with_bounds.withColumn(
        "rejected_by", expr(f"coalesce(rejected_by, {outlier_sql})")
    )


def survivors(validated_df: DataFrame) -> DataFrame:
    """Return the listings that pass every validation rule."""
    valid_df = validated_df.filter("rejected_by IS NULL")
    return valid_df.drop(
        "rejected_by", "_copies", "repaired", "lower_fence", "upper_fence"
    )


def clean_listings(
    raw_df: DataFrame, catalog: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Clean the listings as one batch and return the requested ``columns`` of the valid rows."""
    return survivors(validate_listings(raw_df, catalog, columns=columns)).select(
        *columns
    )


def compute_quality_funnel(
    validated_df: DataFrame, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-batch quality metrics: input rows, rows dropped by rule or blank URL, rows to load and IQR bounds."""
    metric_exprs = [
        "coalesce(sum(_copies), 0) AS n_in",
        "coalesce(sum(_copies - 1), 0) AS n_duplicate",
        *(
            f"count_if(rejected_by = '{rule}') AS n_{rule}"
            for rule in ("price", "mileage_cap", "mileage_iqr")
        ),
        "count_if(rejected_by IS NULL AND blank_url) AS n_blank_url",
        "count_if(rejected_by IS NULL AND NOT blank_url) AS n_loaded",
        "count_if(repaired) AS n_repaired",
        "max(lower_fence) AS lower_fence",
        "max(upper_fence) AS upper_fence",
    ]
    return (
        validated_df.withColumn("blank_url", is_blank("url_annonce"))
        .groupBy(*batch_cols)
        .agg(*map(expr, metric_exprs))
    )
