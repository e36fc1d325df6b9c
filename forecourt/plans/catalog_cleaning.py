"""Clean raw catalog records: deduplicate, validate, parse, impute, drop outliers, encode and tag.

Input records have canonical column names (see ``operators.columns``), string values, and a unique
``record_id`` of any sortable type that defines their arrival order.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, transform, when

from forecourt import rules
from forecourt.functions.numbers import parse_measure
from forecourt.functions.text import is_blank
from forecourt.operators.columns import get_extra_fields
from forecourt.operators.duplicates import deduplicate_rows
from forecourt.operators.encoding import find_flags, one_hot
from forecourt.operators.impute import impute_medians
from forecourt.operators.outliers import SequentialFences, mark_inside_fences
from forecourt.runtime import coalesce_if_tiny, stage
from forecourt.schemas import CATALOG_KEY

SOURCE_TAG = "CATALOG"
METADATA_COLUMNS = ("record_id", "snapshot_date")


class EmptyBatchError(ValueError):
    """Raised when no catalog records remain after cleaning, which suggests a bad input batch."""


def get_measure_columns(records: DataFrame) -> list[str]:
    return [measure for measure in rules.MEASURES if measure in records.columns]


def get_unmapped_columns(records: DataFrame) -> list[str]:
    """Return the columns that match no header rule. They pass through cleaning as strings."""
    return [
        column
        for column in records.columns
        if column not in (*rules.CATALOG_COLUMNS, *METADATA_COLUMNS)
    ]


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and parse their measures, adding the ``_copies`` count and any failed rule as ``_blank``."""
    missing_key_exprs = (
        f"string(NULL) AS {column}"
        for column in CATALOG_KEY
        if column not in records.columns
    )
    reject_reason = when(is_blank("marque"), "blank_marque").when(
        is_blank("modele"), "blank_modele"
    )
    measures = get_measure_columns(records)
    # Parse all measures as one array: a parser per measure would generate a method too large for the JVM to compile.
    parsed_measures = transform(
        expr(f"CAST(array({', '.join(measures)}) AS ARRAY<STRING>)"), parse_measure
    )
    return (
        deduplicate_rows(records.selectExpr("*", *missing_key_exprs))
        .withColumns({"_blank": reject_reason, "_numbers": parsed_measures})
        .withColumns(
            {
                measure: expr(f"get(_numbers, {index})")
                for index, measure in enumerate(measures)
            }
        )
        .drop("_numbers")
    )


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the validated records that have a brand and a model."""
    return validated_df.filter("_blank IS NULL").drop("_blank", "_copies")


def parse_records(records: DataFrame) -> DataFrame:
    """Return the distinct records that have a brand and a model, with their measures parsed as numbers."""
    return filter_valid_records(validate_records(records))


def impute_measures(parsed_df: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Fill missing measures with the model median, falling back to the batch median."""
    return impute_medians(
        parsed_df,
        get_measure_columns(parsed_df),
        ["marque", "modele"],
        [batch_col] if batch_col else [],
    )


@dataclass(frozen=True)
class CleanedCatalog:
    """Intermediate cleaning results, retained so that reports do not recompute them.

    ``inside_fences`` is a SQL predicate that is true for imputed records within the outlier bounds.
    ``fences`` is not retained by ``clean_batches``, which handles large numbers of batches.
    """

    screened: DataFrame
    imputed: DataFrame
    inside_fences: str
    extra_fields: list[str]
    fences: SequentialFences | None = None

    @cached_property
    def judged(self) -> DataFrame:
        """The imputed records with the outlier rule that rejects them, if any, as ``_outlier``."""
        reject_reason_sql = f"CASE WHEN NOT ({self.inside_fences}) THEN 'iqr' WHEN NOT ({self._under_co2_cap}) THEN 'co2_cap' END"
        return self.imputed.withColumn("_outlier", expr(reject_reason_sql))

    @cached_property
    def survivors(self) -> DataFrame:
        valid_df = self.imputed.filter(self.inside_fences).filter(self._under_co2_cap)
        return valid_df.drop("_group_filled", "_global_filled", "_inside").withColumn(
            "source", lit(SOURCE_TAG)
        )

    @property
    def categories(self) -> list[str]:
        return [
            category
            for category in rules.CATEGORIES
            if category in self.imputed.columns
        ]

    @cached_property
    def flags(self) -> list[str]:
        return find_flags(self.survivors, self.categories)

    @cached_property
    def prepared(self) -> DataFrame:
        """The valid records with their fuel and gearbox types one-hot encoded."""
        return one_hot(self.survivors, self.categories, self.flags)

    @property
    def is_empty(self) -> bool:
        # Every valid record sets a fuel flag, even if its fuel type is missing.
        return not self.flags

    def require_survivors(self) -> "CleanedCatalog":
        if self.is_empty:
            raise EmptyBatchError("no catalog record survives cleaning")
        return self

    @property
    def _under_co2_cap(self) -> str:
        return (
            f"co2_g_km IS NULL OR co2_g_km <= {rules.MAX_CO2}"
            if "co2_g_km" in self.imputed.columns
            else "true"
        )


def clean_catalog(records: DataFrame, batch_col: str | None = None) -> CleanedCatalog:
    """Clean all records as one batch, or separately for each value of a low-cardinality ``batch_col``."""
    validated_df = coalesce_if_tiny(stage(validate_records(records)))
    imputed_df = coalesce_if_tiny(
        stage(impute_measures(filter_valid_records(validated_df), batch_col))
    )
    fences = SequentialFences(imputed_df, get_measure_columns(records), batch_col)
    return CleanedCatalog(
        validated_df, imputed_df, fences.passes, get_extra_fields(records), fences
    )


def clean_batches(records: DataFrame, batch_col: str) -> CleanedCatalog:
    """Clean records separately for each value of ``batch_col``, regardless of its cardinality."""
    validated_df = stage(validate_records(records))
    imputed_df = stage(impute_measures(filter_valid_records(validated_df), batch_col))
    flagged_df = mark_inside_fences(
        imputed_df, get_measure_columns(records), batch_col, into="_inside"
    )
    return CleanedCatalog(
        validated_df, flagged_df, "_inside", get_extra_fields(records)
    )
