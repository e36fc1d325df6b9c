"""Extract the brand and model from listing titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from forecourt import rules
from forecourt.functions.keys import brand_key
from forecourt.functions.text import is_blank
from forecourt.functions.titles import extract_brand, extract_word_after
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import (
    can_broadcast,
    coalesce_if_tiny,
    stage_for_size_estimate,
    stage,
)
from forecourt.schemas import KNOWN_UP_TO


def split_titles(
    df: DataFrame,
    title_col: str = "nom_complet",
    brands: Sequence[str] = rules.TITLE_BRANDS,
) -> DataFrame:
    """Set ``marque`` to the first of ``brands`` found in the title and ``modele`` to the word after it."""
    return df.withColumn("marque", extract_brand(title_col, brands)).withColumn(
        "modele", extract_word_after(title_col, "marque")
    )


def repair_brands(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill in ``marque`` and ``modele`` for listings without a brand, and flag them as ``repaired``.

    The brand is the longest catalog brand key that is a prefix of the normalized title, falling back to
    the title's first word. The model is the word after the brand.
    """
    catalog_id, cutoff = (
        ("id", KNOWN_UP_TO) if KNOWN_UP_TO in listings.columns else ("0", "0")
    )
    by_brand = coalesce_if_tiny(catalog).groupBy(brand_key("marque").alias("brand"))
    brands = stage_for_size_estimate(by_brand.agg(expr(f"min({catalog_id}) AS since")))
    with_title_keys = (
        listings.withColumn("repaired", is_blank("marque"))
        .withColumn("_title", when(col("repaired"), brand_key("nom_complet")))
        .withColumn("_horizon", expr(cutoff))
    )
    model_sql = "substring_index(ltrim(substr(_title, length(marque) + 1)), ' ', 1)"
    return (
        (
            _match_brands_by_initial
            if can_broadcast(brands)
            else _match_brands_by_prefix_join
        )(with_title_keys, brands)
        .withColumn(
            "marque",
            expr(
                "if(repaired, coalesce(_brand, substring_index(_title, ' ', 1)), marque)"
            ),
        )
        .withColumn("modele", expr(f"if(repaired, {model_sql}, modele)"))
        .drop("_title", "_horizon", "_brand")
    )


def _match_brands_by_initial(titled: DataFrame, brands: DataFrame) -> DataFrame:
    """Match against a broadcastable brand table grouped by initial. A title's longest matching prefix sorts last."""
    brands_by_initial = brands.groupBy(expr("left(brand, 1) AS _initial")).agg(
        expr("collect_list(struct(brand, since)) AS _list")
    )
    longest_match = "array_max(filter(_list, b -> startswith(_title, b.brand) AND b.since <= _horizon).brand) AS _brand"
    joined = lookup_join(
        titled.withColumn("_initial", expr("left(_title, 1)")),
        brands_by_initial,
        ["_initial"],
    )
    return joined.selectExpr("* EXCEPT (_initial, _list)", longest_match)


def _match_brands_by_prefix_join(titled: DataFrame, brands: DataFrame) -> DataFrame:
    """Match any number of brands by an equi-join on each distinct title's prefixes, up to the maximum brand length."""
    max_length = brands.selectExpr("greatest(max(length(brand)), 1)").first()[0]
    prefixes = (
        stage(titled.filter("repaired").select("_title", "_horizon").distinct())
        .selectExpr(
            "*", f"explode(sequence(0, least(length(_title), {max_length}))) AS n"
        )
        .withColumn("brand", expr("left(_title, n)"))
        .filter("n > 0")
    )
    matches = lookup_join(prefixes, brands, ["brand"], "inner", "since <= _horizon")
    return lookup_join(
        titled,
        matches.groupBy("_title", "_horizon").agg(F.max("brand").alias("_brand")),
        ["_title", "_horizon"],
    )
