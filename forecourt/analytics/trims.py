"""Depreciation against the list price of each listing's own trim. The warehouse stores only one trim per vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
)

from forecourt.analytics.depreciation import LOSS
from forecourt.functions.text import fold_case_and_accents
from forecourt.operators.lookup import lookup_join
from forecourt.operators.set_match import match_by_word_overlap
from forecourt.runtime import run_concurrently, stage
from forecourt.schemas import CATALOG_KEY

# Matches an alphanumeric token. A dot between two digits is part of the token, as in the engine size 1.5.
_WORD_PATTERN = r"[a-z0-9]++(?:(?<=[0-9])\.(?=[0-9])[a-z0-9]++)*+"


def tokenize(text: Column | str) -> Column:
    """Split ``text`` into lower-case tokens without accents. Null input yields an empty array."""
    return regexp_extract_all(
        coalesce(fold_case_and_accents(text), lit("")), lit(_WORD_PATTERN), 0
    )


def compute_trim_depreciation(
    linked_listings: DataFrame, catalog: DataFrame, trims: DataFrame
) -> DataFrame:
    """Match each linked listing's title to the closest trim and compute depreciation from that trim's list price.

    ``linked_listings`` has record_id, catalog_id, nom_complet and prix_eur. ``trims`` holds parsed catalog records;
    candidates need a list price and the linked vehicle's exact brand, model and fuel. They are scored by token overlap,
    excluding brand and model tokens, with ties going to the later record. The trim is null if no tokens overlap.
    """
    name_tokens = tokenize(concat_ws(" ", "marque", "modele")).alias("_name")
    vehicles = stage(
        catalog.select(col("id").alias("catalog_id"), *CATALOG_KEY, name_tokens)
    )

    def stage_with_tokens(df: DataFrame, text_column: str, *columns: str) -> DataFrame:
        trim_tokens = sort_array(array_except(tokenize(text_column), "_name")).alias(
            "words"
        )
        return stage(df.select("record_id", "catalog_id", trim_tokens, *columns))

    priced_trims = trims.filter("prix_neuf_eur > 0").select(
        "record_id", *CATALOG_KEY, "version", "prix_neuf_eur"
    )
    tokenized_listings, candidates = run_concurrently(
        linked_listings.sparkSession,
        lambda: stage_with_tokens(
            lookup_join(linked_listings, vehicles.drop(*CATALOG_KEY), ["catalog_id"]),
            "nom_complet",
            "prix_eur",
        ),
        lambda: stage_with_tokens(
            lookup_join(priced_trims, vehicles, CATALOG_KEY, "inner"),
            "version",
            "version",
            "prix_neuf_eur",
        ),
    )
    candidates = candidates.withColumnRenamed("record_id", "label")
    best_matches = match_by_word_overlap(tokenized_listings, candidates, ["catalog_id"])
    best_matches = stage(
        lookup_join(
            best_matches, candidates.drop("words"), ["catalog_id", "label"], "inner"
        )
    )
    return lookup_join(
        tokenized_listings, best_matches, ["catalog_id", "words"]
    ).selectExpr(
        "record_id",
        "catalog_id",
        "label AS trim_record_id",
        "version AS trim_version",
        "score AS trim_score",
        "prix_neuf_eur AS trim_prix_neuf",
        LOSS,
    )
