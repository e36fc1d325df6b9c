"""Reports for tuning the record linkage rule and finding gaps in catalog coverage.

``spellings`` is the result of ``operators.linkage.resolve_spellings``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.keys import brand_key, model_key
from forecourt.functions.similarity import similarity
from forecourt.functions.sql import summary_rows
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import lookup_join
from forecourt.operators.similarity_join import find_similar_pairs
from forecourt.runtime import repartition_small_input, stage

THRESHOLDS = (0.72, 0.75, 0.80, 0.85, 0.90, 0.95, 1.00)


def model_scores(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Score the similarity of every distinct pair of listing model and catalog model within each brand."""

    def select_model_keys(df: DataFrame, alias: str) -> DataFrame:
        spellings = df.select("marque", "modele").distinct()
        return spellings.select(
            brand_key("marque").alias("brand_key"), model_key("modele").alias(alias)
        )

    listing_models = repartition_small_input(
        select_model_keys(listings, "listing_model"), "brand_key", "listing_model"
    ).distinct()
    catalog_models = stage(
        select_model_keys(catalog, "catalog_model").distinct().filter("brand_key != ''")
    )
    pairs = lookup_join(listing_models, catalog_models, ["brand_key"], "inner")
    return pairs.withColumn("score", similarity("listing_model", "catalog_model"))


def suggest_models(
    listings: DataFrame, catalog: DataFrame, threshold: float = 0.80
) -> DataFrame:
    """Return each listing model's most similar catalog model across all brands, if it scores at least ``threshold``."""

    def select_model_keys(df: DataFrame) -> DataFrame:
        keys = df.select("modele").distinct().select(model_key("modele").alias("name"))
        return stage(keys.distinct()).filter("name != ''")

    listing_models = select_model_keys(listings)
    catalog_models = select_model_keys(catalog)
    exact_matches = listing_models.join(catalog_models, "name", "left_semi").selectExpr(
        "name AS a", "name AS b", "1D AS score"
    )
    fuzzy_matches = find_similar_pairs(
        listing_models.join(catalog_models, "name", "left_anti"),
        catalog_models,
        threshold,
    )
    return (
        exact_matches.unionByName(fuzzy_matches)
        .groupBy(expr("a AS listing_model"))
        .agg(
            expr("min_by(b, struct(-score, b)) AS catalog_model"),
            expr("max(score) AS score"),
        )
    )


def threshold_sweep(
    spellings: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count the listings and vehicles that would remain linked at each threshold."""
    listing_scores = spellings.selectExpr(
        "nvl2(catalog_id, match_score, NULL) AS score", "n_listings", "0 AS vehicle"
    )
    # A vehicle stays linked while its best match meets the threshold, so count it once, at its maximum score.
    vehicle_scores = (
        spellings.filter("catalog_id IS NOT NULL")
        .groupBy("catalog_id")
        .agg(expr("max(match_score) AS score"))
    )

    def sum_if(column: str, condition: str) -> str:
        return f"coalesce(sum(if({condition}, {column}, 0)), 0)"

    row_exprs = (
        f"""CAST({threshold} AS DECIMAL(3,2)) AS threshold,
            {sum_if("n_listings", f"score >= {threshold}")} AS n_linked,
            coalesce(100 * {sum_if("n_listings", f"score >= {threshold}")} / sum(n_listings), 0D) AS linked_pct,
            {sum_if("n_listings", f"score >= {threshold} AND score < 1")} AS n_inexact,
            {sum_if("vehicle", f"score >= {threshold}")} AS n_vehicles"""
        for threshold in thresholds
    )
    return summary_rows(
        listing_scores.union(vehicle_scores.selectExpr("score", "0", "1")), row_exprs
    )


def find_unmatched_keys(spellings: DataFrame) -> DataFrame:
    """Return the brand, model and fuel keys with no catalog match, along with the reason and listing count."""
    return (
        spellings.filter("catalog_id IS NULL")
        .groupBy("brand_key", "model_key", "fuel_key", "reason", "match_score")
        .agg(expr("sum(n_listings) AS n_listings"))
    )


def cluster_unmatched_models(
    spellings: DataFrame, threshold: float = 0.85
) -> DataFrame:
    """Cluster similar unmatched model names within each brand and propose the most frequent as the canonical name."""
    unmatched_models = stage(
        spellings.filter("catalog_id IS NULL")
        .groupBy("brand_key", expr("model_key AS name"))
        .agg(expr("sum(n_listings) AS n_listings"))
    ).filter("brand_key != '' AND name != ''")
    pairs = find_similar_pairs(
        unmatched_models.drop("n_listings"), None, threshold, ["brand_key"]
    )
    components = connected_components(
        pairs.selectExpr(
            "concat(brand_key, '/', a) AS a", "concat(brand_key, '/', b) AS b"
        )
    )

    clustered = (
        unmatched_models.selectExpr("*", "concat(brand_key, '/', name) AS node")
        .join(components, "node", "left")
        .selectExpr(
            "brand_key",
            "name AS model_key",
            "n_listings",
            "coalesce(component, node) AS cluster",
        )
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        expr("min_by(model_key, struct(-n_listings, model_key)) AS proposed_model"),
        expr("count(*) AS n_spellings"),
        expr("sum(n_listings) AS cluster_listings"),
    )
    return lookup_join(clustered, cluster_stats, ["cluster"]).drop("cluster")
