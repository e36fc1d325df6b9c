"""Queries for record linkage between listings and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forecourt.analytics import matching
from forecourt.functions.keys import brand_key
from forecourt.operators.linkage import (
    SPELLING_COLUMNS,
    link_listings,
    summarize_links,
    match_brands,
    resolve_spellings,
)
from forecourt.plans.listing_cleaning import clean_listings
from forecourt.plans.listing_loading import relink_listings
from forecourt.runtime import new_shared_path, stage
from forecourt.sources.tables import read_catalog, read_table, read_warehouse


def model_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of each listing model name to each catalog model name of the same brand."""
    return matching.model_scores(*_read_inputs(spark, data_dir))


def brand_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching catalog brand for each brand key in the raw listings."""
    raw_listings, catalog = _read_inputs(spark, data_dir)
    spelling_counts = raw_listings.groupBy("marque").count()
    brand_counts = spelling_counts.groupBy(brand_key("marque").alias("brand_key")).agg(
        expr("sum(count) AS n_listings")
    )
    return match_brands(brand_counts, catalog).select(
        "brand_key", "catalog_brand", "brand_score", "n_listings"
    )


def listing_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched catalog vehicle and match score for each raw listing, without cleaning it first."""
    raw_listings, catalog = _read_inputs(spark, data_dir)
    return link_listings(
        raw_listings.select("record_id", *SPELLING_COLUMNS), catalog
    ).drop(*SPELLING_COLUMNS)


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the match rate and match quality of the cleaned listings."""
    return summarize_links(_resolve_clean_spellings(spark, data_dir))


def link_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned listings that would remain linked under stricter match thresholds."""
    return matching.threshold_sweep(stage(_resolve_clean_spellings(spark, data_dir)))


def orphan_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand, model and fuel keys of cleaned listings with no catalog match, along with the reason."""
    return matching.find_unmatched_keys(_resolve_clean_spellings(spark, data_dir))


def orphan_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of models missing from the catalog and propose a canonical name per cluster."""
    return matching.cluster_unmatched_models(_resolve_clean_spellings(spark, data_dir))


def approx_model_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog model for each listing model name, regardless of brand."""
    return matching.suggest_models(*_read_inputs(spark, data_dir))


def stored_listing_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink and publish the stored listings, and return how each link changed."""
    return relink_listings(
        *read_warehouse(spark, data_dir), new_shared_path(spark, "relink")
    ).read("changes")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_listings"), read_catalog(spark, data_dir)


def _resolve_clean_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_listings, catalog = _read_inputs(spark, data_dir)
    return resolve_spellings(
        clean_listings(raw_listings, catalog, SPELLING_COLUMNS), catalog
    )
