"""Queries that run a monitoring stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import new_shared_path
from forecourt.sources.tables import stream_table
from forecourt.streaming import fetches, intake, pages, prices


def catalog_freshness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog fetches incrementally and return the freshness of each resource's latest snapshot."""
    output_dir = new_shared_path(spark, "landing")
    fetches.stream_fetches(
        stream_table(spark, data_dir, "catalog_fetches"), data_dir, output_dir
    ).awaitTermination()
    return fetches.read_freshness(spark, output_dir)


def page_harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each result page's listings exactly once and return yield metrics per crawl."""
    output_dir = new_shared_path(spark, "harvest")
    pages.stream_pages(
        stream_table(spark, data_dir, "result_pages"), output_dir
    ).awaitTermination()
    return pages.read_crawl_yield(spark, output_dir)


def market_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and price statistics per brand, using the latest record for each listing."""
    output_dir = new_shared_path(spark, "monitor")
    prices.stream_brand_stats(
        stream_table(spark, data_dir, "raw_listings"), output_dir
    ).awaitTermination()
    return prices.read_brand_stats(spark, output_dir)


def hourly_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct records scraped per hour, and how many arrived late or have no brand."""
    output_dir = new_shared_path(spark, "monitor")
    intake.stream_hourly_intake(
        stream_table(spark, data_dir, "raw_listings"), output_dir
    ).awaitTermination()
    return intake.read_hourly_intake(spark, output_dir)


def price_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price drop of at least 5% between consecutive observations of a listing."""
    output_dir = new_shared_path(spark, "monitor")
    prices.stream_price_drops(
        stream_table(spark, data_dir, "raw_listings"), output_dir
    ).awaitTermination()
    return prices.read_price_alerts(spark, output_dir)
