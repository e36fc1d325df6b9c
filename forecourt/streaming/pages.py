"""Streaming extraction of listings from result pages, processing each page exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from forecourt.plans.harvest import LISTING_SCHEMA, Marketplace, parse_cards
from forecourt.runtime import stage
from forecourt.sources.html_cards import extract_cards
from forecourt.sources.loads import LoadVersion, IncrementalLoader
from forecourt.sources.tables import empty_table, read_appended
from forecourt.sources.versions import Versions
from forecourt.streaming.batches import start_loading

_PAGE_SCHEMA = "page_id BIGINT, crawl_at TIMESTAMP_NTZ, served BOOLEAN, n_cards BIGINT, n_listings BIGINT"


def stream_pages(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    site: Marketplace = Marketplace(),
) -> StreamingQuery:
    """Append each new page's ``listings`` and a row of page statistics to ``page_harvest``.

    A page can be redelivered after any delay, so a watermark cannot bound the deduplication state.
    The persisted page statistics serve as that state, and each micro-batch reads only its own crawl time range.
    """

    def process_batch(
        batch: DataFrame, loader: IncrementalLoader
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        new_pages = batch.selectExpr(
            "page_id", "crawl_at", "http_status <=> 200 AS served"
        ).distinct()
        if loader.latest:
            min_crawl_at, max_crawl_at = batch.selectExpr(
                "string(min(crawl_at))", "string(max(crawl_at))"
            ).first()
            new_pages = new_pages.join(
                loader.rows.filter(col("crawl_at").between(min_crawl_at, max_crawl_at)),
                "page_id",
                "left_anti",
            )
        cards = stage(extract_cards(batch))
        listings = stage(
            parse_cards(cards, site).join(new_pages, "page_id", "left_semi")
        )
        page_stats = (
            new_pages.join(
                cards.groupBy("page_id").agg(expr("bigint(max(card_no)) AS n_cards")),
                "page_id",
                "left",
            )
            .join(
                listings.groupBy("page_id").agg(expr("count(*) AS n_listings")),
                "page_id",
                "left",
            )
            .fillna(0, ["n_cards", "n_listings"])
        )
        return page_stats, {"listings": listings}

    return start_loading(
        feed,
        "pages",
        process_batch,
        output_dir,
        "page_harvest",
        _PAGE_SCHEMA,
        interval=interval,
    )


def read_harvested_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the raw listings from all pages processed so far."""
    return read_appended(
        _harvest_versions(spark, output_dir), "listings", LISTING_SCHEMA
    )


def read_crawl_yield(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-crawl counts of pages, failed pages, cards, listings and successful pages with no listings."""
    agg_exprs = (
        "count(*) AS n_pages",
        "count_if(NOT served) AS n_failed",
        "sum(n_cards) AS n_cards",
        "sum(n_listings) AS n_listings",
        "count_if(served AND n_listings = 0) AS n_barren",
    )
    latest_version = _harvest_versions(spark, output_dir).latest()
    page_stats = (
        latest_version.read() if latest_version else empty_table(spark, _PAGE_SCHEMA)
    )
    return page_stats.groupBy("crawl_at").agg(*map(expr, agg_exprs))


def _harvest_versions(spark: SparkSession, output_dir: str) -> Versions:
    return Versions(spark, f"{output_dir}/page_harvest", LoadVersion)
