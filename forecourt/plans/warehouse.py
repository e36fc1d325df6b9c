"""Entry points that refresh the warehouse from an input directory.

Each job reads the stored tables in ``input_dir`` and publishes new versions to ``output_dir``. Inputs
are never modified, so an interrupted run can safely be retried. With ``resume``, a run builds on any
tables already published in ``output_dir``.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.columns import rename_columns
from forecourt.operators.lookup import lookup_join
from forecourt.plans.catalog_cleaning import EmptyBatchError
from forecourt.plans.catalog_loading import refresh_catalog
from forecourt.plans.harvest import harvest_listings
from forecourt.plans.ingest import ingest_catalog
from forecourt.plans.landed import (
    build_catalog_batch,
    build_listing_batch,
    refresh_catalog_from_lake,
    refresh_listings_from_lake,
)
from forecourt.plans.listing_loading import refresh_listings
from forecourt.plans.run_log import Run, logged_run
from forecourt.plans.stored import CATALOG, LISTINGS, StoredTable
from forecourt.runtime import run_concurrently, staging_scope
from forecourt.sources.tables import read_catalog, read_listings, read_table
from forecourt.sources.versions import Version


@dataclass(frozen=True)
class DateRange:
    """A date range from ``since`` (inclusive) to ``before`` (exclusive); both bounds are optional."""

    since: date | None = None
    before: date | None = None

    def rows(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose date or timestamp in ``column`` is within the range."""
        bounds = ((">=", self.since), ("<", self.before))
        return df.filter(
            " AND ".join(
                f"{column} {op} DATE '{bound}'" for op, bound in bounds if bound
            )
            or "true"
        )


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    resume: bool = False,
) -> tuple[Version, Version]:
    """Refresh the catalog from ``raw_catalog`` and then the listings from ``raw_listings``.

    The catalog is refreshed first so that listings can link to newly added models.
    """
    raw_catalog_df = rename_columns(
        read_table(spark, input_dir, "raw_catalog", all_columns=True)
    )
    initial_df = read_catalog(spark, input_dir, all_columns=True)
    catalog_version = refresh_catalog(
        raw_catalog_df, initial_df, output_dir, run_time, afresh=not resume
    )
    raw_listings_df = read_table(spark, input_dir, "raw_listings", missing_ok=True)
    return catalog_version, _load_listings(
        raw_listings_df, catalog_version.read(), input_dir, output_dir, run_time, resume
    )


def refresh_market(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    resume: bool = False,
) -> Version:
    """Ingest, link and merge listings from the saved ``result_pages``, leaving the catalog unchanged."""
    catalog_df = StoredTable(
        output_dir, CATALOG, read_catalog(spark, input_dir), afresh=not resume
    ).rows
    landed_df = harvest_listings(
        read_table(spark, input_dir, "result_pages"), output_dir
    )
    initial_df = read_listings(spark, input_dir)
    return refresh_listings(
        build_listing_batch(landed_df),
        catalog_df,
        initial_df,
        output_dir,
        run_time,
        afresh=not resume,
    )


def refresh_from_lake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    resume: bool = False,
) -> tuple[Version, Version]:
    """Refresh the catalog and then the listings from the latest files of each bucket in ``lake_objects``."""
    objects_df = read_table(spark, input_dir, "lake_objects")
    refresh_args = (output_dir, run_time, not resume)
    catalog_version = refresh_catalog_from_lake(
        objects_df, read_catalog(spark, input_dir, all_columns=True), *refresh_args
    )
    return catalog_version, refresh_listings_from_lake(
        objects_df,
        catalog_version.read(),
        read_listings(spark, input_dir),
        *refresh_args,
    )


def run_full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    resume: bool = False,
    period: DateRange = DateRange(),
) -> Run:
    """Ingest saved catalog responses and result pages as raw snapshots, refresh both tables and log the run.

    Only fetches and crawls within ``period`` are ingested, and only data ingested by this run is loaded.
    If no catalog records remain after cleaning, neither table is published and the run is unsuccessful.
    """
    with logged_run(spark, output_dir) as run, staging_scope():
        fetches_df = period.rows(
            read_table(spark, input_dir, "catalog_fetches"), "fetched_at"
        )
        api_pages_df = read_table(spark, input_dir, "catalog_api_pages")
        result_pages_df = period.rows(
            read_table(spark, input_dir, "result_pages"), "crawl_at"
        )
        if period != DateRange():
            api_pages_df = lookup_join(
                api_pages_df, fetches_df.select("fetch_id"), ["fetch_id"], "inner"
            )
        landed_catalog_df, landed_listings_df = run_concurrently(
            spark,
            lambda: ingest_catalog(fetches_df, api_pages_df, output_dir),
            lambda: harvest_listings(result_pages_df, output_dir),
        )
        initial_df = read_catalog(spark, input_dir, all_columns=True)
        try:
            catalog_version = refresh_catalog(
                build_catalog_batch(landed_catalog_df),
                initial_df,
                output_dir,
                run_time,
                afresh=not resume,
            )
        except EmptyBatchError as error:
            run.error, run.scraping_count = str(error), landed_listings_df.count()
        else:
            run.count_catalog(catalog_version)
            listings_version = _load_listings(
                build_listing_batch(landed_listings_df),
                catalog_version.read(),
                input_dir,
                output_dir,
                run_time,
                resume,
            )
            run.count_listings(listings_version)
    return run


def _load_listings(
    raw_df: DataFrame,
    catalog_df: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    resume: bool,
) -> Version:
    """Refresh the listings. If the batch is empty, skip cleaning and linking and republish the stored table."""
    initial_df = read_listings(raw_df.sparkSession, input_dir)
    if raw_df.isEmpty():
        table = StoredTable(output_dir, LISTINGS, initial_df, afresh=not resume)
        return table.publish(table.rows.limit(0), reports={})
    return refresh_listings(
        raw_df, catalog_df, initial_df, output_dir, run_time, afresh=not resume
    )
