"""Refresh the warehouse from raw snapshots, either ingested by this library or stored as files in the data lake."""

from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.operators.columns import records_to_columns
from forecourt.plans.catalog_loading import refresh_catalog
from forecourt.plans.listing_loading import refresh_listings
from forecourt.runtime import stage, staging_scope
from forecourt.schemas import LISTING_FIELDS
from forecourt.sources import lake
from forecourt.sources.versions import Version


def build_catalog_batch(
    records: DataFrame, order: str = "fetch_id, record_no"
) -> DataFrame:
    """Convert raw catalog records into one batch with canonical columns."""
    return records_to_columns(
        records.selectExpr(f"struct({order}) AS record_id", "record"),
        keep=["record_id"],
    )


def build_listing_batch(snapshots: DataFrame) -> DataFrame:
    """Convert scraped listings into one batch whose ``record_id`` follows page and card order."""
    return snapshots.selectExpr(
        "struct(page_id, card_no) AS record_id", *LISTING_FIELDS
    )


def lake_listings(envelopes: DataFrame) -> DataFrame:
    """Extract raw listings with their file's ``object_id`` and a ``record_id`` ordered by file modification time."""
    return lake.listing_records(envelopes).selectExpr(
        "struct(last_modified, object_id, record_no) AS record_id",
        "object_id",
        *LISTING_FIELDS,
        "unhex(sha2(unparsed, 256)) AS unparsed",
    )


def refresh_catalog_from_lake(
    objects: DataFrame,
    initial: DataFrame,
    output_dir: str,
    run_time: datetime,
    full_refresh: bool = False,
) -> Version:
    """Merge the latest catalog file from every bucket as one batch, reporting skipped files in ``unreadable_files``."""
    with staging_scope():
        envelopes = _read_latest_envelopes(objects, lake.CATALOG_PREFIX)
        records = build_catalog_batch(
            lake.catalog_records(envelopes), "last_modified, object_id, record_no"
        )
        reports = {"unreadable_files": lake.unreadable_files(envelopes)}
        return refresh_catalog(
            records, initial, output_dir, run_time, reports, full_refresh
        )


def refresh_listings_from_lake(
    objects: DataFrame,
    catalog: DataFrame,
    initial: DataFrame,
    output_dir: str,
    run_time: datetime,
    full_refresh: bool = False,
) -> Version:
    """Merge the latest listing file from every bucket, cleaning each file separately.

    If a URL appears in several files, the most recent file takes precedence.
    """
    with staging_scope():
        envelopes = _read_latest_envelopes(objects, lake.LISTING_PREFIX)
        raw_df = lake_listings(envelopes)
        reports = {"unreadable_files": lake.unreadable_files(envelopes)}
        return refresh_listings(
            raw_df,
            catalog,
            initial,
            output_dir,
            run_time,
            ["object_id"],
            reports=reports,
            afresh=full_refresh,
        )


def _read_latest_envelopes(objects: DataFrame, prefix: str) -> DataFrame:
    envelopes = stage(lake.parse_envelopes(lake.latest_files(objects, prefix)))
    if envelopes.isEmpty():
        raise FileNotFoundError(f"no bucket has a .json snapshot under {prefix}")
    return envelopes
