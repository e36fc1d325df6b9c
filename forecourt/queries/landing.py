"""Queries over the raw inputs: catalog fetches, snapshot files and result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forecourt.analytics.audit import detect_schema_drift
from forecourt.functions.headers import canonical_header, snake_case
from forecourt.functions.sql import sql_literals
from forecourt.operators.columns import normalize_records
from forecourt.plans.harvest import harvest_listings, parse_cards
from forecourt.plans.ingest import ingest_catalog, read_fetches
from forecourt.rules import CATALOG_COLUMNS
from forecourt.runtime import new_shared_path, stage
from forecourt.schemas import LISTING_FIELDS
from forecourt.sources import lake
from forecourt.sources.api_pages import read_api_pages
from forecourt.sources.csv_files import read_csv_downloads
from forecourt.sources.html_cards import deduplicate_cards, extract_cards
from forecourt.sources.tables import read_table, write_table


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved catalog CSV files into one row per cell, handling varying encodings, delimiters and headers."""
    records = read_csv_downloads(read_table(spark, data_dir, "catalog_fetches"))
    cells_expr = "inline(arrays_zip(field_nos, map_keys(record), map_values(record))) AS (field_no, field, value)"
    return records.selectExpr("fetch_id", "record_no", cells_expr)


def catalog_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record field for complete API fetches, and write a report of the incomplete fetches."""
    fetches = read_api_pages(read_table(spark, data_dir, "catalog_api_pages"))
    write_table(
        fetches.outcomes.filter("outcome != 'complete'"),
        new_shared_path(spark, "failed_fetches"),
    )
    fields = fetches.records.selectExpr(
        "* EXCEPT (record)", "posexplode(record) AS (field_no, field, value)"
    )
    return fields.withColumn("field_no", expr("field_no + 1"))


def catalog_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog CSV header with its snake_case form, canonical name and file count."""
    first_records = read_csv_downloads(
        read_table(spark, data_dir, "catalog_fetches"), first_only=True
    )
    return (
        first_records.selectExpr("explode(map_keys(record)) AS field")
        .groupBy("field")
        .agg(expr("count(*) AS n_files"))
        .withColumn("snake", snake_case("field"))
        .withColumn("canonical", canonical_header(col("snake")))
        .selectExpr(
            "field",
            "snake",
            "canonical",
            f"canonical IN ({sql_literals(CATALOG_COLUMNS)}) AS known",
            "n_files",
        )
    )


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalog fetches as daily raw snapshots and return them, one row per field."""
    snapshots = ingest_catalog(
        *_read_fetch_tables(spark, data_dir), new_shared_path(spark, "landing")
    )
    return snapshots.selectExpr(
        "resource",
        "snapshot_date",
        "fetch_id",
        "via",
        "record_count",
        "record_no",
        "explode(record) AS (field, value)",
    )


def catalog_files_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize snapshot records to the canonical schema and write them, keeping unmapped fields in ``extras``."""
    records = read_fetches(*_read_fetch_tables(spark, data_dir)).snapshot_records
    unified = write_table(
        normalize_records(records, keep=["fetch_id", "record_no"]),
        new_shared_path(spark, "unified_catalog"),
    )
    return unified.selectExpr(
        "* EXCEPT (extras)", "array_join(map_keys(extras), ',') AS unknown_fields"
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or renamed between consecutive snapshots of a resource."""
    return detect_schema_drift(
        stage(read_fetches(*_read_fetch_tables(spark, data_dir)).snapshot_records)
    )


def failed_catalog_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that produced no records, with the page where reading stopped and the failure reason."""
    return read_fetches(*_read_fetch_tables(spark, data_dir)).failures


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalog file and listing file in each bucket, with their envelope metadata."""
    envelopes = lake.parse_envelopes(
        lake.latest_files(read_table(spark, data_dir, "lake_objects"))
    )
    file_columns = (
        "bucket_name",
        "prefix",
        "object_id",
        "object_name",
        "last_modified",
    )
    return envelopes.select(
        *file_columns, "readable", "source", "snapshot_time", "n_records"
    )


def lake_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each object in the raw store against its declared record count."""
    return lake.audit_envelopes(read_table(spark, data_dir, "lake_objects"))


def listing_envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all listing files in the raw store into one typed table, and write a report of the unreadable files."""
    files = lake.snapshot_files(
        read_table(spark, data_dir, "lake_objects"), lake.LISTING_PREFIX
    )
    envelopes = stage(lake.parse_envelopes(files))
    write_table(
        lake.unreadable_files(envelopes), new_shared_path(spark, "unreadable_files")
    )
    return lake.listing_records(envelopes).select(
        "object_id", "record_no", "snapshot_time", *LISTING_FIELDS
    )


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated cards from all result pages, with their title, price text and link."""
    cards = extract_cards(
        read_table(spark, data_dir, "result_pages"), ["title", "price_text", "href"]
    )
    return deduplicate_cards(cards.drop("crawl_at", "fetched_at"))


def page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw listings from all result pages."""
    return parse_cards(extract_cards(read_table(spark, data_dir, "result_pages"))).drop(
        "crawl_at"
    )


def listing_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's latest non-empty crawl as a raw snapshot and return the snapshots."""
    snapshots = harvest_listings(
        read_table(spark, data_dir, "result_pages"), new_shared_path(spark, "landing")
    )
    return snapshots.select(
        "snapshot_date",
        "crawl_at",
        "total_annonces",
        "page_id",
        "card_no",
        *LISTING_FIELDS,
    )


def _read_fetch_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_fetches"), read_table(
        spark, data_dir, "catalog_api_pages"
    )
