"""Ingest the new-car catalog from saved API pages and CSV downloads into dated raw snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import coalesce_if_tiny, run_concurrently, stage, staging_scope
from forecourt.sources.api_pages import read_api_pages
from forecourt.sources.csv_files import read_csv_downloads
from forecourt.sources.csv_folders import read_csv_folder
from forecourt.sources.snapshots import SnapshotFolder
from forecourt.sources.versions import Versions

SNAPSHOT_SCHEMA = """
    source STRING, resource STRING, extracted_at TIMESTAMP_NTZ, fetch_id BIGINT, via STRING,
    record_count BIGINT, record_no BIGINT, record MAP<STRING,STRING>, snapshot_date DATE
"""
FETCH_ORDER = ("extracted_at", "fetch_id")


def get_catalog_snapshot_folder(spark: SparkSession, output_dir: str) -> SnapshotFolder:
    return SnapshotFolder(
        spark, f"{output_dir}/raw/catalog", SNAPSHOT_SCHEMA, per=["resource"]
    )


@dataclass(frozen=True)
class FetchResult:
    """All fetched ``records``, plus one row per fetch in ``attempts`` with its ``record_count`` (null if empty)."""

    records: DataFrame
    attempts: DataFrame

    @property
    def snapshots(self) -> DataFrame:
        """The latest non-empty fetch for each resource and day."""
        successful_fetches = self.attempts.filter("record_count > 0").drop(
            "last_page", "outcome"
        )
        return get_latest_per_key(
            successful_fetches, ["resource", "snapshot_date"], FETCH_ORDER
        )

    @property
    def snapshot_records(self) -> DataFrame:
        return lookup_join(self.records, self.snapshots, ["fetch_id"], "inner")

    @property
    def failures(self) -> DataFrame:
        """The fetches that returned no records, with the failure reason as ``problem``."""
        failure_reason_sql = """
            CASE WHEN outcome IS NULL THEN 'missing page'
                 WHEN outcome IN ('complete', 'not served') THEN 'no records'
                 ELSE outcome
            END AS problem
        """
        failed_fetches = self.attempts.filter("record_count IS NULL")
        return failed_fetches.selectExpr(
            "fetch_id", "resource", "extracted_at", "last_page", failure_reason_sql
        )


def read_fetches(fetches: DataFrame, api_pages: DataFrame) -> FetchResult:
    """Read each fetch from its API pages, or from its CSV download if the API does not serve the resource."""
    api_result = read_api_pages(api_pages)
    fallback_ids = api_result.outcomes.filter("outcome = 'not served'").select(
        "fetch_id"
    )
    csv_records = read_csv_downloads(
        lookup_join(fetches, fallback_ids, ["fetch_id"], "inner")
    )
    records = stage(
        api_result.records.selectExpr(
            "fetch_id", "'api' AS via", "record_no", "record"
        ).unionByName(
            csv_records.selectExpr("fetch_id", "'csv' AS via", "record_no", "record")
        )
    )
    return _build_fetch_result(fetches, records, api_result.outcomes)


def ingest_catalog(
    fetches: DataFrame, api_pages: DataFrame, output_dir: str, source: str = "catalog"
) -> DataFrame:
    """Write fetched records unmodified to ``raw/catalog`` and return the snapshots as read back from storage.

    A rerun overwrites only the snapshots that it has records for. Fetches that returned no records are
    published under ``failed_fetches``.
    """
    with staging_scope():
        return _write_raw_snapshots(
            read_fetches(fetches, api_pages), output_dir, source
        )


def ingest_csv_folder(
    spark: SparkSession,
    path: str,
    output_dir: str,
    encoding: str | None = None,
    source: str = "catalog",
) -> DataFrame:
    """Like ``ingest_catalog``, but for the CSV files under ``path``.

    Each file is treated as a resource, with its modification time as the fetch time.
    """
    with staging_scope():
        folder = read_csv_folder(spark, path, encoding)
        records = stage(
            folder.records.selectExpr("fetch_id", "'csv' AS via", "record_no", "record")
        )
        outcomes = folder.files.selectExpr(
            "fetch_id", "int(NULL) AS last_page", "'not served' AS outcome"
        )
        return _write_raw_snapshots(
            _build_fetch_result(folder.files, records, outcomes), output_dir, source
        )


def _build_fetch_result(
    fetches: DataFrame, records: DataFrame, outcomes: DataFrame
) -> FetchResult:
    attempts = coalesce_if_tiny(fetches).selectExpr(
        "fetch_id",
        "resource",
        "fetched_at AS extracted_at",
        "date(fetched_at) AS snapshot_date",
    )
    record_counts = (
        coalesce_if_tiny(records)
        .groupBy("fetch_id")
        .agg(expr("count(*) AS record_count"))
    )
    attempts = attempts.join(record_counts, "fetch_id", "left").join(
        outcomes, "fetch_id", "left"
    )
    return FetchResult(records, coalesce_if_tiny(stage(attempts)))


def _write_raw_snapshots(
    fetch_result: FetchResult, output_dir: str, source: str
) -> DataFrame:
    spark = fetch_result.records.sparkSession
    snapshots = fetch_result.snapshots.withColumn("source", lit(source))
    written_df, _ = run_concurrently(
        spark,
        lambda: get_catalog_snapshot_folder(spark, output_dir).write(
            fetch_result.records, snapshots
        ),
        lambda: Versions(spark, f"{output_dir}/failed_fetches").publish(
            {"rows": fetch_result.failures}
        ),
    )
    return written_df
