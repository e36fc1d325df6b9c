"""Streaming ingestion metrics for listings, aggregated by scrape hour.

There is no watermark, because a late record must update its hour no matter how old it is. Records are instead
deduplicated against a table of digests, which each micro-batch reads only for its own snapshot date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    regexp_substr,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.sql import row_hash
from forecourt.functions.text import is_blank
from forecourt.runtime import stage
from forecourt.schemas import LISTING_FIELDS, TABLES
from forecourt.sources.loads import IncrementalLoader
from forecourt.sources.tables import read_appended, read_latest
from forecourt.sources.versions import Versions
from forecourt.streaming.batches import start_loading

# Matches the date and hour prefix of a timestamp with no time zone and at most six fractional digits.
_SCRAPE_HOUR_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d(?=:[0-5]\d:[0-5]\d(\.\d{1,6})?\z)"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_COUNTED_SCHEMA = "digest_high BIGINT, digest_low BIGINT, snapshot_date DATE"
_HOUR_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, n_records BIGINT, n_late BIGINT, n_no_brand BIGINT"
)


def stream_hourly_intake(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``hourly_intake`` table and quarantine records with no valid scrape timestamp."""
    return start_loading(
        feed,
        "intake",
        _update_hourly_counts,
        output_dir,
        "hourly_intake",
        _COUNTED_SCHEMA,
        interval=interval,
    )


def read_hourly_intake(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return hourly counts of distinct records, late records (landed on a later day) and records with no brand."""
    return read_latest(_intake_versions(spark, output_dir), "hours", _HOUR_SCHEMA)


def read_untimed_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all records quarantined for a missing or invalid scrape timestamp."""
    return read_appended(
        _intake_versions(spark, output_dir), "untimed", TABLES["raw_listings"]
    )


def _update_hourly_counts(
    batch: DataFrame, counted: IncrementalLoader
) -> tuple[DataFrame, dict[str, DataFrame]]:
    # Truncate the string instead of using date_trunc, which would convert through the session time zone.
    hour = concat(
        regexp_substr("scraped_at", lit(_SCRAPE_HOUR_PATTERN)), lit(":00:00")
    ).try_cast("timestamp_ntz")
    new_records = (
        batch.withColumn("hour_start", hour)
        .select(
            *_digest(batch),
            "snapshot_date",
            "hour_start",
            is_blank("marque").alias("no_brand"),
            when(isnull("hour_start"), struct(*batch.columns)).alias("untimed"),
        )
        .distinct()
    )
    if counted.latest:
        min_date, max_date = batch.selectExpr(
            "min(snapshot_date)", "max(snapshot_date)"
        ).first()
        new_records = new_records.join(
            counted.rows.filter(col("snapshot_date").between(min_date, max_date)),
            _DIGEST_COLUMNS,
            "left_anti",
        )
    new_records = stage(new_records)

    valid_records = new_records.filter("hour_start IS NOT NULL")
    deltas = valid_records.selectExpr(
        "hour_start",
        "1L AS n_records",
        "bigint(date(hour_start) < snapshot_date) AS n_late",
        "bigint(no_brand) AS n_no_brand",
    )
    by_hour = deltas.unionByName(
        read_latest(counted.versions, "hours", _HOUR_SCHEMA)
    ).groupBy("hour_start")
    return valid_records.select(*_DIGEST_COLUMNS, "snapshot_date"), {
        "hours": by_hour.agg(
            *(expr(f"sum({metric}) AS {metric}") for metric in deltas.columns[1:])
        ),
        "untimed": new_records.filter("hour_start IS NULL").select("untimed.*"),
    }


def _digest(listings: DataFrame) -> list[Column]:
    """Return a 128-bit hash of every field except the record ID, as two 64-bit columns."""
    dtypes = dict(listings.dtypes)
    field_exprs = [
        f"nanvl({field}, NULL)" if dtypes[field] == "double" else field
        for field in LISTING_FIELDS
    ]
    return [
        row_hash(["snapshot_date", *field_exprs], seed).alias(column)
        for seed, column in enumerate(_DIGEST_COLUMNS)
    ]


def _intake_versions(spark: SparkSession, output_dir: str) -> Versions:
    return Versions(spark, f"{output_dir}/hourly_intake")
