"""Streaming ingestion of catalog fetches, which may arrive out of order, and per-resource freshness metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.key_filter import KeyFilter, build_range_predicate
from forecourt.operators.lookup import lookup_join
from forecourt.plans.ingest import (
    FETCH_ORDER,
    get_catalog_snapshot_folder,
    read_fetches,
)
from forecourt.runtime import stage, stage_observed
from forecourt.sources.tables import read_appended, read_table
from forecourt.streaming.batches import start

_FETCH_SCHEMA = (
    "fetch_id BIGINT, resource STRING, extracted_at TIMESTAMP_NTZ, record_count BIGINT"
)
_FETCH_ORDER_KEY = f"struct({', '.join(FETCH_ORDER)})"


def stream_fetches(
    feed: DataFrame,
    pages_dir: str,
    output_dir: str,
    interval: str | None = None,
    source: str = "catalog",
) -> StreamingQuery:
    """Write each non-empty fetch as the snapshot for its resource and date, unless a newer snapshot exists.

    A fetch's API pages must already be in ``pages_dir`` when it arrives. Each micro-batch is committed as one
    landing that also logs all of its ``fetches``, so a fetch is written and counted atomically.
    """

    def write_batch(batch: DataFrame, tag: str) -> None:
        folder = get_catalog_snapshot_folder(batch.sparkSession, output_dir)
        if folder.landings.tagged(tag):
            return
        min_max_expr = "array(min({0}), max({0}))".format
        fetches, stats = stage_observed(
            batch,
            n="count(*)",
            ids=min_max_expr("fetch_id"),
            days=min_max_expr("date(fetched_at)"),
        )
        if not stats["n"]:
            return
        pages = read_table(
            batch.sparkSession, pages_dir, "catalog_api_pages", missing_ok=True
        )
        pages = pages.filter(build_range_predicate(fetches, "fetch_id", *stats["ids"]))
        fetched = read_fetches(fetches, KeyFilter(fetches, ["fetch_id"]).sieve(pages))

        min_date, max_date = stats["days"]
        existing = folder.snapshots(
            *FETCH_ORDER,
            where=f"snapshot_date BETWEEN DATE '{min_date}' AND DATE '{max_date}'",
        )
        newer = fetched.snapshots.join(
            existing.selectExpr(*folder.key, f"{_FETCH_ORDER_KEY} AS held"),
            folder.key,
            "left",
        )
        newer = (
            newer.filter(f"held IS NULL OR held < {_FETCH_ORDER_KEY}")
            .drop("held")
            .withColumn("source", lit(source))
        )
        folder.write(fetched.records, newer, {"fetches": fetched.attempts}, tag)

    return start(feed, "fetches", write_batch, output_dir, interval)


def read_freshness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-resource counts of fetches, snapshots and successful fetches superseded later the same day.

    The date, fetch and ``n_records`` columns describe the latest snapshot (the only one read) and are null if
    there is none. ``n_missed`` counts the fetches since that snapshot, all of which failed or were empty.
    """
    folder = get_catalog_snapshot_folder(spark, output_dir)
    snapshots = stage(folder.snapshots(*FETCH_ORDER))
    latest = stage(
        get_latest_per_key(
            snapshots, ["resource"], ["snapshot_date"], also=["count(*) AS n_snapshots"]
        )
    )
    record_counts = (
        folder.read(latest).groupBy("resource").agg(expr("count(*) AS n_records"))
    )
    snapshot_stats = latest.join(record_counts, "resource").selectExpr(
        "resource",
        "n_snapshots",
        "snapshot_date",
        f"{_FETCH_ORDER_KEY} AS newest",
        "n_records",
    )
    fetches = read_appended(
        folder.landings, "fetches", _FETCH_SCHEMA, tag="fetches-.*"
    ).distinct()
    fetches = fetches.join(snapshots.select("fetch_id", "landing"), "fetch_id", "left")
    agg_exprs = (
        "count(*) AS n_fetches",
        "count_if(record_count > 0 AND landing IS NULL) AS n_superseded",
        f"count_if(newest IS NULL OR newest < {_FETCH_ORDER_KEY}) AS n_missed",
    )
    return (
        lookup_join(fetches, stage(snapshot_stats), ["resource"])
        .groupBy(snapshot_stats.columns)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *(
                "resource",
                "n_fetches",
                "coalesce(n_snapshots, 0) AS n_snapshots",
                "n_superseded",
                "snapshot_date",
            ),
            *(
                "newest.fetch_id",
                "newest.extracted_at AS fetched_at",
                "n_records",
                "n_missed",
            ),
        )
    )
