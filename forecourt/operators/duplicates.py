"""Deduplicate rows using aggregates, so partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from forecourt.functions.sql import names


def deduplicate_rows(df: DataFrame, order: str = "record_id") -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the earliest row and the group size as ``_copies``."""
    dedup_columns = [column for column in df.columns if column != order]
    return df.groupBy(*dedup_columns).agg(
        F.min(order).alias(order), expr("count(*) AS _copies")
    )


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    also: Sequence[str] = (),
    keep_hash: bool = False,
) -> DataFrame:
    """Return the latest full row per key, nulls included, plus the per-key SQL aggregates in ``also``.

    With ``keep_hash``, a downstream join on ``_hash`` and the key avoids reshuffling the result.
    """
    value_columns = [column for column in df.columns if column not in key]
    latest_row_sql = (
        f"max_by(struct({names(value_columns)}), struct({names(order)})) AS _last"
    )
    aggregated_df = (
        with_key_hash(df, key)
        .groupBy("_hash", *key)
        .agg(*map(expr, [latest_row_sql, *also]))
    )
    latest_df = aggregated_df.select("*", "_last.*").drop("_last")
    return latest_df if keep_hash else latest_df.drop("_hash")


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``_hash``, to use as the leading sort column wherever Spark sorts by ``key``.

    Sorting is fast when keys differ in their eight-byte prefix, but all URLs share the same prefix.
    """
    return df.withColumn("_hash", xxhash64(*key))
