"""Parquet directories in Spark's native bucketed layout. A join on the bucket columns shuffles only the other side.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an external table
while it is written or opened. No catalog entry remains, and any later session can read it using its ``Buckets`` spec.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.functions.sql import sql_literal, name, names
from forecourt.runtime import (
    MIN_SPLIT_BYTES,
    UNKNOWN_BYTES,
    shuffle_partitions,
    source_bytes,
    split_bytes,
)
from forecourt.storage import Location

# Each bucket is one task. Limits, in splits, on how much of the other table a task may join and hash in memory.
SPLITS_PER_BUCKET, HASHED_SHARE = 4, 0.25


class Buckets(NamedTuple):
    """Bucket spec: rows are hashed on ``columns`` into ``count`` buckets."""

    columns: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, df: DataFrame, columns: Sequence[str]) -> "Buckets":
        """Return a spec with one bucket per split of ``df``, or more if that would leave shuffle partitions idle."""
        spark, size = df.sparkSession, source_bytes(df)
        n_splits = math.ceil(size / split_bytes(spark)) if size < UNKNOWN_BYTES else 1
        n_buckets = max(
            n_splits, min(size // MIN_SPLIT_BYTES, shuffle_partitions(spark)), 1
        )
        return cls(
            list(columns),
            min(
                n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
            ),
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory, repartitioning first so tasks do not each write a file for every bucket."""
        partitioned_df = (
            df.repartition(self.count, *self.columns) if self.count > 1 else df
        )
        with _temp_external_table(df.sparkSession) as table:
            writer = partitioned_df.write.bucketBy(self.count, *self.columns)
            writer.saveAsTable(
                table, "parquet", path=Location(df.sparkSession, path).uri()
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        columns_ddl = ", ".join(
            f"{name(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        with _temp_external_table(spark) as table:
            spark.sql(f"""CREATE TABLE {table} ({columns_ddl}) USING parquet
                    CLUSTERED BY ({names(self.columns)}) INTO {self.count} BUCKETS
                    LOCATION {sql_literal(Location(spark, path).uri())}""")
            return spark.table(table).select("*")

    def are_enough_for(self, other: DataFrame) -> bool:
        """Return whether ``other`` is small enough to process with one task per bucket."""
        return source_bytes(other) <= SPLITS_PER_BUCKET * self.count * split_bytes(
            other.sparkSession
        )

    def can_hash(self, other: DataFrame) -> bool:
        """Return whether each task can hash its partition of ``other`` in memory, which avoids sorting the bucket."""
        return source_bytes(other) <= HASHED_SHARE * self.count * split_bytes(
            other.sparkSession
        )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table = f"forecourt_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
