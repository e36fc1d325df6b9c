"""Runtime helpers for staging intermediate tables and estimating input sizes."""

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from forecourt.storage import ManagedFolder

MAX_CONCURRENT_JOBS = 8
SMALL_TABLE_SETTING = "spark.forecourt.smallTableBytes"
SMALL_TABLE_BYTES = 16 << 20
# After a shuffle, Spark would coalesce a table this small into a single partition.
SINGLE_TASK_BYTES = 1 << 20
# The size Spark reports for a source of unknown size.
UNKNOWN_BYTES = 2**63 - 1
# Spark's minimum file split size, and the smallest partition of compressed pages that justifies a task.
MIN_SPLIT_BYTES = 4 << 20
MIN_PARTITION_BYTES = 64 << 10
# Size to which a large table is downsampled before picking the random rows used to plan a shuffle.
PROBE_BYTES = 256 << 20

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "staging_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a directory in the SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shared"


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/forecourt/{prefix}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and read it back.

    Unlike a cache, a staged table survives executor loss, truncates the lineage, allows column
    pruning and has a known size. It is deleted when the enclosing ``staging_scope`` exits, or
    at application exit if there is no scope.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "staged")
    folder = ManagedFolder(spark, path)
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    df.write.parquet(
        path, mode="append", partitionBy=partition_by, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


class Observed:
    """Collects named SQL aggregates as metrics while ``rows`` is written, without an extra job.

    The metrics are computed in the write's final stage, where Spark counts each task once regardless of retries.
    """

    def __init__(self, rows: DataFrame, **figures: str):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            *(F.expr(expr).alias(name) for name, expr in figures.items()),
        )

    def figures(self) -> dict[str, Any]:
        """Return the observed metrics, blocking until ``rows`` has been written."""
        return self._observation.get


def stage_observed(df: DataFrame, **figures: str) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and return the staged table with the values of the named SQL aggregates."""
    observed = Observed(df, **figures)
    return stage(observed.rows), observed.figures()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Results must be written before then."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def stage_with_cleanup(
    build_df: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables it staged."""
    outer_context = copy_context()
    with staging_scope():
        return outer_context.run(stage, build_df(), compression=compression)


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of ``df``, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def small_table_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one task, i.e. its source size is within ``spark.forecourt.smallTableBytes``.

    Like ``can_broadcast``, this bounds the size of ``df`` as long as its plan does not multiply rows.
    """
    return source_bytes(df) <= small_table_bytes(df.sparkSession)


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one task and is too small to benefit from parallelism."""
    return source_bytes(df) <= min(
        SINGLE_TASK_BYTES, small_table_bytes(df.sparkSession)
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it is tiny, so Spark can group and sort it without a shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the source size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def stage_for_size_estimate(df: DataFrame) -> DataFrame:
    """Stage ``df`` if needed to make ``source_bytes`` a useful estimate, e.g. for an aggregate of a large table."""
    is_table = df._jdf.queryExecution().analyzed().children().isEmpty()
    return (
        df
        if can_broadcast(df) or (is_table and source_bytes(df) < UNKNOWN_BYTES)
        else stage(df)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes Spark assigns to one task when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def repartition_small_input(df: DataFrame, *key: str) -> DataFrame:
    """Repartition an input across cores when it is expensive to process but too small for Spark to split."""
    size = source_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 2 * MIN_PARTITION_BYTES <= size < cores * MIN_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, size // MIN_PARTITION_BYTES), *key)


def sample_rows(df: DataFrame, n: int) -> DataFrame:
    """Sample up to ``n`` random rows for balancing a shuffle. The sample never affects job results."""
    size = source_bytes(df)
    sampled_df = (
        df.sample(PROBE_BYTES / size, seed=1)
        if PROBE_BYTES < size < UNKNOWN_BYTES
        else df
    )
    return (
        sampled_df.withColumn("_draw", rand(2)).orderBy("_draw").limit(n).drop("_draw")
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
