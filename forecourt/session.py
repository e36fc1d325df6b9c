"""SparkSession factory with defaults tuned for these jobs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds; a stream would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a large heap, Spark would zero a memory page of up to 64 MB for every small sort and aggregate.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
