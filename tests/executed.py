"""Helpers for reading runtime metrics from a query's executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shuffle_row_counts(df: DataFrame, input_dir: str) -> list[int]:
    """Run ``df`` and return the number of rows written by each shuffle whose map stage scans files under ``input_dir``."""
    exchanges = (
        node for node in _walk_plan(_execute_plan(df)) if node.nodeName() == "Exchange"
    )
    return [
        _metric(exchange, "shuffleRecordsWritten")
        for exchange in exchanges
        if any(
            _is_scan_of(node, input_dir)
            for node in _walk_plan(exchange.child(), across_stages=False)
        )
    ]


def count_scanned_rows(df: DataFrame, input_dir: str) -> int:
    """Run ``df`` and return the number of rows scanned from files under ``input_dir``."""
    return sum(
        _metric(node, "numOutputRows")
        for node in _walk_plan(_execute_plan(df))
        if _is_scan_of(node, input_dir)
    )


def join_row_counts(df: DataFrame) -> list[int]:
    """Run ``df`` and return the output row count of each join."""
    return [
        _metric(node, "numOutputRows")
        for node in _walk_plan(_execute_plan(df))
        if node.nodeName().endswith("Join")
    ]


def count_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def _execute_plan(df: DataFrame):
    df.toArrow()
    return df._jdf.queryExecution().executedPlan()


def _walk_plan(node, across_stages: bool = True) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()] if across_stages else []
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _walk_plan(child, across_stages)


def _is_scan_of(node, input_dir: str) -> bool:
    is_scan = node.getClass().getSimpleName() == "FileSourceScanExec"
    return is_scan and input_dir in node.relation().location().rootPaths().mkString(" ")


def _metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
