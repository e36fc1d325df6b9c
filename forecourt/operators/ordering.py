"""Skew-resistant running sums, row numbers and lags.

A window sorts each group in a single task. These functions first range-partition the rows into slices of
similar size using randomly sampled boundaries. Windows run per group and slice, and a summary row per slice
propagates state across slices. The boundaries affect only load balancing, never the result.

Every function scans its input several times, so the input should be staged.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from forecourt.functions.sql import name, names
from forecourt.runtime import coalesce_if_tiny, is_tiny, sample_rows, shuffle_partitions

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add a running sum, including the current row, for each column name and SQL expression in ``sums``.

    ``order`` must be unique within a ``by`` group. ``<sum>_total`` holds the sum of the whole group.
    """
    if is_tiny(df):
        partition_spec = f"PARTITION BY {names(by)}"
        frame_spec = f"ORDER BY {names(order)} ROWS UNBOUNDED PRECEDING"
        return df.selectExpr(
            "*",
            *(
                f"sum({value}) OVER ({partition_spec} {frame_spec}) AS {column}"
                for column, value in sums.items()
            ),
            *(
                f"sum({value}) OVER ({partition_spec}) AS {column}_total"
                for column, value in sums.items()
            ),
        )

    sliced = _with_slice_id(df, [*by, *order]).withColumn("_group", struct(*by))
    slice_totals = sliced.groupBy("_group", "_slice").agg(
        *(expr(f"sum({value}) AS {column}") for column, value in sums.items())
    )
    offsets = slice_totals.selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({c}) OVER (PARTITION BY _group ORDER BY _slice) - {c} AS {c}"
            for c in sums
        ),
        *(f"sum({c}) OVER (PARTITION BY _group) AS {c}_total" for c in sums),
    )
    slice_window = (
        f"PARTITION BY _group, _slice ORDER BY {names(order)} ROWS UNBOUNDED PRECEDING"
    )
    return (
        sliced.join(offsets, ["_group", "_slice"])
        .withColumns(
            {
                c: expr(f"{c} + sum({value}) OVER ({slice_window})")
                for c, value in sums.items()
            }
        )
        .drop("_group", "_slice")
    )


def with_previous_value(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, into: str
) -> DataFrame:
    """Add column ``into`` with the lag of the non-null column ``value``, or null for a group's first row."""
    sliced = _with_slice_id(df, [*by, *order]).withColumn("_group", struct(*by))
    # Only a group that spans a boundary needs a value carried over: it ends one slice and starts the next.
    slice_ends = sliced.groupBy("_slice").agg(
        expr("min(_group) AS head"),
        expr(f"max(struct(_group, {names(order)}, {name(value)} AS _value)) AS tail"),
    )
    boundary_values = (
        slice_ends.selectExpr(
            "_slice",
            "tail._value",
            "explode(array_distinct(array(head, tail._group))) AS _group",
        )
        .selectExpr(
            "_group",
            "_slice",
            "lag(_value) OVER (PARTITION BY _group ORDER BY _slice) AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    slice_lag = (
        f"lag({name(value)}) OVER (PARTITION BY _group, _slice ORDER BY {names(order)})"
    )
    return (
        sliced.join(boundary_values, ["_group", "_slice"], "left")
        .withColumn(into, expr(f"coalesce({slice_lag}, _carried)"))
        .drop("_group", "_slice", "_carried")
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], into: str, after: int = 0
) -> DataFrame:
    """Add column ``into`` with a global row number starting at ``after + 1``. ``order`` must be unique."""
    if is_tiny(df):
        sliced, sizes = (
            coalesce_if_tiny(df).withColumn("_slice", spark_partition_id()),
            {},
        )
    else:
        sliced = _with_slice_id(df, order)
        sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=after
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    row_number_sql = f"{offset_sql} + row_number() OVER (PARTITION BY _slice ORDER BY {names(order)})"
    return sliced.withColumn(into, expr(row_number_sql)).drop("_slice")


def _with_slice_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_slice``, non-decreasing in ``order``, using a binary search over literal range boundaries."""
    n_boundaries = (
        min(SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES) - 1
    )
    sliced = df.withColumns({"_position": struct(*order), "_slice": lit(0)})
    sampled = sample_rows(sliced.select("_position"), n_boundaries).orderBy("_position")
    boundaries = [row[0] for row in sampled.select(to_json("_position")).collect()]
    boundaries_type = ArrayType(sliced.schema["_position"].dataType)

    # Each iteration bisects every slice and embeds only the boundaries needed for that split.
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), boundaries_type
        )
        in_upper_half = get(midpoints, "_slice") <= expr("_position")
        sliced = sliced.withColumn(
            "_slice", expr("2 * _slice") + when(in_upper_half, 1).otherwise(0)
        )
    return sliced.drop("_position")
