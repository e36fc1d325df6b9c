"""Exact quantiles, linearly interpolated at rank ``p * (n - 1)``, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used only
on inputs measured to be small. Larger inputs are aggregated to value counts. If a group still has too many
distinct values, they are ranked by a distributed running sum and only those at the target ranks are aggregated.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr, lit

from forecourt.functions.sql import sql_literal, name, constant_by_group
from forecourt.operators.lookup import join_group_statistics, join_on, lookup_join
from forecourt.operators.ordering import with_running_sums
from forecourt.runtime import (
    is_small,
    shuffle_partitions,
    small_table_bytes,
    stage,
    stage_observed,
)

QUARTILES = {"q1": 0.25, "q3": 0.75}
# Memory budget per distinct value in the largest group, allowing for many groups per task.
BYTES_PER_VALUE = 512
# Size of one value in a plain array.
BYTES_PER_DOUBLE = 8
# Number of buckets a sketch splits a bracket into. Ranks are accurate to a tenth of a bucket.
SKETCH_CELLS = 1_000
# Five standard errors of Spark's approximate distinct count.
ESTIMATE_MARGIN = 1.25


def compute_quantiles(
    df: DataFrame,
    value: str,
    points: Mapping[str, float],
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and one column per quantile in ``points`` for each ``by`` group with a non-null ``value``.

    ``also`` lists additional SQL aggregates, computed over the rows where ``value`` is not null.
    """
    rows = df.filter(f"{name(value)} IS NOT NULL")
    value_sql = f"double({name(value)})"
    if is_small(rows):
        return _quantiles_in_memory(rows, value_sql, "1L", points, by, also)
    quantiles = _from_counts(
        rows.selectExpr(*map(name, by), f"{value_sql} AS _value"), points, by
    )
    if not also:
        return quantiles
    extra_stats = rows.groupBy(*by).agg(*map(expr, also))
    return (
        join_on(quantiles, extra_stats, by, "inner", nulls_match=True)
        if by
        else join_group_statistics(quantiles, extra_stats)
    )


def compute_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Compute the medians of several double columns per ``by`` group, naming each ``prefix + column``.

    Groups that fit in one task are shuffled once, as whole rows. Larger groups are unpivoted into value counts.
    """
    if is_small(df):
        return df.groupBy(*by).agg(
            *(expr(f"median({name(c)}) AS {name(prefix + c)}") for c in columns)
        )
    if not by:
        return _medians_from_counts(df, columns, by, prefix)
    spark = df.sparkSession
    rows = df.select(*map(name, [*by, *columns]))
    rows_per_task = max(
        small_table_bytes(spark) // (BYTES_PER_DOUBLE * len(columns)), SKETCH_CELLS
    )
    group_counts = rows.groupBy(*by).agg(expr("count(*) AS _size"))
    sizes, metrics = stage_observed(
        group_counts,
        n_rows="coalesce(sum(_size), 0)",
        largest="coalesce(max(_size), 0)",
    )
    n_tasks = max(
        shuffle_partitions(spark), math.ceil(metrics["n_rows"] / rows_per_task)
    )
    if metrics["largest"] <= rows_per_task:
        return _medians_from_lists(rows, columns, by, prefix, n_tasks)
    flagged = lookup_join(
        rows, sizes.filter(f"_size > {rows_per_task}"), by, nulls_match=True
    )
    small_group_medians = _medians_from_lists(
        flagged.filter("_size IS NULL"), columns, by, prefix, n_tasks
    )
    return small_group_medians.union(
        _medians_from_counts(flagged.filter("_size IS NOT NULL"), columns, by, prefix)
    )


def estimate_bracket_rows(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[str, int]:
    """Estimate each column's ``n_rows`` argument for ``collect_quantiles`` in at most one pass over ``df``.

    The estimate is 0 if each group's value counts fit in one task, regardless of the row count.
    """
    if is_small(df):
        return dict.fromkeys(columns, 0)
    aggregates = [
        "count(*)",
        *(f"approx_count_distinct({name(column)})" for column in columns),
    ]
    group_stats = (
        df.groupBy(name(group_col))
        .agg(expr(f"array({', '.join(aggregates)}) AS _figures"))
        .collect()
    )
    n_rows, *n_distinct = (
        max((row._figures[i] for row in group_stats), default=0)
        for i in range(len(aggregates))
    )
    limit = _max_values_per_task(df) / ESTIMATE_MARGIN
    return {
        column: n_rows if n > limit else 0 for column, n in zip(columns, n_distinct)
    }


def collect_quantiles(
    df: DataFrame, value: str, points: Mapping[str, float], group_col: str, n_rows: int
) -> list[Row]:
    """Collect exact quantiles per value of the low-cardinality string column ``group_col``, using plain scans.

    ``n_rows`` is an upper bound on group size. Sketches narrow a bracket around each target rank by about 250x
    per pass, until the values inside fit in one task. Clamping all other values to a bracket boundary preserves
    the target ranks, so an exact percentile of the clamped values matches ``compute_quantiles``.
    """
    values = df.filter(f"{name(value)} IS NOT NULL").selectExpr(
        group_col, f"double({name(value)}) AS _value"
    )
    brackets = {point: {} for point in points}
    n_inside = 0 if is_small(values) else n_rows
    while n_inside > _max_values_per_task(df):
        brackets = _narrow_brackets(values, points, group_col, brackets)
        n_inside = 4 * n_inside // SKETCH_CELLS
    # Clamp each value down to the nearest bracket, or up to the lowest bracket if it is below them all.
    clamps = (
        f"greatest({low}, least(_value, {high}))"
        for low, high in (_bracket_bounds_sql(b, group_col) for b in brackets.values())
    )
    downward_clamps = ", ".join(
        f"if(_value >= {clamp}, {clamp}, NULL)" for clamp in clamps
    )
    lower_bounds = ", ".join(
        _bracket_bounds_sql(bracket, group_col)[0] for bracket in brackets.values()
    )
    clamped = (
        f"coalesce(greatest({downward_clamps}, NULL), least({lower_bounds}, NULL))"
        if any(brackets.values())
        else "_value"
    )
    return _quantiles_in_memory(values, clamped, "1L", points, [group_col]).collect()


def _medians_from_lists(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    prefix: str,
    n_tasks: int,
) -> DataFrame:
    def median_sql(values: str) -> str:
        low, high = (
            f"get({values}, int((size({values}) - {offset}) DIV 2))"
            for offset in (1, 0)
        )
        return f"if({low} = {high}, {low}, 0.5D * {low} + 0.5D * {high})"

    sorted_arrays = (
        expr(f"sort_array(collect_list(double({name(c)}))) AS {name(c)}")
        for c in columns
    )
    groups = rows.repartition(n_tasks, *by).groupBy(*by).agg(*sorted_arrays)
    return groups.selectExpr(
        *map(name, by),
        *(f"{median_sql(name(c))} AS {name(prefix + c)}" for c in columns),
    )


def _medians_from_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], prefix: str
) -> DataFrame:
    values = rows.unpivot(list(by), list(columns), "_column", "_value").filter(
        "_value IS NOT NULL"
    )
    medians = _from_counts(values, {"_median": 0.5}, [*by, "_column"])
    return medians.groupBy(*by).agg(
        *(
            expr(
                f"max(if(_column = {sql_literal(c)}, _median, NULL)) AS {name(prefix + c)}"
            )
            for c in columns
        )
    )


def _max_values_per_task(df: DataFrame) -> int:
    return max(small_table_bytes(df.sparkSession) // BYTES_PER_VALUE, SKETCH_CELLS)


def _bracket_bounds_sql(
    bracket: Mapping[str, tuple[float, float]], group_col: str
) -> tuple[str, str]:
    """Build SQL for a bracket's lower and upper bounds per group. Groups missing from ``bracket`` are unbounded."""
    lows, highs = (
        {key: bounds[side] for key, bounds in bracket.items()} for side in (0, 1)
    )
    return constant_by_group(group_col, lows, -math.inf), constant_by_group(
        group_col, highs, math.inf
    )


def _narrow_brackets(
    values: DataFrame,
    points: Mapping[str, float],
    group_col: str,
    brackets: Mapping[str, dict],
) -> dict:
    probabilities = ",".join(str(i / SKETCH_CELLS) for i in range(SKETCH_CELLS + 1))
    grid = f"CAST(split('{probabilities}', ',') AS ARRAY<DOUBLE>)"
    sketches = []
    for point, bracket in brackets.items():
        low, high = _bracket_bounds_sql(bracket, group_col)
        value_in_bracket = f"if(_value > {low} AND _value < {high}, _value, NULL)"
        sketch = f"percentile_approx({value_in_bracket}, {grid}, {10 * SKETCH_CELLS})"
        sketches.append(
            expr(
                f"struct(count_if(_value <= {low}), count({value_in_bracket}), {sketch}) AS {name(point)}"
            )
        )

    narrowed = {point: {} for point in points}
    for row in (
        values.groupBy(group_col).agg(count("*").alias("n"), *sketches).collect()
    ):
        for point, p in points.items():
            n_below, n_inside, boundaries = row[point]
            low, high = brackets[point].get(row[group_col], (-math.inf, math.inf))
            if n_inside:
                # Pad each side by one rank plus a fifth of a bucket to cover the sketch's error.
                rank = p * (row.n - 1) - n_below
                low_index = math.floor(
                    (math.floor(rank) - 1) / n_inside * SKETCH_CELLS - 0.2
                )
                high_index = math.ceil(
                    (math.ceil(rank) + 2) / n_inside * SKETCH_CELLS + 0.2
                )
                low = (
                    boundaries[min(low_index, SKETCH_CELLS)] if low_index >= 0 else low
                )
                high = (
                    boundaries[max(high_index, 0)]
                    if high_index <= SKETCH_CELLS
                    else high
                )
            narrowed[point][row[group_col]] = low, high
    return narrowed


def _from_counts(
    values: DataFrame, points: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    counts = stage(values.groupBy(*by, "_value").agg(expr("count(*) AS _copies")))
    if is_small(counts) or _max_group_size(
        counts, by
    ) * BYTES_PER_VALUE <= small_table_bytes(counts.sparkSession):
        return _quantiles_in_memory(counts, "_value", "_copies", points, by)
    return _quantiles_by_rank(counts, points, by)


def _max_group_size(counts: DataFrame, by: Sequence[str]) -> int:
    return counts.groupBy(*by).count().selectExpr("coalesce(max(count), 0)").first()[0]


def _quantiles_in_memory(
    rows: DataFrame,
    value: str,
    frequency: str,
    points: Mapping[str, float],
    by: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    percentile_sql = f"percentile({value}, array({', '.join(map(str, points.values()))}), {frequency})"
    quantile_exprs = (
        f"{percentile_sql}[{index}] AS {name(point)}"
        for index, point in enumerate(points)
    )
    return (
        rows.groupBy(*by)
        .agg(*map(expr, [f"sum({frequency}) AS n", *quantile_exprs, *also]))
        .filter("n > 0")
    )


def _quantiles_by_rank(
    counts: DataFrame, points: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    group_cols = list(by) or ["_everything"]
    ranked = with_running_sums(
        counts.withColumn("_everything", lit(True)),
        group_cols,
        ["_value"],
        {"_reached": "_copies"},
    )

    # Each value occupies the zero-based ranks from _reached - _copies through _reached - 1.
    rank_conditions, quantile_exprs = [], []
    for point, p in points.items():
        rank = f"{p}D * (n - 1)"
        covers_rank = (
            f"(_reached > floor({rank}) AND _reached - _copies <= ceil({rank}))"
        )
        low = f"min(if({covers_rank}, _value, NULL))"
        high = f"max(if({covers_rank}, _value, NULL))"
        interpolated = (
            f"(ceil({rank}) - {rank}) * {low} + ({rank} - floor({rank})) * {high}"
        )
        rank_conditions.append(covers_rank)
        quantile_exprs.append(
            expr(f"if({low} = {high}, {low}, {interpolated}) AS {name(point)}")
        )
    target_rows = ranked.withColumnRenamed("_reached_total", "n").filter(
        " OR ".join(rank_conditions)
    )
    return target_rows.groupBy(*by, "n").agg(*quantile_exprs)
