"""Outlier detection using Tukey's fences, which lie 1.5 interquartile ranges (IQR) beyond the quartiles."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.sql import sql_literal, name, summary_rows
from forecourt.operators.lookup import join_group_statistics, lookup_join
from forecourt.operators.quantiles import (
    QUARTILES,
    collect_quantiles,
    compute_quantiles,
    estimate_bracket_rows,
)
from forecourt.runtime import is_small, shuffle_partitions, stage, stage_observed

FENCE_EXPRESSIONS = (
    "q1 - 1.5D * (q3 - q1) AS lower_fence",
    "q3 + 1.5D * (q3 - q1) AS upper_fence",
)
# Values this close to a fence count as inside it, to allow for floating-point rounding.
TOLERANCE = 1e-9
ROWS_PER_TASK = 200_000
_SINGLE_BATCH_KEY = "''"


def with_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    fit_condition: str = "true",
    min_values: int = 1,
) -> DataFrame:
    """Add each group's ``lower_fence`` and ``upper_fence`` for ``column``, fitted on rows matching ``fit_condition``.

    Both are null for a group with fewer than ``min_values`` matching non-null values.
    """
    quartiles = compute_quantiles(df.where(fit_condition), column, QUARTILES, by).where(
        f"n >= {min_values}"
    )
    return join_group_statistics(
        df, quartiles.selectExpr(*map(name, by), *FENCE_EXPRESSIONS), by
    )


def compute_box_statistics(
    df: DataFrame, column: str, by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's count, mean, quartiles, fences, whiskers, outlier count and SQL aggregates in ``also``."""
    values = df.selectExpr(*map(name, by), f"double({name(column)}) AS value").where(
        "value IS NOT NULL"
    )
    points = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    box_stats = compute_quantiles(values, "value", points, by).selectExpr(
        "*", *FENCE_EXPRESSIONS
    )
    within_fences = (
        f"value BETWEEN lower_fence - {TOLERANCE} AND upper_fence + {TOLERANCE}"
    )
    aggregates = [
        "avg(value) AS mean_value",
        f"min(if({within_fences}, value, NULL)) AS whisker_low",
        f"max(if({within_fences}, value, NULL)) AS whisker_high",
        f"count_if(NOT {within_fences}) AS n_outliers",
        *also,
    ]
    return (
        lookup_join(values, box_stats, by, nulls_match=True)
        .groupBy(*box_stats.columns)
        .agg(*map(expr, aggregates))
    )


class Fence(NamedTuple):
    q1: float
    q3: float
    lower_fence: float
    upper_fence: float

    @classmethod
    def around(cls, q1: float, q3: float) -> "Fence":
        return cls(q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


class SequentialFences:
    """Tukey's fences fitted column by column, each on the rows that passed all earlier fences.

    Unless ``df`` is small, fitting takes one pass per column, so it should be staged. Fences are inlined as literals
    to keep every pass a plain filtered scan, so ``batch`` must be a non-null, low-cardinality column such as a date.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], batch: str | None = None):
        self._batch = f"string({name(batch)})" if batch else _SINGLE_BATCH_KEY
        self._steps: dict[str, dict[str, Fence]] = {}
        rows = df.selectExpr(f"{self._batch} AS _batch", *map(name, columns))
        if is_small(df):
            quartiles = _fit_quartiles_per_partition(
                rows.coalesce(1), columns
            ).collect()
            for step, column in enumerate(columns):
                self._steps[column] = {
                    row._batch: Fence.around(row.q1, row.q3)
                    for row in quartiles
                    if row.step == step
                }
            return
        for column, n_rows in estimate_bracket_rows(rows, columns, "_batch").items():
            quartiles = collect_quantiles(
                rows.where(self.passes), column, QUARTILES, "_batch", n_rows
            )
            self._steps[column] = {
                row._batch: Fence.around(row.q1, row.q3) for row in quartiles
            }

    @property
    def passes(self) -> str:
        """SQL predicate for rows within all fences. For a single batch, it can be pushed down to the scan."""
        if not self._steps:
            return "true"
        batch_check = self._with_bounds(
            " AND ".join(
                f"({name(c)} IS NULL OR {self._inside(c)})" for c in self._steps
            )
        )
        if self._batch == _SINGLE_BATCH_KEY:
            return batch_check
        # Fast path: rows within every batch's fences pass on literals alone and skip the per-batch lookup.
        global_check = " AND ".join(
            f"({name(c)} IS NULL OR {self._inside_all_batches(c)})" for c in self._steps
        )
        return f"IF({global_check}, true, {batch_check})"

    @property
    def first_breach(self) -> str:
        """SQL for the 1-based index of the first step that rejects a row, or 0 if none does."""
        cases = " ".join(
            f"WHEN NOT ({self._inside(c)}) THEN {step}"
            for step, c in enumerate(self._steps, start=1)
        )
        return self._with_bounds(f"CASE {cases} ELSE 0 END") if cases else "0"

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per step with its quartiles, fences, and input and removed row counts. Single batch only."""
        row_exprs = []
        for step, (column, fences) in enumerate(self._steps.items(), start=1):
            values = (
                [sql_literal(repr(value)) for value in fences[""]]
                if fences
                else ["NULL"] * len(Fence._fields)
            )
            fence_exprs = (
                f"double({value}) AS {field}"
                for field, value in zip(Fence._fields, values)
            )
            row_exprs.append(
                f"{step} AS step_no, {sql_literal(column)} AS measure, "
                f"count_if(breach = 0 OR breach >= {step}) AS n_in, {', '.join(fence_exprs)}, "
                f"count_if(breach = {step}) AS n_removed"
            )
        return summary_rows(df.selectExpr(f"{self.first_breach} AS breach"), row_exprs)

    def _inside(self, column: str) -> str:
        if self._batch == _SINGLE_BATCH_KEY:
            low, high = self._bounds(column, "")
        else:
            offset = 2 * list(self._steps).index(column)
            low = f"_bounds[{offset}]"
            high = f"_bounds[{offset + 1}]"
        return f"{name(column)} >= {low} AND {name(column)} <= {high}"

    def _inside_all_batches(self, column: str) -> str:
        lows, highs = map(
            ", ".join,
            zip(
                *(self._bounds(column, batch) for batch in [None, *self._steps[column]])
            ),
        )
        return f"{name(column)} >= array_max(array({lows})) AND {name(column)} <= array_min(array({highs}))"

    def _bounds(self, column: str, batch: str | None) -> list[str]:
        """Build SQL for the inclusive lower and upper bounds, which are infinite if the batch has no fence."""
        fence = self._steps[column].get(batch)
        bounds = (
            (fence.lower_fence - TOLERANCE, fence.upper_fence + TOLERANCE)
            if fence
            else (-math.inf, math.inf)
        )
        return [f"double('{bound!r}')" for bound in bounds]

    def _with_bounds(self, expression: str) -> str:
        """Bind the batch's ``_bounds`` in ``expression`` once per row. A lookup per bound would dominate scan time."""
        if self._batch == _SINGLE_BATCH_KEY:
            return expression

        def bounds_array_sql(batch: str | None) -> str:
            return f"array({', '.join(bound for column in self._steps for bound in self._bounds(column, batch))})"

        batches = sorted({batch for fences in self._steps.values() for batch in fences})
        entries = ", ".join(
            f"{sql_literal(batch)}, {bounds_array_sql(batch)}" for batch in batches
        )
        batch_bounds = (
            f"try_element_at(map({entries}), {self._batch})" if batches else "NULL"
        )
        return f"transform(array(coalesce({batch_bounds}, {bounds_array_sql(None)})), _bounds -> {expression})[0]"


def mark_inside_fences(
    df: DataFrame,
    columns: Sequence[str],
    batch: str,
    into: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add column ``into``, flagging rows that pass the ``SequentialFences`` of their ``batch``, for any batch count.

    Batches small enough for one task are fitted together in a single pass. Larger batches take one pass per column.
    """
    rows = df.selectExpr(f"{name(batch)} AS _batch", *map(name, columns))
    sizes, metrics = stage_observed(
        rows.groupBy("_batch").count(), n_rows="sum(count)", largest="max(count)"
    )
    with_sizes = lookup_join(rows, sizes.toDF("_batch", "_size"), ["_batch"])
    fits_in_task = col("_size") <= rows_per_task
    n_tasks = max(
        shuffle_partitions(df.sparkSession), (metrics["n_rows"] or 0) // rows_per_task
    )
    steps = _fit_quartiles_per_partition(
        with_sizes.where(fits_in_task).repartition(n_tasks, "_batch"), columns
    )
    if (metrics["largest"] or 0) > rows_per_task:
        remaining = stage(with_sizes.where(~fits_in_task))
        for step, column in enumerate(columns):
            quartiles = compute_quantiles(remaining, column, QUARTILES, ["_batch"])
            step_quartiles = stage(
                quartiles.selectExpr("_batch", f"{step} AS step", "q1", "q3")
            )
            joined = lookup_join(
                remaining,
                step_quartiles.selectExpr(
                    "_batch", f"struct({', '.join(FENCE_EXPRESSIONS)}) AS _fence"
                ),
                ["_batch"],
            )
            steps = steps.union(step_quartiles)
            remaining = joined.where(_within_fences_sql(column, "_fence")).drop(
                "_fence"
            )

    fences_by_step = f"map_from_entries(collect_list(struct(step, struct({', '.join(FENCE_EXPRESSIONS)})))) AS _fences"
    fences = stage(steps.groupBy(col("_batch").alias(batch)).agg(expr(fences_by_step)))
    within_fences = " AND ".join(
        _within_fences_sql(column, f"try_element_at(_fences, {step})")
        for step, column in enumerate(columns)
    )
    return (
        lookup_join(df, fences, [batch])
        .withColumn(into, expr(within_fences or "true"))
        .drop("_fences")
    )


def _within_fences_sql(column: str, fence: str) -> str:
    low = f"{fence}.lower_fence - {TOLERANCE}"
    high = f"{fence}.upper_fence + {TOLERANCE}"
    return f"coalesce({name(column)} >= {low} AND {name(column)} <= {high}, true)"


def _fit_quartiles_per_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``q1`` and ``q3`` for each ``_batch`` and ``step`` that has values. A batch must not span partitions."""

    def fit_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (buffered := list(frames)):
            return
        remaining = pd.concat(buffered, ignore_index=True)
        for step, column in enumerate(remaining.columns[1:]):
            batches = remaining.groupby("_batch")[column]
            fence = Fence.around(*map(batches.quantile, QUARTILES.values()))
            yield pd.DataFrame(
                {"step": step, "q1": fence.q1, "q3": fence.q3}
            ).dropna().reset_index()
            low = remaining["_batch"].map(fence.lower_fence)
            high = remaining["_batch"].map(fence.upper_fence)
            remaining = remaining[
                ~(
                    (remaining[column] < low - TOLERANCE)
                    | (remaining[column] > high + TOLERANCE)
                )
            ]

    doubles = df.selectExpr(
        "_batch", *(f"double({name(column)}) AS {name(column)}" for column in columns)
    )
    return doubles.mapInPandas(
        fit_partition,
        f"_batch {dict(df.dtypes)['_batch']}, step INT, q1 DOUBLE, q3 DOUBLE",
    )
