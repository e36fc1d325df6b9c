"""Compute the skyline (Pareto front) of each group: its non-dominated points (Börzsönyi et al., ICDE 2001).

A point dominated within any subset of its group is also dominated in the full group. Large groups are therefore
hash-partitioned into blocks and pruned locally, for as long as each pass at least halves the row count. The remaining
points of a group are compared in one task or, if they still span several blocks, in one task per pair of blocks.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, sort_array

from forecourt.functions.sql import names
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import coalesce_if_tiny, stage_observed

POINTS_PER_BLOCK = 50_000
# Number of top-ranked points that a task uses at a time to prune dominated points.
NUM_PIVOTS = 32


def compute_skyline(
    points: DataFrame,
    group_cols: Sequence[str],
    cost_cols: Sequence[str],
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the distinct rows of ``group_cols`` and ``cost_cols`` that are not dominated within their group.

    A point is dominated if another is at least as low in every cost. Costs must be non-null.
    """

    def prune_dominated(block: pa.Table) -> pa.Table:
        return block.take(
            _find_non_dominated_indices(
                [block[column].to_numpy() for column in cost_cols]
            )
        )

    min_costs = points.groupBy(*group_cols, *cost_cols[:-1]).agg(
        F.min(cost_cols[-1]).alias(cost_cols[-1])
    )
    (remaining, row_metrics), halved = stage_observed(min_costs, n="count(*)"), True
    for iteration in count():
        block_counts = (
            coalesce_if_tiny(remaining)
            .groupBy(*group_cols)
            .agg(expr(f"ceil(count(*) / {block_size}) AS _n_blocks"))
        )
        block_counts, max_blocks = stage_observed(
            block_counts, n="coalesce(max(_n_blocks), 1)"
        )
        candidates = lookup_join(remaining, block_counts, group_cols, nulls_match=True)
        block_id = expr(f"pmod(xxhash64({iteration}, {names(cost_cols)}), _n_blocks)")
        if max_blocks["n"] == 1 or not halved:
            break
        candidates = candidates.withColumn("_block", block_id)
        previous_count = row_metrics["n"]
        pruned = candidates.groupBy(*group_cols, "_block").applyInArrow(
            prune_dominated, candidates.schema
        )
        remaining, row_metrics = stage_observed(
            pruned.select(remaining.columns), n="count(*)"
        )
        halved = 2 * row_metrics["n"] <= previous_count

    paired = candidates.withColumn(
        "_blocks", expr("explode(sequence(0, _n_blocks - 1))")
    )
    paired = paired.withColumn("_blocks", sort_array(array(block_id, "_blocks")))
    non_dominated_counts = (
        paired.groupBy(*group_cols, "_blocks")
        .applyInArrow(prune_dominated, paired.schema)
        .groupBy(candidates.columns)
        .count()
    )
    return non_dominated_counts.filter("count = _n_blocks").select(remaining.columns)


def _find_non_dominated_indices(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices of the skyline among distinct points.

    Points are processed in order of rank sum, so none can be dominated by a later one.
    """
    ranks = np.stack([np.unique(cost, return_inverse=True)[1] for cost in costs])
    remaining, skyline_indices = np.argsort(ranks.sum(axis=0)), []
    while len(remaining):
        pivots = remaining[:NUM_PIVOTS]
        dominates = np.logical_and.reduce(
            [rank[pivots, None] <= rank[remaining] for rank in ranks]
        )
        np.fill_diagonal(dominates, False)
        non_dominated = ~dominates.any(axis=0)
        skyline_indices.append(pivots[non_dominated[:NUM_PIVOTS]])
        remaining = remaining[NUM_PIVOTS:][non_dominated[NUM_PIVOTS:]]
    return np.concatenate(skyline_indices)
