"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration splits the edges into partitions of bounded size, runs union-find on each partition,
and maps every node to its lowest-ranked root across partitions. Ranks are hashes that change with
each iteration, so both chain and star graphs contract in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a representative node as its ``component``.

    Nodes that have only self-loops are excluded.
    """
    node_type = dict(edges.dtypes)["a"]
    edges = stage(_normalize_edges(edges))
    node_mappings = []
    while True:
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        rank_exprs = [
            f"xxhash64({endpoint}, {len(node_mappings)}) AS rank_{endpoint}"
            for endpoint in "ab"
        ]
        # The final iteration is correct only if all remaining edges are in a single partition.
        partitioned_edges = (
            edges.repartition(n_tasks, "a", "b") if n_tasks > 1 else edges.coalesce(1)
        )
        local_components = partitioned_edges.selectExpr(
            "a", "b", *rank_exprs
        ).mapInPandas(
            _union_find_partition,
            f"node {node_type}, component {node_type}, rank BIGINT",
        )
        node_mapping = stage(
            local_components.groupBy("node").agg(
                expr("min_by(component, rank) AS component")
            )
        )
        node_mappings.append(node_mapping)
        if n_tasks == 1:
            break
        edges = stage(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "a", node_mapping), "b", node_mapping)
            )
        )

    labels = node_mappings.pop()
    for node_mapping in reversed(node_mappings):
        labels = stage(_remap_nodes(node_mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, node_mapping.toDF(column, "_target"), [column])
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")


def _union_find_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on one partition's edges, using the lowest-ranked node of each set as its root."""
    parent, rank = {}, {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b, rank_a, rank_b in batch.itertuples(index=False):
            rank[a], rank[b] = rank_a, rank_b
            parent_root, child_root = sorted((find_root(a), find_root(b)), key=rank.get)
            parent[child_root] = parent_root
    if rank:
        roots = [find_root(node) for node in rank]
        yield pd.DataFrame(
            {
                "node": list(rank),
                "component": roots,
                "rank": [rank[root] for root in roots],
            }
        )
