"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Nodes are traversed in pairs, accumulating the Hamming distance between their prefixes. A pair that
exceeds the distance budget is pruned along with all its descendants.

Fingerprints within ``budget`` bits match on at least one of ``budget + 1`` blocks. Each block gets its
own trie, with the block rotated to the leading bits and matched exactly: traversal starts by pairing
each node at that depth with itself. Spark further splits pairs that have too many keys for one task.
Tasks search the remaining pairs locally and return a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from forecourt.llm.batches import sizes_to_offsets, slice_by_size
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage

KEYS_PER_TASK = 100_000
LEVELS_PER_SHUFFLE = 4
# Tasks expand this many node pairs at a time, depth-first, to bound memory use.
PAIRS_PER_STEP = 100_000
NODE_PAIR_COLUMNS = ["rotation", "depth", "low", "high"]


def find_spanning_edges(
    fingerprints: DataFrame, budget: int, keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each connected component of matches. Each ``fingerprint`` must be unique."""
    if not (0 <= budget < 32 and keys_per_task >= 2):
        raise ValueError(
            "the budget must be from 0 to 31 bits, and a task must take at least two keys"
        )
    depth = 64 // (budget + 1)
    # Each row assigns a key to the pair formed by its own node and the ``partner`` node.
    keys = (
        fingerprints.selectExpr(
            "fingerprint",
            f"explode(sequence(0, {budget * depth}, {depth})) AS rotation",
        )
        .selectExpr("rotation", f"{_rotate_left_sql('fingerprint', 'rotation')} AS key")
        .withColumn("partner", expr(_key_prefix_sql(depth)))
    )
    task_inputs = []
    while True:
        paired_keys = _with_node_pair(keys, depth)
        sizes = paired_keys.groupBy(NODE_PAIR_COLUMNS).agg(
            count("*").alias("n_keys"), count_if("is_high").alias("n_high")
        )
        oversized_pairs = stage(sizes.filter(col("n_keys") > keys_per_task))
        if oversized_pairs.isEmpty():
            task_inputs.append(paired_keys)
            break
        keys_with_sizes = lookup_join(paired_keys, oversized_pairs, NODE_PAIR_COLUMNS)
        task_inputs.append(
            keys_with_sizes.filter("n_keys IS NULL").select(paired_keys.columns)
        )
        levels = min(LEVELS_PER_SHUFFLE, 64 - depth)
        depth += levels
        keys = stage(
            keys_with_sizes.filter("n_high < n_keys AND (n_high > 0 OR low = high)")
            .selectExpr(
                "rotation",
                "key",
                "partner",
                f"explode(sequence(0L, {2**levels - 1}L)) AS branch",
            )
            .selectExpr(
                "rotation", "key", f"shiftleft(partner, {levels}) | branch AS partner"
            )
            .filter(f"bit_count(partner ^ {_key_prefix_sql(depth)}) <= {budget}")
        )

    return (
        reduce(DataFrame.unionByName, task_inputs)
        .groupBy(NODE_PAIR_COLUMNS)
        .agg(
            expr("sort_array(collect_list(IF(is_high, NULL, key))) AS low_keys"),
            expr("sort_array(collect_list(IF(is_high, key, NULL))) AS high_keys"),
        )
        .filter(
            "IF(low = high, size(low_keys) > 1, size(low_keys) > 0 AND size(high_keys) > 0)"
        )
        .select("rotation", "low_keys", "high_keys")
        .mapInArrow(
            partial(_search_node_pairs, budget=budget),
            "rotation INT, a BIGINT, b BIGINT",
        )
        .selectExpr(
            *(
                f"{_rotate_left_sql(endpoint, '(64 - rotation)')} AS {endpoint}"
                for endpoint in "ab"
            )
        )
    )


def _rotate_left_sql(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, 64 - {bits})"


def _key_prefix_sql(depth: int) -> str:
    return f"shiftrightunsigned(key, {64 - depth})"


def _with_node_pair(keys: DataFrame, depth: int) -> DataFrame:
    prefix = _key_prefix_sql(depth)
    pair_exprs = [
        f"least({prefix}, partner) AS low",
        f"greatest({prefix}, partner) AS high",
        f"{prefix} > partner AS is_high",
    ]
    return keys.selectExpr("*", f"{depth} AS depth", *pair_exprs)


class PatriciaForest:
    """Path-compressed binary tries over runs of sorted, distinct keys. Node ``i`` is the root of run ``i``.

    Each node stores the index of its ``first`` key, a ``mask`` covering its keys' common prefix, and
    two children at indices ``child`` and ``child + 1``. A leaf's ``child`` is 0.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        offsets = sizes_to_offsets(sizes)
        first, last = offsets[:-1], offsets[1:] - 1
        levels, n_nodes = [], 0
        while len(first):
            n_nodes += len(first)
            is_internal = first < last
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            levels.append(
                (
                    first,
                    ~suffix_mask,
                    (n_nodes + 2 * sizes_to_offsets(is_internal)[:-1]) * is_internal,
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            split_idx = self._first_of_upper_half(keys, first, last)
            first = np.c_[first, split_idx].ravel()
            last = np.c_[split_idx - 1, last].ravel()
        self.first, self.mask, self.child = map(np.concatenate, zip(*levels))
        self.prefix = keys[self.first]

    def close_keys(
        self, a: np.ndarray, b: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for keys within ``budget`` bits, one from each of subtrees ``a[i]``, ``b[i]``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            distances = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b]) & self.mask[a] & self.mask[b]
            )
            a, b = a[distances <= budget], b[distances <= budget]
            # Expand the node with the shorter prefix. If it is a leaf, both nodes are.
            a, b = np.where(self.mask[a] <= self.mask[b], (a, b), (b, a))
            is_leaf = self.child[a] == 0
            yield self.first[a[is_leaf]], self.first[b[is_leaf]]
            is_self_pair = ~is_leaf & (a == b)
            is_cross_pair = ~is_leaf & (a != b)
            self_child = self.child[a[is_self_pair]]
            cross_child = self.child[a[is_cross_pair]]
            partner = b[is_cross_pair]
            a = np.concatenate(
                [self_child, self_child, self_child + 1, cross_child, cross_child + 1]
            )
            b = np.concatenate(
                [self_child, self_child + 1, self_child + 1, partner, partner]
            )
            stack += [
                (a[i : i + PAIRS_PER_STEP], b[i : i + PAIRS_PER_STEP])
                for i in range(0, len(a), PAIRS_PER_STEP)
            ]

    @staticmethod
    def _first_of_upper_half(
        keys: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        low, high = first, last
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_upper = (keys[middle] ^ keys[first]) > (keys[middle] ^ keys[last])
            low = np.where(is_upper, low, middle)
            high = np.where(is_upper, middle, high)
        return high


def _search_node_pairs(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.stack(
            [
                batch[side].value_lengths().to_numpy()
                for side in ("low_keys", "high_keys")
            ]
        )
        for chunk in slice_by_size(sizes.sum(axis=0), KEYS_PER_TASK):
            pairs, (n_low, n_high) = batch[chunk], sizes[:, chunk]
            keys = np.concatenate(
                [pairs[side].flatten().to_numpy() for side in ("low_keys", "high_keys")]
            )
            tries = PatriciaForest(
                keys.view(np.uint64), np.append(n_low, n_high[n_high > 0])
            )
            low_nodes = np.arange(len(pairs))
            high_nodes = np.where(
                n_high > 0, len(pairs) + sizes_to_offsets(n_high > 0)[:-1], low_nodes
            )
            root = np.arange(len(keys))
            for a, b in tries.close_keys(low_nodes, high_nodes, budget):
                root = _union_sets(root, a, b)
            has_parent = root != np.arange(len(keys))
            rotation = np.repeat(
                np.tile(pairs["rotation"].to_numpy(), 2), np.append(n_low, n_high)
            )
            yield pa.record_batch(
                {
                    "rotation": rotation[has_parent],
                    "a": keys[has_parent],
                    "b": keys[root[has_parent]],
                }
            )


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing each ``a[i]`` and ``b[i]``, and return every element's union-find root."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
