"""Find all word pairs at edit distance one using a trie of letter-frequency vectors.

Letters are bucketed into groups, and a word's trie path is its letter count for each group in order.
A single edit increments at most one count (the surplus) and decrements at most one (the deficit). A depth-first
search allowing one of each therefore reaches every neighbor's leaf, where candidates are verified. Each pair is
searched only from the word with the lexicographically smaller path, so the surplus always comes first.

Spark expands as many top levels as needed to partition the trie into task-sized subtries. Each word is routed to
its own subtrie and to those reachable within its edit budget. A task keeps its subtries' words in memory and
searches them one batch of probes at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from forecourt.llm.arrays import indices, let
from forecourt.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    slice_by_size,
)
from forecourt.runtime import shuffle_partitions, stage

LETTER_GROUPS = 16
WORDS_PER_TASK = 200_000
# Subtries up to this size are not split just to increase parallelism.
FEW_WORDS = 100
# Batch size for candidate verification, in letters.
BLOCK_LETTERS = 1 << 20
# Sentinel level for a surplus or deficit that has not been applied.
UNUSED_LEVEL = -1
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_one_edit_pairs(
    words: DataFrame, words_per_task: int = WORDS_PER_TASK
) -> DataFrame:
    """Return unique row pairs ``a``, ``b`` whose ``word`` differs by one inserted, deleted or substituted code point.

    Words must be distinct and non-empty. ``words_per_task`` affects only partitioning, not the result.
    """
    counts = f"transform(sequence(0, {LETTER_GROUPS - 1}), level -> size(filter(groups, group -> group = level)))"
    path = let(
        counts,
        groups=f"transform(split(word, ''), letter -> ascii(letter) % {LETTER_GROUPS})",
    )
    word_paths = stage(words.selectExpr("struct(*) AS entry", f"{path} AS path"))
    max_sizes = _max_subtrie_sizes(word_paths)
    n_tasks = max(
        shuffle_partitions(words.sparkSession), math.ceil(max_sizes[0] / words_per_task)
    )
    target_size = min(words_per_task, max(max_sizes[0] // n_tasks, FEW_WORDS))
    depth = next(
        (level for level, size in enumerate(max_sizes) if size <= target_size),
        LETTER_GROUPS,
    )

    is_skewed = max_sizes[depth] > words_per_task
    probes = (
        _route_to_subtries(word_paths, depth, is_skewed)
        .repartition(n_tasks, "subtrie")
        .sortWithinPartitions("surplus")
    )
    schema = (
        StructType()
        .add("a", words.schema.toNullable())
        .add("b", words.schema.toNullable())
    )
    pairs = probes.drop("subtrie").mapInArrow(
        partial(_search_subtries, depth=depth), schema
    )
    return pairs.distinct() if is_skewed else pairs


def _max_subtrie_sizes(word_paths: DataFrame) -> list[int]:
    """Return the word count of the largest subtrie at each depth, starting at the root."""
    nodes = f"transform(sequence(0, {LETTER_GROUPS}), depth -> xxhash64(slice(path, 1, depth)))"
    sizes = (
        word_paths.selectExpr(f"posexplode({nodes}) AS (depth, node)")
        .groupBy("depth", "node")
        .count()
    )
    max_sizes = dict(sizes.groupBy("depth").max("count").collect())
    return [max_sizes.get(depth, 0) for depth in range(LETTER_GROUPS + 1)]


def _route_to_subtries(word_paths: DataFrame, depth: int, is_skewed: bool) -> DataFrame:
    """Emit a row per ``entry`` and reachable ``subtrie``, with the levels of its ``surplus`` and ``deficit``.

    If anagrams make even a leaf too large (``is_skewed``), words are also keyed once by their first half and
    once by their second, since a single edit leaves one half unchanged.
    """
    top_levels = f"concat(array({UNUSED_LEVEL}), {indices(str(depth))})"
    is_valid_deficit = f"level = {UNUSED_LEVEL} OR surplus != {UNUSED_LEVEL} AND level > surplus AND get(path, level) > 0"
    node = f"transform(slice(path, 1, {depth}), (n, level) -> n + int(level = surplus) - int(level = deficit))"
    half_length = f"int((length(entry.word) + int(surplus != {UNUSED_LEVEL} AND deficit = {UNUSED_LEVEL}) - 1) DIV 2)"
    parts = (
        f"left(entry.word, {half_length}), right(entry.word, {half_length})"
        if is_skewed
        else "''"
    )
    return (
        word_paths.withColumn("surplus", expr(f"explode({top_levels})"))
        .withColumn(
            "deficit",
            expr(f"explode(filter({top_levels}, level -> {is_valid_deficit}))"),
        )
        .withColumn("part", expr(f"explode(array({parts}))"))
        .selectExpr("entry", "surplus", "deficit", f"xxhash64({node}, part) AS subtrie")
    )


def _search_subtries(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Build a trie of the partition's own words, which have no surplus and so sort first, then probe it with all rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["surplus"][-1].as_py() != UNUSED_LEVEL:
            break
    build_chunks = [
        batch["entry"].filter(pc.equal(batch["surplus"], UNUSED_LEVEL))
        for batch in buffered
    ]
    if not any(map(len, build_chunks)):
        return
    build_entries = pa.concat_arrays(build_chunks)
    trie = Trie(CodePointBuffer(build_entries.field("word")))
    for batch in chain(buffered, batches):
        probes = CodePointBuffer(batch["entry"].field("word"))
        probe_ids, word_ids = trie.search(
            probes, batch["surplus"].to_numpy(), batch["deficit"].to_numpy(), depth
        )
        yield pa.record_batch(
            {"a": batch["entry"].take(probe_ids), "b": build_entries.take(word_ids)}
        )


class CodePointBuffer:
    """Words stored as a flat array of code points."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = sizes_to_offsets(self.lengths)

    def paths(self) -> np.ndarray:
        """Return a matrix of letter counts with one row per letter group and one column per word."""
        cells = (self.letters % LETTER_GROUPS).astype(np.int64) * len(
            self.lengths
        ) + offsets_to_segment_ids(self.offsets)
        return np.bincount(cells, minlength=LETTER_GROUPS * len(self.lengths)).reshape(
            LETTER_GROUPS, -1
        )

    def halves(self, n_inserted: int = 0) -> list[np.ndarray]:
        """Hash both halves of each word. A neighbor with ``n_inserted`` extra letters matches on at least one."""
        word_ids = offsets_to_segment_ids(self.offsets)
        from_start = np.arange(len(word_ids)) - self.offsets[word_ids]
        half_length = ((self.lengths + n_inserted - 1) // 2)[word_ids]
        hashes = []
        for position in (from_start, self.lengths[word_ids] - 1 - from_start):
            mixed = (position << 32 | self.letters).astype(
                np.uint64
            ) * GOLDEN_RATIO_MULTIPLIER
            mixed = ((mixed ^ mixed >> 32) * GOLDEN_RATIO_MULTIPLIER).view(np.int64)
            hashes.append(segment_sums(mixed * (position < half_length), self.offsets))
        return hashes


class Trie:
    """An index of words by letter-count path. Each level is a sorted array of packed (parent node, count) edges."""

    def __init__(self, words: CodePointBuffer):
        self._words, self._levels = words, []
        node = np.zeros(len(words.lengths), np.int64)
        for counts in words.paths():
            edges, node = np.unique(node << 32 | counts, return_inverse=True)
            self._levels.append(edges)
        # Anagrams share a leaf. Index them by each half to avoid comparing every probe against all of them.
        self._shelves = [
            (np.sort(half_hash + node), np.argsort(half_hash + node))
            for half_hash in words.halves()
        ]

    def search(
        self,
        probes: CodePointBuffer,
        surplus: np.ndarray,
        deficit: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and word indices of each one-edit pair. Above ``depth``, each probe's path is fixed."""
        half_hashes = [probes.halves(n_inserted) for n_inserted in (0, 1)]
        matches = [np.empty(0, np.int64)]
        for probe_ids, leaf, n_changes in self._leaves(
            probes.paths(), surplus, deficit, depth
        ):
            for (keys, word_ids), half_hash in zip(
                self._shelves, half_hashes[n_changes == 1]
            ):
                start, stop = (
                    np.searchsorted(keys, half_hash[probe_ids] + leaf, side)
                    for side in ("left", "right")
                )
                for block in slice_by_size(
                    (stop - start) * probes.lengths[probe_ids], BLOCK_LETTERS
                ):
                    sizes = stop[block] - start[block]
                    a = np.repeat(probe_ids[block], sizes)
                    b = word_ids[concat_ranges(start[block], sizes)]
                    matches.append(
                        (a << 32 | b)[
                            _verify_single_edit(probes, a, self._words, b, n_changes)
                        ]
                    )
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)

    def _leaves(
        self, paths: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Run a vectorized depth-first search, yielding (probe indices, leaves, number of count changes) per branch."""
        levels = np.arange(LETTER_GROUPS)[:, None]
        paths = paths + (levels == surplus) - (levels == deficit)
        initial_changes = (surplus != UNUSED_LEVEL).astype(int) + (
            deficit != UNUSED_LEVEL
        )
        probe_groups = (
            np.flatnonzero(initial_changes == n_changes) for n_changes in range(3)
        )
        stack = [
            (0, probe_ids, np.zeros_like(probe_ids), n_changes)
            for n_changes, probe_ids in enumerate(probe_groups)
        ]
        while stack:
            level, probe_ids, node, n_changes = stack.pop()
            if level == LETTER_GROUPS:
                yield probe_ids, node, n_changes
                continue
            edges = self._levels[level]
            for delta in ((0, 1), (0, -1), (0,))[n_changes] if level >= depth else (0,):
                edge_key = (node << 32) + paths[level, probe_ids] + delta
                child = np.searchsorted(edges, edge_key).clip(max=len(edges) - 1)
                if (exists := edges[child] == edge_key).any():
                    stack.append(
                        (
                            level + 1,
                            probe_ids[exists],
                            child[exists],
                            n_changes + abs(delta),
                        )
                    )


def _verify_single_edit(
    probes: CodePointBuffer,
    a: np.ndarray,
    words: CodePointBuffer,
    b: np.ndarray,
    n_changes: int,
) -> np.ndarray:
    """Check that word ``b`` is probe ``a`` with one insertion (if ``n_changes`` is 1) or one substitution (otherwise)."""
    sizes = probes.lengths[a]
    offsets = sizes_to_offsets(sizes)
    word_pos = concat_ranges(words.offsets[b], sizes)
    probe_letters = probes.letters[concat_ranges(probes.offsets[a], sizes)]
    is_mismatch = probe_letters != words.letters.take(word_pos, mode="clip")
    if n_changes == 1:
        n_mismatches = sizes_to_offsets(is_mismatch)
        past_insertion = n_mismatches[1:] > np.repeat(n_mismatches[offsets[:-1]], sizes)
        return (
            segment_sums(
                past_insertion
                & (probe_letters != words.letters.take(word_pos + 1, mode="clip")),
                offsets,
            )
            == 0
        )
    # Words in the same leaf match in both directions, so emit the pair only from the smaller word.
    is_ordered = (
        n_changes == 2
        or segment_sums(
            probe_letters < words.letters.take(word_pos, mode="clip"), offsets
        )
        == 1
    )
    return (segment_sums(is_mismatch, offsets) == 1) & is_ordered
