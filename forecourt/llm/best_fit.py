"""Best-fit packing (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024).

Only documents longer than a sequence are split. Pieces are processed in descending length order, and each is
assigned to the open sequence with the smallest remaining capacity that fits it, found with a segment tree.

The result matches a single global run over the corpus rather than one run per shard, yet the pieces are never
collected on one node. Pieces of equal length are interchangeable, as are sequences with the same history, so the
algorithm only needs a histogram of piece lengths and assigns whole ranges at a time. Its state is bounded by the
capacity, regardless of corpus size. Spark sorts and ranks the pieces, and each piece's placement is derived
from its rank.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from forecourt.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    to_struct_array,
)
from forecourt.llm.rows import TEXT_EXPR, unnest_row, nest_row
from forecourt.llm.word_tokens import WordTokenizer
from forecourt.operators.ordering import with_row_number
from forecourt.runtime import stage

CAPACITY = 4096
PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# Each distinct word is tokenized once per slice of this size.
SLICE_BYTES = 32 << 20
PIECES_PER_BATCH = 500


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    separator_id: int = 1,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences, ready for ``packing.assemble_sequences``."""
    return assign_sequences(
        split_documents(docs, tokenizer_file, capacity, separator_id), capacity
    )


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    separator_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``separator_id``, and split the result every ``capacity`` tokens.

    Each output row is one zero-based ``piece`` of document ``doc_id``: ``length`` tokens beginning at ``start``,
    stored in ``ids`` as little-endian 32-bit integers. Null or empty text yields only the separator, and text is
    never truncated. Duplicate rows and rows with a null id each produce their own pieces. Other columns are
    dropped, and empty input yields an empty result.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield from _tokenize_and_split(
                    batch[chunk], tokenizer, capacity, separator_id
                ).to_batches(PIECES_PER_BATCH)
                pa.default_memory_pool().release_unused()

    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text"
    ).mapInArrow(split_batches, PIECES_SCHEMA)


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Pieces of equal length are ordered by ``doc_id`` (nulls
    first), then ``piece``; remaining ties are broken arbitrarily. Among sequences with equal remaining capacity,
    the earliest opened is chosen. Other columns pass through unless an output column has the same name.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    sort_keys = {
        "minus_length": -col("length").cast("bigint"),
        "doc_id": col("doc_id"),
        "piece": col("piece"),
    }
    rows = stage(nest_row(pieces, **sort_keys))
    valid_length_expr = (
        f"IF(-minus_length BETWEEN 1 AND {capacity}, -minus_length, NULL)"
    )
    length_counts = dict(rows.groupBy(expr(valid_length_expr)).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    plan = np.array(
        list(best_fit_decreasing(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))

    def locate_pieces(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        step = Placement(*plan[np.searchsorted(plan[:, 0], rank, "right") - 1].T)
        sequence, slot = np.divmod(rank - step.first_rank, step.per_sequence)
        return to_struct_array(
            sequence_id=step.first_sequence + sequence,
            offset=step.offset + slot * step.length,
        )

    location = arrow_udf(locate_pieces, "sequence_id BIGINT, offset BIGINT")("rank")
    return unnest_row(
        with_row_number(rows, list(sort_keys), "rank", after=-1).withColumn(
            "located", location
        ),
        "located.*",
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences.

    Each sequence receives up to ``per_sequence`` pieces, starting at ``offset``.
    """

    first_rank: int
    length: int
    first_sequence: int
    per_sequence: int
    offset: int


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield bulk placements in rank order, equivalent to running best-fit decreasing one piece at a time.

    A sequence that receives a piece remains the best fit while another of that length fits, so it is filled before
    the next is used. Each length splits at most one range of sequences and opens at most one new range.
    """
    open_sequences = OpenSequences(capacity)
    rank = 0
    n_sequences = 0
    for length, n_remaining in sorted(length_counts.items(), reverse=True):
        while n_remaining:
            if best_fit := open_sequences.take_tightest(length):
                free_space, first_sequence, count = best_fit
            else:
                free_space = capacity
                first_sequence = n_sequences
                count = -(-n_remaining // (capacity // length))
                n_sequences += count
            per_sequence = free_space // length
            yield Placement(
                rank, length, first_sequence, per_sequence, capacity - free_space
            )
            n_placed = min(n_remaining, count * per_sequence)
            n_filled, n_in_last = divmod(n_placed, per_sequence)
            n_used = n_filled + (n_in_last > 0)
            open_sequences.add(free_space % length, first_sequence, n_filled)
            open_sequences.add(
                free_space - n_in_last * length,
                first_sequence + n_filled,
                n_used - n_filled,
            )
            open_sequences.add(free_space, first_sequence + n_used, count - n_used)
            rank = rank + n_placed
            n_remaining = n_remaining - n_placed


class OpenSequences:
    """Ranges of consecutive sequences, indexed by remaining capacity.

    The segment tree has one leaf per remaining capacity. Each node stores the largest remaining capacity of
    any sequence in its subtree.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._stretches: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            heapq.heappush(self._stretches[free_space], (first_sequence, count))
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the earliest range with the smallest remaining capacity that fits ``length``.

        Returns ``(free_space, first_sequence, count)``, or ``None`` if no range fits.
        """
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        first_sequence, count = heapq.heappop(self._stretches[free_space])
        self._update(free_space)
        return free_space, first_sequence, count

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._stretches[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: WordTokenizer, capacity: int, separator_id: int
) -> pa.Table:
    encoded = tokenizer.encode(batch["text"])
    n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(n_tokens - 1), separator_id
    ).astype("<i4", copy=False)
    piece_offsets = sizes_to_offsets(-(-n_tokens // capacity))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    length = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": length,
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
        }
    )
