"""Ratcliff/Obershelp name similarity, vectorized over Arrow batches because Spark has no built-in for it.

Each character of the first name gets a 64-bit mask of its positions in the second. A common substring is a
diagonal of set bits, so shifting and ANDing the masks finds the longest one for all pairs at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Most names fit the narrow mask, which is cheaper to build. Names that exceed the wide mask are scored one by one.
MASK_WIDTHS = (16, 64)
# Approximate number of characters or pairs per slice, chosen to keep the working arrays in the CPU cache.
PAIR_SLICE_SIZE = 1 << 16
LETTER_GROUPS = 32


def ratio(a: str, b: str) -> float:
    """Return ``2 * matched characters / total length``, or 0 if either string is empty. Not symmetric.

    The longest common substring (earliest in ``a``, then in ``b``) is matched first, then the
    remainders on each side of it are matched recursively.
    """
    matched = 0
    pending = [(a, b)]
    while pending:
        left, right = pending.pop()
        start = size = pos = 0
        while right and pos + size < len(left):
            if left[pos : pos + size + 1] in right:
                start, size = pos, size + 1
            else:
                pos += 1
        if size:
            before, _, after = right.partition(left[start : start + size])
            pending += (left[:start], before), (left[start + size :], after)
            matched += size
    return 2 * matched / (len(a) + len(b)) if matched else 0.0


def similarity_ratios(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compute ``ratio`` element-wise for two arrays of non-null strings."""
    indices = np.arange(len(a))
    return pa.array(
        _compute_pair_ratios(_CodePointBuffer(a), indices, _CodePointBuffer(b), indices)
    )


def similarity(a: Column | str, b: Column | str) -> Column:
    """Compute ``ratio`` for two non-null string columns."""
    # Mark the UDF nondeterministic so Spark does not score each pair twice, for a filter and again for the output.
    return arrow_udf(similarity_ratios, "double").asNondeterministic()(a, b)


def closest_in_pack(probe: Column | str, pack: Column | str) -> Column:
    """Return the ``index`` and ``score`` of the first name with the highest ``ratio`` in non-empty array ``pack``."""

    def match_batch(probes: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        chunks = _iter_slices(candidate_lists.value_lengths().to_numpy())
        return pa.concat_arrays(
            [
                _find_best_matches(probes[chunk], candidate_lists[chunk])
                for chunk in chunks
            ]
        )

    return arrow_udf(match_batch, "index INT, score DOUBLE")(probe, pack)


class _CodePointBuffer:
    """Strings stored as a flat array of code points, padded at the end by the widest mask width."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_numpy(zero_copy_only=False)
        self.letters = np.frombuffer(
            "".join([*self.texts, " " * MASK_WIDTHS[-1]]).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def letter_counts(self) -> np.ndarray:
        bins = np.repeat(np.arange(len(self.texts)) * LETTER_GROUPS, self.lengths)
        bins += self.letters[: len(bins)] % LETTER_GROUPS
        return (
            np.bincount(bins, minlength=len(self.texts) * LETTER_GROUPS)
            .astype(np.int32)
            .reshape(-1, LETTER_GROUPS)
        )


def _iter_slices(sizes: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // PAIR_SLICE_SIZE, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _find_best_matches(probes: pa.Array, candidate_lists: pa.Array) -> pa.Array:
    """Find the best candidate for each probe, pruning with an upper bound from shared character counts.

    The candidate with the highest bound is scored first, then only those whose bound reaches that score.
    """
    sizes = candidate_lists.value_lengths().to_numpy()
    encoded = candidate_lists.flatten().dictionary_encode()
    a = _CodePointBuffer(probes)
    b = _CodePointBuffer(encoded.dictionary)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    codes = encoded.indices.to_numpy()
    starts = np.cumsum(sizes) - sizes

    def segment_argmax(values: np.ndarray) -> np.ndarray:
        max_indices = np.flatnonzero(
            values == np.maximum.reduceat(values, starts)[rows]
        )
        return max_indices[np.searchsorted(max_indices, starts)]

    shared = np.minimum(a.letter_counts()[rows], b.letter_counts()[codes]).sum(axis=1)
    bounds = 2 * shared / np.maximum(a.lengths[rows] + b.lengths[codes], 1)
    top = segment_argmax(bounds)
    candidates = np.flatnonzero(
        (bounds >= _compute_pair_ratios(a, rows[top], b, codes[top])[rows])
        & (shared > 0)
    )
    scores = np.zeros(len(rows))
    scores[candidates] = _compute_pair_ratios(a, rows[candidates], b, codes[candidates])
    best = segment_argmax(scores)
    return pa.StructArray.from_arrays(
        [(best - starts).astype(np.int32), scores[best]], ["index", "score"]
    )


def _compute_pair_ratios(
    a: _CodePointBuffer, i: np.ndarray, b: _CodePointBuffer, j: np.ndarray
) -> np.ndarray:
    """Compute the similarity ratio of string ``i`` in ``a`` and string ``j`` in ``b`` for each index pair."""
    scores, lengths = np.zeros(len(i)), b.lengths[j]
    for prev_width, width in zip((0, *MASK_WIDTHS), MASK_WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        for pairs in map(bucket.__getitem__, _iter_slices(a.lengths[i[bucket]] + 1)):
            matched = _count_matching_chars(
                *_build_match_masks(a, i[pairs], b, j[pairs], width), len(pairs)
            )
            scores[pairs] = 2 * matched / (a.lengths[i[pairs]] + lengths[pairs])
    oversized = np.flatnonzero(lengths > MASK_WIDTHS[-1])
    scores[oversized] = list(map(ratio, a.texts[i[oversized]], b.texts[j[oversized]]))
    return scores


def _build_match_masks(
    a: _CodePointBuffer, i: np.ndarray, b: _CodePointBuffer, j: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each character of a pair's first string, return its position bitmask in the second and the pair index."""
    sizes = a.lengths[i]
    pair_ids = np.repeat(np.arange(len(i)), sizes)
    a_chars = a.letters[
        np.repeat(a.starts[i] - (np.cumsum(sizes) - sizes), sizes)
        + np.arange(len(pair_ids))
    ]
    b_windows = np.lib.stride_tricks.sliding_window_view(b.letters, width)[b.starts[j]]
    is_match = np.repeat(b_windows, sizes, axis=0) == a_chars[:, None]
    valid_bits = ~np.uint64(0) >> (64 - b.lengths[j]).astype(np.uint64)
    return (
        np.packbits(is_match.ravel(), bitorder="little").view(f"<u{width // 8}")
        & valid_bits[pair_ids],
        pair_ids,
    )


def _count_matching_chars(
    masks: np.ndarray, pair_ids: np.ndarray, n_pairs: int
) -> np.ndarray:
    """Count the matching characters in each pair.

    Each iteration matches every pair's longest common substring and clears the bits that overlap or cross it.
    """
    matched = np.zeros(n_pairs, np.int64)
    # Leave a gap after each pair so a diagonal cannot extend into the next one.
    positions = np.arange(len(pair_ids)) + pair_ids
    while len(active := np.flatnonzero(masks != 0)):
        masks = masks[active]
        pair_ids = pair_ids[active]
        positions = positions[active]
        sizes, start_masks = _longest_common_substrings(masks, positions)
        rows = np.arange(len(active))
        pair_starts = np.flatnonzero(np.diff(pair_ids, prepend=-1) > 0)
        best = np.minimum.reduceat(-sizes << 32 | rows, pair_starts) & 0xFFFFFFFF
        matched[pair_ids[best]] += sizes[best]
        lowest_bit = start_masks[best] & -start_masks[best]
        n_rows = np.diff(pair_starts, append=len(rows))
        before = lowest_bit - np.uint64(1)
        after = -(lowest_bit << sizes[best].astype(np.uint64))
        # Number of characters before, inside and after the matched substring.
        span_sizes = np.column_stack(
            [best - pair_starts, sizes[best], pair_starts + n_rows - best - sizes[best]]
        )
        masks &= np.repeat(
            np.column_stack([before, np.zeros_like(before), after]), span_sizes.ravel()
        )
    return matched


def _longest_common_substrings(
    masks: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start-position bitmask of the longest common substring beginning at each character."""
    next_masks = np.append(masks[1:] * (np.diff(positions) == 1), np.uint64(0))
    sizes = np.ones(len(masks), np.int64)
    start_masks = masks.copy()
    rows = np.arange(len(masks))
    run_masks = masks
    shift = 0
    while len(rows):
        run_masks = run_masks & next_masks[rows + shift] >> np.uint64(shift + 1)
        active = np.flatnonzero(run_masks != 0)
        shift = shift + 1
        rows, run_masks = rows[active], run_masks[active]
        sizes[rows], start_masks[rows] = shift + 1, run_masks
    return sizes, start_masks
