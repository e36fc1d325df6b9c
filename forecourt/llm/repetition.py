"""Repetition-based quality filters that measure the fraction of a text in duplicate word n-grams and lines.

The default thresholds are from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from forecourt.llm.batches import (
    Words,
    hash_strings,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    segment_sums,
    to_struct_array,
    utf8_bytes,
)
from forecourt.llm.rows import unnest_row, nest_row

SYMBOLS = b"#*$%&|<>"
# The n-gram length used to count repeated words.
REPEAT_WINDOW = 3
# The base of the rolling hash, an odd number near 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the filter. Character fractions count only characters within words."""

    min_words: int = 50
    repeat_word_share: float = 0.5
    symbols_per_word: float = 0.1
    dup_line_share: float = 0.3
    dup_line_char_share: float = 0.2
    # Keyed by n: maximum character fraction for the repeated n-gram that accounts for the most characters.
    top_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    # Keyed by n: maximum character fraction for all repeated n-grams combined.
    dup_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def violations(self) -> dict[str, str]:
        """Map each rule name to a SQL predicate over the text statistics that is true when the rule is violated."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"n_repeat_words > {self.repeat_word_share} * n_words",
            "symbols": f"n_symbols > {self.symbols_per_word} * n_words",
            "dup_lines": f"n_dup_lines > {self.dup_line_share} * n_lines",
            "dup_line_chars": f"dup_line_chars > {self.dup_line_char_share} * word_chars",
            **{
                f"top_{n}gram": f"top_{n}gram_chars > {threshold} * word_chars"
                for n, threshold in self.top_ngram_shares.items()
            },
            **{
                f"dup_{n}gram": f"dup_{n}gram_chars > {threshold} * word_chars"
                for n, threshold in self.dup_ngram_shares.items()
            },
        }


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``compute_text_stats`` columns, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    Null or empty text has all-zero counts and fails ``too_short``. A value equal to its threshold passes.

    Rows are evaluated independently, without truncation or deduplication. Empty input gives empty output.
    An existing column with the same name as an output column is replaced.
    """
    evaluated_df = _evaluate_rules(docs, rules)
    return unnest_row(evaluated_df, *evaluated_df.columns[1:])


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality_rules``, unchanged."""
    return unnest_row(_evaluate_rules(docs, rules).filter("kept"))


def compute_text_stats(
    texts: pa.Array, top_lengths: Sequence[int], dup_lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute per-text statistics. Words are split on ASCII whitespace; characters are code points within words.

    ``n_dup_lines`` and ``dup_line_chars`` cover non-blank lines that duplicate an earlier line.
    ``dup_<n>gram_chars`` and ``n_repeat_words`` cover all occurrences of repeated n-grams, counting each word
    once. ``top_<n>gram_chars`` is the largest character total across the occurrences of a single repeated n-gram.
    """
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    char_offsets = sizes_to_offsets(word_lengths)
    text_ids = offsets_to_segment_ids(words.offsets)
    raw_bytes, byte_offsets = utf8_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[raw_bytes])
    stats = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        **_line_counts(texts),
    }
    for n, starts, ngram_ids in _repeated_ngrams(
        words, max([REPEAT_WINDOW, *top_lengths, *dup_lengths])
    ):
        # Clip each occurrence at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(word_lengths)))
        occurrence_offsets = np.searchsorted(starts, words.offsets)
        if n == REPEAT_WINDOW:
            stats["n_repeat_words"] = segment_sums(ends - starts, occurrence_offsets)
        if n in dup_lengths:
            stats[f"dup_{n}gram_chars"] = segment_sums(
                char_offsets[ends] - char_offsets[starts], occurrence_offsets
            )
        if n in top_lengths:
            ngram_char_totals = np.bincount(
                ngram_ids, char_offsets[starts + n] - char_offsets[starts]
            ).astype(np.int64)
            stats[f"top_{n}gram_chars"] = np.zeros(len(texts), np.int64)
            np.maximum.at(
                stats[f"top_{n}gram_chars"],
                text_ids[starts],
                ngram_char_totals[ngram_ids],
            )
    return stats


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    top_lengths = list(rules.top_ngram_shares)
    dup_lengths = list(rules.dup_ngram_shares)
    if min([REPEAT_WINDOW, *top_lengths, *dup_lengths]) < 2:
        raise ValueError("an n-gram has at least two words")
    stat_names = [
        *COUNT_COLUMNS,
        *(f"top_{n}gram_chars" for n in top_lengths),
        *(f"dup_{n}gram_chars" for n in dup_lengths),
    ]

    def compute_stats_struct(texts: pa.Array) -> pa.Array:
        stats = compute_text_stats(texts, top_lengths, dup_lengths)
        return to_struct_array(**{name: stats[name] for name in stat_names})

    stats_col = apply_text_udf(
        compute_stats_struct, ", ".join(f"{name} BIGINT" for name in stat_names)
    )
    violation_exprs = ", ".join(
        f"IF({predicate}, '{rule}', NULL)"
        for rule, predicate in rules.violations().items()
    )
    return (
        nest_row(docs, measures=stats_col)
        .select("row", "measures.*")
        .withColumn("failed_rules", expr(f"array_compact(array({violation_exprs}))"))
        .withColumn("kept", size("failed_rules") == 0)
    )


def _repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, sorted start positions, n-gram ids) for n-grams repeated within a text, for n from 2 to ``max_n``.

    An n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can repeat only if that prefix
    does, so each iteration checks only the start positions retained by the previous one.
    """
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    text_ids = offsets_to_segment_ids(words.offsets)
    text_ends = words.offsets[1:][text_ids]
    starts = np.arange(len(word_hashes))
    hashes = text_ids.astype(np.uint64) * HASH_BASE + word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, ngram_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = ngram_counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    offsets = lines_by_text.offsets.to_numpy()
    raw_bytes, byte_offsets = utf8_bytes(lines.dictionary)
    whitespace_positions = np.flatnonzero(
        (raw_bytes == ord(" ")) | ((raw_bytes >= ord("\t")) & (raw_bytes <= ord("\r")))
    )
    codes = lines.indices.to_numpy()
    char_counts = (
        pc.utf8_length(lines.dictionary).to_numpy()
        - np.diff(np.searchsorted(whitespace_positions, byte_offsets))
    )[codes]
    is_duplicate = char_counts > 0
    is_duplicate[
        np.unique(
            offsets_to_segment_ids(offsets) * len(codes) + codes, return_index=True
        )[1]
    ] = False
    return {
        "n_lines": segment_sums(char_counts > 0, offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "dup_line_chars": segment_sums(char_counts * is_duplicate, offsets),
    }
