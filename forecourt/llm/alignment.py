"""Align the output of two tokenizers on each text, for distillation between models with different vocabularies.

A group is the byte span between two consecutive token boundaries shared by both tokenizers. A link is a pair of
tokens, one from each tokenizer, whose bytes overlap. Corpus-wide link counts give the best A token for each B token.

Texts are never shuffled. Both tokenizers have a token boundary before the space that follows a word, so each task
encodes and aligns every distinct phrase once and concatenates the results.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from forecourt.llm.batches import (
    SLICE_WORDS,
    Words,
    to_binary_array,
    sizes_to_offsets,
    segment_sums,
    slice_by_size,
    to_struct_array,
    iter_text_slices,
    utf8_bytes,
)
from forecourt.llm.rows import TEXT_EXPR, unnest_row, with_struct_fields
from forecourt.llm.token_pairs import TokenizerPair, Vocabularies, coalesce_intervals
from forecourt.runtime import stage, stage_observed

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNMENT_SCHEMA = ", ".join(
    [*(f"{column} BIGINT" for column in COUNT_COLUMNS), "groups STRING", "links BINARY"]
)
LINKS_EXPR = "coalesce(links, X'')"
# Phrases are deduplicated within each SLICE_BYTES of text. Each tokenizer call receives about CALL_BYTES.
SLICE_BYTES, CALL_BYTES = 32 << 20, 1 << 16
# Link counts are pre-aggregated in slices of this size before the shuffle.
COUNT_BYTES = 32 << 20
# Upper bound on the number of id pairs whose counts are sent to every task.
MAX_COMMON_PAIRS = 1 << 21


class Aligner:
    """Aligns tokens from a byte-level ``tokenizers`` file (A) with those from a SentencePiece model (B).

    B prepends a space to every text, so A's input gets one too. Special token strings are treated as plain text.
    """

    def __init__(self, a_file: str, b_file: str):
        self.vocabularies = Vocabularies.from_files(a_file, b_file)
        self.by_phrase = self.vocabularies.break_at_spaces()

    def align(self, docs: DataFrame) -> DataFrame:
        """Add the token counts ``n_a`` and ``n_b``, plus ``n_groups``, ``n_links``, ``groups`` and ``links``.

        ``groups`` has the format ``a1,a2|b1;a3|b2,b3``, with decimal ids. ``links`` holds the A id and then the B id
        of each link, as little-endian integers of ``vocabularies.id_bits`` bits. If a text is null or empty, or a
        tokenizer alters its bytes, the counts are 0 and ``groups`` and ``links`` are empty. All rows are preserved,
        including long texts and duplicates. Other columns pass through unless an output column has the same name.
        """
        vocabularies = self.vocabularies
        by_phrase = self.by_phrase

        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from _align_batches(batches, vocabularies, by_phrase)

        return with_struct_fields(
            docs,
            arrow_udf(align_batches, ALIGNMENT_SCHEMA)(expr(f"' ' || {TEXT_EXPR}")),
        )

    def count_links(self, aligned_df: DataFrame) -> DataFrame:
        """Count links as ``n`` per ``a_id`` and ``b_id``. ``best`` flags the most frequent pairs for each B id."""
        return self._pair_counts(aligned_df).drop("pair")

    def weigh(
        self, aligned_df: DataFrame, max_common_pairs: int = MAX_COMMON_PAIRS
    ) -> DataFrame:
        """Replace ``links`` with the per-row scores ``count_sum`` and ``n_best``.

        ``count_sum`` sums ``n`` from ``count_links`` over the row's links, and ``n_best`` counts those flagged
        ``best``, including ties. Both are 0 for a row without links. Duplicate rows are each counted, and empty
        input yields an empty result.

        Pairs that account for more than ``1 / max_common_pairs`` of all links are looked up within each task.
        The rest go through a shuffle join, which therefore has no hot keys.
        """
        payload = struct("*").dropFields("links").alias("row")
        indexed_df = aligned_df.select(
            payload, "links", monotonically_increasing_id().alias("row_no")
        )
        rows = stage(indexed_df, compression="zstd")
        counts, metrics = stage_observed(
            self._pair_counts(rows), n_links="coalesce(sum(n), 0)"
        )
        is_common = col("n") > metrics["n_links"] // max_common_pairs
        common = counts.where(is_common).select("pair", "n", "best").toArrow()
        id_bits = self.vocabularies.id_bits

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from _score_common_pairs(iter_text_slices(batches), common, id_bits)

        score_udf = arrow_udf(
            score_batches, "n_best BIGINT, count_sum BIGINT, rare ARRAY<BIGINT>"
        )
        scored_df = stage(
            rows.select("row_no", score_udf(expr(LINKS_EXPR)).alias("sums")).select(
                "row_no", "sums.*"
            )
        )
        rare_df = scored_df.select("row_no", explode("rare").alias("pair")).join(
            counts.where(~is_common), "pair"
        )
        totals_df = (
            scored_df.drop("rare")
            .union(rare_df.selectExpr("row_no", "bigint(best)", "n"))
            .groupBy("row_no")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
        return unnest_row(rows.join(totals_df, "row_no"), "n_best", "count_sum")

    def _pair_counts(self, aligned_df: DataFrame) -> DataFrame:
        id_bits = self.vocabularies.id_bits

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for links in iter_text_slices(
                (batch["links"] for batch in batches), COUNT_BYTES
            ):
                pairs, n = np.unique(
                    _decode_link_pairs(links, id_bits)[0], return_counts=True
                )
                yield pa.record_batch({"pair": pairs.astype(np.int64), "n": n})

        counts = (
            aligned_df.selectExpr(f"{LINKS_EXPR} AS links")
            .mapInArrow(count_batches, "pair BIGINT, n BIGINT")
            .groupBy("pair")
            .agg(F.sum("n").alias("n"))
        )
        counts = stage(counts).selectExpr(
            "pair", f"pair % {1 << id_bits} AS a_id", f"pair >> {id_bits} AS b_id", "n"
        )
        # Small enough to broadcast: at most one row per B id.
        max_counts = broadcast(counts.groupBy("b_id").agg(F.max("n").alias("highest")))
        return counts.join(max_counts, "b_id").selectExpr(
            *counts.columns, "n = highest AS best"
        )


def _align_batches(
    batches: Iterator[pa.Array], vocabularies: Vocabularies, by_phrase: bool
) -> Iterator[pa.Array]:
    tokenizers = TokenizerPair(vocabularies)
    for texts in iter_text_slices(batches, SLICE_BYTES):
        phrases = (
            Words.in_slices(texts, _split_phrases)
            if by_phrase
            else Words.coded(texts, np.arange(len(texts) + 1))
        )
        chunks = iter_text_slices([phrases.vocabulary], CALL_BYTES)
        aligned = pa.concat_arrays(
            [
                _compute_alignments(*tokenizers.encode(chunk), vocabularies)
                for chunk in chunks
            ]
        )
        pa.default_memory_pool().release_unused()
        for chunk in slice_by_size(np.diff(phrases.offsets), SLICE_WORDS):
            offsets = phrases.offsets[chunk.start : chunk.stop + 1]
            yield _merge_phrase_alignments(
                aligned.take(phrases.codes[offsets[0] : offsets[-1]]),
                offsets - offsets[0],
            )


def _split_phrases(texts: pa.Array) -> Words:
    """Split texts before each non-final space that follows a visible ASCII character or a Latin-1 letter."""
    raw, offsets = utf8_bytes(texts)
    ends_word = ((raw[1:-1] > ord(" ")) & (raw[1:-1] <= ord("~"))) | (raw[:-2] == 0xC3)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[2 : len(raw)] = (raw[2:] == ord(" ")) & ends_word
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    phrases = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return Words.coded(phrases, np.searchsorted(boundaries, offsets))


def _compute_alignments(
    a: pa.ListArray, b: pa.ListArray, vocabularies: Vocabularies
) -> pa.StructArray:
    """Compute the ``ALIGNMENT_SCHEMA`` fields for each pair of token id lists.

    All pairs are aligned in a single pass, since no token spans two lists.
    """
    a_ids = a.values.to_numpy()
    b_ids = b.values.to_numpy()
    a_sizes, b_sizes = (
        pc.binary_length(table).to_numpy()
        for table in (vocabularies.a_bytes, vocabularies.b_bytes)
    )
    overlaps = coalesce_intervals(a_sizes[a_ids], b_sizes[b_ids])
    a_offsets, b_offsets = (ids.offsets.to_numpy().astype(np.int64) for ids in (a, b))
    n_groups = segment_sums(
        np.diff(overlaps.group[: len(a_ids)], prepend=-1), a_offsets
    )
    link_offsets = np.searchsorted(overlaps.link_a, a_offsets)
    links = np.column_stack([a_ids[overlaps.link_a], b_ids[overlaps.link_b]]).astype(
        f"<u{vocabularies.id_bits // 8}"
    )

    # Within a group, A tokens precede B tokens. The delimiter before a token marks any change of group or tokenizer.
    order = np.argsort(overlaps.group, kind="stable")
    sep_ids = np.append(
        1 + np.diff((order >= len(a_ids)).astype(np.int8), prepend=0), 0
    )
    sep_ids[a_offsets + b_offsets] = 3
    id_strs = pa.array(np.append(a_ids, b_ids)[order]).cast(pa.string())
    raw, ends = utf8_bytes(
        pc.binary_join_element_wise(
            pa.array([";", ",", "|", ""]).take(sep_ids[:-1]), id_strs, ""
        )
    )
    return to_struct_array(
        n_a=np.diff(a_offsets),
        n_b=np.diff(b_offsets),
        n_groups=n_groups,
        n_links=np.diff(link_offsets),
        groups=to_binary_array(raw, ends[a_offsets + b_offsets]).view(pa.string()),
        links=to_binary_array(links.ravel(), 2 * link_offsets),
    )


def _merge_phrase_alignments(
    phrases: pa.StructArray, offsets: np.ndarray
) -> pa.StructArray:
    """Merge phrase alignments into one ``ALIGNMENT_SCHEMA`` struct per text.

    A text gets an empty alignment if any of its phrases has no tokens.
    """
    valid = segment_sums(phrases.field("n_a").to_numpy() == 0, offsets) == 0
    if not valid.all():
        phrases, offsets = phrases.filter(
            np.repeat(valid, np.diff(offsets))
        ), sizes_to_offsets(np.diff(offsets) * valid)
    links, ends = utf8_bytes(phrases.field("links"))
    return to_struct_array(
        **{
            column: segment_sums(phrases.field(column).to_numpy(), offsets)
            for column in COUNT_COLUMNS
        },
        groups=pc.binary_join(
            pa.ListArray.from_arrays(offsets, phrases.field("groups")), ";"
        ),
        links=to_binary_array(links, ends[offsets]),
    )


def _decode_link_pairs(links: pa.Array, id_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode links into a flat array of packed pairs (B id in the high bits, A id in the low) and row offsets."""
    raw, offsets = utf8_bytes(links)
    return raw.view(f"<u{id_bits // 4}"), offsets // (id_bits // 4)


def _score_common_pairs(
    batches: Iterator[pa.Array], common_pairs: pa.Table, id_bits: int
) -> Iterator[pa.Array]:
    """For each row, sum ``n`` and ``best`` over its links in ``common_pairs`` and return the rest as ``rare``."""
    lookup_indices = pd.Index(common_pairs["pair"].to_numpy()).get_indexer
    # Missing pairs get index -1, which selects the appended zero.
    n, best = (
        np.append(common_pairs[column].to_numpy(), 0).astype(np.int64)
        for column in ("n", "best")
    )
    for links in batches:
        pairs, offsets = _decode_link_pairs(links, id_bits)
        pairs = pairs.astype(np.int64)
        indices = lookup_indices(pairs)
        rare = np.flatnonzero(indices < 0)
        yield to_struct_array(
            n_best=segment_sums(best[indices], offsets),
            count_sum=segment_sums(n[indices], offsets),
            rare=pa.ListArray.from_arrays(np.searchsorted(rare, offsets), pairs[rare]),
        )
