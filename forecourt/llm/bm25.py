"""BM25 with whole documents as queries: bags of words, corpus-wide IDF, and a per-shard inverted index."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, expr

from forecourt.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_slices,
    utf8_bytes,
)
from forecourt.operators.lookup import lookup_join

K1, B = 1.2, 0.75
# Numeric lists are packed as binary, which Spark copies in bulk. Arrays would be serialized element by element.
BAG_OF_WORDS_SCHEMA = "n_words BIGINT, n_terms BIGINT, terms BINARY, frequencies BINARY"
# The longest posting lists are stored as rows of a dense matrix, which is much faster to sum.
DENSE_LISTS = 256
# Queries match many of the top rows, so these are scored by matrix multiplication. The rest are added only if matched.
MULTIPLIED_LISTS = 32
QUERIES_PER_STEP = 256
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters + string.digits else 0
    for b in range(256)
).lower()
# The multipliers of the SplitMix64 mixing function.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HashedTerms:
    """The words in a batch of texts, stored as a flat array of 32-bit hashes."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        raw, byte_offsets = utf8_bytes(terminated)
        normalized = np.frombuffer(
            raw.tobytes().translate(CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        starts, stops = (
            np.flatnonzero(np.diff(normalized > 0, prepend=False)).reshape(-1, 2).T
        )
        byte_windows = np.ndarray(len(raw), "<u8", normalized, strides=(1,))

        def hash_chunks(
            chunk_starts: np.ndarray, n_remaining: np.ndarray
        ) -> np.ndarray:
            """Hash each chunk of up to eight bytes together with its distance from the end of the word."""
            mask = ~np.uint64(0) >> (64 - 8 * np.minimum(n_remaining, 8)).view(
                np.uint64
            )
            mixed = (byte_windows[chunk_starts] & mask) * HASH_MULTIPLIERS[0]
            return (
                (mixed ^ mixed >> 32 ^ n_remaining.view(np.uint64))
                * HASH_MULTIPLIERS[1]
                >> 32
            ).view(np.int64)

        self.hashes = hash_chunks(starts, stops - starts)
        long_words = np.flatnonzero(stops - starts > 8)
        n_extra_chunks = (stops[long_words] - starts[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_chunks)
        chunk_starts = starts[word_ids] + 8 * concat_ranges(
            np.ones_like(long_words), n_extra_chunks
        )
        np.bitwise_xor.at(
            self.hashes,
            word_ids,
            hash_chunks(chunk_starts, stops[word_ids] - chunk_starts),
        )
        self.offsets = np.searchsorted(starts, byte_offsets)
        self.text_of = offsets_to_segment_ids(self.offsets)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, term, frequency) arrays for each text's distinct terms, ordered by text."""
        pairs, counts = np.unique(self.text_of << 32 | self.hashes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def build_bags_of_words(texts: pa.Array) -> pa.Table:
    """Return a ``BAG_OF_WORDS_SCHEMA`` row per text: its distinct ``terms`` (32-bit hashes) and their ``frequencies``.

    Each text's frequencies use the smallest unsigned integer type that fits them all.
    """
    tables = []
    for text_slice in iter_text_slices([texts]):
        words = HashedTerms(text_slice)
        doc_ids, terms, frequencies = words.counted()
        offsets = np.searchsorted(doc_ids, np.arange(len(text_slice) + 1))
        doc_counts = (
            frequencies[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        packed_counts = [
            counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()
            for counts in doc_counts
        ]
        columns = {
            "n_words": np.diff(words.offsets),
            "n_terms": np.diff(offsets),
            "terms": to_binary_array(terms.astype(np.int32), offsets),
            "frequencies": pa.array(packed_counts, pa.binary()),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def build_vocabulary(corpus: DataFrame, n_docs: int) -> DataFrame:
    """Compute the ``idf`` of each ``term`` in ``corpus``, which contains ``n_docs`` bags of words."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(
                    np.unique(
                        _flatten_binary_lists(batch["terms"])[0], return_counts=True
                    )
                ),
                ["term", "n"],
            )

    idf = f"float(log1p(({n_docs} - sum(n) + 0.5D) / (sum(n) + 0.5D))) AS idf"
    return (
        corpus.select("terms")
        .mapInArrow(count_terms, "term INT, n BIGINT")
        .groupBy("term")
        .agg(expr(idf))
    )


def build_queries(query_docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each ``key`` in ``query_docs``, return its ``terms`` found in ``vocabulary`` and their ``idf``."""

    def unpack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = _flatten_binary_lists(batch["terms"])
            yield pa.record_batch(
                {"key": batch["key"], "terms": pa.ListArray.from_arrays(offsets, terms)}
            )

    def pack_lists(lists: pa.Array) -> pa.Array:
        return to_binary_array(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    query_terms = query_docs.select("key", "terms").mapInArrow(
        unpack_terms, "key BIGINT, terms ARRAY<INT>"
    )
    pack_udf = arrow_udf(pack_lists, "BINARY")
    return (
        lookup_join(
            query_terms.select("key", explode_outer("terms").alias("term")),
            vocabulary,
            ["term"],
        )
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(IF(idf IS NULL, NULL, struct(term, idf)))) AS query"
            )
        )
        .select(
            "key",
            pack_udf("query.term").alias("terms"),
            pack_udf("query.idf").alias("idf"),
        )
    )


def get_query_idf(queries: pa.Table) -> pd.Series:
    """Return the IDF of each distinct term in ``queries``, indexed by term."""
    idf = pd.Series(
        _flatten_binary_lists(queries["idf"], np.float32)[0],
        _flatten_binary_lists(queries["terms"])[0],
    )
    return idf[~idf.index.duplicated()]


class InvertedIndex:
    """An inverted index over bags of words, for queries whose terms are in ``idf``.

    Each posting holds a document's row index and the term's contribution to its score.
    """

    def __init__(self, docs: pa.Table, avg_doc_length: float, idf: pd.Series):
        terms, offsets = _flatten_binary_lists(docs["terms"])
        order = _stable_argsort(terms)
        terms = terms[order]
        frequencies = _frequencies(docs["frequencies"], offsets)[order]
        doc_ids = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(offsets))[
            order
        ]
        starts = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
        terms = terms[starts]
        sizes = np.diff(starts, append=len(doc_ids))
        term_idf = idf.reindex(terms, fill_value=0).to_numpy(np.float32)
        length_norm = (
            K1 * (1 - B + B * docs["n_words"].to_numpy() / avg_doc_length)
        ).astype(np.float32)
        weights = (
            np.repeat(term_idf, sizes)
            * frequencies
            * (K1 + 1)
            / (frequencies + length_norm[doc_ids])
        )

        # The dense/sparse split is independent of the queries, so floating-point rounding of the scores is too.
        dense, sparse = np.split(np.argsort(-sizes, kind="stable"), [DENSE_LISTS])
        sparse = sparse[term_idf[sparse] > 0]
        self._dense_terms = pd.Index(terms[dense])
        self._sparse_terms = pd.Index(terms[sparse])
        self._matrix = np.zeros((len(dense), len(docs)), np.float32)
        for row, start, size in zip(self._matrix, starts[dense], sizes[dense]):
            row[doc_ids[start : start + size]] = weights[start : start + size]
        posting_spans = list(
            map(slice, starts[sparse].tolist(), (starts + sizes)[sparse].tolist())
        )
        # Terms without a sparse posting list resolve to index -1, so append an empty sentinel.
        self._places = np.array(
            [*(doc_ids[span].tobytes() for span in posting_spans), b""], object
        )
        self._weights = np.array(
            [*(weights[span].tobytes() for span in posting_spans), b""], object
        )

    def scores(self, queries: pa.Table) -> Iterator[np.ndarray]:
        """Yield the BM25 scores of all documents for each query. Later queries overwrite the yielded arrays."""
        batch_scores = np.empty((QUERIES_PER_STEP, self._matrix.shape[1]), np.float32)
        score_rows = list(batch_scores)
        tail_rows = list(self._matrix[MULTIPLIED_LISTS:])
        for batch_start in range(0, len(queries), QUERIES_PER_STEP):
            terms, offsets = _flatten_binary_lists(
                queries["terms"][batch_start : batch_start + QUERIES_PER_STEP]
            )
            dense_idx = self._dense_terms.get_indexer(terms)
            sparse_idx = self._sparse_terms.get_indexer(terms)
            term_mask = np.zeros((len(offsets) - 1, len(self._matrix)), np.float32)
            term_mask[
                offsets_to_segment_ids(offsets)[dense_idx >= 0],
                dense_idx[dense_idx >= 0],
            ] = 1
            np.matmul(
                term_mask[:, :MULTIPLIED_LISTS],
                self._matrix[:MULTIPLIED_LISTS],
                out=batch_scores[: len(term_mask)],
            )
            rows_by_query = [[] for _ in term_mask]
            for query_idx, row_idx in np.argwhere(
                term_mask[:, MULTIPLIED_LISTS:]
            ).tolist():
                rows_by_query[query_idx].append(tail_rows[row_idx])
            packed_ids = self._places[sparse_idx].tolist()
            packed_weights = self._weights[sparse_idx].tolist()
            for (start, stop), rows, scores in zip(
                pairwise(offsets.tolist()), rows_by_query, score_rows
            ):
                for weights in rows:
                    scores += weights
                doc_ids = np.frombuffer(
                    b"".join(packed_ids[start:stop]), np.int32
                ).astype(np.intp)
                np.add.at(
                    scores,
                    doc_ids,
                    np.frombuffer(b"".join(packed_weights[start:stop]), np.float32),
                )
                yield scores


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit integers. Sorting packed (value, index) keys is several times faster."""
    order = values.astype(np.int64)
    order <<= 32
    order |= np.arange(len(values), dtype=np.int32)
    order.sort()
    return order.astype(np.int32)


def _flatten_binary_lists(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.int32
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary-encoded lists into a flat array of values and the offset of each list."""
    raw, offsets = utf8_bytes(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    return raw.view(dtype), offsets // np.dtype(dtype).itemsize


def _frequencies(lists: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    """Unpack term frequencies into a flat array, inferring each document's integer width from its term count."""
    (raw, byte_offsets), frequencies = _flatten_binary_lists(lists, np.uint8), np.empty(
        offsets[-1], np.float32
    )
    for (start, stop), (byte_start, byte_stop) in zip(
        pairwise(offsets.tolist()), pairwise(byte_offsets.tolist())
    ):
        if stop > start:
            frequencies[start:stop] = raw[byte_start:byte_stop].view(
                f"u{(byte_stop - byte_start) // (stop - start)}"
            )
    return frequencies
