"""Byte-level BPE that encodes with a recursive DuckDB query per partition and decodes by ordered aggregation.

Each task opens its own in-memory DuckDB and applies merges only to the distinct words in its texts.
There is no shuffle or shared state between tasks, so a failed task can simply be retried.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from forecourt.llm.batches import (
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    slice_by_size,
    utf8_bytes,
)

# The pre-tokenization pattern used with tiktoken rank files to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Words are deduplicated within each SLICE_BYTES of text. Queries run on batches of ROWS_PER_QUERY token positions.
SLICE_BYTES = 14 << 20
ROWS_PER_QUERY = 250_000
LONG_WORD_BYTES = 64

# Each row holds a token, its byte range and the next token. An iteration merges each word's leftmost lowest-rank
# pair: its row is dropped, the following row becomes the merged token, and the preceding row's ``next`` is updated.
ENCODE_SQL = """
WITH RECURSIVE state(word, start, stop, token, next, settled) AS (
    SELECT word, start, start + 1, token, next, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 32 | start) AS pair, min(merged::BIGINT << 32 | stop) AS pair_stop
            FROM state JOIN merges USING (token, next) WHERE NOT settled GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair & 2147483647)::INT AS start,
                   (pair_stop & 2147483647)::INT AS stop
            FROM best
        )
        SELECT word, IF(own.start = chosen.stop, chosen.start, own.start), own.stop,
               IF(own.start = chosen.stop, merged, token), IF(own.stop = chosen.start, merged, next), merged IS NULL
        FROM state own LEFT JOIN chosen USING (word)
        WHERE NOT settled AND own.start IS DISTINCT FROM chosen.start
    )
)
SELECT start, token FROM state WHERE settled
"""

# One merge per iteration would be quadratic on long words, so this query also merges the pair's later non-overlapping
# occurrences. Standard BPE would merge them next anyway, up to the first one that creates a lower-rank pair.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(word, start, stop, token, next, settled) AS (
    SELECT word, start, start + 1, token, next, false FROM word_bytes
    UNION ALL (
        WITH ranked AS MATERIALIZED (
            SELECT word, start, stop, token, next, merged
            FROM state LEFT JOIN merges USING (token, next) WHERE NOT settled
        ), lowest AS MATERIALIZED (
            SELECT word, min(merged) AS merged FROM ranked GROUP BY word
        ), occurrences AS (
            SELECT word, start, stop, merged, start - (stop - start) * row_number() OVER (ORDER BY start) AS run
            FROM ranked SEMI JOIN lowest USING (word, merged)
        ), apart AS MATERIALIZED (
            SELECT word, start, stop, merged FROM occurrences
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 1
        ), made AS (
            SELECT own.word, own.start, own.merged, own.merged AS token, second.next
            FROM apart own JOIN ranked second ON second.start = own.stop
            UNION ALL
            SELECT own.word, own.start, own.merged, coalesce(earlier.merged, behind.token), own.merged
            FROM apart own JOIN ranked behind ON behind.stop = own.start AND behind.word = own.word
            LEFT JOIN apart earlier ON earlier.stop = behind.start
        ), upset AS (
            SELECT word, min(start) AS last FROM made JOIN merges USING (token, next)
            WHERE merges.merged < made.merged GROUP BY word
        ), chosen AS MATERIALIZED (
            SELECT word, start, stop FROM apart LEFT JOIN upset USING (word) WHERE start <= coalesce(last, start)
        )
        SELECT own.word, coalesce(behind.start, own.start), own.stop,
               IF(behind.start IS NULL, own.token, lowest.merged),
               IF(ahead.start IS NULL, own.next, lowest.merged),
               lowest.merged IS NULL
        FROM ranked own JOIN lowest USING (word)
        ANTI JOIN chosen ON chosen.start = own.start
        LEFT JOIN chosen behind ON behind.stop = own.start
        LEFT JOIN chosen ahead ON ahead.start = own.stop AND ahead.word = own.word
    )
)
SELECT start, token FROM state WHERE settled
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(coalesce(hex, error(concat('unknown token id ', id))), '' ORDER BY place))
FROM tokens LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


class ByteBpe:
    """An encoder and decoder for a trained vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {
                "id": pa.array(ranks.values(), pa.int32()),
                "hex": [t.hex() for t in ranks],
            }
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next", "merged"],
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a tiktoken rank file (one base64 token and its rank per line). Only the driver needs the file."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``ids`` column with each text's token ids. Null or empty text produces no tokens.

        Rows are encoded independently, without truncation, deduplication or special-token handling. Empty input
        produces empty output. Very long words take one iteration per distinct merge.
        """
        return docs.withColumn(
            "ids", apply_text_udf(self._encode, "ARRAY<INT>", SLICE_BYTES)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null or empty arrays give empty bytes; unknown ids raise an error."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return arrow_udf(decode_batch, "BINARY")(ids)

    def _encode(self, texts: pa.Array) -> pa.Array:
        phrases = Words.in_slices(texts, _split_phrases)
        words = _words(phrases.vocabulary)
        # Arrow's pool would otherwise retain the memory used for splitting while DuckDB allocates its own.
        pa.default_memory_pool().release_unused()
        with _connect_duckdb(merges=self._merges) as conn:
            chunks = slice_by_size(
                pc.binary_length(words.vocabulary).to_numpy(), ROWS_PER_QUERY
            )
            ids = [self._merge(conn, words.vocabulary[chunk]) for chunk in chunks]
        return phrases.spell(
            words.spell(pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks())
        )

    def _merge(self, conn: duckdb.DuckDBPyConnection, words: pa.Array) -> pa.Array:
        raw, offsets = utf8_bytes(words)
        tokens = self._byte_ids[raw]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_ids = offsets_to_segment_ids(offsets).astype(np.int32)
        starts = np.arange(len(raw), dtype=np.int32)
        rows = pa.table(
            {"word": word_ids, "start": starts, "token": tokens, "next": next_tokens}
        )
        is_long = (np.diff(offsets) > LONG_WORD_BYTES)[word_ids]
        token_at = np.full(len(raw), -1, np.int32)
        for query, mask in ((ENCODE_SQL, ~is_long), (ENCODE_LONG_SQL, is_long)):
            if mask.any():
                merged = (
                    conn.register("word_bytes", rows.filter(mask))
                    .execute(query)
                    .fetchnumpy()
                )
                token_at[merged["start"]] = merged["token"]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(token_at >= 0)[offsets], token_at[token_at >= 0]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded_parts = [[] for _ in range(len(id_lists))]
        with _connect_duckdb(vocabulary=self._vocabulary) as conn:
            for start in range(0, len(ids), ROWS_PER_QUERY):
                batch_ids = ids[start : start + ROWS_PER_QUERY]
                text_ids = offsets_to_segment_ids(
                    offsets.clip(start, start + len(batch_ids))
                )
                tokens = pa.table(
                    {
                        "text": text_ids,
                        "place": np.arange(len(batch_ids), dtype=np.int32),
                        "id": batch_ids,
                    }
                )
                for text_id, content in (
                    conn.register("tokens", tokens).execute(DECODE_SQL).fetchall()
                ):
                    decoded_parts[text_id].append(content)
        pa.default_memory_pool().release_unused()
        return pa.array(
            map(b"".join, decoded_parts),
            pa.binary(),
            memory_pool=pa.system_memory_pool(),
        )


def _connect_duckdb(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a single-threaded, in-memory DuckDB with the given tables and disk spilling disabled."""
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        conn.from_arrow(table).create(name)
    return conn


def _split_phrases(texts: pa.Array) -> Words:
    """Split texts before each space that is adjacent to a visible ASCII character.

    No ``SPLIT_PATTERN`` match spans such a boundary or is affected by lookahead across it, so the pattern
    only needs to run on the distinct phrases.
    """
    raw, offsets = utf8_bytes(texts)
    is_visible = (raw > ord(" ")) & (raw <= ord("~"))
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1 : len(raw) - 1] = (raw[1:-1] == ord(" ")) & (
        is_visible[:-2] | is_visible[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    phrases = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return Words.coded(phrases, np.searchsorted(boundaries, offsets))


def _words(phrases: pa.Array) -> Words:
    find_words = regex.compile(SPLIT_PATTERN).findall
    list_type = pa.list_(pa.string())
    chunks = slice_by_size(pc.binary_length(phrases).to_numpy(), ROWS_PER_QUERY)
    arrays = [
        pa.array(
            map(find_words, phrases[chunk].to_numpy(zero_copy_only=False)), list_type
        )
        for chunk in chunks
    ]
    matches = pa.chunked_array(arrays, list_type).combine_chunks()
    return Words.coded(
        matches.flatten(), sizes_to_offsets(matches.value_lengths().to_numpy())
    )
