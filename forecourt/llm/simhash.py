"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002) and a trie self-join.

Fingerprints are deduplicated before the join, so any number of exact duplicates contributes a single join key.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from forecourt.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    concat_ranges,
    split_words,
    utf8_bytes,
)
from forecourt.llm.hamming_trie import KEYS_PER_TASK, find_spanning_edges
from forecourt.llm.rows import DOC_KEY_EXPR, unnest_row, nest_row
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a BIGINT.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is ASCII-lowercased and split
    on ASCII whitespace. Each shingle is ``shingle_words`` words joined by spaces, and repeated shingles count every
    time. A shorter text forms a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    minimum id in the connected component, and is null only if all of its ids are null. Texts with no words are
    clustered like any other. ``keys_per_task`` affects only partitioning.

    Texts are never truncated. Duplicate rows are preserved and share a component. Other columns are dropped, and
    empty input produces empty output.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    clusters = _cluster_fingerprints(
        fingerprints, "doc_id", max_distance, keys_per_task
    )
    component_ids = clusters.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assignments = lookup_join(clusters, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, assignments, ["fingerprint"])


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per component, as defined by ``find_near_duplicates``.

    The row with the lowest id is kept, with nulls last. Ties between duplicate rows or equal ids are broken by hash.
    The keys to drop are computed without moving the texts. Texts are shuffled once if those keys are too many to
    broadcast; otherwise only duplicate rows are shuffled, each once per task.
    """
    fingerprints = stage(
        docs.select(
            expr(DOC_KEY_EXPR).alias("doc"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    clusters = _cluster_fingerprints(fingerprints, "doc", max_distance, KEYS_PER_TASK)
    representatives = clusters.groupBy("component").agg(
        F.min("first").alias("doc"), lit(True).alias("one_stays")
    )
    key_counts = (
        fingerprints.groupBy("doc")
        .count()
        .join(representatives, "doc", "left")
        .fillna(False, "one_stays")
    )
    duplicate_keys = stage(
        key_counts.filter("count > 1 OR NOT one_stays").select("doc", "one_stays")
    )
    flagged = lookup_join(
        nest_row(docs, doc=expr(DOC_KEY_EXPR)),
        duplicate_keys,
        ["doc"],
        keys_like=fingerprints,
    )
    deduplicated = (
        flagged.filter("one_stays")
        .groupBy("doc")
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return unnest_row(
        flagged.filter("one_stays IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, key: str, max_distance: int, keys_per_task: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` as ``first`` and its ``component`` label."""
    distinct = stage(fingerprints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    labels = connected_components(
        find_spanning_edges(distinct, max_distance, keys_per_task)
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return stage(labelled.withColumn("component", coalesce("component", "fingerprint")))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    padded_words = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    raw, word_starts = utf8_bytes(padded_words)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    first_word_indices = concat_ranges(offsets[:-1], n_shingles)
    shingle_ends = (
        word_starts[
            np.minimum(first_word_indices + shingle_words, offsets[1:][text_ids])
        ]
        - 1
    )
    shingles = map(
        raw.tobytes().__getitem__,
        map(slice, word_starts[first_word_indices].tolist(), shingle_ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_word_indices),
    )

    majority = np.empty((len(texts), 8, 8), bool)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                text_ids * 256 + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ BITS_OF_BYTE
        )
        majority[:, byte_index] = 2 * bit_counts > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
