"""Exact top-1 Jaccard similarity join on token sets, without materializing candidate pairs.

The distinct probes and candidates in each block are sharded, and each task compares one probe shard with one candidate
shard. Each token's posting list is encoded as a bitset, so a few bitwise operations count a probe's overlap with every
candidate. Among candidates with equal overlap, only the shortest one with the greatest label can be the best match.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from forecourt.operators.lookup import key_hash_sql, lookup_join
from forecourt.runtime import coalesce_if_tiny, run_concurrently, stage

ROWS_PER_SHARD = 50_000
# Maximum number of token bitsets cached per task. Evicted bitsets are rebuilt on demand.
MAX_CACHED_WORDS = 4_096


def match_by_word_overlap(
    probes: DataFrame,
    candidates: DataFrame,
    block_cols: Sequence[str],
    share_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the best candidate's ``label`` and ``score`` for each distinct ``block_cols`` and ``words`` in ``probes``.

    On both sides, ``words`` must be a sorted array of distinct tokens. The score is the Jaccard similarity, and ties
    go to the greatest label. Probes that overlap no candidate in their block are omitted. ``share_rows`` is the
    approximate maximum shard size on each side and does not affect the result.
    """
    probes, candidates = (
        df.filter("size(words) > 0").dropna(subset=[*block_cols])
        for df in (probes, candidates)
    )
    distinct_probes, distinct_candidates = run_concurrently(
        probes.sparkSession,
        lambda: stage(probes.select(*block_cols, "words").distinct()),
        lambda: stage(
            candidates.groupBy(*block_cols, "words").agg(F.max("label").alias("label"))
        ),
    )
    block_hash = expr(key_hash_sql(block_cols) if block_cols else "0L").alias("_block")

    def count_shards(df: DataFrame, shard_col: str) -> DataFrame:
        return (
            coalesce_if_tiny(df)
            .groupBy(block_hash)
            .agg(expr(f"ceil(count(*) / {share_rows}) AS _n{shard_col}"))
        )

    shard_counts = stage(
        count_shards(distinct_probes, "_asked").join(
            count_shards(distinct_candidates, "_sets"), "_block"
        )
    )

    def group_by_shard_pair(
        df: DataFrame, shard_col: str, other_shard_col: str
    ) -> GroupedData:
        """Hash each row to a shard, replicate it for every shard of the other side, and group by shard pair."""
        shard_exprs = (
            f"pmod(xxhash64(words), _n{shard_col}) AS {shard_col}",
            f"explode(sequence(0L, _n{other_shard_col} - 1)) AS {other_shard_col}",
        )
        with_shard_counts = lookup_join(
            df.select("*", block_hash), shard_counts, ["_block"], "inner"
        )
        return (
            with_shard_counts.selectExpr("*", *shard_exprs)
            .drop(*shard_counts.columns)
            .groupBy(*block_cols, "_asked", "_sets")
        )

    schema = StructType(
        [*distinct_probes.schema, distinct_candidates.schema["label"]]
    ).add("score", "double")
    shard_matches = (
        group_by_shard_pair(distinct_probes, "_asked", "_sets")
        .cogroup(group_by_shard_pair(distinct_candidates, "_sets", "_asked"))
        .applyInArrow(_find_best_candidates, schema)
    )
    best_matches = shard_matches.groupBy(*block_cols, "words").agg(
        expr("max(struct(score, label)) AS _best")
    )
    return best_matches.select(*block_cols, "words", "_best.label", "_best.score")


def _find_best_candidates(probes: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the ``probes`` that overlap any candidate, with the ``label`` and ``score`` of their best match."""
    candidates = candidates.sort_by("label", null_placement="at_start")
    token_sets = candidates["words"].to_pylist()
    postings = defaultdict(list)
    # Higher bits represent shorter candidates or, at equal length, greater labels.
    bit_to_rank = sorted(
        range(len(token_sets)), key=lambda rank: -len(token_sets[rank])
    )
    for bit, rank in enumerate(bit_to_rank):
        for token in token_sets[rank]:
            postings[token].append(bit)

    @lru_cache(MAX_CACHED_WORDS)
    def get_posting_bitset(token: str) -> int:
        mask = np.zeros(len(token_sets), bool)
        mask[postings[token]] = True
        return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")

    scores = np.zeros(len(probes))
    best_indices = np.zeros(len(probes), np.int64)
    for row_index, tokens in enumerate(probes["words"].to_pylist()):
        overlap_levels = _bits_by_min_count(
            get_posting_bitset(token) for token in tokens if token in postings
        )
        best_per_level = enumerate(
            (bit_to_rank[level.bit_length() - 1] for level in overlap_levels), start=1
        )
        scored = (
            (overlap / (len(tokens) + len(token_sets[rank]) - overlap), rank)
            for overlap, rank in best_per_level
        )
        scores[row_index], best_indices[row_index] = max(scored, default=(0, 0))
    has_match = scores > 0
    matched = probes.drop_columns(["_asked", "_sets"]).filter(has_match)
    matched = matched.append_column(
        "label", candidates["label"].take(best_indices[has_match])
    )
    return matched.append_column("score", pa.array(scores[has_match]))


def _bits_by_min_count(bitsets: Iterable[int]) -> list[int]:
    """Return non-zero masks where mask ``i`` holds the bits set in at least ``i + 1`` of the non-empty ``bitsets``."""
    levels = []
    for carry in bitsets:
        for index, level in enumerate(levels):
            levels[index], carry = level | carry, level & carry
            if not carry:
                break
        else:
            levels.append(carry)
    return levels
