"""Batch-query a sharded BM25 index for each seed's nearest unused neighbours.

Texts are hash-partitioned into panels and seeds into the same number of blocks, so a panel's token count roughly
matches a block's remaining capacity. Every block queries every panel's index. The block's seeds are processed in order,
and each greedily claims the top-scoring texts still available. Independent top-k lists would not work: most seeds rank
the same long texts first, and duplicate seeds produce identical rankings, so nearly all claims would conflict.

Each task holds a wave (a group of blocks) in memory and indexes its shard's panels one at a time. The postings of a
common term are spread over all shards, and a task emits only the claims that a seed could end up selecting. Scores are
exact, so the cost is O(seeds * texts). Total shuffle volume across waves grows the same way, which is why waves can be
run one at a time.

Claims from different blocks can still conflict. When a search is expensive, each seed therefore keeps its next-best
claims as fallbacks, up to the point where a panel could contain a better text that the seed did not claim.
"""

import gc
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.llm.batches import to_binary_array, sizes_to_offsets
from forecourt.llm.bm25 import InvertedIndex, get_query_idf
from forecourt.operators.key_filter import KeyFilter

CLAIMS_SCHEMA = """
    block BIGINT, sequence_id BIGINT, room BIGINT, number BIGINT, key BIGINT, length BIGINT,
    score FLOAT, distance INT, last_in_panel BOOLEAN
"""
# Ranking of a seed's claims. Each block breaks ties in favour of a different panel; otherwise all blocks would compete
# for the same few copies of a heavily duplicated text.
CLAIM_SORT_ORDER = {"score": "DESC", "distance": "ASC", "number": "ASC"}
CLAIM_WINDOW_SPEC = f"PARTITION BY sequence_id ORDER BY {', '.join(map(' '.join, CLAIM_SORT_ORDER.items()))}"
# Floating-point summation order differs between panels. Round off this many low bits so that duplicate texts tie.
NOISY_BITS = 5
# Panels hold fewer texts when the mean number of distinct terms per text exceeds this.
MEAN_TERMS = 512
# Size in bytes of a term with its frequency or IDF, and of a row excluding its terms.
TERM_BYTES, ROW_BYTES = 8, 64
# A task that buffers more claims than this flushes them before it has processed all its panels.
HELD_CLAIMS = 1 << 20


class PoolStats(NamedTuple):
    """Row count and total term count for a set of seeds or texts."""

    n_rows: int
    n_terms: int


@dataclass(frozen=True)
class Layout:
    """Partition layout: the number of panels (equal to the number of blocks) and how many of each a task processes.

    Each seed keeps enough claims to fill its remaining capacity up to ``depth`` times.
    """

    n_parts: int
    shard_panels: int
    wave_blocks: int
    depth: int = 1

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_parts / self.shard_panels)

    @property
    def waves(self) -> range:
        return range(math.ceil(self.n_parts / self.wave_blocks))

    @classmethod
    def of(
        cls,
        texts: PoolStats,
        seeds: PoolStats,
        panel_texts: int,
        shard_bytes: int,
        n_cores: int,
    ) -> "Layout":
        """Size shards and waves to fit ``shard_bytes``.

        Each shard needs its own copy of the queries. Shards are balanced across cores.
        """
        n_parts = math.ceil(
            max(max(n_rows, n_terms / MEAN_TERMS) for n_rows, n_terms in (texts, seeds))
            / panel_texts
        )
        sizes = (
            ROW_BYTES * n_rows + TERM_BYTES * n_terms
            for n_rows, n_terms in (texts, seeds)
        )
        shard_panels, wave_blocks = (
            max(shard_bytes * n_parts // size, 1) for size in sizes
        )
        depth = max(int(math.log2(n_parts)), 1)
        n_shards = n_cores * math.ceil(n_parts / (shard_panels * n_cores))
        return cls(n_parts, math.ceil(n_parts / n_shards), wave_blocks, depth)


def claims(
    seeds: DataFrame,
    texts: DataFrame,
    bags: DataFrame,
    mean_words: float,
    layout: Layout,
    deal: int = 0,
    wave: int | None = None,
) -> DataFrame:
    """Return each seed's top claims per shard, with schema ``CLAIMS_SCHEMA``.

    A claim requests ``length`` tokens from the text identified by ``number`` and ``key``.

    Each seed has a ``sequence_id`` (its processing order), a remaining capacity (``room``) and a query. Each text has
    an ``unused`` token count and a ``number``; ties within a panel go to the lowest number. Texts are joined to the
    ``bags`` row with the same ``key`` and ``salt`` inside their panel, so bags are shuffled only once per wave.
    ``deal`` salts the partitioning hash, so each value produces different panels and blocks.
    If ``wave`` is given, only the seeds in that wave are processed.
    """
    n_shards = layout.n_shards
    waves = layout.waves if wave is None else range(wave, wave + 1)
    partitioned_seeds = (
        seeds.select("sequence_id", "room", "terms", "idf")
        .withColumn(
            "block", expr(f"pmod(xxhash64(sequence_id, {deal}), {layout.n_parts})")
        )
        .withColumn("wave", expr(f"block DIV {layout.wave_blocks}"))
        .where(col("wave").between(waves[0], waves[-1]))
    )
    # Queries share most of their terms, so deduplicate the IDF weights before replicating them to the shards.
    idf_weights = partitioned_seeds.select("wave", "terms", "idf").mapInArrow(
        _distinct_terms, "wave BIGINT, terms BINARY, idf BINARY"
    )
    idf_part = -1 - layout.n_parts
    query_rows = (
        partitioned_seeds.drop("idf")
        .unionByName(idf_weights, allowMissingColumns=True)
        .withColumn("shard", expr(f"explode(sequence(0L, {n_shards - 1}))"))
    )
    filtered_bags = KeyFilter(texts, ["key"]).sieve(
        bags.select("key", "salt", "n_words", "terms", "frequencies")
    )
    index_rows = (
        texts.select("key", "salt", "number", "unused")
        .unionByName(filtered_bags, allowMissingColumns=True)
        .withColumn("panel", expr(f"pmod(xxhash64(salt, {deal}), {layout.n_parts})"))
        .withColumn("shard", expr(f"panel DIV {layout.shard_panels}"))
        .withColumn("wave", expr(f"explode(sequence({waves[0]}L, {waves[-1]}))"))
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, so free any input left over from earlier tasks.
        gc.collect()
        blocks = []
        claim_buffers = {}
        idf = pd.Series(np.empty(0, np.float32), np.empty(0, np.int32))
        for part, part_batches in groupby(
            _split_batches_by_part(batches), lambda batch: batch["part"][0].as_py()
        ):
            rows = pa.Table.from_batches(part_batches)
            if part == idf_part:
                idf = get_query_idf(rows)
                continue
            if part < 0:
                blocks.append(rows)
                continue
            # Bag-of-words rows have a null number, so they sort before the text rows.
            n_bags = rows["number"].null_count
            panel = rows[n_bags:]
            index = InvertedIndex(
                rows.take(pc.index_in(panel["key"], rows["key"][:n_bags])),
                mean_words,
                idf,
            )
            for block_idx, block in enumerate(blocks):
                block_claims = _claim_round_robin(
                    block,
                    panel,
                    index,
                    (part - block["block"][0].as_py()) % layout.n_parts,
                )
                if block_idx in claim_buffers:
                    block_claims = select_top_claims(
                        pa.concat_tables([claim_buffers[block_idx], block_claims]),
                        layout.depth,
                    )
                claim_buffers[block_idx] = block_claims
                if len(claim_buffers[block_idx]) * len(blocks) > HELD_CLAIMS:
                    yield from claim_buffers.pop(block_idx).to_batches()
            del index, rows, panel
            pa.default_memory_pool().release_unused()
        for block_claims in claim_buffers.values():
            yield from block_claims.to_batches()

    return (
        query_rows.unionByName(index_rows, allowMissingColumns=True)
        .repartitionById(
            n_shards * len(waves),
            expr(f"int((wave - {waves[0]}) * {n_shards} + shard)"),
        )
        .withColumn("part", expr(f"coalesce(panel, -1 - block, {idf_part})"))
        .drop("wave", "shard", "panel", "salt")
        .sortWithinPartitions("part", "sequence_id", "number")
        .mapInArrow(search_shard, CLAIMS_SCHEMA)
    )


def select_top_claims(candidates: pa.Table, depth: int = 1) -> pa.Table:
    """Keep enough of each seed's top claims to fill its capacity, plus fallbacks up to ``depth`` times that capacity.

    Fallbacks stop at the last claim from any panel, because that panel's next text could outrank the later ones.
    Pruning is final: claims from other panels cannot make a dropped claim eligible again.
    """
    sort_keys = [
        (column, "ascending" if direction == "ASC" else "descending")
        for column, direction in CLAIM_SORT_ORDER.items()
    ]
    candidates = candidates.sort_by([("sequence_id", "ascending"), *sort_keys])
    seed_ids = candidates["sequence_id"].to_numpy()
    token_offsets = sizes_to_offsets(candidates["length"].to_numpy())[:-1]
    seed_starts = np.searchsorted(seed_ids, seed_ids)
    n_panel_ends = sizes_to_offsets(candidates["last_in_panel"].to_numpy())[:-1]
    return candidates.filter(
        token_offsets - token_offsets[seed_starts]
        < candidates["room"].to_numpy()
        * np.where(n_panel_ends > n_panel_ends[seed_starts], 1, depth)
    )


def merge_shard_claims(shard_claims: DataFrame, depth: int) -> DataFrame:
    """Apply the ``select_top_claims`` logic to the combined claims from all shards."""
    preceding_window = (
        f"OVER ({CLAIM_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    keep_condition = f"coalesce(sum(length) {preceding_window}, 0) < room * IF(bool_or(last_in_panel) {preceding_window}, 1, {depth})"
    return (
        shard_claims.withColumn("kept", expr(keep_condition))
        .where("kept")
        .drop("kept", "last_in_panel")
    )


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``wave`` in each query batch, with its distinct ``terms`` and their ``idf`` weights."""
    for batch in batches:
        for wave in pc.unique(batch["wave"]).to_pylist():
            idf = get_query_idf(batch.filter(pc.equal(batch["wave"], wave)))
            columns, offsets = {
                "terms": idf.index.to_numpy(np.int32),
                "idf": idf.to_numpy(),
            }, np.array([0, len(idf)])
            yield pa.record_batch(
                {"wave": [wave]}
                | {
                    name: to_binary_array(values, offsets)
                    for name, values in columns.items()
                }
            )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever ``part`` changes."""
    for batch in batches:
        starts = np.unique(batch["part"].to_numpy(), return_index=True)[1].tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _claim_round_robin(
    block: pa.Table, panel: pa.Table, index: InvertedIndex, distance: int
) -> pa.Table:
    unused = panel["unused"].to_numpy().tolist()
    exhausted_mask = np.zeros(len(panel), np.float32)
    available_tokens = sum(unused)
    flat_claims = array("q")
    claim_scores = array("f")
    for seed_idx, (capacity, scores) in enumerate(
        zip(block["room"].to_numpy().tolist(), index.scores(block))
    ):
        if not (capacity := min(capacity, available_tokens)):
            break
        available_tokens -= capacity
        scores += exhausted_mask
        while capacity:
            text_idx = scores.argmax()
            length = min(capacity, unused[text_idx])
            flat_claims.extend((seed_idx, text_idx, length))
            claim_scores.append(scores[text_idx])
            capacity, unused[text_idx] = capacity - length, unused[text_idx] - length
            if not unused[text_idx]:
                scores[text_idx] = exhausted_mask[text_idx] = -np.inf
    seed_idx, text_idx, length = np.array(flat_claims).reshape(-1, 3).T
    rounded_bits = (
        np.array(claim_scores).view(np.int32) + (1 << NOISY_BITS - 1)
        >> NOISY_BITS
        << NOISY_BITS
    )
    return pa.table(
        {
            column: block[column].take(seed_idx)
            for column in ("block", "sequence_id", "room")
        }
        | {column: panel[column].take(text_idx) for column in ("number", "key")}
        | {
            "length": length,
            "score": rounded_bits.view(np.float32),
            "distance": np.full(len(seed_idx), distance, np.int32),
        }
        | {"last_in_panel": np.diff(seed_idx, append=-1) != 0}
    )
