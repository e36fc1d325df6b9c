"""Pack documents into training sequences so that related texts share a context window.

Each document first fills as many full windows as it can on its own. The remainders of the texts with the fewest
distinct terms become seeds, one per window that the remainders can fill. Each seed is used in full as a query against a
sharded BM25 index of all texts with unused tokens. A seed claims enough top-scoring neighbours to fill its window, and
conflicting claims on a text are resolved by highest score. Seeds with remaining capacity fall back to their next-best
claims and then search again, so only the final sequence has any padding.

Seeds, claims and pieces are staged as tables in the shared directory; the driver sees only their totals. The result
depends only on the input rows, not on their order, their partitioning or the shard size.
"""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm import neighbours
from forecourt.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
    utf8_bytes,
)
from forecourt.llm.bm25 import (
    BAG_OF_WORDS_SCHEMA,
    build_queries,
    build_bags_of_words,
    build_vocabulary,
)
from forecourt.llm.rows import TEXT_EXPR
from forecourt.llm.word_tokens import WordTokenizer
from forecourt.operators.key_filter import KeyFilter
from forecourt.operators.lookup import lookup_join
from forecourt.operators.ordering import with_running_sums
from forecourt.runtime import (
    coalesce_if_tiny,
    stage,
    stage_observed,
    stage_with_cleanup,
)

PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
ENCODED_SCHEMA = (
    f"doc_id BIGINT, salt BIGINT, n_tokens BIGINT, ids BINARY, {BAG_OF_WORDS_SCHEMA}"
)
ID_BYTES = 4
ROWS_PER_BATCH = 500
# Bytes of text that a task encodes at a time. Each distinct word in that slice is encoded only once.
ENCODE_BYTES = 24 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``window`` token ids, and ``separator_id`` terminates each document.

    Texts are partitioned into panels of about ``panel_texts`` texts, and the seeds query every panel in turn. With a
    single panel, the result is the same as filling the windows sequentially. Each task holds up to ``shard_bytes`` of
    queries and reads up to the same amount of postings, one panel at a time.
    """

    window: int = 2048
    separator_id: int = 1
    panel_texts: int = 8192
    shard_bytes: int = 128 << 20

    def __post_init__(self):
        if min(self.window, self.panel_texts, self.shard_bytes) < 1:
            raise ValueError(
                "the window, the panel and the shard size must be positive"
            )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per piece. Every token belongs to exactly one piece.

    A piece is a slice of ``length`` tokens at ``start`` in document ``doc_id``, which has ``doc_tokens`` in total. It
    is placed at ``offset`` in sequence ``sequence_id``, and ``ids`` holds its tokens as little-endian 32-bit integers.
    A null or empty text yields only the separator, and a long text spans as many sequences as needed. Duplicate rows
    and rows with a null id are all packed, other columns are dropped, and empty input produces empty output. Score ties
    are broken by the panel's cyclic distance from the seed's block, then by fewest distinct terms, then by lowest id.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    with _enable_shuffle_cleanup(docs.sparkSession):
        encoded = stage(_encode(docs, tokenizer_definition, config), compression="zstd")
        texts, totals = stage_observed(
            _index_remainders(encoded, config.window),
            n_texts="count(*)",
            n_words="sum(n_words)",
            n_tokens="sum(n_tokens)",
        )
        full_window_pieces = texts.filter("n_full > 0").selectExpr(
            "key",
            "explode(sequence(full_end - n_full, full_end - 1)) AS sequence_id",
            "0L AS offset",
            f"{config.window}L AS length",
        )
        remainder_pieces = (
            _fill_windows(texts, encoded, config, **totals) if totals["n_texts"] else ()
        )
        return _split_into_pieces(
            encoded, reduce(DataFrame.unionByName, remainder_pieces, full_window_pieces)
        )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and ``ids`` padded to ``window``."""
    padding = f"repeat('{padding_id.to_bytes(ID_BYTES, 'little').hex()}', CAST({window} - n_tokens AS INT))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat(aggregate(parts, X'', (a, p) -> concat(a, p.ids)), unhex({padding})) AS ids",
        )
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its table is written, so they do not accumulate across searches."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _encode(
    docs: DataFrame, tokenizer_definition: str, config: PackingConfig
) -> DataFrame:
    """Tokenize rows into ``ENCODED_SCHEMA`` plus a unique ``key``, storing ids in the narrowest type that fits."""

    def encode_rows(rows: pa.RecordBatch, tokenizer: WordTokenizer) -> pa.Table:
        ids = tokenizer.encode(rows["text"])
        n_tokens = ids.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            ids.flatten().to_numpy(), np.cumsum(n_tokens - 1), config.separator_id
        )
        ids = to_binary_array(
            ids.astype(np.min_scalar_type(ids.view(np.uint32).max())),
            sizes_to_offsets(n_tokens),
        )
        pa.default_memory_pool().release_unused()
        bags = build_bags_of_words(rows["text"])
        doc_columns = {
            "doc_id": rows["doc_id"],
            "salt": rows["salt"],
            "n_tokens": n_tokens,
            "ids": ids,
        }
        return pa.table(doc_columns | dict(zip(bags.column_names, bags.columns)))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, so free any input left over from earlier tasks.
        gc.collect()
        tokenizer = WordTokenizer(tokenizer_definition)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), ENCODE_BYTES
            ):
                yield from encode_rows(batch[row_slice], tokenizer).to_batches(
                    ROWS_PER_BATCH
                )
                pa.default_memory_pool().release_unused()

    return (
        docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text")
        .withColumn("salt", xxhash64("doc_id", "text"))
        .mapInArrow(encode_partition, ENCODED_SCHEMA)
        .withColumn("key", monotonically_increasing_id())
    )


def _index_remainders(encoded: DataFrame, window: int) -> DataFrame:
    """Split each text into ``n_full`` full windows, ending before sequence ``full_end``, and an ``unused`` remainder.

    Remainders get a one-based ``number``. Those chosen as seeds also get the ``sequence_id`` that they start.
    """
    sizes = encoded.selectExpr(
        *("key", "doc_id", "salt", "n_tokens", "n_words", "n_terms"),
        "0 AS corpus",
        f"n_tokens DIV {window} AS n_full",
        f"n_tokens % {window} AS unused",
    )
    running_sums = {
        "number": "int(unused > 0)",
        "full_end": "n_full",
        "rests": "unused",
    }
    return with_running_sums(
        sizes, ["corpus"], ["n_terms", "doc_id", "salt", "key"], running_sums
    ).selectExpr(
        *(
            "key",
            "salt",
            "number",
            "n_tokens",
            "n_words",
            "n_terms",
            "n_full",
            "full_end",
            "unused",
        ),
        f"IF(unused > 0 AND number <= rests_total DIV {window}, full_end_total + number - 1, NULL) AS sequence_id",
    )


def _fill_windows(
    texts: DataFrame,
    encoded: DataFrame,
    config: PackingConfig,
    n_texts: int,
    n_words: int,
    n_tokens: int,
) -> Iterator[DataFrame]:
    """Pack all remainders, yielding DataFrames of pieces: text ``key``, ``sequence_id``, ``offset`` and ``length``."""
    window = config.window
    search_rounds = count()
    mean_words = max(n_words, 1) / n_texts
    vocabulary = stage(build_vocabulary(encoded, n_texts))
    pool = texts.filter("unused > 0").select(
        "key", "salt", "number", "n_terms", "unused", "sequence_id"
    )
    bags = encoded.select("key", "salt", "n_words", "terms", "frequencies")
    if (
        not coalesce_if_tiny(pool)
        .groupBy("salt")
        .count()
        .filter(f"count > {config.panel_texts}")
        .isEmpty()
    ):
        # Re-salt to avoid skew: enough rows share an id and text, and therefore a salt, to overload one panel.
        pool = pool.withColumn("salt", col("number"))
        bags = stage(bags.drop("salt").join(pool.select("key", "salt"), "key"))
    while True:
        seeds = pool.filter("sequence_id IS NOT NULL")
        yield seeds.selectExpr("key", "sequence_id", "0L AS offset", "unused AS length")
        seed_updates = {
            "room": expr(f"IF(sequence_id IS NULL, 0, {window} - unused)"),
            "unused": expr("IF(sequence_id IS NULL, unused, 0)"),
        }
        pool, layout, first_unused = _snapshot_pool(
            pool.withColumns(seed_updates), config
        )
        queries = None
        while layout:
            queries = stage_with_cleanup(
                partial(_build_open_seed_queries, pool, bags, vocabulary, queries),
                compression="zstd",
            )
            search_fn = partial(
                neighbours.claims,
                queries,
                pool.filter("unused > 0"),
                bags,
                mean_words,
                layout,
                next(search_rounds),
            )
            # Each wave shuffles all bags of words, so materialize it and clean up before starting the next.
            wave_claims = [
                stage_with_cleanup(partial(_search_wave, search_fn, wave, layout.depth))
                for wave in layout.waves
            ]
            claims = reduce(DataFrame.unionByName, wave_claims)
            for attempt in range(layout.depth):
                if attempt:
                    claims = stage(
                        _filter_active_claims(
                            coalesce_if_tiny(claims), coalesce_if_tiny(pool)
                        )
                    )
                pieces = stage(_resolve_claims(coalesce_if_tiny(claims), window))
                yield pieces.drop("number")
                pool, layout, first_unused = _snapshot_pool(
                    _subtract_assigned_pieces(
                        coalesce_if_tiny(pool), coalesce_if_tiny(pieces)
                    ),
                    config,
                )
                if not layout:
                    break
        if first_unused is None:
            return
        # Less than one window of tokens remains, so the first unused text seeds the final sequence.
        pool = pool.withColumn(
            "sequence_id",
            expr(f"IF(number = {first_unused}, {n_tokens // window}L, NULL)"),
        )


def _build_open_seed_queries(
    pool: DataFrame, bags: DataFrame, vocabulary: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Return seeds with remaining capacity and their queries, reused from ``earlier`` or else built from ``bags``."""
    seeds = pool.filter("room > 0").select("key", "sequence_id", "room")
    seed_filter = KeyFilter(seeds, ["key"])
    if earlier is None:
        queries = build_queries(
            coalesce_if_tiny(stage(seed_filter.sieve(bags.select("key", "terms")))),
            vocabulary,
        )
    else:
        queries = seed_filter.sieve(earlier.select("key", "terms", "idf"))
    return queries.join(seeds, "key")


def _search_wave(ask: Callable[[int], DataFrame], wave: int, depth: int) -> DataFrame:
    """Call ``ask`` to get one wave's claims, keeping fallbacks up to ``depth`` times each seed's capacity."""
    if depth == 1:
        return ask(wave)
    # Scores may round differently on another machine, so stage the claims to stop task retries from recomputing them.
    return neighbours.merge_shard_claims(
        coalesce_if_tiny(stage(ask(wave), compression="zstd")), depth
    )


def _snapshot_pool(
    pool: DataFrame, config: PackingConfig
) -> tuple[DataFrame, neighbours.Layout | None, int | None]:
    """Stage the open seeds and unused texts.

    Return the staged pool, a search layout (None unless both seeds and texts remain) and the first unused text's number.
    """
    pool, stats = stage_observed(
        pool.filter("room > 0 OR unused > 0"),
        n_texts="count_if(unused > 0)",
        n_seeds="count_if(room > 0)",
        text_terms="sum(IF(unused > 0, n_terms, 0))",
        seed_terms="sum(IF(room > 0, n_terms, 0))",
        first_unused="min(IF(unused > 0, number, NULL))",
    )
    if not (stats["n_texts"] and stats["n_seeds"]):
        return pool, None, stats["first_unused"]
    text_stats = neighbours.PoolStats(stats["n_texts"], stats["text_terms"])
    seed_stats = neighbours.PoolStats(stats["n_seeds"], stats["seed_terms"])
    n_cores = pool.sparkSession.sparkContext.defaultParallelism
    layout = neighbours.Layout.of(
        text_stats, seed_stats, config.panel_texts, config.shard_bytes, n_cores
    )
    return pool, layout, stats["first_unused"]


def _resolve_claims(claims: DataFrame, window: int) -> DataFrame:
    """Resolve conflicting claims and return the assigned pieces.

    Each seed selects enough of its top claims across all panels to fill its capacity. Each text then accepts claims
    from a single block, whose combined claims never exceed the text's unused tokens.
    """
    remaining_capacity = expr(
        f"room + length - sum(length) OVER ({neighbours.CLAIM_WINDOW_SPEC})"
    )
    winning_block = expr(
        "first(block) OVER (PARTITION BY number ORDER BY score DESC, block)"
    )
    selected = claims.withColumn("free", remaining_capacity).filter("free > 0")
    accepted = (
        selected.withColumn("winner", winning_block)
        .filter("block = winner")
        .withColumn("free", remaining_capacity)
    )
    return accepted.selectExpr(
        "key",
        "number",
        "sequence_id",
        f"{window} - free AS offset",
        "least(length, free) AS length",
    )


def _filter_active_claims(claims: DataFrame, pool: DataFrame) -> DataFrame:
    """Keep claims on unused tokens by seeds with remaining capacity. Within a block, earlier seeds take priority."""
    available_tokens = "unused + length - sum(length) OVER (PARTITION BY number, block ORDER BY sequence_id)"
    # Claims are skewed towards the texts that are exhausted first, so the text join is more selective and goes first.
    return (
        claims.drop("room")
        .join(pool.filter("unused > 0").select("number", "unused"), "number")
        .join(pool.filter("room > 0").select("sequence_id", "room"), "sequence_id")
        .withColumn("length", expr(f"least(length, {available_tokens})"))
        .filter("length > 0")
        .drop("unused")
    )


def _subtract_assigned_pieces(pool: DataFrame, pieces: DataFrame) -> DataFrame:
    """Subtract the assigned tokens from each seed's ``room`` and each text's ``unused`` count."""
    # Each pool row is either a seed or a text, so a single join updates both.
    owners = pieces.selectExpr(
        "explode(array(sequence_id, -number)) AS owner", "length"
    )
    assigned_tokens = owners.groupBy("owner").agg(F.sum("length").alias("taken"))
    updates = {
        column: expr(f"IF({column} > 0, {column} - coalesce(taken, 0), 0)")
        for column in ("room", "unused")
    }
    joined = pool.join(
        assigned_tokens, expr("coalesce(sequence_id, -number) = owner"), "left"
    )
    return joined.withColumns(updates).drop("owner", "taken")


def _split_into_pieces(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """Split each text's tokens into its ``pieces``, ordered by sequence id and offset."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pa.Table.from_batches([batch]).to_batches(ROWS_PER_BATCH):
                (buffer, byte_offsets), n_tokens = (
                    utf8_bytes(rows["ids"]),
                    rows["n_tokens"].to_numpy(),
                )
                ids = [
                    buffer[start:end].view(f"u{(end - start) // n}")
                    for start, end, n in zip(byte_offsets, byte_offsets[1:], n_tokens)
                ]
                plan = rows["plan"].flatten()
                row_indices = rows["plan"].value_parent_indices().to_numpy()
                piece_offsets = sizes_to_offsets(plan.field("length").to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(row_indices),
                        "start": piece_offsets[:-1]
                        - sizes_to_offsets(n_tokens)[row_indices],
                        "length": plan.field("length"),
                        "doc_tokens": n_tokens[row_indices],
                        "sequence_id": plan.field("sequence_id"),
                        "offset": plan.field("offset"),
                        "ids": to_binary_array(
                            np.concatenate(ids, dtype="<u4"), piece_offsets
                        ),
                    }
                )

    plans = pieces.groupBy("key").agg(
        expr("sort_array(collect_list(struct(sequence_id, offset, length))) AS plan")
    )
    texts = encoded.select("key", "doc_id", "n_tokens", "ids")
    return lookup_join(
        texts, stage(plans), ["key"], "inner", keys_like=encoded.select("key")
    ).mapInArrow(split_partition, PIECES_SCHEMA)
