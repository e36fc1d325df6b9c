import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import bm25, neighbours, packing, queries
from forecourt.llm.packing import PackingConfig, pack_documents, assemble_sequences
from forecourt.llm.word_tokens import WordTokenizer
from forecourt.runtime import get_shared_dir, stage
from tests.executed import join_row_counts, shuffle_row_counts
from tests.llm.corpus import ODD_TEXTS, make_documents, random_prose
from tests.support import make_df, collect_tuples
from tests.support import override_conf as session_settings


@pytest.fixture(scope="module")
def word_file() -> str:
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


def reference_token_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def reference_bm25(bags: list[Counter]):
    avg_length = sum(bag.total() for bag in bags) / len(bags)
    doc_freqs = Counter(term for bag in bags for term in bag)
    idf = {
        term: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(query: Counter, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / avg_length)
        return sum(
            idf[term] * bag[term] * 2.2 / (bag[term] + length_norm)
            for term in query.keys() & bag.keys()
        )

    return score


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, by_word):
    rng = random.Random(1)
    path = queries.tokenizer_file(name)
    parts = [*" \n\xa0\x1caBéÉßΣİ1.,'!<=≠\\_語😀", "\u0301", "\u0338", " ", "'s", "the"]
    texts = [
        *ODD_TEXTS[1:],
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(4000)),
    ]
    tokenizer = WordTokenizer(Path(path).read_text())
    assert tokenizer.by_word == by_word
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        path, texts
    )


def test_every_token_is_packed_once_and_sequences_are_full(
    spark, corpus_dir, corpus_texts, word_file
):
    token_ids = {
        doc_id: [*tokens, 1]
        for doc_id, tokens in zip(
            corpus_texts, reference_token_ids(word_file, corpus_texts.values())
        )
    }
    packed_lengths = Counter()
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        tokens = token_ids[piece.doc_id]
        assert (piece.start, piece.offset, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *tokens[piece.start :][: piece.length])
        )
        packed_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_lengths == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert set(sorted(sequence_lengths.values())[1:]) == {2048}


def test_scores_match_bm25_formula(spark):
    texts = [
        random_prose(n, 10 + n).replace(",", "").replace(".", "") for n in range(40)
    ]
    bags = [Counter(text.split()) for text in texts]
    avg_length = sum(bag.total() for bag in bags) / len(bags)

    def term_weight(term: str, bag: Counter) -> float:
        doc_freq = sum(term in other for other in bags)
        return (
            math.log(1 + (40 - doc_freq + 0.5) / (doc_freq + 0.5))
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_length))
        )

    table = bm25.build_bags_of_words(pa.array(texts)).append_column(
        "key", [np.arange(40)]
    )
    corpus = spark.createDataFrame(table)
    query_table = (
        bm25.build_queries(corpus, bm25.build_vocabulary(corpus, 40))
        .orderBy("key")
        .toArrow()
    )
    for query, scores in zip(
        bags,
        bm25.InvertedIndex(table, avg_length, bm25.get_query_idf(query_table)).scores(
            query_table
        ),
        strict=True,
    ):
        assert scores == pytest.approx(
            [sum(term_weight(term, bag) for term in query & bag) for bag in bags],
            rel=1e-5,
        )


def test_bm25_handles_all_frequency_byte_widths_and_empty_documents(spark):
    texts = ["", *(f"{'ka ' * n}lo" for n in (1, 255, 256, 65_535, 65_536)), "", "mi"]
    bags = [Counter(text.split()) for text in texts]
    score = reference_bm25(bags)
    avg_length = sum(bag.total() for bag in bags) / len(bags)
    table = bm25.build_bags_of_words(pa.array(texts)).append_column(
        "key", [np.arange(len(texts))]
    )
    assert list(map(len, table["frequencies"].to_pylist())) == [0, 2, 2, 4, 4, 8, 0, 1]
    corpus = spark.createDataFrame(table)
    query_table = (
        bm25.build_queries(corpus, bm25.build_vocabulary(corpus, len(texts)))
        .orderBy("key")
        .toArrow()
    )
    for query, scores in zip(
        bags,
        bm25.InvertedIndex(table, avg_length, bm25.get_query_idf(query_table)).scores(
            query_table
        ),
        strict=True,
    ):
        assert scores == pytest.approx([score(query, bag) for bag in bags], rel=1e-5)


def test_full_seed_queries_claim_top_ten_documents_across_shards(spark):
    texts = [
        random_prose(n, 200 + n).replace(",", "").replace(".", "") for n in range(300)
    ]
    bags = [Counter(text.split()) for text in texts]
    score = reference_bm25(bags)
    avg_length = sum(bag.total() for bag in bags) / len(bags)
    corpus = spark.createDataFrame(
        bm25.build_bags_of_words(pa.array(texts)).append_column("key", [np.arange(300)])
    )
    corpus = corpus.selectExpr("*", "key AS salt")
    seeds = bm25.build_queries(
        corpus.filter("key < 12"), bm25.build_vocabulary(corpus, 300)
    )
    claims = (
        neighbours.claims(
            seeds.selectExpr("*", "key AS sequence_id", "10L AS room"),
            corpus.filter("key >= 12").selectExpr("*", "key AS number", "1L AS unused"),
            corpus,
            avg_length,
            neighbours.Layout(n_parts=6, shard_panels=1, wave_blocks=4),
        )
        .orderBy("score", ascending=False)
        .collect()
    )
    unclaimed = defaultdict(lambda: set(range(12, 300)))
    for seed in range(12):
        seed_claims = [claim for claim in claims if claim.sequence_id == seed]
        ranked = sorted(
            unclaimed[seed_claims[0].block],
            key=lambda doc_index: -score(bags[seed], bags[doc_index]),
        )
        assert [claim.number for claim in seed_claims[:10]] == ranked[:10]
        unclaimed[seed_claims[0].block] -= {claim.number for claim in seed_claims}


def test_shard_emits_only_enough_claims_to_fill_remaining_capacity(spark, monkeypatch):
    table = bm25.build_bags_of_words(
        pa.array([random_prose(n % 150, 60) for n in range(200)])
    ).append_column("key", [np.arange(200)])
    corpus = spark.createDataFrame(table).selectExpr("*", "key AS salt")
    seeds = stage(
        bm25.build_queries(corpus.filter("key < 8"), bm25.build_vocabulary(corpus, 200))
    )

    def get_claimed_docs(shard_panels: int) -> list[list[int]]:
        claims = (
            neighbours.claims(
                seeds.selectExpr("*", "key AS sequence_id", "5L AS room"),
                corpus.filter("key >= 8").selectExpr(
                    "*", "key AS number", "1L AS unused"
                ),
                corpus,
                60,
                neighbours.Layout(n_parts=4, shard_panels=shard_panels, wave_blocks=4),
            )
            .orderBy(["score", "distance", "number"], ascending=[False, True, True])
            .collect()
        )
        return [
            [claim.number for claim in claims if claim.sequence_id == seed]
            for seed in range(8)
        ]

    per_panel_claims = get_claimed_docs(1)
    assert set(map(len, per_panel_claims)) == {20}
    assert get_claimed_docs(4) == [doc_indices[:5] for doc_indices in per_panel_claims]
    monkeypatch.setattr(neighbours, "HELD_CLAIMS", 1)
    assert get_claimed_docs(4) == per_panel_claims


def test_seed_is_followed_by_nearest_neighbours(spark, word_file):
    topics = [
        "engine piston gearbox clutch",
        "violin sonata concerto tempo",
        "glacier tundra moraine fjord",
    ]
    texts = [f"the {topics[n % 3]} and item{n}" for n in range(30)]
    order = [
        row.doc_id
        for row in pack_documents(make_documents(spark, texts), word_file)
        .orderBy("offset")
        .collect()
    ]
    assert order[1:10] == [n for n in range(order[0] % 3, 30, 3) if n != order[0]]


@pytest.mark.parametrize(
    "most_words, settings",
    [
        (30, PackingConfig(256, shard_bytes=5000)),
        (400, PackingConfig(shard_bytes=50_000)),
    ],
)
def test_single_panel_fills_windows_with_top_scoring_unused_documents(
    spark, word_file, most_words, settings
):
    rng = random.Random(1)
    words = [f"word{n}" for n in range(400)]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, most_words))) for _ in range(300)
    ]
    texts += [texts[0]] * 80 + ["", "alone", " ".join(words[:20] * 20)]
    bags = [Counter(text.split()) for text in texts]
    score = reference_bm25(bags)
    token_ids = [[*tokens, 1] for tokens in reference_token_ids(word_file, texts)]
    windows = defaultdict(list)
    pieces = pack_documents(make_documents(spark, texts), word_file, settings)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        windows[piece.sequence_id].append(piece)
    unused_tokens = list(map(len, token_ids))
    tail_lengths = [len(tokens) % settings.window for tokens in token_ids]
    by_term_count = sorted(
        (n for n, tail_length in enumerate(tail_lengths) if tail_length),
        key=lambda n: len(bags[n]),
    )
    seeds = by_term_count[: sum(tail_lengths) // settings.window]
    assert [window[0].doc_id for window in windows.values()][
        -len(seeds) - 1 : -1
    ] == seeds
    for window in windows.values():
        scores = [
            -1 if n in seeds else score(bags[window[0].doc_id], bag)
            for n, bag in enumerate(bags)
        ]
        for piece in window:
            if piece.offset:
                assert scores[piece.doc_id] == pytest.approx(
                    max(s for s, n in zip(scores, unused_tokens) if n), rel=1e-5
                )
            tokens = token_ids[piece.doc_id]
            assert piece.start == len(tokens) - unused_tokens[piece.doc_id]
            assert piece.ids == struct.pack(
                f"<{piece.length}I", *tokens[piece.start :][: piece.length]
            )
            unused_tokens[piece.doc_id] -= piece.length
    assert not any(unused_tokens)
    assert {
        sum(piece.length for piece in window) for window in list(windows.values())[:-1]
    } == {settings.window}


def test_packs_empty_texts_and_null_ids_across_shards(spark, word_file):
    docs = make_documents(spark, [None, ""] * 20, [None, 1] * 20)
    pieces = pack_documents(
        docs, word_file, PackingConfig(window=16, panel_texts=16, shard_bytes=1000)
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {None: 20, 1: 20}
    assert sorted(Counter(piece.sequence_id for piece in pieces).values()) == [
        8,
        16,
        16,
    ]


def test_large_duplicate_group_does_not_require_one_search_per_panel(
    spark, word_file, monkeypatch
):
    search_spy = Mock(wraps=neighbours.claims)
    monkeypatch.setattr(neighbours, "claims", search_spy)
    pieces = pack_documents(
        make_documents(spark, ["one two three"] * 4000),
        word_file,
        PackingConfig(window=16, panel_texts=200),
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(4000))
    assert set(Counter(piece.sequence_id for piece in pieces).values()) == {4}
    assert (
        search_spy.call_args_list[0].args[4].n_parts == 15
        and search_spy.call_count <= 3
    )


def test_packing_is_independent_of_sharding_and_partitioning(spark, word_file):
    docs = make_documents(
        spark,
        [random_prose(0, 40)] * 300 + [random_prose(n, 40) for n in range(1, 100)],
    )
    pieces = pack_documents(
        docs, word_file, PackingConfig(window=256, panel_texts=64, shard_bytes=40_000)
    ).collect()
    assert sorted(
        pack_documents(
            docs.repartition(3), word_file, PackingConfig(window=256, panel_texts=64)
        ).collect()
    ) == sorted(pieces)


def test_search_shuffles_documents_one_wave_at_a_time(spark, word_file, monkeypatch):
    docs = make_documents(spark, [random_prose(n, 20) for n in range(150)])
    original_search = neighbours.claims
    shuffle_counts = []
    single_wave_pieces = pack_documents(
        docs, word_file, PackingConfig(window=256, panel_texts=48)
    ).collect()

    def search_spy(*args):
        claims = original_search(*args)
        shuffle_counts.extend(shuffle_row_counts(claims, get_shared_dir(spark)))
        return claims

    monkeypatch.setattr(neighbours, "claims", search_spy)
    assert sorted(
        pack_documents(
            docs, word_file, PackingConfig(256, panel_texts=48, shard_bytes=1)
        ).collect()
    ) == sorted(single_wave_pieces)
    # A document and its bag of words each count as one row, and the search runs in three waves.
    assert 150 < max(shuffle_counts) < 3 * 150


def test_query_building_shuffles_only_seed_bags_of_words(spark, word_file, monkeypatch):
    shuffle_counts = []

    def stage_spy(df, **options):
        if df.columns == ["key", "terms"]:
            shuffle_counts.append(sum(shuffle_row_counts(df, get_shared_dir(spark))))
        return stage(df, **options)

    monkeypatch.setattr(packing, "stage", stage_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pieces = pack_documents(
            make_documents(spark, ["one two three"] * 200),
            word_file,
            PackingConfig(window=40),
        ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(200))
    assert max(shuffle_counts) <= 2 * sum(not piece.offset for piece in pieces)


def test_multi_panel_packing_fills_windows_and_preserves_topic_coherence(
    spark, word_file
):
    rng = random.Random(2)
    texts = [
        " ".join(f"t{n % 4}w{rng.randrange(60)}" for _ in range(rng.randint(3, 70)))
        for n in range(400)
    ]
    texts += texts[:4] * 50
    token_ids = [[*tokens, 1] for tokens in reference_token_ids(word_file, texts)]
    windows = defaultdict(list)
    pieces = pack_documents(
        make_documents(spark, texts), word_file, PackingConfig(256, panel_texts=64)
    )
    reassembled = defaultdict(bytes)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert 4 * piece.start == len(reassembled[piece.doc_id])
        assert piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        windows[piece.sequence_id].append(piece)
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {
        n: struct.pack(f"<{len(tokens)}I", *tokens)
        for n, tokens in enumerate(token_ids)
    }
    assert list(windows) == list(range(len(windows)))
    assert {
        sum(piece.length for piece in window) for window in list(windows.values())[:-1]
    } == {256}

    def count_on_topic_tokens(rows) -> int:
        topics = {
            piece.sequence_id: piece.doc_id % 4 for piece in rows if not piece.offset
        }
        return sum(
            piece.length
            for piece in rows
            if piece.offset and piece.doc_id % 4 == topics[piece.sequence_id]
        )

    assert count_on_topic_tokens(pieces.collect()) > 0.9 * count_on_topic_tokens(
        pack_documents(
            make_documents(spark, texts), word_file, PackingConfig(256)
        ).collect()
    )


def test_fallback_claims_are_truncated_where_a_panel_may_have_a_better_match(spark):
    panel_ends = {0: [2, 5], 1: [4, 5], 2: [0, 5]}
    claims = pa.Table.from_pylist(
        [
            {
                "sequence_id": seed,
                "room": 4,
                "number": n,
                "length": 2,
                "score": 9.0 - n,
                "distance": 0,
            }
            | {"last_in_panel": n in end_indices}
            for seed, end_indices in panel_ends.items()
            for n in range(6)
        ]
    )
    expected = [
        (seed, n)
        for seed, n_selected in enumerate([3, 4, 2])
        for n in range(n_selected)
    ]
    spark_result = neighbours.merge_shard_claims(
        spark.createDataFrame(claims), depth=2
    ).toArrow()
    for selected in (neighbours.select_top_claims(claims, depth=2), spark_result):
        assert (
            sorted(
                (claim["sequence_id"], claim["number"])
                for claim in selected.to_pylist()
            )
            == expected
        )


def test_seeds_with_rejected_claims_use_fallbacks_before_searching_again(
    spark, word_file, monkeypatch
):
    search_spy = Mock(wraps=neighbours.claims)
    monkeypatch.setattr(neighbours, "claims", search_spy)
    texts = [random_prose(n, 10 + n % 50) for n in range(1500)]
    token_ids = [[*tokens, 1] for tokens in reference_token_ids(word_file, texts)]
    reassembled = defaultdict(bytes)
    for piece in (
        pack_documents(
            make_documents(spark, texts), word_file, PackingConfig(512, panel_texts=64)
        )
        .orderBy("start")
        .collect()
    ):
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {
        n: struct.pack(f"<{len(tokens)}I", *tokens)
        for n, tokens in enumerate(token_ids)
    }
    first_pool_size, second_pool_size = (
        call.args[1].count() for call in search_spy.call_args_list[:2]
    )
    assert second_pool_size < 0.35 * first_pool_size


def test_claims_on_exhausted_documents_are_filtered_before_seed_join(spark, any_size):
    # Fifty seeds in one block claim the same twenty documents. Only the last has unused tokens (five); seed 0 is full.
    claim_rows = [
        (0, seed, 9, doc_index, 2) for seed in range(50) for doc_index in range(1, 21)
    ]
    claims = make_df(
        spark,
        claim_rows,
        "block BIGINT, sequence_id BIGINT, room BIGINT, number BIGINT, length BIGINT",
    )
    pool_rows = [*((seed, 100 + seed, 4, 0) for seed in range(1, 50)), (None, 20, 0, 5)]
    pool = make_df(
        spark,
        pool_rows,
        "sequence_id BIGINT, number BIGINT, room BIGINT, unused BIGINT",
    )
    active_claims = packing._filter_active_claims(claims, pool)
    assert sorted(join_row_counts(active_claims)) == [49, 50]
    expected = [(1, 20, 4, 2), (2, 20, 4, 2), (3, 20, 4, 1)]
    assert (
        collect_tuples(active_claims, "sequence_id", "number", "room", "length")
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, word_file):
    texts = ["a b", "a b", None, "", random_prose(1, 30_000)]
    docs = make_documents(
        spark, texts, [1, 1, None, 2, 3], shard="s", salt="s", ids="i"
    )
    pieces = pack_documents(docs, word_file, PackingConfig(window=1000))
    lengths = defaultdict(int)
    for piece in pieces.collect():
        lengths[piece.doc_id] += piece.length
    assert lengths == {
        1: 6,
        None: 1,
        2: 1,
        3: len(reference_token_ids(word_file, texts[-1:])[0]) + 1,
    }
    sequences = (
        assemble_sequences(pieces, window=1000, padding_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert {len(row.ids) for row in sequences} == {4000} and sequences[-1].ids.endswith(
        struct.pack("<I", 7)
    )
    assert pack_documents(make_documents(spark, []), word_file).collect() == []
