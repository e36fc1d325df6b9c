import random
import struct
import zlib
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.best_fit import best_fit_decreasing, pack_documents, assign_sequences
from forecourt.llm.packing import assemble_sequences
from tests.llm.corpus import make_documents, random_prose
from tests.llm.test_packing import reference_token_ids
from tests.support import make_df, collect_tuples

PIECE_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def brute_force_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return each piece's (sequence, offset) under best-fit decreasing, scanning every sequence for each piece."""
    sequence_lengths, placements = [], {}
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        candidates = [
            sequence
            for sequence, used in enumerate(sequence_lengths)
            if used + lengths[index] <= capacity
        ]
        if not candidates:
            sequence_lengths.append(0)
        sequence = max(
            candidates,
            key=sequence_lengths.__getitem__,
            default=len(sequence_lengths) - 1,
        )
        placements[index] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[index]
    return [placements[index] for index in range(len(lengths))]


def test_best_fit_pieces_match_brute_force(spark, corpus_dir, corpus_texts):
    texts = dict(sorted(corpus_texts.items()))
    pieces = []
    for doc_id, doc_token_ids in zip(
        texts,
        reference_token_ids(
            queries.tokenizer_file(queries.WORD_TOKENIZER), texts.values()
        ),
    ):
        for piece, start in enumerate(range(0, len(doc_token_ids) + 1, 4096)):
            ids = [*doc_token_ids, 1][start : start + 4096]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids),
                    zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                )
            )
    placements = brute_force_best_fit([piece[3] for piece in pieces], 4096)
    assert collect_tuples(queries.best_fit_pieces(spark, corpus_dir)) == [
        piece + placement for piece, placement in zip(pieces, placements)
    ]
    assert any(piece[1] for piece in pieces)


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_skewed_lengths_match_sequential_packing_regardless_of_partitioning(
    spark, any_size, capacity
):
    rng = random.Random(capacity)
    lengths = [
        rng.choice([rng.randint(1, capacity), capacity // 5 + 1, capacity // 2 + 1])
        for _ in range(1_500)
    ]
    pieces_df = make_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    ).repartition(5)
    assert [
        row[3:] for row in collect_tuples(assign_sequences(pieces_df, capacity))
    ] == brute_force_best_fit(lengths, capacity)


def test_packing_plan_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    counts_by_length = {length: rng.randrange(10**12) for length in range(1, 257)}
    plan = list(best_fit_decreasing(counts_by_length, 256))
    assert len(plan) < 4 * 256 and plan[-1].first_rank < sum(counts_by_length.values())


def test_packs_edge_case_rows_and_assembles_fixed_length_sequences(spark):
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    long_text = random_prose(1, 30_000)
    texts = ["a b", "a b", None, "", "a " * 99, "a " * 100, long_text]
    pieces_df = pack_documents(
        make_documents(spark, texts, [1, 1, None, 2, 3, 4, 5], length="x", rank="y"),
        tokenizer_path,
        capacity=100,
    )
    rows = collect_tuples(pieces_df, "doc_id", "piece", "length", "ids")
    expected_lengths = [
        (None, 0, 1),
        (1, 0, 3),
        (1, 0, 3),
        (2, 0, 1),
        (3, 0, 100),
        (4, 0, 100),
        (4, 1, 1),
    ]
    assert [row[:3] for row in rows[:7]] == expected_lengths
    ids = [*reference_token_ids(tokenizer_path, [long_text])[0], 1]
    assert b"".join(row[3] for row in rows[7:]) == struct.pack(f"<{len(ids)}I", *ids)
    sequences = assemble_sequences(pieces_df, window=100).collect()
    assert {len(row.ids) for row in sequences} == {400}
    assert Counter(row.n_tokens < 100 for row in sequences)[True] <= 2
    assert pack_documents(make_documents(spark, []), tokenizer_path).collect() == []


def test_overwrites_colliding_columns_and_rejects_invalid_lengths(spark):
    pieces_df = make_df(
        spark, [(1, 0, 3, "x", "y")], f"{PIECE_SCHEMA}, offset STRING, rank STRING"
    )
    assert assign_sequences(pieces_df, 4).first().asDict() == dict(
        doc_id=1, piece=0, length=3, offset=0, rank="y", sequence_id=0
    )
    for length in (None, 0, 5):
        with pytest.raises(ValueError, match="from 1 to 4"):
            assign_sequences(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 4)
