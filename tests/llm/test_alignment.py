import copy
import hashlib
import random
import struct
from collections import Counter
from itertools import accumulate, groupby

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.alignment import Aligner
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_prose,
)
from tests.support import collect_tuples


def files() -> list[str]:
    return [
        queries.tokenizer_file(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(*files())


def brute_force_alignment(texts) -> list[dict]:
    """Encode each full text with both tokenizers and link the two tokens that cover each byte."""
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_b = SentencePieceProcessor(model_file=files()[1])
    tokenizer_a.encode_special_tokens = True

    def decode_piece(token: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    results = []
    for text in texts:
        ids_a, ids_b = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if not text or b"".join(map(decode_piece, ids_b)) != f" {text}".encode():
            ids_a = ids_b = []
        # Byte-level tokens use one character per byte.
        byte_lengths = [len(tokenizer_a.id_to_token(token)) for token in ids_a], [
            len(decode_piece(token)) for token in ids_b
        ]
        token_indices_by_byte = (
            [index for index, length in enumerate(lengths) for _ in range(length)]
            for lengths in byte_lengths
        )
        shared_boundaries = set(accumulate(byte_lengths[0])) & set(
            accumulate(byte_lengths[1])
        )
        group_by_byte = accumulate(
            offset in shared_boundaries for offset in range(sum(byte_lengths[0]))
        )
        links, groups = (
            sorted(set(zip(group_by_byte, *token_indices_by_byte, strict=True))),
            [],
        )
        for _, group_links in groupby(links, key=lambda link: link[0]):
            _, *token_indices = zip(*group_links)
            groups.append(
                "|".join(
                    ",".join(str(ids[i]) for i in sorted(set(indices)))
                    for ids, indices in zip((ids_a, ids_b), token_indices)
                )
            )
        counts = dict(
            n_a=len(ids_a), n_b=len(ids_b), n_groups=len(groups), n_links=len(links)
        )
        results.append(
            counts
            | dict(
                groups=";".join(groups),
                links=[(ids_a[i], ids_b[j]) for _, i, j in links],
            )
        )
    return results


def link_counts(alignments: list[dict]) -> dict[tuple, tuple[int, bool]]:
    counts = Counter(link for row in alignments for link in row["links"])
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return {
        link: (count, count == max_counts[link[1]]) for link, count in counts.items()
    }


def weights(alignments: list[dict]) -> list[tuple[int, int]]:
    counts = link_counts(alignments)
    return [
        tuple(
            sum(counts[link][stat_index] for link in row["links"])
            for stat_index in (1, 0)
        )
        for row in alignments
    ]


def test_token_alignments_match_brute_force(spark, corpus_dir, corpus_texts):
    alignments = brute_force_alignment(corpus_texts.values())
    expected = []
    for doc_id, row, weight_sums in zip(corpus_texts, alignments, weights(alignments)):
        digest = row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                row["n_a"],
                row["n_b"],
                row["n_groups"],
                row["n_links"],
                *weight_sums,
                digest,
            )
        )
    assert collect_tuples(queries.token_alignments(spark, corpus_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("by_phrase", [True, False])
def test_noisy_and_long_texts_match_full_text_alignment(spark, aligner, by_phrase):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\xa0\x1c\x85 ́\x00aBéÉß×1.,'!語😀�",
        "'s",
        "the",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    texts += [
        *ODD_TEXTS,
        " ",
        "a ",
        "one ▁ two",
        "▁",
        random_prose(1, 80_000),
        "x" * 50_000,
        " " * 1_000,
    ]
    assert aligner.by_phrase
    aligner_copy = copy.copy(aligner)
    aligner_copy.by_phrase = by_phrase
    for row, expected in zip(
        collect_sorted_by_id(aligner_copy.align(make_documents(spark, texts))),
        brute_force_alignment(texts),
        strict=True,
    ):
        actual = row.asDict() | {"links": list(struct.iter_unpack("<HH", row.links))}
        assert {field: actual[field] for field in expected} == expected, repr(
            row.text[:99]
        )


@pytest.mark.parametrize("common_pairs", [1, 200])
def test_rare_pairs_are_weighted_via_join(spark, aligner, any_size, common_pairs):
    texts = [
        *ODD_TEXTS,
        *[random_prose(0, 30)] * 20,
        *(random_prose(seed, 50) for seed in range(20)),
    ]
    weighted_df = aligner.weigh(
        aligner.align(make_documents(spark, texts)), common_pairs
    )
    assert [
        (row.n_best, row.count_sum) for row in collect_sorted_by_id(weighted_df)
    ] == weights(brute_force_alignment(texts))


def test_link_counts_keep_ties(spark, aligner):
    texts = ["10 17 2017", "2017"]
    expected = sorted(
        (*link, *stats)
        for link, stats in link_counts(brute_force_alignment(texts)).items()
    )
    assert (
        collect_tuples(aligner.count_links(aligner.align(make_documents(spark, texts))))
        == expected
    )
    tied_df = aligner.count_links(aligner.align(make_documents(spark, ["10 17"])))
    assert {row.best for row in tied_df.collect()} == {True}


def test_handles_duplicate_rows_null_ids_column_collisions_and_no_tokens(
    spark, aligner
):
    docs_df = make_documents(
        spark,
        ["the", "the", "the"],
        [1, 1, None],
        links="x",
        n_best="y",
        row="z",
        row_no="w",
    )
    actual = collect_tuples(
        aligner.weigh(aligner.align(docs_df)),
        "doc_id",
        "row",
        "row_no",
        "n_best",
        "count_sum",
    )
    assert actual == [(doc_id, "z", "w", 1, 3) for doc_id in (None, 1, 1)]
    for texts in ([], [None, "", "▁"]):
        weighted_df = aligner.weigh(aligner.align(make_documents(spark, texts)))
        assert collect_tuples(weighted_df, "n_links", "groups", "count_sum") == [
            (0, "", 0)
        ] * len(texts)
