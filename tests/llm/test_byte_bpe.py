import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException

from forecourt.llm import queries
from forecourt.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.corpus import ODD_TEXTS, collect_sorted_by_id, make_documents


@pytest.fixture(scope="module")
def codec() -> ByteBpe:
    return ByteBpe.from_file(queries.tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encode():
    lines = Path(queries.tokenizer_file(queries.BYTE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, encode):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "\u3000",
        "a",
        "aa",
        "é",
        "'s",
        "'",
        "1",
        "²",
        ".",
        "語",
        "😀",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    long_words = [
        "a" * 50_001,
        "ab" * 5_000,
        "=" * 999 + " " * 999,
        *("".join(rng.choices("aeht", k=n)) for n in (64, 65, 3000)),
    ]
    texts = [*ODD_TEXTS, *random_texts, *long_words]
    rows = collect_sorted_by_id(
        codec.encode(make_documents(spark, texts)).withColumn(
            "decoded", codec.decode("ids")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert (row.ids, row.decoded) == (encode(text or ""), (text or "").encode())


def test_long_words_match_tiktoken_when_tokens_rank_before_their_subtokens(spark):
    rng = random.Random(2)
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *b"aba bbab abab aaaa ab bba bb aaa aa".split(),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "ab" * 32,
        "ab" * 33,
        *("".join(rng.choices("ab", k=rng.randint(60, 120))) for _ in range(200)),
    ]
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_sorted_by_id(ByteBpe(ranks).encode(make_documents(spark, texts)))
    assert [row.ids for row in rows] == reference_encoding.encode_ordinary_batch(texts)


def test_token_round_trip_hashes_ids_and_decoded_bytes(
    spark, corpus_dir, corpus_texts, encode
):
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        ids = encode(text)
        digests = [
            hashlib.sha256(payload).hexdigest()
            for payload in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        list(
            map(
                tuple, collect_sorted_by_id(queries.token_round_trip(spark, corpus_dir))
            )
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, codec, encode):
    rows = collect_sorted_by_id(
        codec.encode(
            make_documents(
                spark, ["hi", "hi", None], [1, 1, None], ids="mine", word="w"
            )
        )
    )
    assert [(row.ids, row.word) for row in rows] == [
        (encode("hi"), "w"),
        (encode("hi"), "w"),
        ([], "w"),
    ]
    assert codec.encode(make_documents(spark, [])).collect() == []
    assert (
        spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
        .select(codec.decode("ids"))
        .first()[0]
        == b""
    )


def test_decode_raises_on_unknown_token_id(spark, codec):
    with pytest.raises(PythonException, match="unknown token id 60000"):
        spark.sql("SELECT array(1, 60000) AS ids").select(codec.decode("ids")).collect()
