import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import size

from forecourt.llm.winnowing import fingerprint, jaccard_similarity, winnow
from tests.llm.corpus import collect_sorted_by_id, make_documents, random_prose


def brute_force(text: str, k: int, window: int) -> list[tuple[int, int]]:
    """Compute rolling k-gram hashes and return the distinct (position, hash) minima of the sliding windows."""
    tokens = [
        xxhash.xxh64_intdigest(word.strip(",.").encode(), 42) for word in text.split()
    ]
    rolling_hashes = [reduce(lambda acc, token: (acc << 1 ^ token) % 2**64, tokens[:k])]
    for outgoing, incoming in zip(tokens, tokens[k:]):
        rolling_hashes.append(
            ((rolling_hashes[-1] ^ outgoing << k - 1) << 1 ^ incoming) % 2**64
        )
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in rolling_hashes]
    windows = (
        range(i, min(i + window, len(hashes)))
        for i in range(max(len(hashes) - window + 1, 1))
    )
    return [
        (i, hashes[i])
        for i in sorted(
            {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
        )
    ]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 3)])
def test_fingerprints_match_brute_force(spark, k, window):
    rng = random.Random(k)
    texts_with_ties = [
        " ".join(rng.choices("ab", k=rng.randint(5, 80))) for _ in range(30)
    ]
    texts = [
        *texts_with_ties,
        "same " * 30,
        *(random_prose(n, n) for n in (5, 6, 11, 12, 13, 200, 60_000)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(fingerprint(make_documents(spark, texts), k, window)),
        strict=True,
    ):
        assert list(map(tuple, row.marks)) == brute_force(text, k, window)


def test_locates_shared_passage_at_guarantee_threshold(spark):
    texts = [
        f"{random_prose(n, n)} {random_prose(99, 12)} {random_prose(100 + n, 30)}"
        for n in range(1, 30)
    ]
    rows = collect_sorted_by_id(fingerprint(make_documents(spark, texts)))
    aligned_fingerprints = [
        {(fp.position - n, fp.hash) for fp in row.marks}
        for n, row in enumerate(rows, 1)
    ]
    assert set.intersection(*aligned_fingerprints)


def test_jaccard_similarity_measures_overlap_and_ignores_formatting(spark):
    pairs = {
        ("Hello, World: it is ÉTÉ again", "hello   world it\nis été again!"): (1, 1),
        (None, " ... "): (1, 1),
        (None, "word"): (0, 0),
        ("two words", "words two"): (0, 0),
        (random_prose(1, 400), random_prose(2, 400)): (0, 0),
        (
            f"{random_prose(1, 300)} {random_prose(2, 300)}",
            f"{random_prose(1, 300)} {random_prose(3, 300)}",
        ): (0.25, 0.42),
        (
            "".join(map(chr, range(0x4E00, 0x4F00))),
            "".join(map(chr, range(0x4E10, 0x4F10))),
        ): (0.7, 0.99),
    }
    actual = spark.createDataFrame(list(pairs), "a STRING, b STRING").select(
        jaccard_similarity(winnow("a"), winnow("b"))
    )
    assert all(
        low <= row[0] <= high
        for row, (low, high) in zip(actual.collect(), pairs.values(), strict=True)
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = make_documents(
        spark,
        ["a b", "a b", None],
        [1, 1, None],
        marks="mine",
        tokens="t",
        grams="g",
        position=7,
    )
    rows = collect_sorted_by_id(fingerprint(docs).withColumn("n", size("marks")))
    assert [(row.tokens, row.grams, row.n) for row in rows] == [
        ("t", "g", 1),
        ("t", "g", 1),
        ("t", "g", 0),
    ]
    assert fingerprint(make_documents(spark, [])).collect() == []
