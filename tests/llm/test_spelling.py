import random
import re
from collections import Counter
from itertools import permutations

import pytest

from forecourt.llm.count_trie import find_one_edit_pairs
from forecourt.llm.spelling import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.corpus import ODD_TEXTS, make_documents, random_prose
from tests.support import make_df, override_conf, collect_tuples


def tokenize(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_edit_neighbors(words) -> dict[str, set[str]]:
    """Find each word's neighbors at edit distance 1 by trying every substitution and deletion."""
    alphabet = set("".join(words))
    neighbors = {word: set() for word in words}
    for word in neighbors:
        for pos in range(len(word)):
            for letter in [*(alphabet - {word[pos]}), ""]:
                if (candidate := word[:pos] + letter + word[pos + 1 :]) in neighbors:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    return neighbors


def expected_variants(
    counts: Counter, config: VariantConfig = VariantConfig()
) -> list[tuple]:
    neighbors = find_edit_neighbors(
        [
            word
            for word, n in counts.items()
            if len(word) >= config.min_length and n >= config.min_count
        ]
    )
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbors.items()
        if counts[parent] >= config.ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w in neighbors
    )


def assert_finds_all_pairs(spark, words, task_words):
    actual = (
        find_one_edit_pairs(make_df(spark, zip(words), "word STRING"), task_words)
        .select("a.word", "b.word")
        .collect()
    )
    expected = [
        (word, other)
        for word, others in find_edit_neighbors(words).items()
        for other in others
        if word < other
    ]
    assert expected and sorted(tuple(sorted(pair)) for pair in actual) == sorted(
        expected
    )


@pytest.mark.parametrize("task_words", [150, 100_000])
def test_finds_each_one_edit_pair_once_regardless_of_trie_partitioning(
    spark, task_words
):
    # The letters a, q and á map to the same bucket.
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aqábcop😀", k=rng.randint(1, 7))) for _ in range(4_000)
    }
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        assert_finds_all_pairs(spark, words, task_words)


def test_oversized_anagram_leaf_is_split_across_tasks(spark):
    anagrams = {"".join(letters) for letters in permutations("abcdefg")}
    assert_finds_all_pairs(
        spark, anagrams | {"qbcdefg", "abcdef", "abcxdefg", "gfedcbz"}, task_words=500
    )


def test_sample_variants_match_brute_force_reference(spark, corpus_dir, corpus_texts):
    config = VariantConfig(min_length=4, min_count=2, ratio=2)
    variants_df = group_variants(
        extract_word_occurrences(spark.read.parquet(f"{corpus_dir}/documents.parquet")),
        config,
    )
    expected = expected_variants(
        Counter(word for text in corpus_texts.values() for word in tokenize(text)),
        config,
    )
    assert collect_tuples(variants_df) == expected
    assert any(parent and parent != root for _, parent, root, *_ in expected)


def test_handles_thresholds_ties_and_long_variant_chains(spark, any_size):
    chain = {"z" * (6 + step): 5 * 5**step for step in range(6)}
    counts = {
        "colour": 5,
        "colourz": 25,
        "colouré": 25,
        "flavor": 5,
        "flavour": 24,
        "rarely": 4,
        "short": 9,
    } | chain
    words = make_df(
        spark, [(word,) for word in [*Counter(counts).elements(), None]], "word STRING"
    )
    actual = collect_tuples(group_variants(words))
    assert actual[:5] == [
        ("colour", "colourz", "colourz", 5, 2, 25),
        ("colourz", None, "colourz", 25, 2, None),
        ("colouré", None, "colouré", 25, 2, None),
        ("flavor", None, "flavor", 5, 1, None),
        ("flavour", None, "flavour", 24, 1, None),
    ]
    assert [row[2] for row in actual[5:]] == ["z" * 11] * 6


def test_handles_edge_case_rows_long_words_and_column_name_collisions(spark):
    long_word = "ab" * 20_000
    texts = [*ODD_TEXTS, random_prose(1, 50_000), *["ÉTÉSxy a×b÷cd"] * 5]
    docs = make_documents(
        spark,
        [*texts, f"{long_word} " * 25 + f"{long_word[1:]} " * 5],
        [None, *[1] * len(texts)],
        word=1,
        run=2,
    )
    actual = collect_tuples(group_variants(extract_word_occurrences(docs)))
    long_word_rows = [row for row in actual if len(row[0]) > 99]
    assert long_word_rows == [
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    ]
    expected = expected_variants(
        Counter(word for text in texts for word in tokenize(text))
    )
    assert [row for row in actual if len(row[0]) <= 99] == expected
    assert {"ÉtÉsxy", "a×b÷cd"} <= {row[0] for row in actual}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        group_variants(extract_word_occurrences(make_documents(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        VariantConfig(ratio=1)
