"""Tests that pruning does not change the results of skyline queries and word overlap matching."""

import random
from operator import le

import pytest

from forecourt.analytics.trims import tokenize
from forecourt.operators.set_match import match_by_word_overlap
from forecourt.operators.skyline import compute_skyline
from tests.support import make_df, collect_tuples

POINT_SCHEMA = "brand STRING, x INT, y DOUBLE, z INT"


@pytest.mark.parametrize("block_points", [60, 10_000])
def test_skyline_handles_skewed_and_oversized_groups(spark, block_points):
    rng = random.Random(1)
    points = {
        ("hot", rng.randrange(30), float(rng.randrange(30)), rng.randrange(30))
        for _ in range(900)
    }
    points |= {(None, n, float(-n), 0) for n in range(150)} | {("alone", 99, 99.0, 99)}
    expected = {
        point
        for point in points
        if sum(p[0] == point[0] and all(map(le, p[1:], point[1:])) for p in points) == 1
    }
    actual = collect_tuples(
        compute_skyline(
            make_df(spark, [*points, *points], POINT_SCHEMA),
            ["brand"],
            ["x", "y", "z"],
            block_points,
        )
    )
    assert set(actual) == expected and len(actual) == len(expected)


def test_skyline_of_empty_input_is_empty(spark):
    assert (
        compute_skyline(
            make_df(spark, [], POINT_SCHEMA), ["brand"], ["x", "y"]
        ).collect()
        == []
    )


def test_word_overlap_matches_brute_force(spark, any_size):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_words() -> list[str]:
        return sorted(
            set(
                rng.choices(
                    vocabulary, [1 / (n + 1) for n in range(25)], k=rng.randrange(8)
                )
            )
        )

    candidates = [
        (rng.choice([1, 1, 1, 2]), sample_words(), label) for label in range(200)
    ]
    probes = [
        (rng.choice([1, 1, 2, 3, None]), sample_words() + ["zz"] * (n % 2))
        for n in range(500)
    ]
    expected = {}
    for block, words in probes:
        scores = [
            (
                len({*words} & {*candidate_words}) / len({*words, *candidate_words}),
                label,
            )
            for candidate_block, candidate_words, label in candidates
            if candidate_block == block and {*words} & {*candidate_words}
        ]
        if scores:
            expected[block, *words] = (block, words, *reversed(max(scores)))
    schema = "block INT, words ARRAY<STRING>"
    result_df = match_by_word_overlap(
        make_df(spark, probes, schema),
        make_df(spark, candidates, f"{schema}, label INT"),
        ["block"],
    )
    assert collect_tuples(result_df) == sorted(expected.values())


@pytest.mark.parametrize("block", [["block"], []])
def test_word_overlap_handles_block_split_across_tasks(spark, block):
    rng = random.Random(3)
    schema = "block INT, words ARRAY<STRING>, label INT"
    rows = [
        (1, sorted(rng.sample("abcdefghijkl", rng.randint(1, 9))), label)
        for label in range(600)
    ]
    probes = rows[:300]
    candidates = rows[300:]
    expected = {}
    for _, words, _ in probes:
        score, label = max(
            (
                len({*words} & {*candidate_words}) / len({*words, *candidate_words}),
                label,
            )
            for _, candidate_words, label in candidates
        )
        expected[*words] = (words, label, score)
    result_df = match_by_word_overlap(
        make_df(spark, probes, schema),
        make_df(spark, candidates, schema),
        block,
        share_rows=40,
    )
    assert collect_tuples(result_df, "words", "label", "score") == sorted(
        expected.values()
    )


def test_tokenize_preserves_dots_only_between_digits(spark):
    titles_df = make_df(
        spark,
        [(1, "Mégane 1.5.2dCi, 1. 2.a b.3 ÉTÉ"), (2, None)],
        "n INT, title STRING",
    )
    actual = collect_tuples(titles_df.select("n", tokenize("title")))
    assert actual == [
        (1, ["megane", "1.5.2dci", "1", "2", "a", "b", "3", "ete"]),
        (2, []),
    ]
