import random
import re
from collections import Counter

from forecourt.llm import queries
from forecourt.llm.repetition import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_prose,
)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def brute_force(text: str) -> dict[str, int]:
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    counts = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(tokenize(" ".join(duplicate_lines)))),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        repeated = {
            ngram: count for ngram, count in Counter(ngrams).items() if count > 1
        }
        covered = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in repeated
            for j in range(n)
        }
        if n == 3:
            counts["n_repeat_words"] = len(covered)
        if n < 5:
            counts[f"top_{n}gram_chars"] = max(
                (len("".join(ngram)) * k for ngram, k in repeated.items()), default=0
            )
        else:
            counts[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered)
    return counts


def test_counts_match_brute_force_reference(spark):
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "bb ", "é\n", "a\t"], k=rng.randint(0, 200)))
        for _ in range(60)
    ]
    texts = [*ODD_TEXTS, *repetitive, random_prose(1, 30_000), "same " * 20_000]
    for text, row in zip(
        texts,
        collect_sorted_by_id(evaluate_quality_rules(make_documents(spark, texts))),
        strict=True,
    ):
        expected = brute_force(text or "")
        assert {name: row[name] for name in expected} == expected


def test_reports_failed_rules_by_name(spark):
    expected_failures = {
        random_prose(1, 200, 20): [],
        random_prose(2, 49): ["too_short"],
        random_prose(2, 50): [],
        random_prose(3, 100) + "#" * 10: [],
        random_prose(3, 100) + "#" * 11: ["symbols"],
        random_prose(4, 200, 50) + "\nmenu" * 4: ["dup_lines"],
        f"{random_prose(5, 20)} {random_prose(6, 150)} {random_prose(5, 20)}": [
            f"dup_{n}gram" for n in range(5, 11)
        ],
    }
    rows = collect_sorted_by_id(
        evaluate_quality_rules(make_documents(spark, list(expected_failures)))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (rules, not rules) for rules in expected_failures.values()
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = make_documents(
        spark,
        ["a b c", "a b c", "a b c", None],
        [1, 1, None, 2],
        row="r",
        measures="m",
        KEPT="mine",
    )
    rules = QualityRules(min_words=3)
    assert [
        (r.row, r.measures, r.kept)
        for r in collect_sorted_by_id(evaluate_quality_rules(docs, rules))
    ] == [("r", "m", k) for k in (1, 1, 0, 1)]
    assert collect_sorted_by_id(filter_by_quality(docs, rules)) == collect_sorted_by_id(
        docs.filter("text IS NOT NULL")
    )
    assert evaluate_quality_rules(make_documents(spark, [])).collect() == []


def test_query_rejects_documents_that_fail_base_rules(spark, corpus_dir, corpus_texts):
    rows = queries.repetition_verdicts(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in rows) > 0.7 * len(rows)
