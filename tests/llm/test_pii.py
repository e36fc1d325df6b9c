"""All addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from forecourt.llm import pii, queries
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import collect_sorted_by_id, make_documents, random_prose


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


STRICT_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in STRICT_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_validated_spans_match_regex_reference(spark, pii_model):
    rng = random.Random(1)
    parts = [
        *"..--  +@(_😀é",
        "a",
        "b.c",
        "a@b.c",
        "0",
        "1.",
        "25.",
        "256",
        "0007",
        "4242",
        "4242 4242",
        "+1 202",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(2000)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    seen_kinds = set()
    for text, row in zip(
        texts,
        collect_sorted_by_id(pii_model.find(make_documents(spark, texts))),
        strict=True,
    ):
        assert sorted(span[:3] for span in row.spans if span.validated) == sorted(
            strict_spans(text)
        )
        seen_kinds.update(kind for kind, *_ in strict_spans(text))
    assert seen_kinds == set(STRICT_DETECTORS)


def test_redacts_based_on_format_and_context(spark, pii_model):
    expected_redactions = {
        "😀 Write to ann.lee@mail.example.com or ann [at] example [dot] org.": "😀 Write to [EMAIL] or [EMAIL].",
        "You can call 2025550147 after six": "You can call [PHONE] after six",
        "Our desk: (202) 555-0147.": "Our desk: [PHONE].",
        "x +1 (202) 555-0147 4242424242424242 y": "x [PHONE] [CARD] y",
        "x 4242424242424242 192.0.2.17 y": "x [CARD] [IP] y",
        "her SSN is 987654321, born 1980-04-12": "her SSN is [SSN], born 1980-04-12",
        "host 2001:db8::8a2e:370:7334 at 12:30:45": "host [IP] at 12:30:45",
        "set password=3f9a1c77be20d4aa51 first": "set password=[SECRET] first",
        'token = "9c1185a5c5e9fc54612808977ee8f548b2258d31"': 'token = "[SECRET]"',
        "+1 202.555.10.47": "[PHONE]",
        "my password is hunter2!x": "my password is [SECRET]",
        "Her Password was Tr0ub4dor. Change it": "Her Password was [SECRET]. Change it",
        "please call 202 555 0147": "please call [PHONE]",
    }
    non_pii_texts = [
        "Your order 2025550147 has left",
        "Scores were 100 200 3000",
        "A password is required. Use a password manager, as the password was forgotten",
        "see commit 9c1185a5c5e9fc54612808977ee8f548b2258d31 of version 4.0",
        "from 1914-1918 some 12 500 000 people, on 03.05.2021",
        "They met at noon. Note: everything went well at https://example.com/page",
        random_prose(1, 500),
    ]
    rows = collect_sorted_by_id(
        pii_model.redact(make_documents(spark, [*expected_redactions, *non_pii_texts]))
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]


def test_accuracy_on_held_out_examples(spark, pii_model):
    held_out_df = generate_synthetic_examples(spark, 15).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = pii_model.find(held_out_df.withColumnRenamed("spans", "truth")).collect()
    detected = [
        any(
            s.start <= row.truth[0].start and s.end >= row.truth[0].end
            for s in row.spans
        )
        for row in rows
        if row.truth
    ]
    assert np.mean(detected) > 0.97
    assert (
        np.mean(
            [
                any(not span.validated for span in row.spans)
                for row in rows
                if not row.truth
            ]
        )
        < 0.03
    )


def test_handles_long_character_runs_and_many_spans(spark, pii_model):
    texts = [
        "7" * 200_000,
        "1 " * 50_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é x@example.com " * 20_000,
    ]
    rows = collect_sorted_by_id(pii_model.redact(make_documents(spark, texts)))
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, pii_model):
    docs = make_documents(
        spark,
        ["a@example.com"] * 2 + ["", None],
        [1, 1, 2, None],
        spans="s",
        row="r",
        content="c",
    )
    expected = [(1, "[EMAIL]"), (1, "[EMAIL]"), (2, ""), (None, None)]
    assert list(map(tuple, collect_sorted_by_id(pii_model.redact(docs)))) == [
        (*row, "s", "r", "c") for row in expected
    ]
    assert [len(row.spans) for row in collect_sorted_by_id(pii_model.find(docs))] == [
        1,
        1,
        0,
        0,
    ]
    assert pii_model.find(make_documents(spark, [])).collect() == []


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both right and wrong"):
        pii.fit(generate_synthetic_examples(spark, 1).filter("size(spans) = 0"))


def test_boosted_trees_learn_feature_interaction_and_compile_to_sql(spark):
    features = np.random.default_rng(1).integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] > 3) != (features[:, 1] > 1)
    trees = BoostedTrees.fit(
        features, labels, np.ones(400), n_trees=10, depth=3, rate=0.5
    )
    assert ((trees.probabilities(features) > 0.5) == labels).all()
    predictions_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "x ARRAY<DOUBLE>"
    ).selectExpr(trees.sql("x"))
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        trees.probabilities(features)
    )


def test_query_counts_and_hashes_validated_spans(spark, corpus_dir, corpus_texts):
    for row, (_, text) in zip(
        collect_sorted_by_id(queries.personal_data_spans(spark, corpus_dir)),
        sorted(corpus_texts.items()),
        strict=True,
    ):
        expected_spans = [":".join(map(str, span)) for span in strict_spans(text)]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in STRICT_DETECTORS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
