import math
import random
import re

import pytest

from forecourt.llm import queries
from forecourt.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.corpus import collect_sorted_by_id, make_documents, random_prose

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def containment(notice: list[str], block: list[str]) -> float:
    windows = (
        block[start:][: math.ceil(1.5 * len(notice))] for start in range(len(block) + 1)
    )
    return max(len(set(notice) & set(window)) for window in windows) / len(notice)


def test_license_findings_include_every_mention(spark, corpus_dir, corpus_texts):
    rows = collect_sorted_by_id(queries.license_findings(spark, corpus_dir))
    for row, (doc_id, text) in zip(rows, sorted(corpus_texts.items()), strict=True):
        words = tokenize(text)
        mentions = {
            i: label
            for name, label in LICENSE_NAMES.items()
            for i in range(len(words))
            if words[i : i + len(name.split())] == name.split()
        }
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row[:6] == (
            doc_id,
            len(words),
            *mention_stats,
            ",".join(sorted(set(mentions.values()))),
        )
        assert (
            set(mentions.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
    assert any(row.n_base for row in rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(30)]
    notices = [
        (f"t{n}", " ".join(rng.sample(vocabulary, rng.randint(3, 10))))
        for n in range(12)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 31), k=rng.randint(0, 70)))
        for _ in range(80)
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            make_documents(spark, texts),
            LicenseScanConfig(notices=notices, threshold=threshold, stride=10),
        )
    )
    for text, row in zip(texts, rows, strict=True):
        words = text.split()
        scored_blocks = [
            (start, label, containment(notice.split(), words[start : start + 20]))
            for start in range(0, max(len(words) - 10, 1), 10)
            for label, notice in notices
        ]
        assert list(map(tuple, row.notices)) == sorted(
            match for match in scored_blocks if match[2] >= threshold
        )
    assert any(row.notices for row in rows)


def test_wrapped_and_edited_notices_are_labelled(spark):
    edited_notice = (
        "# Redistribution and use in source and binary forms, with or\n"
        "# without modification, are allowed provided that the following\n# conditions are met:"
    )
    labels_by_text = {
        f"{random_prose(1, 100_000)}\n{edited_notice}\n{random_prose(2, 100)}": ["bsd"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "MIT_License; mit\nlicense, APACHE-LICENSE": ["apache", "mit"],
        "Released under the zlib license. Limit licenses, MİT license": [],
    }
    rows = collect_sorted_by_id(
        scan_licenses(make_documents(spark, list(labels_by_text)))
    )
    assert [row.labels for row in rows] == list(labels_by_text.values())
    assert [row.score for row in rows] == [pytest.approx(18 / 19), 1, 1, 0]
    assert list(map(tuple, rows[2].mentions)) == [(0, "mit"), (2, "mit"), (4, "apache")]


def test_scattered_notice_words_do_not_match(spark):
    texts = [
        "We reserved a table for all of us and talked about human rights.",
        "The MIT team released a study of drivers under 21 who lost the right to a license.",
        "All other rights are reserved.",
    ]
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, texts)))
    assert [(row.labels, row.score) for row in rows] == [
        ([], 0),
        ([], 0),
        (["all-rights-reserved"], 1),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, any_size):
    texts = ["All rights reserved"] * 3 + [None, ""]
    docs_df = make_documents(
        spark, texts, [1, 1, None, 2, 3], words="w", row_id=1, labels="l", score="s"
    )
    assert [
        (row.n_words, len(row.notices))
        for row in collect_sorted_by_id(scan_licenses(docs_df))
    ] == [(3, 1), (3, 1), (0, 0), (0, 0), (3, 1)]
    assert scan_licenses(make_documents(spark, [])).collect() == []
