import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from forecourt.llm import queries, toxicity
from tests.llm.corpus import (
    ODD_TEXTS,
    normalize_word,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    split_words,
    training_labels,
)

# Synthetic insults. "grub" and "off" are toxic only as a bigram.
INSULTS = ("blargo", "blarget", "snirf", "grub off")


def make_text_with_phrases(seed: int, phrases) -> str:
    rng = random.Random(seed)
    words = random_prose(seed, 60).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def example(n: int) -> str:
    return make_text_with_phrases(
        n,
        random.Random(n).choices(INSULTS, k=3) if n % 8 == 0 else ["grub ka", "ka off"],
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(800)], "doc_id BIGINT, toxic INT"
    )
    return toxicity.fit(make_documents(spark, list(map(example, range(800)))), labels)


def hash_tokens(text: str) -> list[int]:
    words = map(normalize_word, split_words(text))
    parts = (
        part
        for word in words
        for part in (word[:4], f" {word[4:]}")
        if part not in ("", " ")
    )
    return [xxhash.xxh3_64_intdigest(part.encode()) % (2**31 - 1) + 1 for part in parts]


def reference_margins(examples: list[tuple[str, int]], texts) -> list[float]:
    """Compute each text's margin with plain Python versions of the toxic and non-toxic Kneser-Ney models."""
    doc_freq = Counter()
    toxic_doc_freq = Counter()
    context_buckets = defaultdict(set)
    for text, label in examples:
        tokens = [0, 0, *hash_tokens(text)]
        doc_freq.update(set(zip(tokens[1:], tokens[2:])))
        if label:
            toxic_doc_freq.update(set(zip(tokens[1:], tokens[2:])))
            for prev_token, *bigram in zip(tokens, tokens[1:], tokens[2:]):
                context_buckets[*bigram].add(prev_token % 63)
    toxic_rate = toxic_doc_freq.total() / doc_freq.total()
    continuations = Counter()
    toxic_continuations = Counter()
    for (context, token), n in doc_freq.items():
        continuations[0, token] += 1
        toxic_continuations[0, token] += toxic_doc_freq[context, token] / n

    def is_distinctive(n_toxic: float, n_non_toxic: float) -> bool:
        null_prob = 4 * toxic_rate / (1 + 3 * toxic_rate)
        n = n_toxic + n_non_toxic
        cells = ((n_toxic, null_prob), (n_non_toxic, 1 - null_prob))
        return (
            n_toxic > n * null_prob
            and sum(2 * k * math.log(k / n / p) for k, p in cells if k > 0) >= 6
        )

    def fit_smoothed(
        label: int,
        counts: Counter,
        toxic_counts: Counter,
        class_specific: set,
        min_count: int,
    ):
        class_counts = {}
        retained_totals = Counter()
        backoff_mass = Counter()
        totals = Counter()
        for gram, n in counts.items():
            scaled_count = (
                toxic_counts[gram] / toxic_rate
                if label
                else (n - toxic_counts[gram]) / (1 - toxic_rate)
            )
            class_counts[gram] = (
                scaled_count if gram in class_specific and n >= min_count else n
            )
            retained_totals[gram[0]] += class_counts[gram] * (n >= min_count)
        for gram, n in counts.items():
            count = class_counts[gram] if retained_totals[gram[0]] else n
            class_counts[gram] = max(count - 0.75, 0) * (n >= min_count)
            totals[gram[0]] += count
            backoff_mass[gram[0]] += count - class_counts[gram]
        return lambda gram, backoff_prob: (
            (class_counts.get(gram, 0) + backoff_mass[gram[0]] * backoff_prob) / n
            if (n := totals[gram[0]])
            else backoff_prob
        )

    distinctive = {
        gram
        for gram, n in continuations.items()
        if is_distinctive(toxic_continuations[gram], n - toxic_continuations[gram])
    }
    class_specific = {
        gram for gram in doc_freq if {(0, gram[0]), (0, gram[1])} & distinctive
    }
    class_specific |= {
        gram
        for gram, n in toxic_doc_freq.items()
        if is_distinctive(min(n, len(context_buckets[gram])), doc_freq[gram] - n)
    }
    models = [
        (
            fit_smoothed(n, continuations, toxic_continuations, distinctive, 0),
            fit_smoothed(n, doc_freq, toxic_doc_freq, class_specific, 3),
        )
        for n in (0, 1)
    ]

    def log_ratio(context: int, token: int) -> float:
        uniform_prob = 1 / (len(continuations) + 2)
        probs = [
            bigram((context, token), unigram((0, token), uniform_prob))
            for unigram, bigram in models
        ]
        return math.log(probs[1] / probs[0])

    return [
        sum(map(log_ratio, [0, *tokens], tokens)) / max(len(tokens), 1)
        for tokens in map(hash_tokens, texts)
    ]


def test_query_matches_brute_force_without_held_out_labels(
    spark, corpus_dir, corpus_texts
):
    labels = training_labels(corpus_dir, "toxic")
    examples = [(corpus_texts[doc_id], label) for doc_id, label in labels.items()]
    margins = dict(
        zip(corpus_texts, reference_margins(examples, corpus_texts.values()))
    )
    n = Counter(labels.values())
    targets = np.array(
        [
            (n[1] + 1) / (n[1] + 2) if label else 1 / (n[0] + 2)
            for label in labels.values()
        ]
    )
    inputs, weights = np.array([(margins[doc_id], 1) for doc_id in labels]), np.zeros(2)
    for _ in range(5_000):
        weights += np.linalg.solve(
            inputs.T @ inputs / 4,
            inputs.T @ (targets - 1 / (1 + np.exp(-inputs @ weights))),
        )

    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert {row.doc_id: row.margin for row in rows} == pytest.approx(margins)
    scores = {
        i: bool(hash_tokens(corpus_texts[i])) / (1 + math.exp(-weights @ (m, 1)))
        for i, m in margins.items()
    }
    assert {row.doc_id: row.score for row in rows} == pytest.approx(scores, abs=1e-6)


def test_counts_and_calibration_use_all_labelled_rows(spark):
    # Each word appears in just enough documents for its bigram to survive pruning.
    rows = spark.range(540_000).selectExpr(
        "id AS doc_id", "conv(id DIV 3, 10, 36) AS text", "0 AS toxic"
    )
    model = toxicity.fit(rows, rows)
    words = pa.array([np.base_repr(n, 36) for n in range(180_000)])
    assert set(model.bigrams.grams) == set(toxicity.extract_bigrams(words)[1])
    assert model.score(
        make_documents(spark, ["any text"])
    ).first().score == pytest.approx(1 / 540_002)


@pytest.mark.parametrize("held_ngrams", [0, 150])
def test_scores_match_when_model_exceeds_in_memory_limit(
    spark, model, monkeypatch, held_ngrams
):
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 0)
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(800)], "doc_id BIGINT, toxic INT"
    )
    config = toxicity.TrainingConfig(held_ngrams=held_ngrams)
    large_model = toxicity.fit(
        make_documents(spark, list(map(example, range(800)))), labels, config
    )
    assert (
        max(len(large_model.unigrams.grams), len(large_model.bigrams.grams))
        <= held_ngrams
        < len(model.bigrams.grams)
    )

    texts = [*ODD_TEXTS, *map(example, range(780, 840)), example(800)]
    actual, expected = (
        collect_sorted_by_id(
            scorer.score(make_documents(spark, texts, score="mine", digest="d"))
        )
        for scorer in (large_model, model)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict(), abs=1e-9) for row in expected
    ]


def test_classifies_unseen_texts(spark, model):
    rows = collect_sorted_by_id(
        model.score(make_documents(spark, list(map(example, range(800, 1000)))))
    )
    assert [row.score >= 0.7 for row in rows] == [n % 8 == 0 for n in range(800, 1000)]


def test_bigrams_and_stems_contribute_to_margin(spark, model):
    texts = [
        make_text_with_phrases(5000, [phrase] * 3)
        for phrase in ("grub off", "Blargful!", "off ka grub")
    ]
    bigram_margin, stem_margin, non_toxic_margin = (
        row.margin
        for row in collect_sorted_by_id(model.score(make_documents(spark, texts)))
    )
    assert min(bigram_margin, stem_margin) > 0.03 and non_toxic_margin < 0


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark):
    texts = [*map(example, range(400)), *[f"{random_prose(7000, 100)} snirf"] * 30]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(len(texts))]
    model = toxicity.fit(
        make_documents(spark, texts),
        spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"),
    )
    assert (
        model.score(make_documents(spark, [random_prose(7000, 100)])).first().score
        < 0.3
    )


def test_model_retains_distinctive_bigrams_and_their_contexts(model):
    for insult in ("blargo", "blarget", "grub off"):
        context, token = toxicity.extract_bigrams(pa.array([insult]))[1]
        assert (
            context in model.unigrams.grams
            and context << toxicity.TOKEN_BITS | token in model.bigrams.grams
        )
    non_toxic_prob, toxic_prob = model.probabilities(
        *toxicity.extract_bigrams(pa.array(["grub off"]))[:2]
    )[1]
    assert toxic_prob > 4 * non_toxic_prob


def test_probabilities_are_positive_and_sum_to_one_per_class(model):
    tokens = np.append(model.unigrams.grams, 12345)
    for context in [
        0,
        12345,
        *toxicity.extract_bigrams(pa.array(["ka blargo grub"]))[1],
    ]:
        probs = model.probabilities(np.full(len(tokens), context), tokens)
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])


def test_handles_edge_case_texts_null_ids_and_column_collisions(spark, model):
    texts = [
        *ODD_TEXTS,
        random_prose(1, 200_000),
        random_prose(2, 3000) + " snirf" * 200,
    ]
    rows = model.score(
        make_documents(
            spark, texts, [None] * len(texts), score="mine", toxic="t", row="r"
        )
    ).collect()
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert all(
        0 <= row.score < 0.7 and (row.toxic, row.row) == ("t", "r") for row in rows[:-1]
    )
    assert rows[-1].score > 0.7


@pytest.mark.parametrize(
    "labels, expected",
    [([], 1 / 2), ([(0, 0), (0, 0), (1, None), (None, 1), (2, 0)], 1 / 4)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = make_documents(spark, ["one text", "another", None], toxic="ignored")
    model = toxicity.fit(
        docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    )
    assert [
        row.score for row in collect_sorted_by_id(model.score(docs))
    ] == pytest.approx([expected, expected, 0])
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    sample_dir = sample_root / "sf0.1"
    scored = queries.toxicity_scores(spark, str(sample_dir)).filter("held_out")
    rows = scored.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
