import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import quality, queries, repetition
from tests.llm.corpus import (
    ODD_TEXTS,
    normalize_word,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    split_words,
    training_labels,
)


def example(n: int) -> str:
    """Generate random prose, deliberately corrupting three out of every ten examples."""
    words = random_prose(n, 60 + n % 90).split()
    corrupted = {
        0: "$$$ ".join(words),
        1: " ".join(words[:5] * 20),
        2: " | ".join(words).upper(),
    }
    return corrupted.get(n % 10, " ".join(words))


def reference_features(text: str) -> list[float]:
    """Compute reference features word by word. Repetition counts have a separate brute-force test."""
    words = split_words(text)
    n_words = max(len(words), 1)
    n_chars = sum(map(len, words))
    counts = {
        key: n[0]
        for key, n in repetition.compute_text_stats(
            pa.array([text]), top_lengths=[2], dup_lengths=[5]
        ).items()
    }
    word_shapes = [
        (
            b.isalpha(),
            w.isupper() and len(b) > 1,
            w.istitle(),
            w[-1] == ".",
            not b,
            0 < len(b) < 4,
            len(w) > len(b) + 1,
        )
        for w, b in zip(words, map(normalize_word, words))
    ]
    features = [
        np.log1p(len(words)) / 12,
        n_chars / n_words / 20,
        *(sum(shape[i] for shape in word_shapes) / n_words for i in range(7)),
        (len(words) - len(set(words))) / n_words,
        *(counts[key] / n_words for key in ("n_symbols", "n_lines", "n_repeat_words")),
        *(
            counts[key] / max(n_chars, 1)
            for key in ("dup_line_chars", "top_2gram_chars", "dup_5gram_chars")
        ),
    ]
    return [
        1,
        *(
            np.interp(x, bounds, [0, 1])
            for x in features
            for bounds in zip(quality.KNOTS, quality.KNOTS[1:])
        ),
    ]


def test_query_matches_reference_trained_without_held_out_labels(
    spark, corpus_dir, corpus_texts
):
    labels = training_labels(corpus_dir, "quality")
    features = np.array([*map(reference_features, corpus_texts.values())])
    positives = features[[labels.get(doc_id) == 1 for doc_id in corpus_texts]]
    moments = [rows.T @ rows / len(rows) for rows in (positives, features)]
    penalty = np.eye(145) * 30 / len(positives)
    penalty[0, 0] = 0
    ratio_weights = np.linalg.solve(moments[1] + penalty, positives.mean(axis=0))
    positive_bins, all_bins = (
        np.floor(np.clip(rows @ ratio_weights, 0, 100) / 0.01)
        for rows in (positives, features)
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / 2 / len(rows)) for rows in (positives, features)
    )
    threshold = min(
        positive_bins,
        key=lambda t: (np.mean(all_bins >= t) + confidence_margin)
        / np.mean(positive_bins >= t),
    )
    weights = quality.minimise_risk(
        *moments,
        np.mean(all_bins >= threshold) / np.mean(positive_bins >= threshold),
        penalty,
    )
    expected = dict(
        zip(corpus_texts, np.clip(features @ weights, 0, 1) * (features[:, 1] > 0))
    )
    actual = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-5)


def test_prior_and_classes_are_recovered_without_negative_labels(spark):
    features_df = quality.add_features(
        make_documents(spark, list(map(example, range(3000))))
    )
    model = quality.fit(
        features_df, spark.range(1000).filter("id % 10 > 2").toDF("doc_id")
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)
    rows = model.score(features_df).filter("doc_id >= 1000").collect()
    assert all((row.score >= 0.5) == (row.doc_id % 10 > 2) for row in rows)


@pytest.mark.parametrize("prior", [0.3, 0.95])
def test_weights_minimise_non_negative_risk(prior):
    rng = np.random.default_rng(1)
    positive, unlabelled = (
        np.c_[np.ones(n), rng.normal(mean, 1, (n, 4))]
        for n, mean in ((30, 1), (200, 0))
    )
    penalty = 0.01 * np.eye(5)

    def risk(w: np.ndarray) -> float:
        negative_risk = np.mean((unlabelled @ w) ** 2) - prior * np.mean(
            (positive @ w) ** 2
        )
        return (
            prior * np.mean((1 - positive @ w) ** 2)
            + max(0, negative_risk)
            + w @ penalty @ w
        )

    weights = quality.minimise_risk(
        positive.T @ positive / 30, unlabelled.T @ unlabelled / 200, prior, penalty
    )
    assert risk(weights) <= min(
        risk(weights + perturbation) for perturbation in rng.normal(0, 0.01, (500, 5))
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    texts = [
        *ODD_TEXTS,
        random_prose(1, 200_000),
        *map(example, range(50)),
        example(49),
        example(49),
    ]
    docs = make_documents(
        spark, texts, [*range(61), 60, None], features="f", positive="p", score="s"
    )
    positive_ids = spark.createDataFrame(
        [(n,) for n in (None, 14, 14, 15, 16, 60, 999)], "doc_id BIGINT"
    )
    scores = [
        row.score
        for row in collect_sorted_by_id(quality.score_corpus(docs, positive_ids))
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0, 0, 0] and len(set(scores[-3:])) == 1
    assert {
        row.score for row in quality.score_corpus(docs, positive_ids.limit(0)).collect()
    } == {0}
    assert quality.score_corpus(make_documents(spark, []), positive_ids).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    scored_df = queries.quality_scores(spark, str(data_dir)).filter("held_out")
    rows = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.quality]) > 0.98
    assert np.mean([row.predicted for row in rows if not row.quality]) < 0.05
