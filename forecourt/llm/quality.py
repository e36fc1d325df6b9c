"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

It minimises the non-negative PU risk of Kiryo et al. (NeurIPS 2017) with the squared loss:

    prior x E_P[(1 - f)^2] + max(0, E_U[f^2] - prior x E_P[f^2])

``f`` is a sum of piecewise linear functions of a text's style features, so the risk depends on the data
only through two small moment matrices. These are aggregated in a single pass over all documents, without
sampling. The class prior is the best-bin estimate of Garg et al. (NeurIPS 2021).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    when,
)

from forecourt.llm import repetition
from forecourt.llm.batches import (
    Words,
    normalize_words,
    offsets_to_segment_ids,
    apply_text_udf,
    segment_sums,
)
from forecourt.runtime import stage

N_FEATURES = 16
# Breakpoints of the piecewise linear functions in ``f``. All features are in [0, 1].
KNOTS = np.array([0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1])
N_WEIGHTS = 1 + N_FEATURES * (len(KNOTS) - 1)
# Bin width and upper bound of the density ratio histogram used to estimate the prior.
RATIO_STEP, RATIO_MAX = 0.01, 100
PRIOR_CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is high quality, to the output of ``add_features``.

        Null text and text without words score 0.
        """
        clipped = greatest(lit(0.0), least(_linear_predictor(self.weights), lit(1.0)))
        return features_df.withColumn(
            "score", when(col("features")[0] > 0, clipped).otherwise(0.0)
        )


def score_corpus(
    docs: DataFrame, trusted_df: DataFrame, ridge: float = 30.0
) -> DataFrame:
    """Fit a model on ``docs`` and return ``doc_id`` and ``score`` for each row. Texts are read only once.

    Null or empty text scores 0, and long text is not truncated. Duplicate rows all count towards the fit and get
    the same score. Other columns are dropped. Empty input gives empty output.
    """
    features_df = stage(add_features(docs).select("doc_id", "features"))
    return fit(features_df, trusted_df, ridge).score(features_df).drop("features")


def add_features(docs: DataFrame) -> DataFrame:
    """Add language-agnostic ``features`` for length, word shape and repetition, computed from the text alone."""
    return docs.withColumn(
        "features", apply_text_udf(_extract_features, "ARRAY<FLOAT>")
    )


def fit(
    features_df: DataFrame, trusted_df: DataFrame, ridge: float = 30.0
) -> QualityModel:
    """Fit a model using all rows as the unlabelled set and those with a ``doc_id`` in ``trusted_df`` as positives.

    The L2 penalty is ``ridge`` divided by the number of positives. Duplicate, null and unknown ids in
    ``trusted_df`` are ignored. If there are no positives, the prior and all scores are 0.
    """
    positive_ids_df = (
        trusted_df.select("doc_id").distinct().withColumn("positive", lit(True))
    )
    training_df = features_df.select("doc_id", "features").join(
        positive_ids_df, "doc_id", "left"
    )
    training_df = training_df.selectExpr("features", "positive IS NOT NULL AS positive")
    unlabelled_moments, positive_moments = _compute_second_moments(training_df)
    n_positive = positive_moments[0, 0]
    if not n_positive:
        return QualityModel(np.zeros(N_WEIGHTS), 0.0)
    unlabelled_moments = unlabelled_moments / unlabelled_moments[0, 0]
    positive_moments = positive_moments / n_positive
    penalty = np.diag([0] + [ridge / n_positive] * (N_WEIGHTS - 1))
    prior = _estimate_prior(
        training_df, np.linalg.solve(unlabelled_moments + penalty, positive_moments[0])
    )
    return QualityModel(
        minimise_risk(positive_moments, unlabelled_moments, prior, penalty), prior
    )


def minimise_risk(
    positive_moments: np.ndarray,
    unlabelled_moments: np.ndarray,
    prior: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk, given the second moments of the inputs.

    The first input must be the constant 1. max(0, r) is the maximum of m x r over m in [0, 1]. For a fixed m,
    the optimal weights solve a linear system, and their negative-class risk r decreases as m increases.
    Bisection therefore finds m, which is either 1 or the point where r crosses zero.
    """
    negative_moments = unlabelled_moments - prior * positive_moments
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        weights = np.linalg.solve(
            prior * positive_moments + mid * negative_moments + penalty,
            prior * positive_moments[0],
        )
        low, high = (
            (mid, high) if weights @ negative_moments @ weights >= 0 else (low, mid)
        )
    return weights


def _estimate_prior(training_df: DataFrame, ratio_weights: np.ndarray) -> float:
    """Estimate the class prior with best-bin estimation.

    Above a score that only positives reach, the fraction of unlabelled rows equals the prior times the
    fraction of positive rows.
    """
    density_ratio = greatest(
        lit(0.0), least(_linear_predictor(ratio_weights), lit(RATIO_MAX))
    )
    bins = (
        training_df.groupBy(floor(density_ratio / RATIO_STEP).alias("bin"))
        .agg(count("*"), count_if("positive"))
        .collect()
    )
    tail_counts = np.cumsum(
        [counts for _, *counts in sorted(bins, reverse=True)], axis=0
    )
    error_bound = sum(
        math.sqrt(math.log(4 / (1 - PRIOR_CONFIDENCE)) / (2 * n))
        for n in tail_counts[-1]
    )
    unlabelled_fractions, positive_fractions = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    best_bin = np.argmin((unlabelled_fractions + error_bound) / positive_fractions)
    return float(unlabelled_fractions[best_bin] / positive_fractions[best_bin])


def _compute_second_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of the design matrix rows, once over all rows and once over the positives."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * N_WEIGHTS, N_WEIGHTS))
        for batch in batches:
            design_matrix = _build_design_matrix(batch["features"])
            positives = design_matrix[batch["positive"].to_numpy(zero_copy_only=False)]
            sums += np.vstack(
                [design_matrix.T @ design_matrix, positives.T @ positives]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    cell_sums = (
        training_df.mapInArrow(aggregate_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), 2 * N_WEIGHTS**2
    )
    return totals.reshape(2, N_WEIGHTS, N_WEIGHTS)


def _linear_predictor(weights: np.ndarray) -> Column:
    def predict(features: pa.Array) -> pa.Array:
        return pa.array((_build_design_matrix(features) * weights).sum(axis=1))

    return arrow_udf(predict, "DOUBLE")("features")


def _build_design_matrix(features: pa.Array) -> np.ndarray:
    """Build a matrix with an intercept column and one ramp basis function per feature and knot interval."""
    values = features.flatten().to_numpy().reshape(-1, N_FEATURES, 1)
    ramps = np.clip((values - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return np.c_[np.ones(len(values)), ramps.reshape(-1, N_WEIGHTS - 1)]


def _extract_features(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    stats = repetition.compute_text_stats(texts, top_lengths=[2], dup_lengths=[5])
    n_words = np.maximum(stats["n_words"], 1)
    n_chars = np.maximum(stats["word_chars"], 1)
    normalized_vocab = normalize_words(words.vocabulary)
    normalized_lengths = pc.utf8_length(normalized_vocab).to_numpy()
    n_stripped_chars = pc.utf8_length(words.vocabulary).to_numpy() - normalized_lengths
    shape_masks = [
        pc.utf8_is_alpha(normalized_vocab),
        pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        & (normalized_lengths > 1),
        pc.utf8_is_title(words.vocabulary),
        pc.ends_with(words.vocabulary, "."),
        normalized_lengths == 0,
        (normalized_lengths > 0) & (normalized_lengths <= 3),
        n_stripped_chars > 1,
    ]
    text_word_keys = np.sort(
        offsets_to_segment_ids(words.offsets) * len(normalized_vocab) + words.codes
    )
    features = np.column_stack(
        [
            np.log1p(stats["n_words"]) / 12,
            stats["word_chars"] / n_words / 20,
            *(
                segment_sums(np.asarray(mask)[words.codes], words.offsets) / n_words
                for mask in shape_masks
            ),
            segment_sums(np.diff(text_word_keys, prepend=-1) == 0, words.offsets)
            / n_words,
            stats["n_symbols"] / n_words,
            stats["n_lines"] / n_words,
            stats["n_repeat_words"] / n_words,
            stats["dup_line_chars"] / n_chars,
            stats["top_2gram_chars"] / n_chars,
            stats["dup_5gram_chars"] / n_chars,
        ]
    )
    values = np.minimum(features, 1).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * N_FEATURES, values)
