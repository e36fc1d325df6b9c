"""Detect and redact PII with gradient-boosted trees over candidate spans.

Addresses and numbers that pass strict validation are always detected. Looser patterns generate additional,
overlapping candidates, which the trees score by format and context. Each score is compared with a per-kind
threshold calibrated on held-out examples. The trees are compiled to SQL conditions, so detection and
redaction run as a single projection in the JVM, without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod

from forecourt.llm.arrays import let, prefix_scan
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.pii_candidates import KINDS, candidate_spans_sql, validated_spans_sql
from forecourt.llm.pii_examples import generate_synthetic_examples
from forecourt.llm.rows import TEXT_EXPR, unnest_row, nest_row

THRESHOLDS = np.arange(1, 100) / 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the span classifier.

    At most ``max_candidates`` labelled candidates are sampled by text hash. One in every ``calibrate_on``
    texts is held out for threshold calibration, where a false negative costs ``miss_cost`` times as much
    as a false positive.
    """

    max_candidates: int = 100_000
    n_trees: int = 20
    depth: int = 5
    rate: float = 0.5
    calibrate_on: int = 4
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the detected PII ``spans``, sorted by ``start``. Offsets are in code points; ``end`` is exclusive.

        Each span has a ``kind``, a ``probability`` and a ``validated`` flag, set if it passed strict validation.
        Validated spans are always kept. Other spans are dropped if contained in a preceding span, with ties on
        ``start`` ordered longest first, then validated, then most probable. Null or empty text has no spans.

        Rows are processed independently, without truncation or deduplication. Empty input gives empty output.
        An existing column with the same name as an output column is replaced.
        """
        threshold_entries = ", ".join(
            f"'{kind}', {threshold}D" for kind, threshold in self.thresholds.items()
        )

        def sortable_spans_sql(spans: str, validated: str, probability: str) -> str:
            sort_keys = f"candidate.start, -candidate.end AS reach, NOT {validated} AS proposed, -({probability}) AS doubt"
            return (
                f"transform({spans}, candidate -> struct({sort_keys}, candidate.kind))"
            )

        validated_spans = sortable_spans_sql(
            validated_spans_sql(TEXT_EXPR), "true", "1D"
        )
        scored_spans = sortable_spans_sql(
            candidate_spans_sql(TEXT_EXPR),
            "false",
            self.trees.sql("candidate.features"),
        )
        accepted_spans = (
            f"filter({scored_spans}, s -> -s.doubt >= map({threshold_entries})[s.kind])"
        )
        pruned_spans = let(
            """transform(filter(spans, (s, i) -> NOT s.proposed OR i = 0 OR s.reach < reached[i - 1]), s ->
                struct(s.kind, s.start, -s.reach AS end, NOT s.proposed AS validated, -s.doubt AS probability))""",
            spans="ordered",
            reached=prefix_scan("spans.reach", "least({}, {})"),
        )
        spans_df = nest_row(
            docs,
            ordered=expr(f"sort_array(concat({validated_spans}, {accepted_spans}))"),
        )
        return unnest_row(spans_df, expr(pruned_spans).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with each PII span in ``text`` replaced by a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged under the first span's placeholder. Null text and text without spans are unchanged.
        """
        redacted_expr = let(
            """array_join(transform(hits, (s, i) -> IF(s.start < done[i], '',
                array_join(slice(chars, done[i] + 1, s.start - done[i]), '') || '[' || upper(s.kind) || ']')), '')
            || array_join(slice(chars, done[size(hits)] + 1, size(chars)), '')""",
            chars=f"split({TEXT_EXPR}, '')",
            done=prefix_scan("array_prepend(hits.end, 0)", "greatest({}, {})"),
        )
        output_expr = let(f"IF(size(hits) = 0, text, {redacted_expr})", hits="spans")
        return unnest_row(
            self.find(nest_row(docs, text=col("text"))), expr(output_expr).alias("text")
        )


def default_model(spark: SparkSession) -> PiiModel:
    """Train a model on synthetic examples. Prefer training on annotations from your own corpus if available."""
    return fit(generate_synthetic_examples(spark))


def fit(examples: DataFrame, config: TrainingConfig = TrainingConfig()) -> PiiModel:
    """Train on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``), treating null spans as empty.

    A candidate is labelled positive if it covers a ground-truth span of the same kind. Raises ``ValueError``
    unless the examples produce both positive and negative candidates.
    """
    label_expr = (
        "exists(spans, s -> s.kind = kind AND s.start >= start AND s.end <= end)"
    )
    rows = (
        examples.selectExpr(
            "spans",
            "xxhash64(text) AS draw",
            f"inline({candidate_spans_sql(TEXT_EXPR)})",
        )
        .selectExpr(
            "draw",
            "start",
            "kind",
            "features",
            f"coalesce({label_expr}, false) AS label",
        )
        .orderBy("draw", "start", "features")
        .limit(config.max_candidates)
        .groupBy("kind", "features", "label", pmod("draw", config.calibrate_on) == 0)
        .count()
        .collect()
    )
    if len({row.label for row in rows}) < 2:
        raise ValueError("the examples must give both right and wrong candidates")
    kinds, features, labels, held_out, counts = map(np.array, zip(*sorted(rows)))
    trees = BoostedTrees.fit(
        features, labels, counts * ~held_out, config.n_trees, config.depth, config.rate
    )

    # Break cost ties in favour of the threshold closest to 0.5.
    thresholds = np.array(
        sorted(THRESHOLDS, key=lambda threshold: abs(threshold - 0.5))
    )
    misclassified = (trees.probabilities(features) >= thresholds[:, None]) != labels
    costs = misclassified * counts * held_out * np.where(labels, config.miss_cost, 1)
    return PiiModel(
        trees,
        {
            kind: float(thresholds[costs[:, kinds == kind].sum(axis=1).argmin()])
            for kind in KINDS
        },
    )
