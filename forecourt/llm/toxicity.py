"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

A text's margin is its per-token log-likelihood ratio between the toxic and non-toxic models.
Toxic examples are scarce, so most count differences between the classes are noise. Per-class counts are
therefore used only for n-grams with a statistically significant difference. For all others, including
every rare expression, both models fall back on counts pooled across the classes.

Each word is tokenized into a stem and a suffix. A known insult then forms a bigram, and its stem alone still
identifies inflections that were not seen in training.

Counting, discounting and calibration run in Spark over all labelled texts. Tasks keep the most frequent n-grams in
memory. In a larger model the remainder stay in tables and are looked up with joins, which gives the same scores.
"""

import math
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, exp, expr, when

from forecourt.llm.batches import (
    Words,
    normalize_words,
    hash_strings,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    to_struct_array,
    iter_text_slices,
)
from forecourt.llm.boosting import sigmoid
from forecourt.llm.rows import TEXT_EXPR, unnest_row, with_struct_fields, nest_row
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import coalesce_if_tiny, stage, stage_observed, staging_scope

STEM_CHARS = 4
# Tokens are 31-bit hashes so that a bigram fits in one BIGINT. Zero is the start-of-text token.
TOKEN_BITS = 31
TOKEN_MASK = 2**TOKEN_BITS - 1
# The tokens that precede a bigram in toxic text are hashed into a bitset of this size.
SETTING_BITS = 63
CONTEXT = f"shiftright(gram, {TOKEN_BITS}) AS context"
TOKEN = f"gram & {TOKEN_MASK} AS token"
# Class labels, also used as column suffixes: 0 is non-toxic and 1 is toxic.
CLASSES = (0, 1)
OWN, BACKOFF = (
    [f"{prefix}_{label}" for label in CLASSES] for prefix in ("own", "backoff")
)
# Maximum number of labels to broadcast. Above this, the join shuffles the texts.
BROADCAST_LABELS = 3_000_000
# Maximum size, in 64-bit words, of the Bloom filter for n-grams that are not kept in memory.
MARK_WORDS = 1 << 22


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the models.

    An n-gram is distinctive if it is more than ``lift`` times as frequent in toxic text, with a G-test statistic of at
    least ``evidence``. Any bigram containing a distinctive token is also distinctive. The model keeps every token and
    every bigram that occurs in at least ``min_count`` examples; the probability mass of pruned bigrams goes to the
    backoff. Each task keeps at most ``held_ngrams`` n-grams per order, which bounds memory without affecting scores.
    """

    min_count: int = 3
    discount: float = 0.75
    lift: float = 4.0
    evidence: float = 6.0
    held_ngrams: int = 2_000_000


@dataclass(frozen=True)
class Order:
    """In-memory parameters of both models for one n-gram order.

    P(token | context) = ``own`` + ``backoff`` * the lower-order probability.

    Both arrays have one column per class (non-toxic first) and a final default row for missing entries. ``marks`` is a
    single-hash Bloom filter of the model's n-grams that are not in ``grams``.
    """

    grams: pd.Index
    own: np.ndarray
    backoff: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, in_memory: pa.Table, contexts: pa.Table, marks: np.ndarray) -> "Order":
        probs = np.zeros((len(in_memory) + 1, len(CLASSES)))
        backoff = np.ones((len(contexts) + 1, len(CLASSES)))
        for label in CLASSES:
            probs[:-1, label], backoff[:-1, label] = (
                in_memory[OWN[label]].to_numpy(),
                contexts[BACKOFF[label]].to_numpy(),
            )
        return cls(
            pd.Index(in_memory["gram"].to_numpy(), np.int64, copy=True),
            probs,
            backoff,
            marks,
        )

    def may_lack(self, grams: np.ndarray) -> np.ndarray:
        """Flag the ``grams`` stored only in the model's full table. Unknown n-grams can be false positives."""
        if not len(self.marks):
            return np.zeros(len(grams), bool)
        word_index, bit_index = np.divmod(grams % (64 * len(self.marks) - 1), 64)
        needs_lookup = (self.marks[word_index] >> bit_index & 1).astype(bool)
        needs_lookup[needs_lookup] = self.grams.get_indexer(grams[needs_lookup]) < 0
        return needs_lookup


@dataclass(frozen=True)
class ToxicityModel:
    unigrams: Order
    bigrams: Order
    n_token_types: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score``, the calibrated probability (0 to 1) that the text is toxic.

        Both are 0 for null texts and texts with no words.

        Rows are scored independently, without truncation or deduplication, and empty input produces empty output.
        Existing columns with either name are overwritten.
        """
        return with_struct_fields(
            docs, apply_text_udf(self._score, "margin DOUBLE, score DOUBLE")
        )

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | context) under the non-toxic and toxic models.

        The result is valid only for n-grams that ``may_lack`` does not flag in either order.
        """
        get_unigram_indices = self.unigrams.grams.get_indexer
        unigram_probs = self.unigrams.own + self.unigrams.backoff[0] / (
            self.n_token_types + 1
        )
        bigram_probs = self.bigrams.own.take(
            self.bigrams.grams.get_indexer(contexts << TOKEN_BITS | tokens), axis=0
        )
        return bigram_probs + self.bigrams.backoff.take(
            get_unigram_indices(contexts), axis=0
        ) * unigram_probs.take(get_unigram_indices(tokens), axis=0)

    def _score(self, texts: pa.Array) -> pa.Array:
        contexts, tokens, offsets = extract_bigrams(texts)
        p_non_toxic, p_toxic = self.probabilities(contexts, tokens).T
        lengths = np.diff(offsets)
        margin = np.bincount(
            offsets_to_segment_ids(offsets), np.log(p_toxic / p_non_toxic), len(texts)
        ) / np.maximum(lengths, 1)
        return to_struct_array(
            margin=margin,
            score=sigmoid(self.slope * margin + self.intercept) * (lengths > 0),
        )

    def _held_part(self, texts: pa.Array) -> pa.Array:
        """Sum the log-ratios computable in memory as ``total``, and list bigrams needing a table lookup as ``open``."""
        contexts, tokens, offsets = extract_bigrams(texts)
        grams = contexts << TOKEN_BITS | tokens
        needs_lookup = (
            self.bigrams.may_lack(grams)
            | self.unigrams.may_lack(contexts)
            | self.unigrams.may_lack(tokens)
        )
        p_non_toxic, p_toxic = self.probabilities(contexts, tokens).T
        return to_struct_array(
            total=np.bincount(
                offsets_to_segment_ids(offsets),
                np.log(p_toxic / p_non_toxic) * ~needs_lookup,
                len(texts),
            ).astype(float),
            n_tokens=np.diff(offsets),
            open=pa.ListArray.from_arrays(
                sizes_to_offsets(needs_lookup)[offsets], grams[needs_lookup]
            ),
        )


@dataclass(frozen=True, kw_only=True)
class LargeToxicityModel(ToxicityModel):
    """A model only partly kept in task memory. The remaining n-grams are looked up by joining the full tables."""

    all_tokens: DataFrame
    all_bigrams: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        in_memory_model = ToxicityModel(self.unigrams, self.bigrams, self.n_token_types)
        digest = expr(f"unhex(sha2({TEXT_EXPR}, 256))")
        partial_score_col = apply_text_udf(
            in_memory_model._held_part,
            "total DOUBLE, n_tokens BIGINT, open ARRAY<BIGINT>",
        )
        partial_scores = docs.select(
            digest.alias("digest"), partial_score_col.alias("part")
        )
        partial_scores = stage(
            partial_scores.selectExpr(
                "digest", "part.*", "monotonically_increasing_id() AS row_no"
            )
        )
        unresolved = partial_scores.selectExpr("row_no", "explode(open) AS gram")
        resolved = lookup_join(
            unresolved,
            self._log_ratios(stage(unresolved.select("gram").distinct())),
            ["gram"],
            "inner",
        )
        margins = (
            partial_scores.join(
                resolved.groupBy("row_no").agg(F.sum("ratio").alias("joined")),
                "row_no",
                "left",
            )
            .selectExpr(
                "digest",
                "n_tokens",
                "(total + coalesce(joined, 0)) / greatest(n_tokens, 1) AS margin",
            )
            .dropDuplicates(["digest"])
        )
        probability = 1 / (1 + exp(-(col("margin") * self.slope + self.intercept)))
        scored = lookup_join(
            nest_row(docs, digest=digest), margins, ["digest"], keys_like=partial_scores
        )
        return unnest_row(
            scored,
            "margin",
            when(col("n_tokens") > 0, probability).otherwise(0.0).alias("score"),
        )

    def _log_ratios(self, grams: DataFrame) -> DataFrame:
        """Compute the toxic to non-toxic log-probability ``ratio`` of each ``gram`` from the full tables."""
        joined = keys = grams.selectExpr("gram", CONTEXT, TOKEN)
        for table in (
            self.all_bigrams.select("gram", *OWN),
            self.all_tokens.selectExpr("gram AS context", *BACKOFF),
            self.all_tokens.selectExpr(
                "gram AS token", *(f"own_{label} AS alone_{label}" for label in CLASSES)
            ),
        ):
            joined = lookup_join(joined, table, table.columns[:1], keys_like=keys)
        p_non_toxic, p_toxic = (
            f"coalesce(own_{label}, 0) + coalesce(backoff_{label}, 1) * (coalesce(alone_{label}, 0) + {p_unknown}D)"
            for label, p_unknown in enumerate(
                self.unigrams.backoff[0] / (self.n_token_types + 1)
            )
        )
        return stage(
            joined.selectExpr("gram", f"ln(({p_toxic}) / ({p_non_toxic})) AS ratio")
        )


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on all documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. With fewer than two
    classes, every text gets the same score: the smoothed fraction of toxic examples.

    Rows that share a labelled id count as separate examples.
    """
    # Stage a large model's tables in the caller's scope so that they outlive the staging scope below.
    stage_in_caller_scope = partial(copy_context().run, stage)
    with staging_scope():
        doc_labels, metrics = stage_observed(
            labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(expr("max(CAST(CAST(toxic AS BOOLEAN) AS INT)) AS toxic")),
            n_labels="count(*)",
        )
        texts = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text")
        if metrics["n_labels"] <= BROADCAST_LABELS:
            examples = texts.join(broadcast(doc_labels), "doc_id").drop("doc_id")
        else:
            examples = stage(
                lookup_join(texts, doc_labels, ["doc_id"], "inner").drop("doc_id")
            )
        model = _fit_language_models(examples, config, stage_in_caller_scope)
        pa.default_memory_pool().release_unused()
        slope, intercept = _fit_platt_scaling(
            model.score(examples).select("margin", "toxic")
        )
    return replace(model, slope=slope, intercept=intercept)


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the contexts (preceding tokens) and tokens, flattened across all texts, and the offset of each text."""
    words = Words.of(texts)
    normalized = normalize_words(words.vocabulary)
    parts = [
        pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS),
        pc.utf8_replace_slice(normalized, 0, STEM_CHARS, " "),
    ]
    hashes = np.column_stack(
        [(hash_strings(part) % TOKEN_MASK).astype(np.int64) + 1 for part in parts]
    )
    hashes *= pc.utf8_length(normalized).to_numpy()[:, None] > [0, STEM_CHARS]
    padded_tokens = hashes.take(words.codes, axis=0).ravel()
    tokens = padded_tokens[padded_tokens > 0]
    offsets = sizes_to_offsets(padded_tokens > 0)[2 * words.offsets]
    contexts = np.append(0, tokens)
    contexts[offsets] = 0
    return contexts[:-1], tokens, offsets


def _fit_language_models(
    examples: DataFrame, config: TrainingConfig, keep: Callable[[DataFrame], DataFrame]
) -> ToxicityModel:
    bigram_counts, metrics = stage_observed(
        examples.mapInArrow(
            _count_bigrams, "gram BIGINT, seen BIGINT, toxic BIGINT, settings BIGINT"
        )
        .groupBy("gram")
        .agg(
            F.sum("seen").alias("seen"),
            F.sum("toxic").alias("toxic"),
            bit_or("settings").alias("settings"),
        ),
        n_types="count(*)",
        toxic_share="coalesce(sum(toxic) / sum(seen), 0D)",
    )
    # Kneser-Ney continuation counts: a token counts once per distinct context. That count is split between the
    # classes in proportion to the bigram's class counts, so duplicate texts do not inflate it.
    role_structs = f"struct(gram & {TOKEN_MASK}, 1L, toxic / seen, 0L), struct(shiftright(gram, {TOKEN_BITS}), 0L, 0D, +seen)"
    unigram_counts = (
        bigram_counts.selectExpr(
            f"inline(array({role_structs})) AS (gram, seen, toxic, as_context)"
        )
        .groupBy("gram")
        .agg(
            *(F.sum(column).alias(column) for column in ("seen", "toxic", "as_context"))
        )
    )
    n_bigram_types = metrics["n_types"]
    toxic_share = metrics["toxic_share"]

    # Duplicate toxic texts must not inflate significance either: count a bigram once per distinct preceding token,
    # unless the bitset is too saturated to distinguish them.
    effective_count = f"IF(4 * bit_count(settings) > 3 * {SETTING_BITS}, toxic, least(toxic, bit_count(settings)))"
    unigrams = stage(
        unigram_counts.selectExpr(
            "*", f"{_is_distinctive('toxic', toxic_share, config)} AS distinctive"
        )
    )
    distinctive_tokens = stage(
        unigrams.where("distinctive").selectExpr("gram", "true AS marked")
    )
    bigrams = (
        coalesce_if_tiny(bigram_counts)
        .where(col("seen") >= config.min_count)
        .selectExpr(
            "gram",
            CONTEXT,
            TOKEN,
            "seen",
            "toxic",
            f"{_is_distinctive(effective_count, toxic_share, config)} AS distinctive",
        )
    )
    for join_key in ("context", "token"):
        bigrams = lookup_join(
            bigrams, distinctive_tokens.toDF(join_key, "marked"), [join_key]
        )
        bigrams = bigrams.withColumn(
            "distinctive", expr("distinctive OR marked IS NOT NULL")
        ).drop("marked")

    discount_counts = partial(
        _apply_discounting, toxic_share=toxic_share, discount=config.discount
    )
    # When decoded as a bigram key, every unigram has context 0.
    unigram_totals = examples.sparkSession.range(1).selectExpr(
        "id AS context", f"{n_bigram_types}L AS total"
    )
    unigram_probs, unigram_backoff = discount_counts(
        coalesce_if_tiny(unigrams).selectExpr("*", CONTEXT), unigram_totals
    )
    bigram_probs, bigram_backoff = discount_counts(
        bigrams, unigrams.selectExpr("gram AS context", "as_context AS total")
    )
    tokens = unigram_probs.join(
        bigram_backoff.withColumnRenamed("context", "gram"), "gram", "left"
    ).fillna(1.0, BACKOFF)
    tokens = tokens.selectExpr(
        "gram", "greatest(seen, as_context) AS seen", *OWN, *BACKOFF
    )
    unigram_store = _Stored.of(tokens, config.held_ngrams)
    bigram_store = _Stored.of(
        bigram_probs.select("gram", "seen", *OWN), config.held_ngrams
    )
    lower_order = Order.of(
        unigram_store.held, unigram_backoff.toArrow(), unigram_store.marks
    )
    higher_order = Order.of(bigram_store.held, unigram_store.held, bigram_store.marks)
    if max(unigram_store.n_grams, bigram_store.n_grams) <= config.held_ngrams:
        return ToxicityModel(lower_order, higher_order, unigram_store.n_grams)
    tables = {
        "all_tokens": keep(unigram_store.table),
        "all_bigrams": keep(bigram_store.table),
    }
    return LargeToxicityModel(
        lower_order, higher_order, unigram_store.n_grams, **tables
    )


def _apply_discounting(
    grams: DataFrame, totals: DataFrame, toxic_share: float, discount: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``grams`` with discounted probabilities (``OWN``), and the ``BACKOFF`` weights of their contexts.

    ``grams`` must have ``context``, ``seen``, ``toxic`` and ``distinctive``; ``totals`` gives each context's ``total``.
    """
    # Scale each class's counts to the size of the full corpus so that they are comparable with the pooled counts.
    class_counts = (
        f"try_divide(seen - toxic, {1 - toxic_share}D)",
        f"try_divide(toxic, {toxic_share}D)",
    )
    counts = {
        label: f"IF(distinctive, {class_counts[label]}, seen)" for label in CLASSES
    } | {"shared": "seen"}
    sums = grams.groupBy("context").agg(
        *(expr(f"sum({count}) AS count_{suffix}") for suffix, count in counts.items()),
        *(
            expr(f"sum(greatest({count} - {discount}D, 0)) AS kept_{suffix}")
            for suffix, count in counts.items()
        ),
    )
    context_exprs, prob_exprs = [], []
    for label in CLASSES:
        # Fall back on the pooled counts for contexts never observed in this class.
        is_observed = f"count_{label} > 0"
        total = f"(total + IF({is_observed}, count_{label} - count_shared, 0))"
        backoff = f"1 - IF({is_observed}, kept_{label}, kept_shared) / {total}"
        context_exprs += [
            f"{is_observed} AS met_{label}",
            f"{total} AS total_{label}",
            f"{backoff} AS backoff_{label}",
        ]
        prob_exprs.append(
            f"greatest(IF(met_{label}, {counts[label]}, seen) - {discount}D, 0) / total_{label} AS own_{label}"
        )
    contexts = stage(sums.join(totals, "context").selectExpr("context", *context_exprs))
    probs = lookup_join(grams, contexts, ["context"], "inner").selectExpr(
        *grams.columns, *prob_exprs
    )
    return probs, contexts.select("context", *BACKOFF)


@dataclass(frozen=True)
class _Stored:
    """Storage for one n-gram order.

    ``table`` has all ``n_grams`` rows, ``held`` is the in-memory subset, and ``marks`` is a Bloom filter of the rest.
    """

    table: DataFrame
    n_grams: int
    held: pa.Table
    marks: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame, limit: int) -> "_Stored":
        """Stage ``grams`` and collect up to ``limit`` of the most frequent (by ``seen``) into memory."""
        table, metrics = stage_observed(grams, n_grams="count(*)")
        top_grams = table
        bloom_filter = np.zeros(0, np.int64)
        if metrics["n_grams"] > limit:
            frequencies, sizes = zip(
                *sorted(table.groupBy("seen").count().collect(), reverse=True)
            )
            cutoff = next(
                i for i, n_grams in enumerate(accumulate(sizes)) if n_grams > limit
            )
            top_grams = table.where(f"seen > {frequencies[cutoff]}")
            bloom_filter = np.zeros(min(sum(sizes[cutoff:]), MARK_WORDS), np.int64)
            bit_positions = table.where(f"seen <= {frequencies[cutoff]}").selectExpr(
                f"gram % {64 * len(bloom_filter) - 1} AS place"
            )
            bits = expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
            filter_words = (
                bit_positions.groupBy(expr("place DIV 64 AS word")).agg(bits).toArrow()
            )
            bloom_filter[filter_words["word"].to_numpy()] = filter_words[
                "bits"
            ].to_numpy()
        return cls(
            table, metrics["n_grams"], top_grams.drop("seen").toArrow(), bloom_filter
        )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (``seen``) per bigram. Repeats within one text count once."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                [batch["text"].filter(pc.equal(batch["toxic"], label))]
            ):
                contexts, tokens, offsets = extract_bigrams(texts)
                codes, grams = pd.factorize(contexts << TOKEN_BITS | tokens)
                doc_freq = np.bincount(
                    pd.unique(codes * len(texts) + offsets_to_segment_ids(offsets))
                    // len(texts)
                )
                predecessor_bits = np.zeros(len(grams), np.int64)
                if label:
                    np.bitwise_or.at(
                        predecessor_bits,
                        codes,
                        1 << np.roll(contexts, 1) * (contexts > 0) % SETTING_BITS,
                    )
                yield pa.record_batch(
                    {
                        "gram": grams,
                        "seen": doc_freq,
                        "toxic": doc_freq * label,
                        "settings": predecessor_bits,
                    }
                )


def _is_distinctive(
    toxic_count: str, toxic_share: float, config: TrainingConfig
) -> str:
    """Build a SQL predicate that applies a G-test for over-representation of an n-gram in toxic text."""
    if not 0 < toxic_share < 1:
        return "false"
    expected_share = (
        config.lift * toxic_share / (1 - toxic_share + config.lift * toxic_share)
    )
    total = f"({toxic_count} + seen - toxic)"
    cells = ((toxic_count, expected_share), ("(seen - toxic)", 1 - expected_share))
    g_statistic = " + ".join(
        f"IF({count} > 0, 2 * {count} * ln({count} / {total} / {share}D), 0D)"
        for count, share in cells
    )
    return f"{toxic_count} > {total} * {expected_share}D AND {g_statistic} >= {config.evidence}"


def _fit_platt_scaling(examples: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method with backtracking line search.

    Each loss evaluation runs one aggregation over the ``margin`` and ``toxic`` columns of all examples.
    """
    examples, metrics = stage_observed(
        examples, n_toxic="count_if(toxic = 1)", n_ordinary="count_if(toxic = 0)"
    )
    n_toxic = metrics["n_toxic"]
    n_non_toxic = metrics["n_ordinary"]
    target = expr(
        f"IF(toxic = 1, {(n_toxic + 1) / (n_toxic + 2)}D, {1 / (n_non_toxic + 2)}D)"
    )
    examples = coalesce_if_tiny(examples).withColumn("target", target)
    terms = (
        "greatest(logit, 0) + log1p(exp(-abs(logit))) - target * logit",
        *(f"(target - chance) * {factor}" for factor in ("margin", "1")),
        *(
            f"chance * (1 - chance) * {factor}"
            for factor in ("margin * margin", "margin", "margin", "1")
        ),
    )

    def evaluate_loss(candidate: np.ndarray) -> tuple[float, list[float], np.ndarray]:
        """Return the loss, negative gradient and Hessian at ``candidate``."""
        slope, intercept = candidate.tolist()
        predictions = examples.withColumn("logit", col("margin") * slope + intercept)
        predictions = predictions.withColumn("chance", expr("1 / (1 + exp(-logit))"))
        loss, *sums = predictions.selectExpr(
            *(f"coalesce(sum({term}), 0D)" for term in terms)
        ).first()
        return loss, sums[:2], np.reshape(sums[2:], (2, 2)) + 1e-9 * np.eye(2)

    weights = np.array([0.0, math.log((n_toxic + 1) / (n_non_toxic + 1))])
    evaluation = evaluate_loss(weights)
    for _ in range(50):
        loss, neg_gradient, hessian = evaluation
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() < 1e-8:
            break
        # Allow a small tolerance: task completion order is nondeterministic, so floating-point sums can vary slightly.
        while (evaluation := evaluate_loss(weights + step))[0] > loss * (1 + 1e-9):
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])
