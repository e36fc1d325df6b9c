"""Group spelling variants in a corpus by mapping rare words to much more frequent words at edit distance 1."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, length

from forecourt.functions.sql import sql_literal
from forecourt.llm.count_trie import WORDS_PER_TASK, find_one_edit_pairs
from forecourt.llm.rows import TEXT_EXPR
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage, stage_observed

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for grouping spelling variants.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are considered. A neighbour
    qualifies as a word's preferred form if it is at least ``ratio`` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    ratio: int = 5
    task_words: int = WORDS_PER_TASK

    def __post_init__(self):
        if min(self.min_length, self.min_count, self.task_words) < 1 or self.ratio <= 1:
            raise ValueError(
                "the ratio must be above 1, so that forms lead somewhere, and the rest positive"
            )


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every match of ``pattern`` in the full text.

    Null and empty texts produce no rows. Input rows are not deduplicated, and other columns are dropped.
    """
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    matches = docs.selectExpr(
        "doc_id",
        f"explode(regexp_extract_all({TEXT_EXPR}, {sql_literal(pattern)}, 0)) AS run",
    )
    return matches.selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word",
    )


def group_variants(
    words: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return one row per distinct ``word`` in ``words`` that meets the length and frequency thresholds.

    ``n`` is the word's occurrence count, and ``n_near`` is its number of neighbours at edit distance 1 (one code point
    inserted, deleted or substituted). ``form`` is the most frequent neighbour, with ties broken by code-point order,
    and ``form_n`` is its count; both are null if no neighbour meets the frequency ratio. ``root`` is the word reached
    by following ``form`` transitively.

    Null words and other columns are ignored. There is no maximum word length, and empty input produces empty output.
    """
    eligible_words = words.filter(length("word") >= config.min_length)
    word_counts = (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= config.min_count)
    )
    vocabulary, metrics = stage_observed(
        word_counts, spread="coalesce(max(n) / min(n), 1D)"
    )

    symmetric_pairs_expr = (
        "inline(array(struct(a AS own, b AS other), struct(b AS own, a AS other)))"
    )
    neighbours = find_one_edit_pairs(vocabulary, config.task_words).selectExpr(
        symmetric_pairs_expr
    )
    meets_ratio = f"other.n >= {config.ratio} * n"
    word_forms = stage(
        neighbours.select("own.*", "other")
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            count("other").alias("n_near"),
            expr(
                f"min_by(other, IF({meets_ratio}, struct(-other.n, other.word), NULL)) AS best"
            ),
        )
        .selectExpr("word", "best.word AS form", "n", "n_near", "best.n AS form_n")
    )
    max_depth = math.ceil(math.log(metrics["spread"], config.ratio))
    roots = _resolve_roots(
        word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"),
        max_depth,
    )
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(pointers: DataFrame, max_depth: int) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping, which doubles the distance covered on every iteration."""
    for _ in range(max(max_depth - 1, 0).bit_length()):
        next_hops = lookup_join(pointers, pointers.toDF("root", "further"), ["root"])
        pointers = stage(
            next_hops.selectExpr("word", "coalesce(further, root) AS root")
        )
    return pointers
