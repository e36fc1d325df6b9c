"""Exact threshold similarity join by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Names of lengths a and b with M matched characters share at least ``3M + 1 - (a + b)`` of their
padded bigrams, because each unmatched character breaks at most one of the ``M + 1`` bigrams. If each
name's bigrams are sorted by ascending frequency, the prefixes of two similar names must overlap.
Only names with overlapping prefixes are compared, and no pair that meets the threshold is missed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.similarity import similarity
from forecourt.functions.sql import names
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage_for_size_estimate, repartition_small_input, stage


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    block_cols: Sequence[str] = (),
    count_pairs: bool = True,
) -> DataFrame:
    """Return all pairs of names ``a`` and ``b`` in the same block whose ``score`` is at least ``threshold``.

    Both inputs must hold distinct rows of ``block_cols`` and a non-empty ``name``, and are read more than once.
    If ``right`` is None, ``left`` is self-joined with ``a < b``. ``count_pairs`` orders bigrams by frequency.
    Any fixed order gives the same result, so counting is not worth the cost when matching against few names.
    """
    indexed_df = left if right is None else right
    if count_pairs:
        index = BigramIndex(indexed_df, threshold, block_cols)
        postings = index.postings
        probes = (
            repartition_small_input(index.postings)
            if right is None
            else index.probes(left, threshold)
        )
    else:
        postings, probes = (
            _prefix_bigrams_reverse_alphabetical(df, threshold, block_cols)
            for df in (indexed_df, left)
        )
    return _scored(
        probes, postings, threshold, block_cols, each_once=right is None
    ).filter(col("score") >= threshold)


class BigramIndex:
    """Inverted index over distinct rows of ``block_cols`` and a non-empty ``name``, for thresholds >= ``lowest``."""

    def __init__(
        self, indexed_df: DataFrame, lowest: float, block_cols: Sequence[str] = ()
    ):
        self._block = block_cols
        self._frequencies = stage_for_size_estimate(
            _explode_bigrams(indexed_df)
            .groupBy("_pair")
            .agg(expr("count(*) AS _frequency"))
        )
        self.postings = stage(
            _prefix_bigrams_by_frequency(
                indexed_df, self._frequencies, lowest, block_cols
            )
        )

    def probes(self, query_df: DataFrame, threshold: float) -> DataFrame:
        return repartition_small_input(
            _prefix_bigrams_by_frequency(
                query_df, self._frequencies, threshold, self._block
            )
        )

    def candidates(self, query_df: DataFrame, threshold: float) -> DataFrame:
        """Return candidate pairs as the blocking columns, query name ``a``, indexed name ``b`` and ``score``.

        The result includes every pair that meets ``threshold`` and may include a few below it.
        """
        postings = self.postings.filter(f"_rank <= {_prefix_length_sql(threshold)}")
        return _scored(
            self.probes(query_df, threshold), postings, threshold, self._block
        )


def _scored(
    probes: DataFrame,
    index: DataFrame,
    threshold: float,
    block_cols: Sequence[str],
    each_once: bool = False,
) -> DataFrame:
    # Knowing both lengths gives a tighter overlap bound than assuming the shortest possible match.
    min_matched_chars = f"ceil({threshold / 2}D * (length_a + length_b) - 1e-9)"
    min_overlap = f"(3 * {min_matched_chars} + 1 - length_a - length_b)"
    candidate_filter = f"""
        {"a < b AND" if each_once else ""} {min_matched_chars} <= least(length_a, length_b)
        AND rank_a <= length_a + 2 - {min_overlap} AND rank_b <= length_b + 2 - {min_overlap}
        AND levenshtein(a, b) <= length_a + length_b - 2 * {min_matched_chars}
    """
    candidates = lookup_join(
        probes.toDF(*block_cols, "_pair", "a", "length_a", "rank_a"),
        index.toDF(*block_cols, "_pair", "b", "length_b", "rank_b"),
        [*block_cols, "_pair"],
        how="inner",
        where=candidate_filter,
    )
    return (
        candidates.select(*block_cols, "a", "b")
        .distinct()
        .withColumn("score", similarity("a", "b"))
    )


def _explode_bigrams(df: DataFrame) -> DataFrame:
    positions = df.selectExpr("*", "explode(sequence(1, length(name) + 1)) AS _start")
    return positions.selectExpr(
        "* EXCEPT (_start)", "substr(concat('^', name, '$'), _start, 2) AS _pair"
    )


def _prefix_bigrams_by_frequency(
    df: DataFrame, frequencies: DataFrame, threshold: float, block_cols: Sequence[str]
) -> DataFrame:
    """Return each name's prefix bigrams, ranked rarest first, as ``block_cols``, bigram, name, name length and rank."""
    rank_sql = f"row_number() OVER (PARTITION BY {names([*block_cols, 'name'])} ORDER BY _frequency, _pair)"
    ranked = lookup_join(_explode_bigrams(df), frequencies, ["_pair"]).withColumn(
        "_rank", expr(rank_sql)
    )
    prefix_bigrams = ranked.filter(
        f"_frequency IS NOT NULL AND _rank <= {_prefix_length_sql(threshold)}"
    )
    occurrences = prefix_bigrams.groupBy(*block_cols, "_pair", "name")
    return occurrences.agg(expr("length(name) AS _length"), expr("min(_rank) AS _rank"))


def _prefix_bigrams_reverse_alphabetical(
    df: DataFrame, threshold: float, block_cols: Sequence[str]
) -> DataFrame:
    """Like ``_prefix_bigrams_by_frequency``, but rank in reverse alphabetical order to avoid a shuffle."""
    bigrams_sql = "transform(sequence(1, length(name) + 1), start -> substr(concat('^', name, '$'), start, 2))"
    prefix_sql = f"posexplode(slice(sort_array({bigrams_sql}, false), 1, int({_prefix_length_sql(threshold)}))) AS (_index, _pair)"
    return df.selectExpr("*", prefix_sql).selectExpr(
        *block_cols, "_pair", "name", "length(name)", "_index + 1"
    )


def _prefix_length_sql(threshold: float) -> str:
    if not 2 / 3 < threshold <= 1:
        raise ValueError(
            "names need not share a letter pair at thresholds of 2/3 or less"
        )
    # The minimum bigram overlap between a name and its shortest possible match, minus one.
    suffix_length = (
        f"ceil({(3 * threshold - 2) / (2 - threshold)}D * length(name) - 1e-9)"
    )
    return f"length(name) + 1 - {suffix_length}"
