"""Exact top-1 similarity join. Probes with an exact match among their candidates skip Python scoring.

If every candidate block fits in one chunk, each probe is joined to its whole block. Larger blocks are searched in
steps, and a probe is excluded from later steps once its best score is final:

1. Query an inverted bigram index at decreasing thresholds. The index has no false negatives, so a probe with a
   match at or above the threshold is resolved. Most misspellings are resolved here after only a few comparisons.
2. Score the remaining probes against the chunks of same-length names to get an initial score.
3. Search the other chunks, pruning those whose name length and characters cannot reach that score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forecourt.functions.similarity import closest_in_pack
from forecourt.functions.sql import name
from forecourt.operators.lookup import join_group_statistics, lookup_join
from forecourt.operators.similarity_join import BigramIndex
from forecourt.runtime import (
    coalesce_if_tiny,
    stage_for_size_estimate,
    source_bytes,
    repartition_small_input,
    stage,
    stage_observed,
)

CHUNK_SIZE = 256
# Before chunking, names with the same block and length are hashed into shards of at most roughly this size.
SHARD_BYTES = 4 << 20
THRESHOLDS = (0.9, 0.8, 0.7)
# Characters used in normalized keys. Each has its own bit in a letter mask; all other characters share one bit.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 "
# Prevents floating-point rounding from pruning a tied candidate.
EPSILON = 1e-9


def nearest(
    probes: DataFrame,
    column: str,
    candidates: DataFrame,
    block: Sequence[str] = (),
    where: str = "true",
    up_to: str | None = None,
    pack_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Match each distinct row of ``probes`` to the candidate whose ``name`` is most similar to its ``column``.

    Names must be keys normalized by ``functions.keys``. Candidates must match the probe on the blocking keys
    ``block``, satisfy ``where`` (a SQL predicate that may use any of their other columns), and have a ``label`` no
    greater than the probe's ``up_to`` column. Additional candidate columns require a ``block``. The result adds
    ``nearest`` (ties go to the smallest label) and ``similarity``; both are null for a probe without candidates.
    """
    group_cols = [c for c in candidates.columns if c not in ("name", "label")]
    if group_cols and not block:
        raise ValueError("candidates with further columns need a block")
    names = stage_for_size_estimate(
        coalesce_if_tiny(candidates)
        .groupBy(*group_cols, "name")
        .agg(expr("min(label) AS label"))
    )
    block_stats = names.groupBy(*block).agg(
        expr("count(*) AS n"), expr("max(length(name)) AS longest")
    )
    max_block_size, max_length = block_stats.selectExpr(
        "coalesce(max(n), 0)", "greatest(max(longest), 1)"
    ).first()

    search = _NearestMatchSearch(
        list(map(name, probes.columns)),
        column,
        names,
        list(block),
        group_cols,
        where,
        up_to,
    )
    if block and max_block_size <= pack_size:
        matches = search.in_whole_blocks(probes.distinct())
    else:
        matches = search.in_steps(
            probes.distinct(),
            THRESHOLDS if max_block_size > pack_size else (),
            pack_size,
            max_length,
        )
    return matches.selectExpr(
        *search.own, "_best.label AS nearest", "abs(_best.loss) AS similarity"
    )


@dataclass(frozen=True)
class _NearestMatchSearch:
    """Top-1 search. A match has the probe columns (``own``) and ``_best``, a struct that sorts best match first."""

    own: list[str]
    column: str
    names: DataFrame
    block: list[str]
    group: list[str]
    where: str
    up_to: str | None

    def in_whole_blocks(self, probes: DataFrame) -> DataFrame:
        members = expr("collect_list(struct(label, name)) AS _members")
        chunks = self.names.groupBy(*self.group).agg(
            members, expr("min(label) AS label")
        )
        joined = lookup_join(probes, chunks, self.block, where=self._allowed).groupBy(
            *self.own
        )
        joined = self._visible(
            joined.agg(expr("sort_array(flatten(collect_list(_members))) AS _members"))
        )
        trivial_match = f"""
            CASE WHEN size(_members) = 0 THEN NULL
                 WHEN {self._text} = '' THEN {_match_struct_sql("0D", "_members[0].label")}
                 ELSE {_match_struct_sql("1D", f"_members[int(array_position(_members.name, {self._text})) - 1].label")}
            END AS _best
        """
        is_trivial = expr(
            f"size(_members) = 0 OR {self._text} = '' OR array_contains(_members.name, {self._text})"
        )
        return (
            joined.filter(is_trivial)
            .selectExpr(*self.own, trivial_match)
            .union(self._scored(joined.filter(~is_trivial)))
        )

    def in_steps(
        self,
        probes: DataFrame,
        thresholds: Sequence[float],
        pack_size: int,
        max_length: int,
    ) -> DataFrame:
        resolved = []

        def resolve_matches(matches: DataFrame, min_score: float) -> DataFrame | None:
            """Keep each probe's best match, and return those that could still be beaten or tied, if any."""
            is_pending = (
                f"coalesce({self._text} != '' AND -_best.loss < {min_score}D, false)"
            )
            best = matches.groupBy(*self.own).agg(F.min("_best").alias("_best"))
            best, metrics = stage_observed(best, n_open=f"count_if({is_pending})")
            resolved.append(best.filter(f"NOT {is_pending}"))
            return best.filter(is_pending) if metrics["n_open"] else None

        def refine_matches(
            pending: DataFrame | None, find_matches: Callable, min_score: float
        ) -> DataFrame | None:
            return (
                None
                if pending is None
                else resolve_matches(pending.union(find_matches(pending)), min_score)
            )

        pending = resolve_matches(self._without_scoring(stage(probes)), 1)
        if pending is not None and thresholds:
            distinct_names = (
                self.names.filter("name != ''").select(*self.block, "name").distinct()
            )
            index = BigramIndex(distinct_names, min(thresholds), self.block)
            for threshold in thresholds:
                pending = refine_matches(
                    pending, partial(self._from_index, index, threshold), threshold
                )
        if pending is not None:
            chunks = stage(self._packs(pack_size))
            initial_length = f"least(length({self._text}), {max_length})"
            pending = refine_matches(
                pending,
                partial(self._from_packs, chunks, f"array({initial_length})"),
                1,
            )
            other_lengths = (
                f"array_remove({self._possible_lengths(max_length)}, {initial_length})"
            )
            refine_matches(pending, partial(self._from_packs, chunks, other_lengths), 0)
        return reduce(DataFrame.union, resolved)

    @property
    def _text(self) -> str:
        return name(self.column)

    @property
    def _allowed(self) -> str:
        return (
            f"({self.where}) AND label <= {name(self.up_to)}"
            if self.up_to
            else self.where
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        if not self.up_to:
            return df
        return df.withColumn(
            "_members",
            expr(f"filter(_members, member -> member.label <= {name(self.up_to)})"),
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        """Return each probe's best match among its ``_members``, which must be sorted by label."""
        best = _match_struct_sql("_closest.score", "_members[_closest.index].label")
        closest = closest_in_pack(expr(self._text), expr("_members.name"))
        return df.withColumn("_closest", closest).selectExpr(
            *self.own, f"{best} AS _best"
        )

    def _without_scoring(self, probes: DataFrame) -> DataFrame:
        """Return each probe's exact matches, plus its smallest label as a fallback if nothing scores above 0."""
        min_labels = self.names.groupBy(*self.group).agg(expr("min(label) AS label"))
        fallback = (
            lookup_join(probes, min_labels, self.block)
            if self.block
            else join_group_statistics(probes, min_labels)
        )
        candidates = self.names.filter("name != ''").withColumnRenamed(
            "name", self.column
        )
        exact = lookup_join(
            probes, candidates, [*self.block, self.column], "inner", self._allowed
        )
        fallback_sql = f"if(label IS NOT NULL AND ({self._allowed}), {_match_struct_sql('0D', 'label')}, NULL) AS _best"
        return fallback.selectExpr(*self.own, fallback_sql).union(
            exact.selectExpr(*self.own, _match_struct_sql("1D", "label"))
        )

    def _from_index(
        self, index: BigramIndex, threshold: float, pending: DataFrame
    ) -> DataFrame:
        queries = pending.selectExpr(*self.block, f"{self._text} AS name").distinct()
        pairs = stage(
            index.candidates(queries, threshold).toDF(
                *self.block, self.column, "name", "_score"
            )
        )
        labelled = lookup_join(pairs, self.names, [*self.block, "name"], "inner")
        joined = lookup_join(
            pending, labelled, [*self.block, self.column], "inner", self._allowed
        )
        return joined.selectExpr(*self.own, _match_struct_sql("_score", "label"))

    def _possible_lengths(self, max_length: int) -> str:
        """Build SQL for the name lengths that could reach a probe's best score if the shorter string fully matched."""
        min_ratio = "(-_best.loss / (2 + _best.loss))"
        lower_bound = (
            f"greatest(int(ceil(length({self._text}) * {min_ratio} - {EPSILON})), 1)"
        )
        upper_bound = f"int(least(try_divide(length({self._text}), {min_ratio}) + {EPSILON}, {max_length}))"
        return f"sequence(least({lower_bound}, {max_length}), {upper_bound})"

    def _from_packs(
        self, chunks: DataFrame, lengths: str, pending: DataFrame
    ) -> DataFrame:
        """Score probes against chunks. The join prunes chunks sharing too few characters to reach the best score."""
        n_missing = (
            "bit_count(_letters.once & ~_once) + bit_count(_letters.twice & ~_twice)"
        )
        max_score = f"2 * least(length({self._text}) - ({n_missing}), _length) / (length({self._text}) + _length)"
        condition = (
            f"({self._allowed}) AND {max_score} > greatest(-_best.loss - {EPSILON}, 0)"
        )
        probes = repartition_small_input(pending).withColumn(
            "_letters", expr(_letter_masks_sql(self._text))
        )
        probes = probes.withColumn("_length", expr(f"explode({lengths})"))
        return self._scored(
            self._visible(
                lookup_join(
                    probes, chunks, [*self.block, "_length"], "inner", condition
                )
            )
        )

    def _packs(self, pack_size: int) -> DataFrame:
        """Chunk names by ``_length`` and similar letters, with each chunk's minimum ``label`` and combined masks."""
        shard = f"pmod(xxhash64(name), {1 + source_bytes(self.names) // SHARD_BYTES})"
        chunks_sql = f"transform(sequence(1, size(_all), {pack_size}), first -> slice(_all, first, {pack_size}))"
        return (
            self.names.filter("name != ''")
            .groupBy(*self.group, expr("length(name) AS _length"), expr(shard))
            .agg(
                expr(
                    f"sort_array(collect_list(struct({_letter_masks_sql('name')} AS letters, label, name))) AS _all"
                )
            )
            .withColumn("_pack", expr(f"explode({chunks_sql})"))
            .selectExpr(
                *map(name, self.group),
                "_length",
                "array_min(_pack.label) AS label",
                "sort_array(transform(_pack, member -> struct(member.label, member.name))) AS _members",
                *(
                    f"aggregate(_pack.letters.{mask}, 0L, (all, own) -> all | own) AS _{mask}"
                    for mask in ("once", "twice")
                ),
            )
        )


def _match_struct_sql(score: str, label: str) -> str:
    return f"named_struct('loss', -{score}, 'label', {label})"


def _letter_masks_sql(text: str) -> str:
    """Build SQL for a struct of bitmasks of the characters occurring at least ``once`` and ``twice`` in ``text``."""
    bits = f"transform(split({text}, ''), letter -> shiftleft(1L, instr('{ALPHABET}', letter)))"
    merge_sql = (
        "named_struct('once', seen.once | own, 'twice', seen.twice | (seen.once & own))"
    )
    return f"aggregate({bits}, named_struct('once', 0L, 'twice', 0L), (seen, own) -> {merge_sql})"
