"""Detect license notices with an exact set-similarity join between text blocks and templates, in pure Spark SQL.

A block matches a template if some window of the block, not much longer than the template, contains at least
``threshold`` of the template's distinct words. Matching therefore tolerates line wrapping, comment markers, reordering
and light edits, but rejects words that are merely scattered through prose. The join follows PPJoin
(Xiao et al., WWW 2008): words are ordered by ascending corpus frequency, and the length, prefix and
positional filters prune only pairs that cannot reach the threshold. Texts are read once and never shuffled.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
)

from forecourt.functions.sql import sql_literal, sql_literals
from forecourt.llm.arrays import indices, let
from forecourt.llm.license_templates import NOTICES, PHRASES
from forecourt.llm.rows import TEXT_EXPR
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseScanConfig:
    """License scan settings. ``phrases`` and ``notices`` are the (label, text) pairs to search for.

    Blocks are ``2 * stride`` words long and start every ``stride`` words, so any passage of up to ``stride``
    words fits entirely in some block. A match window is at most ``slack`` times its template's word count, rounded up.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    notices: Sequence[tuple[str, str]] = NOTICES
    threshold: float = 0.9
    stride: int = 40
    slack: float = 1.5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 <= self.slack:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the slack at least 1"
            )
        if not (self.phrases and self.notices):
            raise ValueError("a scan needs at least one phrase and one notice")
        if not all(
            0 < len(tokenize(text)) <= self.stride
            for _, text in (*self.phrases, *self.notices)
        ):
            raise ValueError(
                "every phrase and notice needs a word, and must not be longer than the stride"
            )


def tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(ASCII_LOWERCASE_TABLE))


def scan_licenses(
    docs: DataFrame, wanted: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score`` for each row of ``docs``.

    ``mentions`` lists the zero-based ``word`` offset and ``label`` of every phrase occurrence.
    ``notices`` lists the block's starting ``word`` offset, the ``label`` and the ``containment`` of every
    block-template match. ``labels`` holds the sorted, distinct labels from both. ``score`` is 1 if there is a mention,
    otherwise the highest containment, or 0 if nothing matches. A null or empty text has no words and no matches.

    Each row is scanned independently, with no truncation or deduplication. Empty input produces empty output. Other
    columns are dropped.
    """
    vocabulary = sorted({word for _, text in wanted.notices for word in tokenize(text)})
    parsed_docs = stage(
        docs.selectExpr(
            "doc_id", f"inline(array({_parse_text_sql(wanted, vocabulary)}))"
        ).withColumn("row_id", monotonically_increasing_id())
    )
    notices = (
        _match_templates(
            parsed_docs.selectExpr("row_id", "posexplode(blocks) AS (block, placed)"),
            wanted,
            vocabulary,
        )
        .selectExpr(
            "row_id",
            f"struct(block * {wanted.stride} AS word, label, containment) AS notice",
        )
        .groupBy("row_id")
        .agg(sort_array(collect_list("notice")).alias("found"))
    )
    return (
        parsed_docs.join(notices, "row_id", "left")
        .selectExpr(
            "doc_id", "n_words", "mentions", "coalesce(found, array()) AS notices"
        )
        .selectExpr(
            "*",
            "sort_array(array_union(mentions.label, notices.label)) AS labels",
            "IF(size(mentions) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
        )
    )


def _parse_text_sql(wanted: LicenseScanConfig, vocabulary: Sequence[str]) -> str:
    """Build SQL for a text's word count, mentions and blocks. Only template words can contribute to an overlap."""
    phrases = [(label, tokenize(text)) for label, text in wanted.phrases]
    lowercased = f"translate({TEXT_EXPR}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    starts = f"filter({indices('size(words)')}, i -> words[i] IN ({sql_literals(words[0] for _, words in phrases)}))"
    phrase_matches = ", ".join(
        f"IF(slice(words, i + 1, {len(words)}) = array({sql_literals(words)}), "
        f"struct(i AS word, {sql_literal(label)} AS label), NULL)"
        for label, words in phrases
    )
    n_blocks = f"CAST(greatest(ceil(size(words) / {wanted.stride}) - 1, 1) AS INT)"
    block = f"slice(words, b * {wanted.stride} + 1, {2 * wanted.stride})"
    vocab_token = (
        f"IF(token IN ({sql_literals(vocabulary)}), struct(spot, token), NULL)"
    )
    token_positions = (
        f"array_compact(transform({block}, (token, spot) -> {vocab_token}))"
    )
    return let(
        f"""struct(
            CAST(size(words) AS BIGINT) AS n_words,
            flatten(transform({starts}, i -> array_compact(array({phrase_matches})))) AS mentions,
            transform({indices(n_blocks)}, b -> {token_positions}) AS blocks)""",
        words=f"regexp_extract_all({lowercased}, {sql_literal(WORD_PATTERN)}, 0)",
    )


def _match_templates(
    blocks: DataFrame, wanted: LicenseScanConfig, vocabulary: Sequence[str]
) -> DataFrame:
    """Return ``row_id``, ``block``, ``label`` and ``containment`` for each match that meets the threshold."""
    blocks = blocks.withColumn("tokens", array_distinct("placed.token"))
    # Safe to collect: at most one row per template word, regardless of corpus size.
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    # Rank the most frequent words first so that lookups find them sooner. Sets are sorted by descending rank.
    ranked_vocab = sorted(vocabulary, key=lambda word: -token_counts.get(word, 0))
    templates = []
    for label, text in wanted.notices:
        ranks = sorted(
            {ranked_vocab.index(word) + 1 for word in tokenize(text)}, reverse=True
        )
        window_size = math.ceil(wanted.slack * len(tokenize(text)))
        required_overlap = math.ceil(Fraction(str(wanted.threshold)) * len(ranks))
        templates.append(
            (
                sql_literal(label),
                f"array({', '.join(map(str, ranks))})",
                window_size,
                required_overlap,
            )
        )
    min_overlap = min(required_overlap for *_, required_overlap in templates)

    rows = ", ".join("({}, {}, {}, {})".format(*template) for template in templates)
    prefixes = blocks.sparkSession.sql(
        f"VALUES {rows} AS templates(label, template, reach, overlap)"
    ).selectExpr(
        "*",
        "posexplode(slice(template, 1, size(template) - overlap + 1)) AS (template_place, rank)",
    )
    token_ranks = f"sort_array(transform(tokens, t -> CAST(array_position(array({sql_literals(ranked_vocab)}), t) AS INT)), false)"
    probes = (
        blocks.filter(size("tokens") >= min_overlap)
        .selectExpr("row_id", "block", "placed", f"{token_ranks} AS ranks")
        .selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap - 1})) AS (place, rank)",
        )
    )
    length_filter = "size(ranks) >= overlap"
    positional_filter = (
        "least(size(ranks) - place, size(template) - template_place) >= overlap"
    )
    # Verify each candidate pair only once, at its first shared word.
    is_first_shared = (
        "NOT arrays_overlap(slice(ranks, 1, place), slice(template, 1, template_place))"
    )
    window_tokens = (
        "filter(placed, other -> other.spot - first.spot BETWEEN 0 AND reach - 1).token"
    )
    max_window_overlap = let(
        f"array_max(transform(placed, first -> size(array_intersect({window_tokens}, sought))))",
        sought=f"transform(template, own -> element_at(array({sql_literals(ranked_vocab)}), own))",
    )
    return (
        lookup_join(
            probes,
            prefixes,
            ["rank"],
            "inner",
            where=f"{length_filter} AND {positional_filter} AND {is_first_shared}",
        )
        .selectExpr(
            "*",
            f"IF(size(array_intersect(ranks, template)) >= overlap, {max_window_overlap}, 0) AS shared",
        )
        .filter("shared >= overlap")
        .selectExpr(
            "row_id", "block", "label", "shared / size(template) AS containment"
        )
    )
