"""Deduplicate blocks of lines across a corpus using content-defined chunking, in pure Spark SQL.

Each text is split into chunks at the local minima of a rolling hash over its line hashes. A boundary depends
only on nearby lines, so a block shared by many texts is split the same way regardless of its position.
Chunks are counted by hash across the corpus. Surrounding lines can shift the boundaries at the edges of a block,
so duplicate chunks are also searched for at positions that do not align with chunk boundaries. Only spans whose hash
matches a duplicate chunk are compared byte by byte.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, struct

from forecourt.functions.sql import sql_literal
from forecourt.llm.arrays import indices, let, rolling_hashes
from forecourt.llm.rows import DOC_KEY_EXPR, TEXT_EXPR, unnest_row, nest_row
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import stage

LINES_EXPR = rf"split({TEXT_EXPR}, '\n')"
LINE_HASHES_EXPR = "transform(lines, line -> xxhash64(line))"
HASHED_SPAN_EXPR = "named_struct('span', span, 'hash', xxhash64(slice(hashes, span.line + 1, span.n_lines)))"
# Rolling hash of each pair of consecutive lines, used as the prefix hash of a chunk starting with that pair.
PREFIX_HASHES_EXPR = rolling_hashes("hashes", 2)


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking settings.

    The rolling hash covers ``window`` lines. A boundary is placed where the hash is lower than at the ``reach``
    positions on either side, so chunks average ``2 * reach + 1`` lines and have at least two. Duplicate chunks of any
    length are detected regardless of the surrounding lines. To handle unwrapped paragraphs, set ``passage_words``
    to treat any line with more words than that as its own chunk; this is disabled by default.
    """

    window: int = 2
    reach: int = 1
    passage_words: int | None = None

    def __post_init__(self):
        if not (2 <= self.window <= 32 and self.reach >= 1):
            raise ValueError(
                "the window must be from 2 to 32 lines, and the reach at least 1"
            )

    def chunks(self) -> str:
        """Build SQL for the chunks of ``text`` eligible for removal, each with its line ``span`` and ``hash``."""
        is_local_min = " AND ".join(
            f"coalesce(rolled[i] < get(rolled, i + {offset}), true)"
            for offset in range(-self.reach, self.reach + 1)
            if offset
        )
        boundaries = f"filter({indices('size(rolled) - 2')}, i -> {is_local_min})"
        passage_pattern = sql_literal(rf"^\s*+(?:\S++\s++){{{self.passage_words}}}+\S")
        is_passage = (
            "false"
            if self.passage_words is None
            else f"lines[i] RLIKE {passage_pattern}"
        )
        return let(
            f"transform(concat(blocks, passages), span -> {HASHED_SPAN_EXPR})",
            lines=LINES_EXPR,
            hashes=LINE_HASHES_EXPR,
            rolled=rolling_hashes("hashes", self.window),
            cuts=f"concat(array(0), transform({boundaries}, i -> i + {self.window}), array(size(lines)))",
            blocks=rf"""filter(
                transform({indices('size(cuts) - 1')}, i -> struct(cuts[i] AS line, cuts[i + 1] - cuts[i] AS n_lines)),
                span -> size(filter(slice(lines, span.line + 1, span.n_lines), line -> line RLIKE r'\S')) > 1)""",
            passages=f"""transform(
                filter({indices('size(lines)')}, i -> {is_passage}),
                i -> named_struct('line', i, 'n_lines', 1))""",
        )


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and list their zero-based line numbers in ``removed_lines``.

    The first occurrence is kept, ordered by id (nulls last) and then by line number. Rows with the same
    id and text are treated as one document and get the same result. A chunk needs at least two non-blank
    lines, so headings and other common single lines are kept. A text with nothing to remove,
    including a null text, is returned unchanged; a text with every line removed becomes empty.

    Texts may have any number of lines. Empty input produces empty output. Existing columns with the same name as an
    output column are overwritten.
    """
    return unnest_row(_deduplicate_chunks(docs, chunking), "text", "removed_lines")


def deduplicate_and_filter(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig(), min_words: int = 1
) -> DataFrame:
    """Apply ``remove_duplicate_chunks``, drop rows it shortens below ``min_words``, and return the input columns."""
    min_words_pattern = sql_literal(rf"\A(?:\s*+\S++){{{min_words}}}+")
    return unnest_row(
        _deduplicate_chunks(docs, chunking).filter(
            f"size(removed_lines) = 0 OR text RLIKE {min_words_pattern}"
        ),
        "text",
    )


def _deduplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    keyed_docs = nest_row(docs, doc=expr(DOC_KEY_EXPR))
    deduplicated_text = let(
        rf"array_join(transform(array_except({indices('size(lines)')}, removed_lines), i -> lines[i]), '\n')",
        lines=LINES_EXPR,
    )
    return (
        keyed_docs.join(
            _find_lines_to_remove(
                keyed_docs, _find_candidate_spans(docs, chunking)
            ).hint("shuffle_hash"),
            "doc",
            "left",
        )
        .selectExpr(
            "row",
            "row.text AS text",
            "coalesce(removed_lines, array()) AS removed_lines",
        )
        .withColumn(
            "text", expr(f"IF(size(removed_lines) = 0, text, {deduplicated_text})")
        )
    )


def _find_candidate_spans(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the ``spans`` in each ``doc`` whose hash matches a duplicate chunk, without shuffling any text."""
    line_hashes = let(LINE_HASHES_EXPR, lines=LINES_EXPR)
    hashed_docs = stage(
        docs.selectExpr(
            f"{DOC_KEY_EXPR} AS doc",
            f"{line_hashes} AS hashes",
            f"{chunking.chunks()} AS chunks",
        )
    )
    chunks = hashed_docs.selectExpr("doc", "inline(chunks)")
    duplicate_hashes = stage(_find_duplicate_hashes(hashed_docs))
    prefixes = duplicate_hashes.filter("opening IS NOT NULL").drop("hash").distinct()
    spans = chunks.unionByName(_find_spans_by_prefix(hashed_docs, prefixes))
    candidates = lookup_join(
        spans, duplicate_hashes.select("hash"), ["hash"], "inner", keys_like=chunks
    )
    return stage(candidates.groupBy("doc").agg(collect_set("span").alias("spans")))


def _find_duplicate_hashes(hashed_docs: DataFrame) -> DataFrame:
    """Return each duplicate chunk's ``hash``, ``n_lines`` and prefix hash (``opening``, null for a single line)."""
    prefix_hash = "IF(chunk.span.n_lines > 1, openings[chunk.span.line], NULL)"
    chunk_metadata = let(
        f"transform(chunks, chunk -> (chunk.hash, chunk.span.n_lines, {prefix_hash}))",
        openings=PREFIX_HASHES_EXPR,
    )
    chunks = hashed_docs.selectExpr(
        f"inline({chunk_metadata}) AS (hash, n_lines, opening)"
    )
    return chunks.groupBy(*chunks.columns).count().filter("count > 1").drop("count")


def _find_spans_by_prefix(hashed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc``, ``span`` and ``hash`` for spans that match ``prefixes`` on ``opening`` and ``n_lines``."""
    line_prefixes = hashed_docs.selectExpr(
        "doc", f"posexplode({PREFIX_HASHES_EXPR}) AS (line, opening)"
    )
    prefix_matches = (
        lookup_join(line_prefixes, prefixes, ["opening"], "inner")
        .groupBy("doc", "n_lines")
        .agg(collect_set("line").alias("opened"))
    )
    spans = let(
        f"transform(transform(needed, line -> named_struct('line', line, 'n_lines', n_lines)), span -> {HASHED_SPAN_EXPR})",
        starts="filter(opened, line -> line + n_lines <= size(hashes))",
        needed=f"IF(bigint(size(starts)) * n_lines <= 2L * size(hashes), starts, {_covering_starts_sql()})",
    )
    return hashed_docs.join(prefix_matches.hint("shuffle_hash"), "doc").selectExpr(
        "doc", f"inline({spans})"
    )


def _covering_starts_sql() -> str:
    """Build SQL that prunes the ``starts`` of spans of ``n_lines`` to a subset that removes the same lines.

    In a text of identical lines, a long chunk matches at every line, so comparing all matches would take quadratic
    time. Among identical spans, the first may survive deduplication. The rest are covered by the second span plus the
    first and last to start in each interval of ``n_lines``. Spans are identified by a prefix hash and a suffix hash,
    each over a power-of-two number of lines large enough that together they cover the span.
    """
    doubling_step = "transform(so_far, (own, place) -> xxhash64(own, get(so_far, place + shiftleft(1, step))))"
    span_hash = "xxhash64(wide[line], wide[line + n_lines - shiftleft(1, n_steps)])"
    return let(
        """transform(
            filter(runs, (run, i) -> NOT (get(runs, i - 2).kind <=> run.kind AND get(runs, i + 1).kind <=> run.kind
                AND get(runs, i - 1).line DIV n_lines <=> get(runs, i + 1).line DIV n_lines)),
            run -> run.line)""",
        n_steps="length(bin(n_lines)) - 1",
        wide=f"aggregate({indices('n_steps')}, hashes, (so_far, step) -> {doubling_step})",
        runs=f"sort_array(transform(starts, line -> named_struct('kind', {span_hash}, 'line', line)))",
    )


def _find_lines_to_remove(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``removed_lines`` per ``doc``: the lines of candidate spans that exactly duplicate an earlier span.

    First occurrences are found with an aggregate, so partial aggregation reduces a very common chunk to a row per task.
    """
    content = r"array_join(slice(lines, span.line + 1, span.n_lines), '\n')"
    span_contents = let(
        f"transform(spans, span -> named_struct('span', span, 'content', {content}))",
        lines=LINES_EXPR,
    )
    first_occurrences = (
        keyed_docs.join(candidates.hint("shuffle_hash"), "doc")
        # Read the row through a lambda to prevent column pruning, so this join and the final one reuse one shuffle.
        .selectExpr("doc", "spans", f"{let('whole.text', whole='row')} AS text")
        .selectExpr("doc", f"inline({span_contents})")
        .groupBy(col("content").cast("binary"))
        .agg(F.min(struct("doc", "span")).alias("first"))
        .groupBy("first.doc")
        .agg(collect_list("first.span").alias("firsts"))
    )
    # Pack spans into integers: array_except uses hashing for numbers, but pairwise comparison for structs.
    pack_spans = (
        "transform({}, span -> shiftleft(bigint(span.line), 32) + span.n_lines)".format
    )
    duplicate_spans = f"array_except({pack_spans('spans')}, coalesce({pack_spans('firsts')}, array()))"
    start_line = "int(shiftright(span, 32))"
    n_lines = f"int(span % {2**32})"
    line_numbers = f"flatten(transform({duplicate_spans}, span -> sequence({start_line}, {start_line} + {n_lines} - 1)))"
    joined = candidates.join(first_occurrences, "doc", "left")
    return joined.selectExpr(
        "doc", f"sort_array(array_distinct({line_numbers})) AS removed_lines"
    )
