"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), in pure Spark SQL.

A rolling hash is computed for each token k-gram, and the minimum of every ``window`` consecutive hashes is
selected, taking the rightmost on ties. Two texts that share ``k + window - 1`` consecutive tokens therefore share a
fingerprint within that passage, while matches shorter than ``k`` tokens produce none. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    expr,
    lit,
    size,
    try_divide,
)

from forecourt.functions.sql import sql_literal
from forecourt.llm.arrays import indices, let, rolling_hashes
from forecourt.llm.rows import TEXT_EXPR

GRAM_TOKENS = 5
WINDOW = 8
# Whitespace and punctuation from the ASCII, Latin-1, General Punctuation and CJK ranges.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F"
# Digits and the scripts from Latin to Sinhala, plus the extended Latin and Greek blocks.
SPACED_SCRIPTS = r"a-z0-9\xC0-\u0DFF\u1E00-\u1FFF"
# A token is a word in one of these scripts or any other single non-separator, as most other scripts do not use spaces.
TOKEN_PATTERN = f"[{SPACED_SCRIPTS}]+|[^{SEPARATOR_CHARS}]"


def fingerprint(
    docs: DataFrame, k: int = GRAM_TOKENS, window: int = WINDOW
) -> DataFrame:
    """Add a ``marks`` column with the fingerprints that ``winnow`` selects for each text.

    Rows are fingerprinted independently, without truncation or deduplication, and empty input produces empty output.
    An existing ``marks`` column is overwritten.
    """
    return docs.withColumn("marks", winnow(TEXT_EXPR, k, window))


def winnow(text_expr: str, k: int = GRAM_TOKENS, window: int = WINDOW) -> Column:
    """Return the fingerprints of a SQL text expression as structs of ``position`` (0-based token index) and ``hash``.

    Case, whitespace and punctuation are ignored. A text shorter than one window or one k-gram has a single
    fingerprint. Null texts and texts with no tokens have none.
    """
    if not (1 <= k <= 32 and window >= 1):
        raise ValueError("k must be from 1 to 32, and the window at least 1")
    short_text_hashes = "slice(array(xxhash64(tokens)), 1, size(tokens))"
    n_windows = f"greatest(size(grams) - {window - 1}, least(size(grams), 1))"
    # The hashes are reversed, so the first minimum found in a window is the rightmost in the original order.
    min_position = let(
        "size(grams) - i - CAST(array_position(seen, array_min(seen)) AS INT)",
        seen=f"slice(backwards, i + 1, {window})",
    )
    return expr(
        let(
            "transform(chosen, position -> named_struct('position', position, 'hash', grams[position]))",
            tokens=f"transform(regexp_extract_all(lower(coalesce({text_expr}, '')), {sql_literal(TOKEN_PATTERN)}, 0), t -> xxhash64(t))",
            grams=f"IF(size(tokens) < {k}, {short_text_hashes}, {rolling_hashes('tokens', k)})",
            backwards="reverse(grams)",
            chosen=f"reverse(array_distinct(transform({indices(n_windows)}, i -> {min_position})))",
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the hashes in two fingerprint arrays, or 1 if both are empty."""
    intersection = array_intersect(left["hash"], right["hash"])
    union = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))
