"""Normalize catalog headers to canonical names, whether they appear as column names or as column values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace

from forecourt.functions.sql import map_lookup
from forecourt.functions.text import WHITESPACE
from forecourt.rules import HEADER_ALIASES

UNKNOWN_COLUMN_NAME = "col_unknown"

# Regex replacements that convert a lower-case header to snake case. Accented letters are removed, not transliterated.
_SNAKE_REWRITES = (
    (f"[^a-z0-9_{WHITESPACE}/()°%.-]+", ""),
    ("[^a-z0-9]+", "_"),
    ("^_|_$", ""),
)
_ALIAS_TO_CANONICAL = {
    alias: column for column, aliases in HEADER_ALIASES.items() for alias in aliases
}


def snake_case(header: Column | str) -> Column:
    """Convert a header to snake case, e.g. ``Libellé modèle`` becomes ``libell_modle``."""
    text = lower(header)
    for pattern, replacement in _SNAKE_REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return regexp_replace(text, "^$", UNKNOWN_COLUMN_NAME)


def canonical_header(snake: Column) -> Column:
    """Map a snake-case header to its canonical column name. Unknown headers are returned unchanged."""
    return coalesce(map_lookup(snake, _ALIAS_TO_CANONICAL), snake)


def canonical_column_name(header: str) -> str:
    """Normalize a DataFrame column name. Python equivalent of ``canonical_header(snake_case(header))``."""
    text = header.lower()
    for pattern, replacement in _SNAKE_REWRITES:
        text = re.sub(pattern, replacement, text)
    return _ALIAS_TO_CANONICAL.get(text, text or UNKNOWN_COLUMN_NAME)
