"""Unicode-aware text expressions. Spark's ``trim`` only removes the ASCII space."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    upper,
    when,
)

# The code points with the Unicode White_Space property.
_SPACES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _SPACES))

# Maps each lowercase letter that decomposes into an ASCII letter and combining marks to that base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x80, 0x2000))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or whitespace-only. The result is never null."""
    return coalesce(strip(text), lit("")) == ""


def label(text: Column | str) -> Column:
    """Trim and uppercase ``text`` for use as a grouping key in reports."""
    return upper(strip(text))


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and remove precomposed and combining accents from Latin letters."""
    lower = F.lower(text)
    unaccented = translate(
        lower, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower).otherwise(regexp_replace(unaccented, r"\p{Mn}+", ""))


def whole_word(pattern: str) -> str:
    """Build a regex that matches ``pattern`` only when no letter, digit or underscore is adjacent to it."""
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"
