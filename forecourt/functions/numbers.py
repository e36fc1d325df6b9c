"""Parse numbers from manually entered text. Invalid input yields null instead of raising an error.

Each parser is a linear chain that references every intermediate string once. Spark inlines an expression into
every branch and filter that references it, so nested CASEs would evaluate their regexes dozens of times per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nanvl,
    nullifzero,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    when,
)

from forecourt.functions.text import strip, whole_word

# Spark's cast alone would also accept "12d", "NaN" and hexadecimal numbers.
_NUMBER_PATTERN = "[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return nanvl(number % float("inf"), lit(None))


def _first_match(text: Column | str, pattern: str, data_type: str) -> Column:
    # Cast only regex matches: a failing try_cast costs an exception per row.
    return regexp_substr(text, lit(pattern)).cast(data_type)


def _parse_decimal(text: Column) -> Column:
    """Parse a string without commas as a finite double."""
    return finite_or_null(_first_match(text, rf"\A{_NUMBER_PATTERN}\z", "double"))


def _replace(text: Column, old: str, new: str = "") -> Column:
    return replace(text, lit(old), lit(new))


def _drop_dots(text: Column, if_it_has: str) -> Column:
    """Remove all dots from ``text`` if it contains a match for the regex ``if_it_has``."""
    # The first match is anchored at the start and must pass the lookahead; each later one continues from the last.
    return regexp_replace(text, rf"(?:\A(?=.*{if_it_has})|\G(?!\A))([^.]*+)\.", "$1")


def parse_measure(text: Column | str) -> Column:
    """Parse a catalog measurement with a decimal comma or point and no thousands separator."""
    is_number = rlike(text, lit(rf"(?U)\A\s*+{_NUMBER_PATTERN}\s*+\z"))
    return finite_or_null(
        when(is_number, _replace(strip(text), ",", ".").cast("double"))
    )


def parse_price(text: Column | str) -> Column:
    """Parse a positive price such as ``25 000 €``, ``25.000,00`` or ``25,990``.

    A single separator followed by exactly three characters is treated as a thousands separator, as are
    dots in a value that also contains a comma.
    """
    cleaned = regexp_replace(text, r"(?U)[€$£\s]+", "")
    ungrouped = _drop_dots(
        regexp_replace(cleaned, r"\A([^.,]*+)[.,]([^.,]{3})\z", "$1$2"), if_it_has=","
    )
    return nullifzero(greatest(_parse_decimal(_replace(ungrouped, ",", ".")), lit(0.0)))


def parse_mileage(text: Column | str) -> Column:
    """Parse a mileage such as ``85 000 km`` or ``85.000 km``. Signs and commas are ignored."""
    cleaned = regexp_replace(text, "[^0-9,.]+", "")
    return _parse_decimal(_replace(_drop_dots(cleaned, if_it_has=r"\.[^.]{3}\z"), ","))


def parse_year(text: Column | str) -> Column:
    """Extract the first year from 1990 to 2029 that appears as a whole word."""
    return _first_match(text, whole_word("199[0-9]|20[0-2][0-9]"), "int")


def all_digits(text: Column | str) -> Column:
    """Concatenate all digits in ``text`` and parse them as one number."""
    return _parse_decimal(regexp_replace(text, "[^0-9]+", ""))


def first_year(text: Column | str, earliest: int = 1990, latest: int = 2026) -> Column:
    """Extract the first whole-word 19xx or 20xx, or null if it is out of range. Later matches are ignored."""
    year = _first_match(text, whole_word("(?:19|20)[0-9]{2}"), "int")
    return when(year.between(earliest, latest), year)
