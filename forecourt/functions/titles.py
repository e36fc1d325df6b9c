"""Extract structured attributes from the free text of an ad."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    upper,
    when,
)

from forecourt import rules
from forecourt.functions.sql import sql_literals, evaluate_once, map_lookup


def _match_first_keyword(text: Column, keyword_map: Mapping[str, str]) -> Column:
    """Return the value of the first key in ``keyword_map`` that is a substring of ``text``, or ``''``."""
    keywords = expr(f"array({sql_literals(keyword_map)})")
    matches = evaluate_once(
        text, lambda value: F.filter(keywords, lambda keyword: value.contains(keyword))
    )
    return coalesce(map_lookup(get(matches, 0), keyword_map), lit(""))


def extract_brand(
    title: Column | str, brands: Sequence[str] = rules.TITLE_BRANDS
) -> Column:
    """Return the canonical name of the first of ``brands`` found in ``title`` (case-insensitive), or ``''``."""
    return _match_first_keyword(
        upper(title), {brand: rules.BRAND_ALIASES.get(brand, brand) for brand in brands}
    )


def extract_word_after(title: Column | str, brand: Column | str) -> Column:
    """Return the word after the first occurrence of ``brand`` in ``title`` (case-insensitive), or ``''``."""
    # Prepend the brand as the first line of the input. Putting it in the pattern would recompile the regex per row.
    brand_and_title = concat_ws("\n", brand, title)
    return regexp_extract(brand_and_title, r"(?isU)\A([^\n]++)\n.*?\1\s*(\S*)", 2)


def extract_fuel(
    text: Column | str, keywords: Mapping[str, Sequence[str]] = rules.FUEL_KEYWORDS
) -> Column:
    """Return the highest-priority fuel mentioned in ``text`` (case-insensitive), or ``''``."""
    return _match_first_keyword(
        lower(text), {word: fuel for fuel, words in keywords.items() for word in words}
    )


def absolute_url(href: Column | str, base_url: str) -> Column:
    """Prefix a relative ``href`` with ``base_url``. A null or empty ``href`` yields ``''``."""
    url = coalesce(href, lit(""))
    return when((url == "") | url.startswith("http"), url).otherwise(
        concat(lit(base_url), url)
    )
