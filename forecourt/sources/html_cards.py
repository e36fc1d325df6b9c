"""Extract listing cards from saved search result pages.

Locating a card's fields depends on HTML nesting, which Spark expressions cannot handle, so that step
runs in a Python UDF, one page at a time. It only extracts raw text; parsing the values is left to Spark.
"""

import re
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, udf

from forecourt.functions.text import WHITESPACE
from forecourt.runtime import repartition_small_input

CARD_TEXTS = ("title", "price_text", "href", "mileage_text", "text", "markup")

# A selector is a tag, optionally followed by a required attribute and a regex to search for in its value.
# The selectors in a list are tried in order until one matches.
CARD_SELECTORS = (
    ("article", "data-testid"),
    ("div", "class", "ListItem"),
    ("article",),
)
TITLE_SELECTORS = (
    ("h2",),
    ("a", "class", "(?i)title"),
    ("span", "data-testid", "(?i)title"),
)
PRICE_BY_ID = ("p", "data-testid", "(?i)price")
PRICE_BY_CLASS = ("span", "class", "(?i)price")
PRICE_TEXT = re.compile(rf"[\d{WHITESPACE}]€")
MILEAGE_TEXT = re.compile(rf"[\d{WHITESPACE}][kK][mM]")

# HTML void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches ignored markup or a tag, plus the text after it. Either may be truncated at the end of the page.
_TOKEN = re.compile(
    r"""
    (?: <!--.*?(?:-->|\Z) | <[!?][^>]*+>? | <(script|style)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+) (>?) )
    ((?:[^<]++|<(?![a-z!?]|/[a-z]))*+)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")


def extract_cards(pages: DataFrame, fields: Sequence[str] = CARD_TEXTS) -> DataFrame:
    """Return one row per card on successfully fetched ``pages``: page metadata, ``card_no`` and ``fields``."""
    page_cols = ("page_id", "crawl_at", "fetched_at")
    field_indices = [CARD_TEXTS.index(field) for field in fields]

    def parse_cards(html: str) -> list[tuple]:
        page = _Page(html)
        return [
            tuple(values[i] for i in field_indices)
            for values in map(page.card_texts, page.cards())
        ]

    # Disable Arrow to limit worker memory: its batches hold up to 10,000 pages, versus 100 without it.
    cards_udf = udf(
        parse_cards,
        f"ARRAY<STRUCT<{', '.join(f'{field} STRING' for field in fields)}>>",
        useArrow=False,
    )
    valid_pages = repartition_small_input(
        pages.filter("http_status = 200 AND html IS NOT NULL").select(
            *page_cols, "html"
        )
    )
    cards = valid_pages.select(
        *page_cols, posexplode(cards_udf("html")).alias("place", "card")
    )
    return cards.selectExpr(*page_cols, "place + 1 AS card_no", "card.*")


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Deduplicate cards from pages saved more than once. Apply this last to avoid shuffling markup."""
    return cards.dropDuplicates(["page_id", "card_no"])


class _Page:
    """A tokenized HTML page. An element spans from its start tag to the token that closes it."""

    def __init__(self, html: str):
        tokens = _TOKEN.findall(html)
        self.texts = [unescape(token[-1]) for token in tokens]
        self.tags = [""] * len(tokens)
        self.attributes = [token[3] for token in tokens]
        self.ends = [len(tokens)] * len(tokens)
        self.parents = []
        open_tags, open_indices = [], []
        for i, (_, is_end_tag, tag, attributes, is_complete, _) in enumerate(tokens):
            tag = tag.lower()
            if is_end_tag and tag in open_tags:
                while open_tags.pop() != tag:
                    self.ends[open_indices.pop()] = i
                self.ends[open_indices.pop()] = i
            elif is_complete and not is_end_tag:
                self.tags[i] = tag
                if tag in VOID_TAGS or (
                    attributes.endswith("/") and _SELF_CLOSING.search(attributes)
                ):
                    self.ends[i] = i
                else:
                    open_tags.append(tag)
                    open_indices.append(i)
            self.parents.append(open_indices[-1] if open_indices else None)

    def attribute(self, index: int, name: str) -> str | None:
        matches = [
            values
            for key, *values in _ATTRIBUTE.findall(self.attributes[index])
            if key.lower() == name
        ]
        return unescape("".join(matches[-1])) if matches else None

    def select(
        self, indices: range, tag: str, attribute: str | None = None, pattern: str = ""
    ) -> Iterator[int]:
        for i in indices:
            if self.tags[i] == tag:
                value = self.attribute(i, attribute) if attribute else ""
                if value is not None and re.search(pattern, value):
                    yield i

    def text_of_first(self, elements: Iterator[int]) -> str | None:
        """Strip and concatenate the text nodes inside the first of ``elements``."""
        i = next(elements, None)
        return (
            None
            if i is None
            else "".join(
                text.strip(WHITESPACE) for text in self.texts[i : self.ends[i]]
            )
        )

    def cards(self) -> list[int]:
        matches = (
            list(self.select(range(len(self.tags)), *selector))
            for selector in CARD_SELECTORS
        )
        return next(filter(None, matches), [])

    def card_texts(self, start: int) -> tuple[str | None, ...]:
        end = self.ends[start]
        descendants = range(start + 1, end)
        texts = self.texts[start:end]
        euro_elements = (
            self.parents[i]
            for i, text in enumerate(texts, start)
            if PRICE_TEXT.search(text)
        )
        titles = chain(
            *(self.select(descendants, *selector) for selector in TITLE_SELECTORS)
        )
        prices = chain(
            self.select(descendants, *PRICE_BY_ID),
            euro_elements,
            self.select(descendants, *PRICE_BY_CLASS),
        )
        return (
            self.text_of_first(titles),
            self.text_of_first(prices),
            next(
                (
                    self.attribute(i, "href")
                    for i in self.select(descendants, "a", "href")
                ),
                None,
            ),
            next(filter(MILEAGE_TEXT.search, texts), None),
            "".join(texts),
            " ".join(chain(*zip(self.attributes[start:end], texts))),
        )
