"""Reference implementations of the scalar parsing and normalization rules."""

import math
import re
import unicodedata
from difflib import SequenceMatcher
from functools import cache

import numpy as np

from forecourt import rules


def is_blank(text) -> bool:
    return not (text or "").strip()


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def number(text):
    try:
        return (
            finite_or_none(float(text)) if re.fullmatch("[0-9.eE+-]+", text) else None
        )
    except ValueError:
        return None


def parse_price(text):
    cleaned = "".join(c for c in text or "" if c not in "€$£" and not c.isspace())
    separators = [c for c in cleaned if c in ".,"]
    if len(set(separators)) == 2:
        cleaned = cleaned.replace(".", "")
    elif len(separators) == 1 and cleaned[-4:-3] in separators:
        cleaned = cleaned[:-4] + cleaned[-3:]
    return max(number(cleaned.replace(",", ".")) or 0, 0) or None


def parse_mileage(text):
    cleaned = "".join(c for c in text or "" if c in "0123456789,.")
    thousands_separators = ",." if cleaned[::-1].find(".") == 3 else ","
    return number("".join(c for c in cleaned if c not in thousands_separators))


def parse_year(value):
    return next(
        (
            int(word)
            for word in re.findall(r"\w+", str(value))
            if word in map(str, range(1990, 2030))
        ),
        None,
    )


def _strip_accents(text) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", (text or "").lower())
        if unicodedata.category(c) != "Mn"
    )


@cache
def brand_key(text) -> str:
    return " ".join(re.findall("[a-z0-9]+", _strip_accents(text)))


@cache
def model_key(text) -> str:
    return brand_key(
        re.sub(
            rf"\b({'|'.join([*rules.TRIM_WORDS, *rules.TRIM_NUMBER_PATTERNS])})\b",
            " ",
            _strip_accents(text),
        )
    )


@cache
def fuel_key(text) -> str:
    text = (text or "").strip()
    return next(
        (
            key
            for key, synonyms in rules.FUEL_SYNONYMS.items()
            if text.lower() in synonyms
        ),
        text.upper(),
    )


def fuel_family(text) -> str:
    return "HYBRIDE" if fuel_key(text) == "HYBRIDE RECHARGEABLE" else fuel_key(text)


@cache
def similarity(a: str, b: str) -> float:
    return SequenceMatcher(a=a, b=b, autojunk=False).ratio() if a and b else 0.0


@cache
def to_snake_case(header: str) -> str:
    words = (
        re.sub("[^a-z0-9]", "", word)
        for word in re.split(r"[\s_/()°%.-]", header.lower())
    )
    return "_".join(filter(None, words)) or "col_unknown"


@cache
def canonicalize_header(header: str) -> str:
    return next(
        (
            name
            for name, aliases in rules.HEADER_ALIASES.items()
            if to_snake_case(header) in aliases
        ),
        to_snake_case(header),
    )


def fences(values: list[float]) -> tuple[float, float]:
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
