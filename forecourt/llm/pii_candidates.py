"""Spark SQL expressions that extract candidate PII spans and their features from a text.

The patterns use possessive or bounded quantifiers and match only from the start of a character run, so very
long runs of digits or letters take linear time and cannot overflow the stack.
"""

from typing import NamedTuple

from forecourt.functions.sql import sql_literal
from forecourt.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 40

DIGITS_EXPR = "regexp_replace(value, '[^0-9]+', '')"
# Luhn lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLED_DIGITS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
# Access key prefixes of widely used services.
KEY_PREFIX_PATTERN = "(?:AKIA|ASIA|AIza|gh[opsu]_|sk_live_|xox[abp]-)"
PASSWORD_PATTERN = "pass(?:word|wd|phrase)"

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII number or code.
CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "phone|telephone|tel|tél|telefon|teléfono|mobile|cell|fax|call|dial|whatsapp",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": "password|passwd|pwd|passphrase|secret|token|api.?key|access.?key|bearer",
}
NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|sku|part|serial|tracking|ticket|ref|reference|version|build|commit|checksum|sha1|sha256|md5|"
    "pages|population|total|price|years"
)
UNITS_PATTERN = "%|€|eur|usd|dollars|euros|km|kg|bytes|people|units"


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind, applied only to texts that satisfy the SQL predicate ``needs``.

    If ``check`` is set, matches that pass it are treated as PII and the rest are dropped. Otherwise,
    every match is a candidate for the classifier.
    """

    kind: str
    needs: str
    pattern: str
    check: str | None = None


def passes_luhn(digits: str) -> str:
    digit_value = f"IF(i % 2 = 0, ascii(d) - 48, {LUHN_DOUBLED_DIGITS}[ascii(d) - 48])"
    weighted_digits = (
        f"transform(split(reverse({digits}), ''), (d, i) -> {digit_value})"
    )
    return f"aggregate({weighted_digits}, 0, (total, d) -> total + d) % 10 = 0"


IS_CARD_NUMBER = (
    f"length({DIGITS_EXPR}) BETWEEN 13 AND 19 AND {passes_luhn(DIGITS_EXPR)}"
)

VALIDATED_GENERATORS = (
    CandidateGenerator(
        "email",
        "contains(content, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    CandidateGenerator("card", "has_digit", r"[0-9](?:[ -]?[0-9])++", IS_CARD_NUMBER),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({DIGITS_EXPR}) BETWEEN 9 AND 15",
    ),
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        " OR ".join(
            f"contains(content, '{marker}')"
            for marker in ("@", "[at]", "(at)", " dot ")
        ),
        r"(?<![\w.+-])[\w.+-]++(?: ?(?:@|\[at]|\(at\)) ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?:\.| ?[\[(]dot[])] ?| dot )[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "contains(content, ':')",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "card", "has_digit", r"(?<!\w)\d{4}([ .-]?)\d{4,6}\1\d{4,5}(?:\1\d{1,4})?(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?"
        r"(?:\d{7,11}|\d{1,5}([ .-])\d{2,8}(?:\1\d{2,4}){0,3})(?!\w)",
    ),
    CandidateGenerator(
        "ssn", "has_digit", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "has_digit", r"(?<![\w+-])(?=[\w+-]{16})[A-Za-z_+-]*+\d[\w+-]*+"
    ),
    CandidateGenerator("secret", "true", rf"(?<!\w){KEY_PREFIX_PATTERN}[\w-]{{16,}}+"),
    CandidateGenerator(
        "secret",
        "contains(content, '=') OR contains(content, ':')",
        r"""(?<=[:=] ?["']?)[^\s"',;:=]{6,}+""",
    ),
    CandidateGenerator(
        "secret",
        f"content RLIKE '(?i){PASSWORD_PATTERN}'",
        rf"""(?i)(?<={PASSWORD_PATTERN} (?:is |was |to )?["']?)[^\s"',;:=]{{5,200}}[^\s"',;:=.]""",
    ),
)


def _preceded_by_sql(keywords: str) -> str:
    """Build a SQL predicate that checks for one of ``keywords`` shortly before the span, in the same sentence."""
    return f"before RLIKE {sql_literal(rf'(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})\.?[^.\n\d]{{0,24}}\z')}"


def _count_chars_sql(pattern: str) -> str:
    return f"regexp_count(value, {sql_literal(pattern)})"


# Boolean and numeric features of a candidate's ``kind``, its ``value`` and the text ``before`` and ``after`` it.
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "length": "length(value)",
    "digits": _count_chars_sql("[0-9]"),
    "capitals": _count_chars_sql("[A-Z]"),
    "small_letters": _count_chars_sql("[a-z]"),
    "groups": _count_chars_sql("[A-Za-z0-9]+"),
    "spaces": _count_chars_sql(" "),
    "dots": _count_chars_sql("[.]"),
    "dashes": _count_chars_sql("-"),
    "colons": _count_chars_sql(":"),
    "symbols": _count_chars_sql("[!#$%&*?@^~]"),
    "last_group": "length(regexp_extract(reverse(value), '^[A-Za-z0-9]*', 0))",
    "card_number": IS_CARD_NUMBER,
    "dialling_prefix": "value RLIKE '^[+(]'",
    "leading_zero": "startswith(value, '0')",
    "key_prefix": f"value RLIKE '^{KEY_PREFIX_PATTERN}'",
    "date": r"value RLIKE r'^(?:(?:19|20)\d\d\D\d\d\D\d\d|\d\d?\D\d\d\D(?:19|20)\d\d)$'",
    "thousands": r"value RLIKE r'^\d{1,3}(?:[ .]\d{3}){1,4}$'",
    "ends_in_name": "value RLIKE '[A-Za-z]{2}$'",
    "cue": "CASE kind "
    + " ".join(
        f"WHEN '{kind}' THEN {_preceded_by_sql(keywords)}"
        for kind, keywords in CONTEXT_PATTERNS.items()
    )
    + " END",
    "harmless_cue": _preceded_by_sql(NON_PII_CONTEXT_PATTERN),
    "unit": f"after RLIKE {sql_literal(rf'(?iu)^ ?(?:{UNITS_PATTERN})(?!\p{{L}})')}",
}


def validated_spans_sql(text_expr: str) -> str:
    """Build SQL for the matches that pass validation. Matches are leftmost and non-overlapping within a kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points.
    """
    match_exprs = (
        f"filter({_find_matches_sql(g)}, m -> {let(g.check, value='m.value')})"
        for g in VALIDATED_GENERATORS
    )
    return _bind_text(
        text_expr,
        f"transform(concat({', '.join(match_exprs)}), m -> struct(m.kind, m.start, m.end))",
    )


def candidate_spans_sql(text_expr: str) -> str:
    """Build SQL for all candidate spans (``kind``, ``start``, ``end``, ``features``). Spans may overlap."""
    feature_array = f"array({', '.join(f'CAST({feature} AS DOUBLE)' for feature in FEATURES.values())})"
    features = let(
        feature_array,
        kind="m.kind",
        value="m.value",
        before="m.before",
        after="m.after",
    )
    match_exprs = ", ".join(map(_find_matches_sql, CANDIDATE_GENERATORS))
    return _bind_text(
        text_expr,
        f"transform(concat({match_exprs}), m -> struct(m.kind, m.start, m.end, {features} AS features))",
    )


def _bind_text(text_expr: str, body: str) -> str:
    return let(body, content=text_expr, has_digit="content RLIKE '[0-9]'")


def _find_matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for regex matches and their context. Offsets are cumulative sums of match and gap lengths."""
    pattern = sql_literal(generator.pattern)
    spans_expr = let(
        f"""transform(found, (value, i) -> struct(
            '{generator.kind}' AS kind, ends[i] - length(value) AS start, ends[i] AS end, value AS value,
            right(gaps[i], {CONTEXT_CHARS}) AS before, left(gaps[i + 1], {CONTEXT_CHARS}) AS after))""",
        gaps=f"split(content, {pattern})",
        ends=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))"
        ),
    )
    matches_expr = let(
        f"IF(size(found) > 0, {spans_expr}, array())",
        found=f"regexp_extract_all(content, {pattern}, 0)",
    )
    return f"IF({generator.needs}, {matches_expr}, array())"
