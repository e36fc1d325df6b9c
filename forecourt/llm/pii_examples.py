"""Synthetic training data for the span classifier, for use when no real annotations are available.

Each sentence contains one generated value: either PII or a similar-looking hard negative.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql import sql_literal, sql_literals
from forecourt.llm.pii_candidates import DIGITS_EXPR, passes_luhn

# Format placeholders, each replaced by a random character from its alphabet. A trailing ``!`` is a Luhn check digit.
ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "0123456789abcdef",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
NEUTRAL_TEMPLATES = (
    "{}",
    "it was {} and then some",
    "see {}.",
    "noted: {} (as before)",
)
REFERENCE_CODE_TEMPLATES = (
    "order {} has shipped",
    "invoice no {}",
    "tracking number: {}",
    "serial {}.",
    "part {} fits",
)
PASSWORD_TEMPLATES = (
    "the password is {}",
    "our passphrase was {} then",
    "use password {}.",
    "set the password to {} today",
)

# Each case is (PII kind or None for a hard negative, value formats, sentence templates).
CASES = (
    (
        "email",
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~ at ~~~~~~~ dot net",
        ),
        NEUTRAL_TEMPLATES,
    ),
    (
        "email",
        ("~~~~## @ ~~~~~.de", "~~~~~~@~~~~.~~~~~~.fr"),
        ("mail me: {}", "contact {} today", *NEUTRAL_TEMPLATES),
    ),
    (None, ("~~~~~~ @ #.##", "## @ ##.##", "~~~~~@#.##.#"), NEUTRAL_TEMPLATES),
    (
        "ip",
        ("2001:db8:&&&&:&&&:&&&&:&&&&:&&&:&&&&", "fe80::&&&&:&&&:&&&&", "2001:db8::&&"),
        ("client {} left", *NEUTRAL_TEMPLATES),
    ),
    (
        None,
        ("1#:%#:%#", "#:0#:1#", "add::bee", "a::f"),
        ("from {} on", *NEUTRAL_TEMPLATES),
    ),
    (
        "card",
        (
            "4##############!",
            "5###.####.####.###!",
            "37## ###### ####!",
            "4###-####-####-###!",
        ),
        NEUTRAL_TEMPLATES,
    ),
    (
        "card",
        ("4###############", "5### #### #### ####", "4##############!"),
        ("my card is {}", "Visa: {}, valid"),
    ),
    (
        None,
        ("%###############", "%###-####-####-####", "978##########", "#### #### ####"),
        (*REFERENCE_CODE_TEMPLATES, *NEUTRAL_TEMPLATES),
    ),
    (
        "phone",
        (
            "+1 (%##) %##-####",
            "(%##) %##-####",
            "+44 %# #### ####",
            "+33 % ## ## ## ##",
        ),
        NEUTRAL_TEMPLATES,
    ),
    (
        "phone",
        ("%##-%##-####", "0% ## ## ## ##", "%##.%##.####"),
        ("call {} now", *NEUTRAL_TEMPLATES),
    ),
    (
        "phone",
        ("%#########", "0%# #######", "%##-####", "0%### ######"),
        ("call me on {}", "Tel. {}", "phone: {} or"),
    ),
    (
        None,
        ("%#########", "%######", "%########", "%##-####", "%####-###"),
        (*REFERENCE_CODE_TEMPLATES, *NEUTRAL_TEMPLATES),
    ),
    (
        None,
        ("%##-%##-####", "%##-##-####", "0%# #######", "^^##^^^^############"),
        REFERENCE_CODE_TEMPLATES,
    ),
    (
        None,
        (
            "20##-0%-1#",
            "1#.0%.19##",
            "0%.0%.20##",
            "19##-20##",
            "%#-%#",
            "%.##",
            "0.####",
            "%#.######",
        ),
        NEUTRAL_TEMPLATES,
    ),
    (
        None,
        ("%## ### ###", "%.###.###", "%# ###", "%#######"),
        ("about {} people", "{} €", "a total of {}", *NEUTRAL_TEMPLATES),
    ),
    (
        None,
        ("%.##.####", "%##.%##.%##.9##", "1# %# %# %#"),
        ("version {}", *NEUTRAL_TEMPLATES),
    ),
    ("ssn", ("%##-##-####",), ("SSN {}", *NEUTRAL_TEMPLATES)),
    ("ssn", ("%########", "%## ## ####"), ("SSN: {}", "social security number is {}.")),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "FR#########################",
            "GB##^^^^##############",
        ),
        ("IBAN {}", *NEUTRAL_TEMPLATES),
    ),
    (None, ("^^##^^^^####", "^^## ^^^^ ^^^^"), NEUTRAL_TEMPLATES),
    (
        "secret",
        (
            "AKIA" + "^" * 16,
            "AKIA^^%^^^^%^^^^^%^^",
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
        ),
        NEUTRAL_TEMPLATES,
    ),
    (
        "secret",
        ("&" * 18, "&" * 40, "*" * 32, "^~~~~~##", "~~~#~~#~~~"),
        ("password={} and", 'token = "{}"', "api_key: {}"),
    ),
    (
        None,
        ("&" * 32, "&" * 40, "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&"),
        ("commit {}", "sha1: {}", *NEUTRAL_TEMPLATES),
    ),
    (
        None,
        ("~~~~~~~~", "^~~~~~~~~~", "~~~~~-~~~~~~-20##-~~~~"),
        ("password: {} field", "name={}", *NEUTRAL_TEMPLATES),
    ),
    (
        "secret",
        ("~~~~~~#", "^~~~~~~##", "~~~#!~~~~", "^~~~?~~~~#", "~~~~$####"),
        PASSWORD_TEMPLATES,
    ),
    (None, ("~~~~~~", "~~~~~~~~~", "^~~~~~~~", "~~~~-~~~~~~~"), PASSWORD_TEMPLATES),
    (
        None,
        ("%## %## %###", "%# %# %# %#", "%### %###"),
        ("the results were {}", "sizes {} and up", *NEUTRAL_TEMPLATES),
    ),
    ("phone", ("%## %## ####",), ("call {} now", "phone {}", "fax: {}.")),
    (None, ("^~~~~~##", "~~~~~~.~~~/~~~#"), ("title: {}", "https://{}", "id={}")),
)


def generate_synthetic_examples(spark: SparkSession, n_samples: int = 12) -> DataFrame:
    """Generate ``n_samples`` rows of ``text`` and ground-truth ``spans`` for each format and template pair."""
    case_structs = ", ".join(
        f"struct({sql_literal(kind) if kind else 'NULL'}, {sql_literals([value_format, *template.split('{}')])})"
        for kind, value_formats, templates in CASES
        for value_format in value_formats
        for template in templates
    )
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', CAST(pmod(xxhash64(id, sentence, i), {len(alphabet)}) AS INT) + 1, 1)"
        for placeholder, alphabet in ALPHABETS.items()
    )
    luhn_candidates = "transform(sequence(0, 9), d -> replace(filled, '!', string(d)))"
    span_expr = "struct(kind, length(before) AS start, length(before || chosen) AS end)"
    return (
        spark.range(0, n_samples, numPartitions=min(n_samples, 4))
        .selectExpr("id", f"posexplode(array({case_structs})) AS (sentence, parts)")
        .selectExpr("id", "sentence", "parts.*")
        .toDF("id", "sentence", "kind", "shape", "before", "after")
        .selectExpr(
            "*",
            f"array_join(transform(split(shape, ''), (c, i) -> CASE c {when_clauses} ELSE c END), '') AS filled",
        )
        .selectExpr(
            "*",
            f"IF(endswith(shape, '!'), filter({luhn_candidates}, value -> {passes_luhn(DIGITS_EXPR)})[0], filled) AS chosen",
        )
        .selectExpr(
            "before || chosen || after AS text",
            f"IF(kind IS NULL, array(), array({span_expr})) AS spans",
        )
    )
