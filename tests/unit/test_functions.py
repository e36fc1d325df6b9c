"""Test column expressions on known examples, and on random text against pure-Python reference implementations."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, map_entries

from forecourt.functions import headers, keys, numbers, text, titles
from forecourt.functions.json_text import (
    deduplicate_map_keys,
    parse_object,
    quote_numbers,
)
from forecourt.functions.similarity import ratio, similarity_ratios
from forecourt.functions.sql import sql_literal
from forecourt.operators.repair import split_titles
from tests.brute_force import values
from tests.brute_force.deliveries import parse_json_object
from tests.odd_rows import ACUTE, NBSP, NNBSP
from tests.support import make_df, collect_tuples


def evaluate(spark, function, texts):
    df = make_df(spark, enumerate(texts), "place INT, text STRING").select(
        "place", function("text")
    )
    return [result for _, result in sorted(df.collect())]


EXAMPLES = {
    numbers.parse_measure: {
        "150,86": 150.86,
        " -1e2 ": -100,
        "1 200,5": None,
        "1.200,5": None,
        "12d": None,
        "NaN": None,
    },
    numbers.parse_price: {
        f"25{NNBSP}000{NBSP}€": 25_000,
        "25.000": 25_000,
        "25.000,00": 25_000,
        "£25,990": 25_990,
        "25,99": 25.99,
        "25,000.00": 25,
        "1.234.567": None,
        "0": None,
        "-5": None,
        None: None,
    },
    numbers.parse_mileage: {
        "85.000 km": 85_000,
        "1.234.567": 1_234_567,
        "85.5": 85.5,
        "12,5": 125,
        "-0": 0,
        "...": None,
    },
    numbers.parse_year: {
        "03/2019": 2019,
        "2019.0": 2019,
        "1985 ou 2001": 2001,
        "2030": None,
        "é2019": None,
    },
    numbers.all_digits: {"12 990 €": 12_990, "12 990,50 €": 1_299_050, "prix": None},
    numbers.first_year: {"Peugeot 2008 03/2021": 2008, "1985 2019": None, "2027": None},
    keys.brand_key: {
        "Mercedes-Benz": "mercedes benz",
        " Škoda": "skoda",
        "Bjørkval": "bj rkval",
        None: "",
    },
    keys.model_key: {
        "Clio IV 1.5 dCi 90ch Business": "clio",
        "Clio V": "clio v",
        "308 SW BlueHDi 130": "308 bluehdi 130",
        f"Se{ACUTE}rie 3 320d Sport Line Coupé": "serie 3 320d line",
        "19": "",
    },
    keys.fuel_key: {
        " Diesel": "GAZOLE",
        "ESS+ELEC HR": "HYBRIDE RECHARGEABLE",
        "hydrogène": "HYDROGÈNE",
        None: "",
    },
    keys.fuel_class: {
        "ELECTRIC": "ELECTRIQUE",
        "gazole ": "DIESEL",
        "GAZ+ELEC HNR": "HYBRIDE DIESEL",
        "ELEC+ESS": "ELEC+ESS",
    },
    headers.snake_case: {
        "Libellé modèle": "libell_modle",
        "Essai HC+NOx": "essai_hcnox",
        "%": "col_unknown",
    },
    text.is_blank: {None: True, f"\t{NBSP}{NNBSP}": True, " x": False},
    titles.extract_fuel: {
        "électrique/essence": "ESSENCE",
        "hybride diesel": "DIESEL",
        "électrique": "ELECTRIQUE",
        "x": "",
    },
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_examples(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


NUMBER_PARTS = [
    "1",
    "0",
    "25",
    "000",
    "2019",
    ".",
    ",",
    ".",
    " ",
    NBSP,
    "€",
    "-",
    "e",
    "km",
    "_",
]
WORD_PARTS = ["sport", "II", "e-tech", "90", "ch", ACUTE, *"15.  -_Éøİế²%("]


@pytest.mark.parametrize(
    "function, rule, parts",
    [
        (numbers.parse_price, values.parse_price, NUMBER_PARTS),
        (numbers.parse_mileage, values.parse_mileage, NUMBER_PARTS),
        (numbers.parse_year, values.parse_year, NUMBER_PARTS),
        (keys.brand_key, values.brand_key, WORD_PARTS),
        (keys.model_key, values.model_key, WORD_PARTS),
        (headers.snake_case, values.to_snake_case, WORD_PARTS),
        (headers.snake_case, headers.canonical_column_name, WORD_PARTS),
    ],
)
def test_expressions_match_reference_on_random_text(spark, function, rule, parts):
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(3_000)]
    assert dict(zip(texts, evaluate(spark, function, texts))) == {
        text: rule(text) for text in texts
    }


@given(st.text("abc ", max_size=30), st.text("abc ", max_size=30))
def test_ratio_matches_ratcliff_obershelp(a, b):
    assert ratio(a, b) == values.similarity(a, b)


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdé😀 "])
def test_vectorized_ratios_match_ratcliff_obershelp(alphabet):
    rng = random.Random(1)
    lengths = [*range(12), *range(12), 15, 16, 17, 40, 63, 64, 65]
    a, b = (
        ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(8_000)]
        for _ in "ab"
    )
    assert similarity_ratios(pa.array(a), pa.array(b)).to_pylist() == list(
        map(values.similarity, a, b)
    )
    assert len(similarity_ratios(pa.array(a)[:0], pa.array(b)[:0])) == 0


def test_ratio_is_asymmetric_and_handles_long_strings():
    assert (ratio("tide", "diet"), ratio("diet", "tide")) == (0.25, 0.5)
    assert ratio("ax" * 1_500, "ay" * 1_500) == 0.5


def test_split_titles(spark):
    expected = [
        (None, "", ""),
        ("Citroën C3", "CITROEN", ""),
        ("Mercedes-Benz Classe A", "MERCEDES", "-Benz"),
        ("Tesla Model 3", "", ""),
        ("VW Golf", "VOLKSWAGEN", ""),
        (f"weiße\naudi{NBSP}A3 ou Kia", "AUDI", "A3"),
    ]
    assert (
        collect_tuples(
            split_titles(
                make_df(spark, [row[:1] for row in expected], "nom_complet STRING")
            )
        )
        == expected
    )


def test_absolute_url(spark):
    actual = evaluate(
        spark,
        lambda href: titles.absolute_url(href, "https://a.example"),
        [None, "", "/x", "http://b"],
    )
    assert actual == ["", "", "https://a.example/x", "http://b"]


def test_parse_object_accepts_only_complete_json_objects(spark):
    documents = [
        '{"a": "1"}',
        " {} ",
        '{"a": "1"} x',
        '{"a": "1"',
        "[{}]",
        "3",
        "",
        '{"a": NaN}',
        None,
    ]
    parsed = evaluate(spark, lambda body: parse_object(body, "a STRING"), documents)
    assert parsed == [("1",), (None,), *[None] * 7]


@pytest.mark.parametrize("prepare", [col, quote_numbers])
def test_mutated_json_parses_if_and_only_if_valid(spark, prepare):
    # Truncate or corrupt a synthetic JSON envelope at every character position.
    valid_json = '{"a": "x\\"", "n": -1.5, "data": [{"k": 1, "l": null}, {}], "meta": {"total": 2}, "z": [true]}'
    documents = [valid_json[:end] for end in range(len(valid_json) + 1)]
    documents += [
        valid_json[:i] + char + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for char in ["", *'x0,:"[]{}\t']
    ]
    schema = "a STRING, n VARIANT, data ARRAY<STRING>, meta STRUCT<total STRING>"
    parsed_flags = evaluate(
        spark, lambda body: parse_object(prepare(body), schema).isNotNull(), documents
    )
    assert [
        text
        for text, parsed in zip(documents, parsed_flags)
        if parsed != (parse_json_object(text) is not None)
    ] == []


def test_trailing_content_makes_json_invalid(spark):
    # Synthetic payloads, malformed in a way that would still parse if wrapped in an outer object.
    suffixes = [
        ',"x":{"y":1}',
        ',"meta":{"total":1}',
        ',"document":{"a":"2"}',
        ',"seal":1}',
        ',"seal":1',
        "} ",
        "{}",
    ]
    parsed = evaluate(
        spark,
        lambda body: parse_object(body, "a STRING"),
        ['{"a":"1"}' + suffix for suffix in [*suffixes, " "]],
    )
    assert parsed == [*[None] * len(suffixes), ("1",)]


def test_field_type_mismatch_does_not_make_json_invalid(spark):
    documents = [
        f'{{"data": {value}, "a": "1"}}' for value in ('"x"', '""', "3", '{"k": [1]}')
    ]
    parsed = evaluate(
        spark,
        lambda body: parse_object(body, "data ARRAY<STRING>, a STRING"),
        documents,
    )
    assert parsed == [(None, "1")] * 4


def test_quote_numbers_preserves_formatting_and_leaves_malformed_numbers_invalid(spark):
    documents = [
        '{"a": 0.00010}',
        '{"x": "\\" 1", "a": -1E3}',
        '{"a": 01}',
        "{1: 2}",
        '{"a": 1.}',
    ]
    parsed = evaluate(
        spark, lambda body: parse_object(quote_numbers(body), "a STRING"), documents
    )
    assert parsed == [("0.00010",), ("-1E3",), None, None, None]


def test_deduplicate_map_keys_keeps_last_value(spark):
    df = spark.sql(
        """SELECT from_json('{"a": "1", "b": "2", "a": "3"}', 'MAP<STRING,STRING>') AS record"""
    )
    assert df.select(map_entries(deduplicate_map_keys("record"))).first()[0] == [
        ("a", "3"),
        ("b", "2"),
    ]


def test_sql_literal_round_trips_special_characters(spark):
    special_chars = "it's \\n \n ${spark.app.name} `x` \\"
    assert (
        spark.range(1).selectExpr(sql_literal(special_chars)).first()[0]
        == special_chars
    )
