"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    json_object_keys,
    lit,
    nvl2,
    regexp_replace,
    when,
    xxhash64,
)

from forecourt.functions.sql import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Anchored at the end of the previous match. Captures the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``. Return null unless the entire text is one valid JSON object.

    ``from_json`` alone accepts trailing garbage and returns the same nulls for malformed and empty documents.
    The text is therefore wrapped in an envelope object that must have exactly its own two keys and end with a
    checksum of the text. This prevents the input from injecting keys or closing the envelope early.
    """
    schema = f"document STRUCT<{fields}>, seal BIGINT, trouble STRING"

    def parse(body: Column) -> Column:
        checksum = xxhash64(body)
        envelope = concat(
            lit('{"document":'),
            body,
            lit(',"seal":'),
            checksum.cast("string"),
            lit("}"),
        )
        parsed = from_json(
            envelope,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "trouble"},
        )
        # Spark keeps parsing after a type mismatch or a syntax error inside a field. A second pass that
        # reads only the checksum fails on syntax errors alone, which distinguishes the two.
        reparsed_checksum = from_json(
            envelope, "seal BIGINT", _STRICT_JSON_OPTIONS
        ).seal
        has_expected_keys = json_object_keys(envelope) == lit(["document", "seal"])
        return evaluate_once(
            parsed,
            lambda p: when(
                (nvl2(p.trouble, reparsed_checksum, p.seal) == checksum)
                & has_expected_keys,
                p.document,
            ),
        )

    return evaluate_once(col(text) if isinstance(text, str) else text, parse)


def quote_numbers(text: Column | str) -> Column:
    """Quote the numbers in a JSON document so that, for example, ``0.0001`` is not read as ``1.0E-4``."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def deduplicate_map_keys(map_column: str) -> Column:
    """Keep the last value per map key, since ``from_json`` retains duplicate keys. Null input yields an empty map."""
    distinct_keys = f"array_distinct(map_keys({map_column}))"
    last_value = f"element_at(map_values({map_column}), -int(array_position(reverse(map_keys({map_column})), key)))"
    deduplicated = f"map_from_arrays({distinct_keys}, transform({distinct_keys}, key -> {last_value}))"
    return expr(
        f"if(size({distinct_keys}) < size({map_column}), {deduplicated}, coalesce({map_column}, map()))"
    )
