"""Helpers that operators use to read document columns and pass the remaining columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from forecourt.functions.sql import name

# Input text for all operators: coerced to valid UTF-8, with null treated as an empty string.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
# Composite key that distinguishes documents even when ids are duplicated or null. Sorts by id, nulls last.
DOC_KEY_EXPR = f"struct(doc_id IS NULL AS unnamed, CAST(doc_id AS BIGINT) AS doc_id, xxhash64({TEXT_EXPR}) AS text_hash)"


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(alias) for alias, column in columns.items()),
    )


def unnest_row(df: DataFrame, *results: str | Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing existing columns of the same name."""
    nested_df = df.select("row", struct(*results).alias("result"))
    columns = {
        field.lower(): f"{struct_name}.{name(field)}"
        for struct_name in ("row", "result")
        for field in nested_df.schema[struct_name].dataType.names
    }
    return nested_df.selectExpr(*columns.values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    return unnest_row(nest_row(docs, fields=struct_col), "fields.*")
