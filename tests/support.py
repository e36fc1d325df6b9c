"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import TABLES


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(rows: Iterable[dict | tuple], schema: pa.Schema | str) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given an Arrow schema, DDL string or table name.

    Flag (int16) columns missing from a dict row default to 0; other missing values are null.
    """
    if isinstance(schema, str):
        schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    flag_defaults = {field.name: 0 for field in schema if field.type == pa.int16()}
    return pa.Table.from_pylist(
        [
            (
                flag_defaults | row
                if isinstance(row, dict)
                else dict(zip(schema.names, row))
            )
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), TABLES.get(schema, schema)
    )


def write_rows(
    path: Path, rows: Iterable[dict | tuple], schema: pa.Schema | str
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match on every column of ``actual``, ignoring row order and numeric rounding."""
    actual_rows = rows_of(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    columns = list(actual_rows[0]) if actual_rows else []

    def sort_key(row: dict) -> tuple:
        values = [row[column] for column in columns]
        numbers = [
            round(float(value), 3)
            for value in values
            if isinstance(value, float | Decimal)
        ]
        return [
            repr(None if isinstance(value, float | Decimal) else value)
            for value in values
        ], repr([value is None for value in values] + numbers)

    for row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in columns
            if not _values_match(row[c], expected_row[c])
        }
        assert not mismatches, f"found and expected differ in {mismatches} for {row}"


def _values_match(actual, expected) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if isinstance(actual, Decimal) and actual.as_tuple().exponent == -4:
        # Scores and medians can fall exactly halfway between two 4-decimal values and may round either way.
        return abs(float(actual) - float(expected)) <= (
            1.0001e-4 if isinstance(expected, Decimal) else 0.5001e-4
        )
    return actual == expected
