"""Map catalog records with any header layout to the canonical column names.

Fields of a record that map to the same name are coalesced to the first non-null value. An empty string
is non-null, so it takes precedence over later fields.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, map_from_entries, transform

from forecourt.functions.headers import (
    canonical_column_name,
    canonical_header,
    snake_case,
)
from forecourt.functions.sql import sql_literal, sql_literals, name
from forecourt.operators.lookup import lookup_join
from forecourt.rules import CATALOG_COLUMNS
from forecourt.runtime import coalesce_if_tiny, stage

EXTRAS_COLUMN = "_extras"


def rename_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names, falling back to snake_case for unknown columns."""
    positional_names = [f"_{index}" for index in range(len(df.columns))]
    source_columns = defaultdict(list)
    for header, positional_name in zip(df.columns, positional_names):
        source_columns[canonical_column_name(header)].append(positional_name)
    coalesce_exprs = (
        f"coalesce({', '.join(sources)}) AS {name(column)}"
        for column, sources in source_columns.items()
    )
    return df.toDF(*positional_names).selectExpr(*coalesce_exprs)


def normalize_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Expand the map column ``record`` into the known catalog columns and an ``extras`` map."""
    return _project_canonical_columns(
        records, _build_header_mappings(records), keep, CATALOG_COLUMNS
    )


def records_to_columns(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Expand the map column ``record`` into the known catalog columns present in the data.

    To keep the schema narrow, all unknown fields are packed into ``EXTRAS_COLUMN``, a sorted array of the
    non-null entries. The column's metadata lists every unknown field, for use with ``expand_extras``.
    """
    header_mappings = _build_header_mappings(records)
    column_names = collect_column_names(
        coalesce_if_tiny(header_mappings).select(explode("_names"))
    )
    normalized_df = _project_canonical_columns(
        records,
        header_mappings,
        keep,
        [column for column in column_names if column in CATALOG_COLUMNS],
    )
    non_null_extras = expr(
        "filter(map_entries(extras), entry -> entry.value IS NOT NULL)"
    )
    extras_metadata = {
        "fields": [column for column in column_names if column not in CATALOG_COLUMNS]
    }
    return normalized_df.select(
        "*", non_null_extras.alias(EXTRAS_COLUMN, metadata=extras_metadata)
    ).drop("extras")


def get_extra_fields(records: DataFrame) -> list[str]:
    """Return the unknown field names of a ``records_to_columns`` result, or an empty list for other DataFrames."""
    return (
        records.schema[EXTRAS_COLUMN].metadata["fields"]
        if EXTRAS_COLUMN in records.columns
        else []
    )


def expand_extras(df: DataFrame, column_to_field: Mapping[str, str]) -> DataFrame:
    """Replace ``EXTRAS_COLUMN``, if present, with one column per entry in ``column_to_field``."""
    if EXTRAS_COLUMN not in df.columns:
        return df
    field_exprs = (
        f"try_element_at({EXTRAS_COLUMN}, {sql_literal(field)}) AS {name(column)}"
        for column, field in column_to_field.items()
    )
    return df.withColumn(EXTRAS_COLUMN, map_from_entries(EXTRAS_COLUMN)).selectExpr(
        f"* EXCEPT ({EXTRAS_COLUMN})", *field_exprs
    )


def to_canonical_cells(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per record and canonical ``column_name``, with its coalesced ``value`` and source ``headers``."""
    source_headers_sql = (
        "transform(_places, places -> transform(places, i -> _headers[i]))"
    )
    cells_sql = f"inline(arrays_zip(array_distinct(_names), _cells, {source_headers_sql})) AS (column_name, value, headers)"
    return _with_cells(
        records, _build_header_mappings(records), "array_distinct(_names)"
    ).selectExpr(*keep, cells_sql)


def collect_column_names(names_df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of a single-column DataFrame for use as column names."""
    return sorted(row[0] for row in names_df.distinct().collect())


def _project_canonical_columns(
    records: DataFrame,
    header_mappings: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    known_columns_sql = f"CAST(array({sql_literals(columns)}) AS ARRAY<STRING>)"
    header_mappings = header_mappings.selectExpr(
        "*", f"array_sort(array_except(_names, {known_columns_sql})) AS _unknown"
    )
    return _with_cells(
        records, header_mappings, f"concat({known_columns_sql}, _unknown)"
    ).selectExpr(
        *keep,
        *(f"get(_cells, {index}) AS {column}" for index, column in enumerate(columns)),
        f"map_from_arrays(_unknown, slice(_cells, {len(columns) + 1}, size(_unknown))) AS extras",
    )


def _build_header_mappings(records: DataFrame) -> DataFrame:
    """Map each distinct ``_headers`` list to its canonical ``_names``, to avoid renaming headers per record."""
    headers = records.selectExpr("map_keys(record) AS _headers").distinct()
    canonical_names = transform(transform("_headers", snake_case), canonical_header)
    return stage(headers.withColumn("_names", canonical_names))


def _with_cells(
    records: DataFrame, header_mappings: DataFrame, columns_sql: str
) -> DataFrame:
    """Add ``_cells``, the record's value for each column name in the SQL array ``columns_sql``."""
    indices_sql = f"transform({columns_sql}, c -> filter(transform(_names, (n, i) -> if(n = c, i, -1)), i -> i >= 0))"
    cells_sql = "transform(_places, places -> aggregate(places, string(NULL), (cell, i) -> coalesce(cell, _values[i])))"
    df = records.selectExpr(
        "* EXCEPT (record)",
        "map_keys(record) AS _headers",
        "map_values(record) AS _values",
    )
    return lookup_join(
        df, header_mappings.withColumn("_places", expr(indices_sql)), ["_headers"]
    ).withColumn("_cells", expr(cells_sql))
