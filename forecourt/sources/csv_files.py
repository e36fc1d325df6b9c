"""Read CSV downloads whose encoding, delimiter and header vary between files.

Spark's CSV reader supports only one dialect and one header per scan, and few encodings. Instead, each
task parses the files in its partition and streams their records back in Arrow batches. For files in
storage, see ``csv_folders``.
"""

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.runtime import repartition_small_input

RECORDS_PER_BATCH = 2_000
RECORD_SCHEMA = "fetch_id BIGINT, record_no BIGINT, field_nos ARRAY<INT>, fields ARRAY<STRING>, cells ARRAY<STRING>"
# Placeholder for a carriage return that is not part of a CRLF. Decoded text never contains a lone surrogate.
_BARE_CR_PLACEHOLDER = chr(0xDC0D)


def read_csv_downloads(fetches: DataFrame, first_only: bool = False) -> DataFrame:
    """Parse each ``csv_bytes`` value into one row per record: fetch_id, record_no and the ``record`` map.

    Empty cells are ``''``, cells missing from a short record are null and extra cells are dropped.
    For duplicate headers the last column is kept; ``field_nos`` gives each field's position in the header row.
    With ``first_only``, only the first record of each file is read; it includes all of the file's headers.
    """
    files = repartition_small_input(
        fetches.filter("csv_bytes IS NOT NULL").select(
            "fetch_id", "declared_encoding", "csv_bytes"
        )
    )
    return with_record_map(
        files.mapInArrow(
            partial(_parse_files, limit=1 if first_only else None), RECORD_SCHEMA
        )
    )


def with_record_map(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "fetch_id", "record_no", "field_nos", "map_from_arrays(fields, cells) AS record"
    )


def parse_csv_chunks(chunks: Iterable[str]) -> Iterator[list[str]]:
    """Lazily parse CSV rows from chunks of text, buffering at most one parsed row."""
    lines = (
        re.sub(r"\r(?!\n)", _BARE_CR_PLACEHOLDER, line) for line in _iter_lines(chunks)
    )
    first_line = next(lines).removeprefix("\N{BYTE ORDER MARK}")
    rows = csv.reader(
        chain([first_line], lines), delimiter=max(",;", key=first_line.count)
    )
    return ([cell.replace(_BARE_CR_PLACEHOLDER, "\r") for cell in row] for row in rows)


def record_batches(
    files: Iterable[tuple[int, Iterator]], limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches matching ``RECORD_SCHEMA`` from each file's ``(fetch_id, rows)`` pair."""
    csv.field_size_limit(sys.maxsize)
    string_list_type = pa.list_(pa.string())
    numeric_fields = {
        "fetch_id": pa.int64(),
        "record_no": pa.int64(),
        "field_nos": pa.list_(pa.int32()),
    }
    schema = pa.schema(
        {**numeric_fields, "fields": string_list_type, "cells": string_list_type}
    )
    records = (
        record for file in files for record in islice(_iter_records(*file), limit)
    )
    for batch in batched(records, RECORDS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)


def _iter_lines(chunks: Iterable[str]) -> Iterator[str]:
    remainder = ""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split("\n")
        yield from (f"{line}\n" for line in lines)
    yield remainder


def _decode(content: bytes, declared_encoding: str | None) -> str:
    try:
        text = content.decode(declared_encoding or "utf-8")
        text.encode()
    except (LookupError, ValueError):
        text = content.decode("latin-1")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _parse_rows(text: str) -> Iterator[list[str]]:
    first_line = text.partition("\n")[0]
    delimiter = max(",;", key=first_line.count)
    text, n_masked = re.subn(r"\r(?!\n)", _BARE_CR_PLACEHOLDER, text)
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    return (
        ([cell.replace(_BARE_CR_PLACEHOLDER, "\r") for cell in row] for row in rows)
        if n_masked
        else rows
    )


def _iter_records(fetch_id: int, rows: Iterator[list[str]]) -> Iterator[tuple]:
    header = next(rows, [])
    if not header:
        return
    indices = sorted({field: index for index, field in enumerate(header)}.values())
    field_nos = [index + 1 for index in indices]
    fields = [header[index] for index in indices]
    for record_no, row in enumerate(filter(None, rows), start=1):
        row += [None] * (len(header) - len(row))
        yield fetch_id, record_no, field_nos, fields, [row[index] for index in indices]


def _parse_files(
    batches: Iterator[pa.RecordBatch], limit: int | None
) -> Iterator[pa.RecordBatch]:
    files = (file.values() for batch in batches for file in batch.to_pylist())
    parsed_files = (
        (fetch_id, _parse_rows(_decode(content, encoding)))
        for fetch_id, encoding, content in files
    )
    return record_batches(parsed_files, limit)
