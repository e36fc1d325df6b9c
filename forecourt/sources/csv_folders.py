"""Read CSV files with mixed encodings, delimiters and headers from storage without loading whole files into memory.

Files are listed and scanned once to stage their lines in a table, from which each file's dialect is detected.
Well-formed files, with one complete record per line, use Spark's CSV parser, which spreads large files across tasks.
That parser cannot distinguish missing cells from empty ones and handles stray quotes differently, so all other files
are streamed through the ``csv_files`` parser. Both paths yield the same rows as reading the file as a download.
"""

import codecs
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, from_csv, lit, transform, when

from forecourt.functions.sql import sql_literal, evaluate_once
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import coalesce_if_tiny, source_bytes, split_bytes, stage
from forecourt.sources import csv_files
from forecourt.sources.tables import empty_table

UTF_8, LATIN_1 = "utf-8", "iso8859-1"
# Files beyond these dialect and column limits fall back to the streaming parser.
MAX_DIALECTS, MAX_COLUMNS = 16, 1_000


@dataclass(frozen=True)
class CsvFolder:
    """``files``: fetch_id, ``resource`` (the path), fetched_at and ``tidy`` (well-formed) for each non-empty file.

    ``records``: the parsed records, in the same format as ``csv_files.read_csv_downloads``.
    """

    files: DataFrame
    records: DataFrame


def read_csv_folder(
    spark: SparkSession, path: str, encoding: str | None = None
) -> CsvFolder:
    """Read all files under ``path``, falling back to Latin-1 for those invalid in ``encoding`` (default UTF-8)."""
    encoding = codec_name(encoding)
    lines = _lines(spark, path)
    files = stage(_detect_dialects(lines, encoding))
    label = expr("string(dialect)")
    groups = (
        coalesce_if_tiny(files)
        .groupBy("dialect", label.alias("label"))
        .agg(F.sum("size"))
        .collect()
    )
    well_formed = [
        group
        for group in sorted(groups, key=itemgetter(2), reverse=True)
        if group.dialect
    ][:MAX_DIALECTS]
    is_well_formed = coalesce(label, lit("")).isin(
        [group.label for group in well_formed]
    )
    record_dfs = [empty_table(spark, csv_files.RECORD_SCHEMA)]
    if well_formed:
        record_dfs.append(
            _read_well_formed(
                lines,
                files.filter(is_well_formed),
                [group.dialect for group in well_formed],
            )
        )
    if len(well_formed) < len(groups):
        record_dfs.append(
            _read_streamed(lines, files.filter(~is_well_formed), encoding)
        )
    file_metadata = files.selectExpr(
        "fetch_id", "resource", "fetched_at", "dialect IS NOT NULL AS tidy"
    )
    return CsvFolder(
        file_metadata,
        csv_files.with_record_map(reduce(DataFrame.unionByName, record_dfs)),
    )


def codec_name(encoding: str | None) -> str:
    """Return Python's canonical name for a text encoding, falling back to Latin-1 if it is unknown."""
    try:
        "a".encode(encoding or UTF_8)
    except (LookupError, ValueError):
        return LATIN_1
    return codecs.lookup(encoding or UTF_8).name


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Stage the undecoded lines. ``split`` and ``place`` define their order within each ``file``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "_metadata.file_size AS size",
        "_metadata.file_modification_time AS modified",
        "binary(value) AS line",
    )
    # Cap the partition count: Spark plans a task for every few dozen files, however small they are.
    num_partitions = 2 * max(
        spark.sparkContext.defaultParallelism, source_bytes(lines) // split_bytes(spark)
    )
    return stage(lines.coalesce(num_partitions)).withColumn(
        "line", expr("string(line)")
    )


def _cell_count_sql(separator: str) -> str:
    """Build SQL for the cell count of ``line``: null if blank, 0 if it is not one correctly quoted record."""
    # Reject U+FFFF, which Spark's parser would treat as the end of the line.
    cell_pattern = rf'(?:"(?:[^"\r\x00￿]++|"")*+"|[^"\r\x00￿{separator}]*+)'
    record_pattern = rf"\A{cell_pattern}(?:{separator}{cell_pattern})*+\r?\z"
    non_separators = rf'"[^"]*+"|[^"{separator}]++'
    return rf"""
        CASE WHEN line IN ('', '\r') THEN NULL
             WHEN line RLIKE {sql_literal(record_pattern)} THEN length(regexp_replace(line, {sql_literal(non_separators)}, '')) + 1
             ELSE 0
        END
    """


def _detect_dialects(lines: DataFrame, encoding: str) -> DataFrame:
    """Return one row per file, with a ``dialect`` (separator, encoding, column count) if it is well-formed."""
    with_widths = lines.selectExpr(
        "*", f"array({_cell_count_sql(',')}, {_cell_count_sql(';')}) AS widths"
    )
    agg_exprs = (
        "min_by(struct(make_valid_utf8(line) AS line, widths), struct(split, place)) AS head",
        r"max_by(endswith(line, '\r'), struct(split, place)) AS return_last",
        "array(min(widths[0]), min(widths[1])) AS narrowest",
        "array(max(widths[0]), max(widths[1])) AS widest",
        "bool_and(is_valid_utf8(line)) AS is_utf_8",
        # The scan strips the BOM and the trailing newline, so infer both from the difference in byte count.
        "size - sum(octet_length(line) + 1) AS unseen",
    )
    return (
        with_widths.groupBy("file", "size", "modified")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "file",
            "size",
            "url_decode(replace(file, '+', '%2B')) AS resource",
            "xxhash64(resource) AS fetch_id",
            "CAST(modified AS TIMESTAMP_NTZ) AS fetched_at",
            "unseen IN (2, 3) AS marked",
            "unseen IN (0, 3) AS ended",
            f"if({encoding == UTF_8} AND NOT is_utf_8, '{LATIN_1}', '{encoding}') AS encoding",
            "int(regexp_count(head.line, ';') > regexp_count(head.line, ',')) AS choice",
            f"""if(narrowest[choice] = head.widths[choice] AND narrowest[choice] > 1 AND widest[choice] <= {MAX_COLUMNS}
                   AND (ended OR NOT return_last) AND (encoding = '{UTF_8}' OR encoding = '{LATIN_1}' AND NOT marked),
                   struct(array(',', ';')[choice] AS separator, encoding, narrowest[choice] AS width),
                   NULL) AS dialect""",
        )
    )


def _cells(dialects: Sequence[Row]) -> Column:
    """Parse a well-formed ``line`` into an array of cells. Its ``dialect`` must be one of ``dialects``."""
    text = expr(
        rf"replace(if(dialect.encoding = '{UTF_8}', line, decode(binary(line), 'ISO-8859-1')), '\r', '')"
    )

    def parse_with_layout(separator: str, width: int) -> Column:
        fields = [f"c{i}" for i in range(width)]
        parsed = from_csv(
            text,
            ", ".join(f"{field} STRING" for field in fields),
            {"sep": separator, "escape": '"'},
        )
        matches_layout = expr(
            f"dialect.separator = '{separator}' AND dialect.width = {width}"
        )
        return when(
            matches_layout,
            evaluate_once(parsed, lambda row: array(*(row[field] for field in fields))),
        )

    layouts = sorted({(dialect.separator, dialect.width) for dialect in dialects})
    return transform(
        coalesce(*starmap(parse_with_layout, layouts)),
        lambda cell: coalesce(cell, lit("")),
    )


def _read_well_formed(
    lines: DataFrame, files: DataFrame, dialects: Sequence[Row]
) -> DataFrame:
    non_blank_lines = lines.filter(r"line NOT IN ('', '\r')")
    splits = (
        coalesce_if_tiny(non_blank_lines)
        .groupBy("file", "split")
        .agg(expr("count(*) AS n"))
    )
    splits = splits.withColumn(
        "first", expr("sum(n) OVER (PARTITION BY file ORDER BY split) - n")
    )
    splits = stage(
        splits.join(files, "file").select(
            "file", "split", "first", "fetch_id", "dialect"
        )
    )
    record_no = expr(
        "first + row_number() OVER (PARTITION BY file, split ORDER BY place) - 1"
    )
    numbered = non_blank_lines.join(splits, ["file", "split"]).withColumn(
        "record_no", record_no
    )
    numbered = stage(
        numbered.select("fetch_id", "record_no", _cells(dialects).alias("cells"))
    )
    has_later_duplicate = (
        "array_contains(slice(cells, n + 1, size(cells)), cells[n - 1])"
    )
    deduplicated_positions = (
        f"filter(sequence(1, size(cells)), n -> NOT {has_later_duplicate})"
    )
    selected_cells = "transform(field_nos, n -> cells[n - 1])"
    headers = numbered.filter("record_no = 0").withColumn(
        "field_nos", expr(deduplicated_positions)
    )
    headers = stage(
        headers.selectExpr("fetch_id", "field_nos", f"{selected_cells} AS fields")
    )
    return lookup_join(
        numbered.filter("record_no > 0"), headers, ["fetch_id"]
    ).selectExpr(
        "fetch_id", "record_no", "field_nos", "fields", f"{selected_cells} AS cells"
    )


def _read_streamed(lines: DataFrame, files: DataFrame, encoding: str) -> DataFrame:
    def map_file_lines(func: Callable, files_df: DataFrame, schema: str) -> DataFrame:
        """Apply ``func`` to lines partitioned by file, as detecting quoted newlines requires parsing from the start."""
        metadata = files_df.select("file", "fetch_id", "encoding", "marked", "ended")
        sorted_lines = (
            lines.join(metadata, "file")
            .repartition("file")
            .sortWithinPartitions("file", "split", "place")
        )
        return sorted_lines.selectExpr(
            *metadata.columns[1:], "binary(line)"
        ).mapInArrow(func, schema)

    if encoding not in (UTF_8, LATIN_1):
        detected_encodings = stage(
            map_file_lines(_detect_encodings, files, "fetch_id BIGINT, encoding STRING")
        )
        files = files.drop("encoding").join(detected_encodings, "fetch_id")
    return map_file_lines(_parse_streams, files, csv_files.RECORD_SCHEMA)


def _iter_file_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, Iterator[str]]]:
    """Yield each file's id, encoding and text chunks. Consume the chunks before advancing to the next file."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (fetch_id, encoding, has_bom, has_final_newline), file_rows in groupby(
        rows, key=itemgetter(0, 1, 2, 3)
    ):
        yield fetch_id, encoding, _decode_lines(
            map(itemgetter(4), file_rows), encoding, has_bom, has_final_newline
        )


def _decode_lines(
    lines: Iterator[bytes], encoding: str, has_bom: bool, has_final_newline: bool
) -> Iterator[str]:
    first = codecs.BOM_UTF8 * has_bom + next(lines)
    if encoding == "utf-16" and not first.startswith(
        (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    ):
        # Unlike the one-shot decoder, the incremental decoder rejects UTF-16 without a BOM.
        encoding = "utf-16-le"
    return codecs.iterdecode(
        chain([first], (b"\n" + line for line in lines), [b"\n" * has_final_newline]),
        encoding,
    )


def _detect_encodings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fetch_id, encoding, chunks in _iter_file_streams(batches):
        try:
            deque(map(str.encode, chunks), maxlen=0)
        except ValueError:
            encoding = LATIN_1
        yield pa.record_batch({"fetch_id": [fetch_id], "encoding": [encoding]})


def _parse_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        (fetch_id, csv_files.parse_csv_chunks(chunks))
        for fetch_id, _, chunks in _iter_file_streams(batches)
    )
    return csv_files.record_batches(files)
