"""Test that the CSV folder and download readers return the same rows for the same bytes. All files are synthetic."""

import codecs
import random

import pytest
from forecourt.sources import csv_folders
from forecourt.sources.csv_files import read_csv_downloads
from forecourt.sources.csv_folders import read_csv_folder
from tests.support import make_df, override_conf, collect_tuples

WELL_FORMED_CELLS = [
    "a",
    "a",
    "é",
    "",
    " 1 ",
    '""',
    '""""',
    '"x;y,z"',
    '"q""r"',
    '" s "',
    "€",
    "#",
    "\\",
    '"\\"',
    "\t",
]
MALFORMED_CELLS = ['"q\r\n\n"', 'a"b', '"a"b', '"open', "x\ry", "\r", "\x00", ' "a"']


def collect_cells(records):
    return collect_tuples(
        records.selectExpr(
            "* EXCEPT (record)", "map_keys(record)", "map_values(record)"
        )
    )


def random_file(rng: random.Random) -> bytes:
    delimiter = rng.choice(";,")
    line_ending = rng.choice(["\n", "\r\n"])
    n_columns = rng.randint(2, 3)
    cells = rng.choice([WELL_FORMED_CELLS] * 2 + [WELL_FORMED_CELLS + MALFORMED_CELLS])
    row_widths = [n_columns] * 20 + [0, 0, 1, 4]
    lines = [
        delimiter.join(rng.choices(cells, k=rng.choice(row_widths)))
        for _ in range(rng.randint(1, 6))
    ]
    text = line_ending.join(lines) + rng.choice([line_ending, line_ending, "", "\r"])
    content = text.encode(
        rng.choice(["utf-8", "utf-8", "utf-8-sig", "cp1252", "utf-16"])
    )
    return content + b"\x81" * (rng.random() < 0.1)


@pytest.mark.parametrize(
    "encoding, n_files",
    [(None, 400), ("nonsense", 60), ("windows-1252", 30), ("UTF-16", 30)],
)
def test_folder_reader_matches_download_reader_on_random_files(
    spark, tmp_path, monkeypatch, encoding, n_files
):
    monkeypatch.setattr(csv_folders, "MAX_DIALECTS", 7)
    rng = random.Random(n_files)
    contents = {f"file {n}+[%41].csv": random_file(rng) for n in range(n_files)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    folder = read_csv_folder(spark, str(tmp_path), encoding)
    files = folder.files.collect()
    downloads = [
        (file.fetch_id, "", None, encoding, contents[file.resource.rpartition("/")[2]])
        for file in files
    ]
    assert collect_cells(folder.records) == collect_cells(
        read_csv_downloads(make_df(spark, downloads, "catalog_fetches"))
    )
    assert len(files) == sum(
        content not in (b"", codecs.BOM_UTF8) for content in contents.values()
    )
    if encoding is None:
        assert 50 < sum(file.tidy for file in files) < 350


@pytest.mark.parametrize("last_cell, tidy", [("end", True), ("two\nlines", False)])
def test_large_file_is_read_in_splits_preserving_record_order(
    spark, tmp_path, any_size, last_cell, tidy
):
    # Only the last line reveals that the file is not UTF-8.
    lines = [
        "n;text",
        *(f'{n};"cell;{n}"' + "\n" * (n % 3) for n in range(1, 20_000)),
        f'é;"{last_cell}"',
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode("latin-1"))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        folder = read_csv_folder(spark, str(tmp_path))
        actual = collect_tuples(folder.records, "record_no", "record.n", "record.text")
    assert actual == [
        *((n, str(n), f"cell;{n}") for n in range(1, 20_000)),
        (20_000, "é", last_cell),
    ]
    assert collect_tuples(folder.files, "tidy") == [(tidy,)]
    plan = folder.records._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" not in plan and ("MapInArrow" in plan) != tidy


def test_small_files_are_compacted(spark, tmp_path):
    lines = ["1;2", '1;"two\nlines"', "1;a￿b"]
    for n in range(300):
        (tmp_path / f"{n}.csv").write_text(
            f"n;text\n{lines[n % 3]}\n", encoding="utf-8"
        )
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        records = read_csv_folder(spark, str(tmp_path)).records
    assert len(records.inputFiles()) < 50 and not any(
        file.endswith(".csv") for file in records.inputFiles()
    )
    assert collect_tuples(records.groupBy("record.text").count()) == [
        ("2", 100),
        ("a￿b", 100),
        ("two\nlines", 100),
    ]


def test_empty_folder_has_no_records(spark, tmp_path):
    assert read_csv_folder(spark, str(tmp_path)).records.collect() == []
