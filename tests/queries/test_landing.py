"""Test the landing queries against plain Python parsing of each raw file and page."""

from collections import Counter

from forecourt.queries import landing
from forecourt.rules import CATALOG_COLUMNS
from tests.brute_force import deliveries, group_by, pages, values
from tests.support import assert_same_rows


def csv_cells(tables):
    return [
        {
            "fetch_id": fetch["fetch_id"],
            "record_no": record_no,
            "field_no": field_no,
            "field": field,
            "value": value,
        }
        for fetch in tables["catalog_fetches"]
        for record_no, cells in enumerate(deliveries.csv_records(fetch), start=1)
        for field_no, field, value in cells
    ]


def test_catalog_csv_scan(spark, data_dir, tables):
    assert_same_rows(landing.catalog_csv_scan(spark, data_dir), csv_cells(tables))


def test_catalog_header_mapping(spark, data_dir, tables):
    file_counts = Counter(
        field
        for _, field in {
            (cell["fetch_id"], cell["field"]) for cell in csv_cells(tables)
        }
    )
    expected = [
        dict(
            field=f,
            snake=values.to_snake_case(f),
            canonical=values.canonicalize_header(f),
            known=values.canonicalize_header(f) in CATALOG_COLUMNS,
            n_files=n,
        )
        for f, n in file_counts.items()
    ]
    assert_same_rows(landing.catalog_header_mapping(spark, data_dir), expected)


def test_catalog_api_scan(spark, data_dir, tables):
    expected = [
        dict(
            fetch_id=fetch_id,
            page=page,
            record_no=record_no,
            field_no=field_no,
            field=field,
            value=value,
        )
        for fetch_id, api_pages in group_by(
            tables["catalog_api_pages"], lambda page: page["fetch_id"]
        ).items()
        for record_no, (page, record) in enumerate(
            deliveries.api_fetch(api_pages)[1], start=1
        )
        for field_no, (field, value) in enumerate(record.items(), start=1)
    ]
    assert_same_rows(landing.catalog_api_scan(spark, data_dir), expected)


def test_catalog_ingest(spark, any_size, data_dir, tables):
    landed = deliveries.landed_records(tables)
    expected = [
        row | {"field": field, "value": value}
        for row in landed
        for field, value in row["record"].items()
    ]
    assert_same_rows(landing.catalog_ingest(spark, data_dir), expected)


def test_failed_catalog_fetches(spark, data_dir, tables):
    expected = [
        fetch
        | {
            "problem": (
                "no records"
                if fetch["outcome"] in ("complete", "not served")
                else fetch["outcome"]
            )
        }
        for fetch in deliveries.fetch_results(tables)
        if not fetch["records"]
    ]
    assert_same_rows(
        landing.failed_catalog_fetches(spark, data_dir).select(
            "fetch_id", "resource", "problem"
        ),
        expected,
    )


def test_catalog_files_unified(spark, data_dir, tables):
    expected = []
    for row in deliveries.landed_records(tables):
        record = deliveries.normalize_record(row["record"])
        unknown_fields = ",".join(sorted(set(record) - set(CATALOG_COLUMNS)))
        expected.append(
            dict.fromkeys(CATALOG_COLUMNS)
            | record
            | row
            | {"unknown_fields": unknown_fields}
        )
    assert_same_rows(landing.catalog_files_unified(spark, data_dir), expected)


def test_latest_snapshot_scan(spark, data_dir, tables):
    assert_same_rows(
        landing.latest_snapshot_scan(spark, data_dir),
        deliveries.latest_files(tables["lake_objects"]),
    )


def test_lake_envelope_audit(spark, data_dir, tables):
    expected = []
    for file in map(deliveries.parse_envelope, tables["lake_objects"]):
        status_checks = {
            "ignored": not file["prefix"],
            "corrupt": not file["readable"],
            "miscounted": file["declared_count"] != file["n_records"],
            "empty": not file["records"],
            "ok": True,
        }
        expected.append(
            file | {"status": next(filter(status_checks.get, status_checks))}
        )
    assert_same_rows(landing.lake_envelope_audit(spark, data_dir), expected)


def test_listing_envelope_unwrap(spark, data_dir, tables):
    files = [
        file
        for file in map(deliveries.parse_envelope, tables["lake_objects"])
        if file["prefix"] == "raw/scraping/"
    ]
    expected = [record for file in files for record in deliveries.typed_listings(file)]
    assert_same_rows(landing.listing_envelope_unwrap(spark, data_dir), expected)


def test_page_cards(spark, data_dir, tables):
    assert_same_rows(
        landing.page_cards(spark, data_dir), pages.cards(tables["result_pages"])
    )


def test_page_listings(spark, data_dir, tables):
    assert_same_rows(
        landing.page_listings(spark, data_dir), pages.listings(tables["result_pages"])
    )


def test_listing_harvest(spark, data_dir, tables):
    assert_same_rows(
        landing.listing_harvest(spark, data_dir),
        pages.extract_listings(tables["result_pages"]),
    )
