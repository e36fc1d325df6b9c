"""Test the refresh queries against a row-by-row reference implementation."""

from datetime import datetime, time

import pytest
from forecourt.plans.change_feed import TRACKED_COLUMNS
from forecourt.queries import RUN_TIME, catalog, refresh
from forecourt.rules import CATALOG_COLUMNS, CATEGORIES
from forecourt.schemas import LISTING_FIELDS
from tests.brute_force import deliveries, group_by, pages
from tests.brute_force.warehouse import (
    Warehouse,
    clean_catalog,
    get_category_flags,
    to_decimal,
)
from tests.executed import count_jobs
from tests.support import assert_same_rows


@pytest.fixture
def warehouse(tables):
    return Warehouse(tables)


@pytest.fixture
def raw_vehicles(tables):
    return [deliveries.normalize_record(row) for row in tables["raw_catalog"]]


def harvested_batch(tables):
    return [
        {field: row[field] for field in LISTING_FIELDS}
        | {"record_id": (row["page_id"], row["card_no"])}
        for row in pages.extract_listings(tables["result_pages"])
    ]


def newest_files(tables, prefix):
    files = [
        file
        for file in deliveries.latest_files(tables["lake_objects"])
        if file["prefix"] == prefix
    ]
    return sorted(files, key=lambda file: (file["last_modified"], file["object_id"]))


def normalize_with_ids(records):
    return [
        deliveries.normalize_record(record) | {"record_id": index}
        for index, record in enumerate(records)
    ]


def test_catalog_refresh(spark, data_dir, warehouse, raw_vehicles):
    warehouse.load_catalog(raw_vehicles, RUN_TIME)
    assert_same_rows(refresh.catalog_refresh(spark, data_dir), warehouse.catalog_rows())


def test_catalog_schema_evolution(spark, data_dir, tables, raw_vehicles):
    stored = tables["stored_catalog"]
    flags = {
        flag
        for row in clean_catalog(raw_vehicles)
        for flag in get_category_flags(row).values()
    }
    batch_columns = {*CATALOG_COLUMNS, "carrosserie", "source", *flags}
    expected = [
        {
            "column_name": column,
            "added": column not in stored[0],
            "in_batch": column in batch_columns,
            "n_null": (
                0 if column in flags else sum(row.get(column) is None for row in stored)
            ),
        }
        for column in {*stored[0], *batch_columns}
    ]
    result = catalog.catalog_schema_evolution(spark, data_dir)
    assert_same_rows(result.drop("data_type"), expected)
    types = dict(result.select("column_name", "data_type").collect())
    assert {types[flag] for flag in flags} == {"smallint"}
    assert types["carrosserie"] == "string"
    assert (types["co2_g_km"], types["created_at"]) == (
        "decimal(12,4)",
        "timestamp_ntz",
    )


def test_lake_catalog_refresh(spark, data_dir, tables, warehouse):
    warehouse.load_catalog(
        normalize_with_ids(
            r for file in newest_files(tables, "raw/catalog/") for r in file["records"]
        ),
        RUN_TIME,
    )
    assert_same_rows(
        refresh.lake_catalog_refresh(spark, data_dir), warehouse.catalog_rows()
    )


@pytest.mark.parametrize(
    "query, feed",
    [
        (refresh.listing_refresh, "raw_listings"),
        (refresh.legacy_listing_refresh, "legacy_listings"),
    ],
)
def test_listing_refresh(spark, data_dir, tables, warehouse, query, feed):
    warehouse.load_listings(tables[feed], RUN_TIME)
    assert_same_rows(query(spark, data_dir), warehouse.listing_rows())


def test_lake_listing_refresh(spark, data_dir, tables, warehouse):
    clean_rows = []
    for file in newest_files(tables, "raw/scraping/"):
        clean_rows += warehouse.clean(
            [
                r | {"record_id": r["record_no"], "record_no": 0}
                for r in deliveries.typed_listings(file)
            ]
        )
    warehouse.load_clean_listings(clean_rows, RUN_TIME)
    assert_same_rows(
        refresh.lake_listing_refresh(spark, data_dir), warehouse.listing_rows()
    )


def test_page_listing_refresh(spark, data_dir, tables, warehouse):
    warehouse.load_listings(harvested_batch(tables), RUN_TIME)
    assert_same_rows(
        refresh.page_listing_refresh(spark, data_dir), warehouse.listing_rows()
    )


def test_warehouse_refresh(spark, data_dir, tables, warehouse, raw_vehicles):
    warehouse.load_catalog(raw_vehicles, RUN_TIME)
    warehouse.load_listings(tables["raw_listings"], RUN_TIME)
    assert_same_rows(
        refresh.warehouse_refresh(spark, data_dir), warehouse.listing_rows()
    )


def test_full_refresh(spark, data_dir, tables, warehouse, pytestconfig):
    landed = sorted(
        deliveries.landed_records(tables),
        key=lambda row: (row["fetch_id"], row["record_no"]),
    )
    listings = harvested_batch(tables)
    expected = {
        "success": True,
        "catalog_count": warehouse.load_catalog(
            normalize_with_ids(row["record"] for row in landed), RUN_TIME
        ),
        "scraping_count": len(listings),
        "loaded_count": warehouse.load_listings(listings, RUN_TIME),
        "catalog_rows": len(warehouse.catalog_rows()),
        "listing_rows": len(warehouse.listing_rows()),
        "linked_rows": sum(
            row["catalog_id"] is not None for row in warehouse.listing_rows()
        ),
    }
    jobs_before = count_jobs(spark)
    assert_same_rows(refresh.full_refresh(spark, data_dir), [expected])
    assert count_jobs(spark) - jobs_before < 90 or pytestconfig.getoption("--as-large")


def test_catalog_refresh_stream(spark, data_dir, tables, warehouse):
    expected = warehouse.load_by_day(tables["raw_catalog"], []).catalog_rows()
    assert_same_rows(refresh.catalog_refresh_stream(spark, data_dir), expected)


def test_listing_refresh_stream(spark, data_dir, tables, warehouse):
    expected = warehouse.load_by_day([], tables["raw_listings"]).listing_rows()
    assert_same_rows(refresh.listing_refresh_stream(spark, data_dir), expected)


def test_warehouse_refresh_stream(spark, data_dir, tables, warehouse):
    expected = warehouse.load_by_day(
        tables["raw_catalog"], tables["raw_listings"]
    ).listing_rows()
    assert_same_rows(refresh.warehouse_refresh_stream(spark, data_dir), expected)


def test_dashboard_history_stream(spark, data_dir, tables, warehouse):
    expected = warehouse.history(tables["raw_catalog"], tables["raw_listings"])
    assert_same_rows(refresh.dashboard_history_stream(spark, data_dir), expected)


def test_refresh_handover(spark, data_dir, tables, warehouse):
    def filter_by_cutoff(table, column, after_cutoff):
        return [
            row
            for row in tables[table]
            if (str(row[column]) >= "2026-06-16") == after_cutoff
        ]

    for after_cutoff, run_time in ((False, datetime(2026, 6, 16)), (True, RUN_TIME)):
        batch_tables = tables | {
            "catalog_fetches": filter_by_cutoff(
                "catalog_fetches", "fetched_at", after_cutoff
            ),
            "result_pages": filter_by_cutoff("result_pages", "crawl_at", after_cutoff),
        }
        landed = sorted(
            deliveries.landed_records(batch_tables),
            key=lambda row: (row["fetch_id"], row["record_no"]),
        )
        if warehouse.load_catalog(
            normalize_with_ids(row["record"] for row in landed), run_time
        ):
            warehouse.load_listings(
                [
                    row | {"last_run": 1 + 2 * after_cutoff}
                    for row in harvested_batch(batch_tables)
                ],
                run_time,
            )
        streamed = [
            row | {"last_run": 2 + 2 * after_cutoff}
            for row in filter_by_cutoff("raw_listings", "snapshot_date", after_cutoff)
        ]
        warehouse.load_by_day(
            filter_by_cutoff("raw_catalog", "snapshot_date", after_cutoff), streamed
        )
    expected = [{"last_run": 0} | row for row in warehouse.listing_rows()]
    assert len({row["last_run"] for row in expected}) >= 4
    assert_same_rows(refresh.refresh_handover(spark, data_dir), expected)


def test_listing_change_feed(spark, data_dir, tables, warehouse):
    expected, stored = [], warehouse.listings.rows
    for day, raw_rows in sorted(
        group_by(tables["raw_listings"], lambda row: row["snapshot_date"]).items()
    ):
        before = {url: dict(row) for url, row in stored.items()}
        warehouse.load_listings(raw_rows, datetime.combine(day, time()))
        for url, row in stored.items():
            if row.get("snapshot_date") == day:
                row["match_score"], old = to_decimal(row["match_score"], 4), before.get(
                    url
                )
                change = {
                    "action": "updated" if old else "inserted",
                    "changed_columns": old
                    and ",".join(
                        column
                        for column in TRACKED_COLUMNS
                        if row[column] != old[column]
                    ),
                    "previous_updated_at": old and old["updated_at"],
                }
                expected.append(row | change)
    assert_same_rows(refresh.listing_change_feed(spark, data_dir), expected)
