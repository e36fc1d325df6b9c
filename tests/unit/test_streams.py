"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

from datetime import date, datetime

import pytest

from forecourt.plans.ingest import get_catalog_snapshot_folder
from forecourt.sources.snapshots import SnapshotFolder
from forecourt.sources.tables import stream_table
from forecourt.sources.versions import Versions
from forecourt.streaming import fetches, intake, pages, prices
from tests.brute_force import deliveries as expected_deliveries
from tests.brute_force import monitors
from tests.brute_force import pages as expected_pages
from tests.support import assert_same_rows, rows_of, collect_tuples, write_rows


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a helper that runs a stream and crashes it after a publish, before Spark commits the micro-batch."""
    original_publish = Versions.publish

    def publish_then_fail(*args):
        monkeypatch.setattr(Versions, "publish", original_publish)
        original_publish(*args)
        raise RuntimeError("crash made up for the test")

    def run_with_crash(start_query):
        monkeypatch.setattr(Versions, "publish", publish_then_fail)
        with pytest.raises(Exception, match="made up for the test"):
            start_query().awaitTermination()

    return run_with_crash


@pytest.fixture
def deliver_in_two(spark, tmp_path, crash_after_publishing):
    """Return a helper that streams two batches, replays the second after a crash, and returns the output directory."""

    def run_batches(stream_fn, table_name, first_batch, second_batch):
        def start_query():
            return stream_fn(
                stream_table(spark, str(tmp_path), table_name), f"{tmp_path}/out"
            )

        write_rows(
            tmp_path / f"{table_name}.parquet" / "1.parquet", first_batch, table_name
        )
        start_query().awaitTermination()
        write_rows(
            tmp_path / f"{table_name}.parquet" / "2.parquet", second_batch, table_name
        )
        crash_after_publishing(start_query)
        start_query().awaitTermination()
        return f"{tmp_path}/out"

    return run_batches


def test_redelivered_pages_are_deduplicated(spark, tables, deliver_in_two):
    result_pages = tables["result_pages"]
    output_dir = deliver_in_two(
        pages.stream_pages, "result_pages", result_pages[::2], result_pages
    )
    assert_same_rows(
        pages.read_crawl_yield(spark, output_dir), monitors.crawl_yield(result_pages)
    )
    assert_same_rows(
        pages.read_harvested_listings(spark, output_dir),
        expected_pages.listings(result_pages),
    )


def test_brand_stats_are_independent_of_arrival_order(spark, tables, deliver_in_two):
    listings = tables["raw_listings"]
    output_dir = deliver_in_two(
        prices.stream_brand_stats, "raw_listings", listings[1::2], listings[::2]
    )
    assert_same_rows(
        prices.read_brand_stats(spark, output_dir), monitors.brand_stats(listings)
    )


def test_hourly_intake_handles_late_records_and_duplicates(
    spark, tables, deliver_in_two
):
    listings = tables["raw_listings"]
    duplicates = [
        row | {"record_id": -2 - index}
        for index, row in enumerate(listings[::7])
        if monitors.scrape_hour(row)
    ]
    output_dir = deliver_in_two(
        intake.stream_hourly_intake,
        "raw_listings",
        listings[1::2],
        listings[::2] + duplicates,
    )
    assert_same_rows(
        intake.read_hourly_intake(spark, output_dir), monitors.hourly_intake(listings)
    )
    assert_same_rows(
        intake.read_untimed_listings(spark, output_dir),
        [row for row in listings if not monitors.scrape_hour(row)],
    )


def test_last_price_state_persists_across_restart(spark, tables, deliver_in_two):
    listings = tables["raw_listings"]
    cutoff = date(2026, 6, 15)
    first_batch = [r for r in listings if r["snapshot_date"] < cutoff]
    second_batch = [r for r in listings if r["snapshot_date"] >= cutoff]
    output_dir = deliver_in_two(
        prices.stream_price_drops, "raw_listings", first_batch, second_batch
    )
    assert_same_rows(
        prices.read_price_alerts(spark, output_dir), monitors.price_drops(listings)
    )


def test_late_batch_writes_only_changed_listings_and_can_lower_max_price(
    spark, deliver_in_two
):
    def make_listing(record_id, url, brand, price):
        return {
            "record_id": record_id,
            "url_annonce": url,
            "marque": brand,
            "prix_eur": price,
        }

    first_batch = [
        make_listing(1, "a", "Kia", 5_000.0),
        make_listing(2, "b", "Kia", 9_000.0),
        make_listing(4, "c", "Seat", 7_000.0),
    ]
    second_batch = [
        make_listing(5, "b", "Opel", None),
        make_listing(3, "c", "Seat", 1_000.0),
    ]
    output_dir = deliver_in_two(
        prices.stream_brand_stats, "raw_listings", first_batch, second_batch
    )
    assert collect_tuples(
        Versions(spark, f"{output_dir}/brand_figures").latest().read("loaded"),
        "url_annonce",
    ) == [("b",)]
    assert collect_tuples(prices.read_brand_stats(spark, output_dir)) == [
        ("kia", 1, 1, 5_000, 5_000, 5_000),
        ("opel", 1, 0, None, None, None),
        ("seat", 1, 1, 7_000, 7_000, 7_000),
    ]


def halves(rows):
    cutoff = date(2026, 6, 15)
    return [row for row in rows if row["snapshot_date"] < cutoff], [
        row for row in rows if row["snapshot_date"] >= cutoff
    ]


def test_fetch_ingestion_is_order_independent_and_recovers_from_crash(
    spark, tmp_path, data_dir, tables, monkeypatch
):
    def run_batch(batch_no, rows):
        write_rows(
            tmp_path / "catalog_fetches.parquet" / f"{batch_no}.parquet",
            rows,
            "catalog_fetches",
        )
        fetches.stream_fetches(
            stream_table(spark, str(tmp_path), "catalog_fetches"), data_dir, output_dir
        ).awaitTermination()

    def write_then_fail(*args):
        monkeypatch.undo()
        SnapshotFolder.write(*args)
        raise RuntimeError("crash made up for the test")

    # Use only a few resources and days so that most fetches share a snapshot key with another fetch.
    output_dir = f"{tmp_path}/out"
    conflicting_fetches = [
        fetch
        | {
            "resource": f"r{n % 3}",
            "fetched_at": datetime(2026, 6, 1 + n // 9 % 2, n * 5 % 7),
        }
        for n, fetch in enumerate(tables["catalog_fetches"])
    ]
    run_batch(1, conflicting_fetches[::2])
    monkeypatch.setattr(SnapshotFolder, "write", write_then_fail)
    with pytest.raises(Exception, match="made up for the test"):
        run_batch(2, conflicting_fetches[1::2])
    run_batch(3, conflicting_fetches[:5])
    input_tables = tables | {"catalog_fetches": conflicting_fetches}
    assert_same_rows(
        fetches.read_freshness(spark, output_dir), monitors.freshness(input_tables)
    )
    landed_df = (
        get_catalog_snapshot_folder(spark, output_dir)
        .read()
        .select("fetch_id", "record_no", "record_count")
    )
    assert_same_rows(landed_df, expected_deliveries.landed_records(input_tables))
