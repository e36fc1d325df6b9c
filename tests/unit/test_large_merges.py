"""Test that shuffle volume for merges and reads of a refreshed table scales with batch size, not table size."""

from datetime import date

import pytest

from forecourt.operators import key_filter
from forecourt.operators.key_filter import (
    MAX_FILTER_BYTES_KEY,
    BloomFilter,
    KeyFilter,
    build_range_predicate,
)
from forecourt.plans.stored import LISTINGS, StoredTable
from forecourt.sources.buckets import Buckets
from forecourt.sources.tables import read_listings, write_table
from tests.executed import shuffle_row_counts
from tests.support import make_df, override_conf, collect_tuples

N_STORED = 60_000
# Small splits give the table several buckets; the low threshold keeps its incremental loads from being broadcast.
SCALED_DOWN_CONF = {
    "spark.sql.files.maxPartitionBytes": "192k",
    "spark.sql.autoBroadcastJoinThreshold": "32k",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_ads(spark, *range_args: int, year: int = 0):
    df = spark.range(*range_args).selectExpr(
        "id", "'https://ads.example/' || id AS url_annonce", f"{year} AS annee"
    )
    return make_df(spark, [], LISTINGS).unionByName(df, allowMissingColumns=True)


def expected_year(listing_id: int) -> int:
    return 2 if listing_id % 5 == 0 else int(listing_id % 3 == 0)


def load_twice(spark, warehouse_dir: str) -> str:
    """Upsert two batches into a base table with year 0: every third listing gets year 1, then every fifth year 2."""
    with override_conf(spark, SCALED_DOWN_CONF):
        for year, step in ((1, 3), (2, 5)):
            StoredTable(warehouse_dir, LISTINGS, make_ads(spark, N_STORED)).publish(
                make_ads(spark, 0, N_STORED, step, year=year), {}
            )
    return warehouse_dir


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    return load_twice(spark, str(tmp_path_factory.mktemp("merges") / "a b"))


@pytest.fixture
def filter_bytes(spark):
    yield lambda limit: spark.conf.set(MAX_FILTER_BYTES_KEY, str(limit))
    spark.conf.unset(MAX_FILTER_BYTES_KEY)


@pytest.mark.parametrize("n_words, most_others", [(10_000, 40), (1_250, 10_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_words, most_others
):
    df = spark.range(200_000).selectExpr("id", "'k' || id % 7 AS part")
    keys = df.filter("id % 20 = 0").selectExpr("int(id) AS id", "part")
    matched_ids = {row.id for row in BloomFilter(keys, n_words).sieve(df).collect()}
    assert (
        matched_ids >= set(range(0, 200_000, 20))
        and len(matched_ids) <= 10_000 + most_others
    )


def test_key_filter_handles_nulls_duplicates_and_empty_batch(spark, any_size):
    df = make_df(spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "n INT, key STRING")
    batch = make_df(spark, [("a",), ("a",), ("c",), (None,)], "key STRING")
    assert collect_tuples(KeyFilter(batch, ["key"]).rows_of(df)) == [(1, "a"), (2, "a")]
    assert KeyFilter(batch.limit(0), ["key"]).rows_of(df).isEmpty()


@pytest.mark.parametrize("n_stored", [20_000, 200_000])
def test_unbucketed_table_shuffle_scales_with_batch_size(spark, tmp_path, n_stored):
    initial = write_table(make_ads(spark, n_stored), f"{tmp_path}/initial")
    with override_conf(spark, NO_BROADCAST_CONF):
        actual = StoredTable(str(tmp_path), LISTINGS, initial).rows_for(
            make_ads(spark, 0, 20_000, 10)
        )
        assert 2_000 <= sum(shuffle_row_counts(actual, "/initial")) < 2_100
        assert actual.count() == 2_000


@pytest.mark.parametrize("split", ["192k", "128m"], ids=["sorted", "hashed"])
def test_full_scan_does_not_shuffle_base_table(spark, warehouse, split):
    with override_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.files.maxPartitionBytes": split}
    ):
        listings = read_listings(spark, warehouse).select("id", "annee")
        assert shuffle_row_counts(listings, "/base") == [] and shuffle_row_counts(
            listings, "/loaded"
        )
        assert collect_tuples(listings) == [
            (n, expected_year(n)) for n in range(N_STORED)
        ]
    assert StoredTable(warehouse, LISTINGS, listings).facts["buckets"][1] > 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_small_batch_does_not_shuffle_base_table_after_large_loads(spark, warehouse):
    with override_conf(spark, SCALED_DOWN_CONF):
        batch = make_ads(spark, 10).select("url_annonce")
        actual = batch.join(
            StoredTable(warehouse, LISTINGS, batch).rows_for(batch),
            "url_annonce",
            "left",
        )
        assert (
            shuffle_row_counts(actual, "/base") == []
            and max(shuffle_row_counts(actual, "/loaded")) < 10
        )
        assert collect_tuples(actual, "id", "annee") == [
            (n, expected_year(n)) for n in range(10)
        ]


@pytest.mark.parametrize(
    "limit, most_loaded",
    [(1 << 20, 3_000), (8, N_STORED)],
    ids=["filtered", "beyond any filter"],
)
def test_large_batch_shuffles_only_matching_base_rows(
    spark, warehouse, filter_bytes, limit, most_loaded
):
    filter_bytes(limit)
    with override_conf(spark, SCALED_DOWN_CONF | NO_BROADCAST_CONF):
        batch = make_ads(spark, 0, 2 * N_STORED, 11)
        actual = (
            StoredTable(warehouse, LISTINGS, batch)
            .rows_for(batch)
            .select("id", "annee")
        )
        expected = [(n, expected_year(n)) for n in range(0, N_STORED, 11)]
        assert (
            sum(shuffle_row_counts(actual, "/base")) <= len(expected)
            and max(shuffle_row_counts(actual, "/loaded")) < most_loaded
        )
        assert collect_tuples(actual) == expected


@pytest.mark.parametrize(
    "step, kept_step", [(2, 1), (20, 20)], ids=["bulk", "a small share"]
)
def test_only_bulk_batches_merge_against_full_table(
    spark, warehouse, tmp_path, step, kept_step
):
    batch = write_table(make_ads(spark, 0, 2 * N_STORED, step), f"{tmp_path}/batch")
    with override_conf(spark, SCALED_DOWN_CONF):
        actual = (
            StoredTable(warehouse, LISTINGS, batch)
            .rows_to_merge(batch)
            .select("id", "annee")
        )
        assert collect_tuples(actual) == [
            (n, expected_year(n)) for n in range(0, N_STORED, kept_step)
        ]


def test_base_table_is_rebucketed_when_loads_exceed_bucket_capacity(spark, tmp_path):
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        first, second = (
            StoredTable(str(tmp_path), LISTINGS, make_ads(spark, 0)).publish(
                make_ads(spark, n), {}
            )
            for n in (30_000, 1)
        )
    assert first.facts["buckets"][1] == 1 < second.facts["buckets"][1]
    assert "base" in second.tables() and second.read().count() == 30_000
    assert (first.figures, second.figures) == (
        {"n_rows": 30_000, "last_id": 29_999},
        {"n_rows": 1, "last_id": 29_999},
    )


def test_each_bucket_is_one_file_readable_from_another_session(spark, tmp_path):
    df = spark.range(0, 1_000, numPartitions=4)
    buckets = Buckets(["id"], 3)
    buckets.write(df, f"{tmp_path}/rows")
    reloaded = buckets.read(spark.newSession(), f"{tmp_path}/rows", df.schema)
    assert (
        len(reloaded.inputFiles()) == 3
        and shuffle_row_counts(reloaded.distinct(), "/rows") == []
    )
    assert collect_tuples(reloaded) == collect_tuples(df)


@pytest.mark.parametrize("scale", [1, 2**55])
def test_range_predicate_excludes_widest_key_gaps(spark, monkeypatch, scale):
    monkeypatch.setattr(key_filter, "MAX_RANGES", 3)
    keys = make_df(spark, [(n * scale,) for n in (-100, -98, 0, 5, 200)], "id BIGINT")
    all_ids = spark.range(-250, 250).selectExpr(f"id * {scale} AS id")
    matched_ids = all_ids.filter(
        build_range_predicate(keys, "id", -100 * scale, 200 * scale)
    )
    assert collect_tuples(matched_ids) == [
        (n * scale,) for n in (-100, -99, -98, *range(6), 200)
    ]
