"""Tests for the generic table operators, covering both the small-input and large-input code paths."""

import random
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, struct

from forecourt.operators import columns, profile
from forecourt.operators.duplicates import deduplicate_rows, get_latest_per_key
from forecourt.operators.lookup import lookup_join
from forecourt.operators.merge import (
    insert_ignore,
    compute_net_changes,
    upsert,
    add_missing_columns,
)
from forecourt.operators.ordering import (
    with_row_number,
    with_previous_value,
    with_running_sums,
)
from forecourt.operators.outliers import (
    SequentialFences,
    mark_inside_fences,
    with_fences,
)
from forecourt.operators.quantiles import (
    collect_quantiles,
    compute_quantiles,
    estimate_bracket_rows,
)
from forecourt.plans.stored import StoredTable
from forecourt.runtime import SMALL_TABLE_SETTING, stage
from tests.brute_force import group_by, values
from tests.support import assert_same_rows, make_df, override_conf, collect_tuples

SKEWED_SCHEMA = "id BIGINT, key STRING, value DOUBLE"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows with many duplicate values. About 50% share one hot key and 10% have a null key."""
    rng = random.Random(2)
    keys = ["hot"] * 50 + [None] * 10 + [f"k{number}" for number in range(40)]
    return [
        (index**3, rng.choice(keys), rng.choice([5.0, rng.uniform(-9, 9)]))
        for index in range(1_200)
    ]


@pytest.fixture
def fixed_partitions(spark):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def largest_task_share(df):
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_lookup_distributes_hot_key_across_partitions(
    spark, any_size, skewed, fixed_partitions
):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)]
    joined_df = lookup_join(
        make_df(spark, skewed, SKEWED_SCHEMA),
        make_df(spark, lookup_rows, "key STRING, n INT"),
        ["key"],
        nulls_match=True,
    )
    expected = [
        (id_, n)
        for id_, key, _ in skewed
        for n in [n for k, n in lookup_rows if k == key] or [None]
    ]
    assert collect_tuples(joined_df, "id", "n") == expected
    assert largest_task_share(joined_df) < 0.6


def test_lookup_leaves_null_keys_unmatched_by_default(spark, any_size):
    df = make_df(spark, [(None,), (1,)], "key INT")
    lookup_df = make_df(spark, [(None, 7), (1, 8)], "key INT, n INT")
    assert collect_tuples(lookup_join(df, lookup_df, ["key"], "inner")) == [(1, 8)]


def test_running_sums(spark, any_size, skewed):
    expected = [
        {
            "id": row[0],
            "so_far": running_sum,
            "so_far_total": sum(row[2] for row in rows),
        }
        for rows in group_by(skewed, lambda row: row[1]).values()
        for row, running_sum in zip(rows, accumulate(row[2] for row in rows))
    ]
    result_df = with_running_sums(
        make_df(spark, skewed, SKEWED_SCHEMA), ["key"], ["id"], {"so_far": "value"}
    )
    assert_same_rows(result_df.drop("key", "value"), expected)


def test_previous_value_distributes_hot_key_across_partitions(
    spark, skewed, fixed_partitions
):
    expected = [
        (row[0], previous_value)
        for rows in group_by(skewed, lambda row: row[1]).values()
        for row, previous_value in zip(rows, [None, *(row[2] for row in rows)])
    ]
    result_df = with_previous_value(
        make_df(spark, skewed, SKEWED_SCHEMA), ["key"], ["id"], "value", "before"
    )
    assert collect_tuples(result_df, "id", "before") == sorted(expected)
    assert largest_task_share(result_df) < 0.45


def test_with_row_number(spark, any_size, skewed):
    df = make_df(spark, skewed, SKEWED_SCHEMA).withColumn(
        "arrival", struct("value", "id")
    )
    sorted_ids = [row[0] for row in sorted(skewed, key=lambda row: (row[2], row[0]))]
    numbered_df = with_row_number(df, ["arrival"], "number", after=10)
    assert collect_tuples(numbered_df, "number", "id") == list(
        enumerate(sorted_ids, 11)
    )
    assert with_row_number(df.limit(0), ["id"], "number").isEmpty()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_quantiles_are_exact(spark, any_size, skewed, by):
    probabilities = {"least": 0, "q1": 0.25, "odd": 0.9137, "greatest": 1}
    rows = [*skewed, (-1, "lone", 3.5)]
    expected = []
    for key, group_rows in group_by(rows, lambda row: row[1] if by else None).items():
        group_values = [row[2] for row in group_rows]
        quantiles = dict(
            zip(probabilities, np.quantile(group_values, list(probabilities.values())))
        )
        expected.append(
            {
                "key": key,
                "n": len(group_values),
                "mean": np.mean(group_values),
                **quantiles,
            }
        )
    df = make_df(spark, [*rows, (-2, "empty", None), (-3, "hot", None)], SKEWED_SCHEMA)
    assert_same_rows(
        compute_quantiles(df, "value", probabilities, by, ["avg(value) AS mean"]),
        expected,
    )


@pytest.mark.parametrize(
    "n_groups, n_values", [(2, 5), (3_000, 9_001)], ids=["few values", "small groups"]
)
def test_large_table_quantiles_from_value_counts(spark, n_groups, n_values):
    rows = [
        (0, str(index % n_groups), float(index % n_values)) for index in range(9_000)
    ]
    expected = [
        {
            "key": key,
            "n": len(group_rows),
            "q1": np.quantile([row[2] for row in group_rows], 0.25),
        }
        for key, group_rows in group_by(rows, lambda row: row[1]).items()
    ]
    with override_conf(spark, {SMALL_TABLE_SETTING: "10000"}):
        assert_same_rows(
            compute_quantiles(
                make_df(spark, rows, SKEWED_SCHEMA), "value", {"q1": 0.25}, ["key"]
            ),
            expected,
        )


def test_bracketed_quantiles_are_exact_after_several_passes(spark):
    rng = np.random.default_rng(1)
    probabilities = {
        "least": 0,
        "q1": 0.25,
        "near_q1": 0.2501,
        "q3": 0.75,
        "greatest": 1,
    }
    groups = {
        "distinct": rng.lognormal(0, 3, 300_002),
        "ties": rng.integers(-2, 3, 5_000),
        "half ties": np.append(rng.normal(0, 1, 3_000), np.full(3_000, -0.2)),
        "a gap at the rank": np.repeat([1, 9], [2_500, 7_500]),
        "two": np.array([3, 4]),
        "one": np.array([5]),
    }
    df = make_df(
        spark,
        [(0, key, float(v)) for key, values in groups.items() for v in values],
        SKEWED_SCHEMA,
    )
    with override_conf(spark, {SMALL_TABLE_SETTING: "-1"}):
        actual = collect_quantiles(stage(df), "value", probabilities, "key", 330_000)
    expected = [
        dict(
            zip(probabilities, np.quantile(v, list(probabilities.values()))),
            key=k,
            n=len(v),
        )
        for k, v in groups.items()
    ]
    assert_same_rows([row.asDict() for row in actual], expected)


def test_sequential_fences_are_computed_after_removing_earlier_outliers(
    spark, any_size
):
    df = make_df(
        spark,
        [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 10.0), (100.0, 11.0), ()],
        "x DOUBLE, y DOUBLE, z DOUBLE",
    )
    fences = SequentialFences(df, ["x", "z", "y"])
    assert collect_tuples(df.filter(f"{fences.first_breach} = 0"), "x") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_tuples(fences.report(df)) == [
        (1, "x", 6, 2, 4, -1, 7, 1),
        (2, "z", 5, None, None, None, None, 0),
        (3, "y", 5, 1.75, 4.75, -2.75, 9.25, 1),
    ]


def test_per_batch_fences_use_single_lookup_per_row(spark, any_size):
    rows = [(1, float(n), float(n)) for n in (1, 2, 3, 4, 90)] + [
        (2, float(n), None) for n in (1, 88, 89, 90, 91)
    ]
    df = stage(
        make_df(
            spark,
            [*rows, (1, 2.0, -50.0), (3, None, None)],
            "day INT, x DOUBLE, y DOUBLE",
        )
    )
    fences = SequentialFences(df, ["x", "y"], "day")
    outliers_df = df.filter(f"NOT ({fences.passes})").selectExpr(
        "day", "x", fences.first_breach
    )
    assert collect_tuples(outliers_df) == [(1, 2, 2), (1, 90, 1), (2, 1, 1)]
    assert df.filter(fences.passes).count() == 9
    assert fences.passes.count("`day`") == fences.first_breach.count("`day`") == 1


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
def test_fences_are_computed_per_batch_with_skewed_batch_sizes(spark, rows_per_task):
    rng = random.Random(1)
    value_pool = [None, 90.0, *map(float, range(12))]
    rows = [
        (n, rng.choice([0, n % 150]), *rng.choices(value_pool, k=2), None)
        for n in range(2_000)
    ]
    expected = []
    for remaining_rows in group_by(rows, lambda row: row[1]).values():
        for col_index in (2, 3):
            if non_null_values := [
                row[col_index] for row in remaining_rows if row[col_index] is not None
            ]:
                low, high = values.fences(non_null_values)
                remaining_rows = [
                    row
                    for row in remaining_rows
                    if row[col_index] is None or low <= row[col_index] <= high
                ]
        expected += [row[:1] for row in remaining_rows]
    df = make_df(spark, rows, "id INT, batch BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")
    flagged_df = mark_inside_fences(
        df, ["x", "z", "y"], "batch", "inside", rows_per_task
    )
    assert collect_tuples(flagged_df.filter("inside"), "id") == sorted(expected)


def test_only_high_cardinality_columns_are_bracketed(spark):
    df = stage(
        spark.range(20_000).selectExpr(
            "'' AS batch", "double(id % 300) AS coarse", "sqrt(id) AS fine"
        )
    )
    with override_conf(spark, {SMALL_TABLE_SETTING: "-1"}):
        assert estimate_bracket_rows(df, ["coarse", "fine"], "batch") == {
            "coarse": 0,
            "fine": 20_000,
        }
        report_df = SequentialFences(df, ["coarse", "fine"]).report(df)
    column_values = {
        "coarse": np.arange(20_000) % 300,
        "fine": np.sqrt(np.arange(20_000)),
    }
    expected = [
        {"measure": c, "q1": np.quantile(v, 0.25), "q3": np.quantile(v, 0.75)}
        for c, v in column_values.items()
    ]
    assert_same_rows(report_df.select("measure", "q1", "q3"), expected)


def test_fences_require_minimum_sample_size(spark):
    df = make_df(spark, [(0, "nine", 1.0)] * 9 + [(0, "ten", 1.0)] * 10, SKEWED_SCHEMA)
    result_df = with_fences(df, "value", ["key"], min_values=10).distinct()
    assert collect_tuples(result_df, "key", "upper_fence") == [
        ("nine", None),
        ("ten", 1),
    ]


def test_deduplicate_rows_and_get_latest_per_key(spark):
    df = make_df(spark, [(3, "a", None), (1, "a", None), (2, "a", 1.0)], SKEWED_SCHEMA)
    assert collect_tuples(deduplicate_rows(df, "id"), "id", "_copies") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_tuples(get_latest_per_key(df, ["key"], ["id"]), "id", "value") == [
        (3, None)
    ]


def test_upsert(spark, any_size, tmp_path):
    day1, day2, day3 = (datetime(2026, 1, day) for day in (1, 2, 3))
    target_df = make_df(
        spark,
        [(7, "a", 1, "own", day1, day1), (3, "b", 2, "own", day1, day1)],
        "id BIGINT, key STRING, value INT, note STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    )
    batch = [
        (1, "z", 5, day2),
        (2, "a", 6, day2),
        (3, "c", 7, day3),
        (4, "z", 8, day3),
        (5, "a", None, day3),
    ]
    changes_df = compute_net_changes(
        make_df(
            spark,
            batch,
            "record_id INT, key STRING, value INT, updated_at TIMESTAMP_NTZ",
        ),
        ["key"],
    )

    def upsert_and_publish(tag):
        stored_table = StoredTable(str(tmp_path), "table", target_df)
        return stored_table.publish(
            upsert(stored_table.rows, changes_df, ["key"], stored_table.last_id),
            {},
            tag,
        ).read()

    merged_df = upsert_and_publish("stream-0")
    assert collect_tuples(merged_df) == [
        (3, "b", 2, "own", day1, day1, "kept"),
        (7, "a", None, "own", day1, day3, "updated"),
        (8, "z", 8, None, day2, day3, "inserted"),
        (9, "c", 7, None, day3, day3, "inserted"),
    ]
    assert collect_tuples(upsert_and_publish("stream-1")) == collect_tuples(merged_df)


def test_insert_ignore(spark):
    target_df = make_df(spark, [("a", 1)], "key STRING, value INT")
    batch_df = make_df(
        spark,
        [("a", 2, 1), ("b", 3, 3), ("b", None, 2)],
        "key STRING, value INT, record_id INT",
    )
    assert collect_tuples(insert_ignore(target_df, batch_df, ["key"])) == [
        ("a", 1, None),
        ("b", None, 2),
    ]
    assert (
        insert_ignore(target_df.drop("key"), batch_df.drop("key"), ["key"]).count() == 4
    )


def test_add_missing_columns_preserves_existing_types(spark):
    result_df = add_missing_columns(
        make_df(spark, [("x",)], "a STRING"),
        make_df(spark, [], "a INT, flag SMALLINT, b STRING"),
        ["flag"],
    )
    assert result_df.dtypes == [("a", "string"), ("flag", "smallint"), ("b", "string")]
    assert collect_tuples(result_df) == [("x", 0, None)]


def test_rename_coalesces_colliding_columns_left_to_right(spark):
    df = make_df(
        spark, [(None, "b", "x"), ("", "b", "y")], "a STRING, b STRING, c STRING"
    )
    renamed_df = columns.rename_columns(df.toDF("Modèle", "LIB_MOD", "N°. 1"))
    assert renamed_df.columns == ["modele", "n_1"]
    assert collect_tuples(renamed_df) == [("", "y"), ("b", "x")]


def test_profiling_handles_empty_table(spark):
    empty_df = make_df(spark, [], SKEWED_SCHEMA)
    assert profile.summarize_missing_values(empty_df).isEmpty()
    assert profile.find_heavy_hitters(empty_df, ["key"]).isEmpty()
    assert collect_tuples(profile.estimate_cardinality(empty_df)) == [("key", 0, 0)]
    assert collect_tuples(profile.summarize_numeric_columns(empty_df, ["value"])) == [
        ("value", 0, None, None, None, None)
    ]
