"""Test that quantiles on large tables use value counts and sketches only for groups too large for one task."""

import math
import random
from unittest.mock import Mock

from pyspark.sql.functions import median

from forecourt.operators import quantiles
from forecourt.runtime import SMALL_TABLE_SETTING, stage
from tests.support import make_df, override_conf, collect_tuples

LARGE_TABLE_CONF = {SMALL_TABLE_SETTING: "-1"}
SCHEMA = "key STRING, x DOUBLE, y DOUBLE"


def test_only_oversized_groups_use_value_counts(spark, any_size, monkeypatch):
    rng = random.Random(1)
    group_sizes = {None: 1500, **{f"model {n}": 1 + n % 6 for n in range(200)}}
    rows = [
        (key, rng.random(), rng.choice([None, 0.1, 0.7]))
        for key, n in group_sizes.items()
        for _ in range(n)
    ]
    df = stage(make_df(spark, rows, SCHEMA))
    from_counts_spy = Mock(wraps=quantiles._from_counts)
    monkeypatch.setattr(quantiles, "_from_counts", from_counts_spy)
    with override_conf(spark, LARGE_TABLE_CONF):
        actual = collect_tuples(quantiles.compute_medians(df, ["x", "y"], ["key"]))
    assert actual == collect_tuples(df.groupBy("key").agg(median("x"), median("y")))
    assert set(collect_tuples(from_counts_spy.call_args.args[0], "key")) == {(None,)}


def test_medians_handle_extreme_values_and_empty_input(spark):
    rows = [
        ("a", 1.5e308, math.inf),
        ("a", 1.7e308, math.inf),
        *((None, x, None) for x in (math.nan, 1.0, 2.0)),
    ]
    df = stage(make_df(spark, rows, SCHEMA))
    with override_conf(spark, LARGE_TABLE_CONF):
        assert collect_tuples(quantiles.compute_medians(df, ["x", "y"], ["key"])) == [
            (None, 2, None),
            ("a", 1.6e308, math.inf),
        ]
        assert quantiles.compute_medians(
            df.filter("key = 'b'"), ["x"], ["key"]
        ).isEmpty()
        assert quantiles.compute_medians(
            make_df(spark, [], SCHEMA), ["x"], ["key"]
        ).isEmpty()


def test_columns_with_low_cardinality_per_batch_are_not_bracketed(spark):
    columns = (
        "string(id % 10) AS batch",
        "double(id % 301) AS coarse",
        "sqrt(id) AS fine",
    )
    df = stage(spark.range(20_000).selectExpr(*columns))
    with override_conf(spark, LARGE_TABLE_CONF):
        assert quantiles.estimate_bracket_rows(df, ["coarse", "fine"], "batch") == {
            "coarse": 0,
            "fine": 2_000,
        }
