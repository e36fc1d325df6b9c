"""Test that the approximate queries stay within their stated error bounds."""

from collections import Counter

import pytest

from forecourt.queries import links, market, profiles
from tests.brute_force import group_by, values
from tests.brute_force.warehouse import non_null_values
from tests.support import assert_same_rows, rows_of


def assert_near_quantile(estimate, numbers, p):
    assert estimate in numbers
    assert sum(number < estimate for number in numbers) <= (p + 0.01) * len(numbers)
    assert sum(number <= estimate for number in numbers) >= (p - 0.01) * len(numbers)


def test_approx_column_cardinality(spark, data_dir, tables):
    result = rows_of(profiles.approx_column_cardinality(spark, data_dir))
    assert len(result) == 8
    for row in result:
        column_values = non_null_values(tables["raw_listings"], row["column_name"])
        assert row["n_values"] == len(column_values)
        assert row["approx_distinct"] == pytest.approx(
            len(set(column_values)), rel=0.05
        )


def test_approx_frequent_values(spark, data_dir, tables):
    counts = {
        c: Counter(non_null_values(tables["raw_listings"], c))
        for c in ("url_annonce", "nom_complet", "marque", "modele")
    }
    expected = [
        {
            "column_name": column,
            "value": value,
            "approx_count": n,
            "n_values": counter.total(),
        }
        for column, counter in counts.items()
        for value, n in counter.items()
        if 100 * n >= counter.total()
    ]
    assert_same_rows(profiles.approx_frequent_values(spark, data_dir), expected)


def test_approx_mileage_fences(spark, data_dir, tables):
    rows = [
        r
        for r in tables["raw_listings"]
        if values.finite_or_none(r["kilometrage_km"]) is not None
    ]
    by_day = group_by(
        (row for row in rows if row["kilometrage_km"] <= 500_000),
        lambda row: row["snapshot_date"],
    )
    result = rows_of(profiles.approx_mileage_fences(spark, data_dir))
    assert sorted(row["snapshot_date"] for row in result) == sorted(
        day for day in by_day if len(by_day[day]) >= 10
    )
    for row in result:
        mileages = non_null_values(by_day[row["snapshot_date"]], "kilometrage_km")
        assert_near_quantile(row["q1"], mileages, 0.25)
        assert_near_quantile(row["q3"], mileages, 0.75)
        iqr_margin = 1.5 * (row["q3"] - row["q1"])
        assert row["n"] == len(mileages)
        assert (row["lower_fence"], row["upper_fence"]) == (
            row["q1"] - iqr_margin,
            row["q3"] + iqr_margin,
        )
        assert row["n_outliers"] == sum(
            not row["lower_fence"] <= km <= row["upper_fence"] for km in mileages
        )


def test_approx_price_quartiles(spark, data_dir, tables):
    priced = [
        r
        for r in tables["stored_listings"]
        if r["prix_eur"] is not None and r["annee"] in range(2005, 2027)
    ]
    groups = group_by(
        priced, lambda row: (row["annee"], values.fuel_key(row["carburant"]))
    )
    result = rows_of(market.approx_price_quartiles(spark, data_dir))
    assert sorted((row["annee"], row["fuel_key"]) for row in result) == sorted(
        g for g in groups if len(groups[g]) >= 5
    )
    for row in result:
        prices = [
            float(price)
            for price in non_null_values(
                groups[row["annee"], row["fuel_key"]], "prix_eur"
            )
        ]
        assert row["n"] == len(prices)
        for column, p in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            assert_near_quantile(row[column], prices, p)


def test_approx_model_match_has_full_recall(spark, data_dir, tables):
    listing_models, catalog_models = (
        {values.model_key(row["modele"]) for row in tables[t]}
        for t in ("raw_listings", "stored_catalog")
    )
    char_counts = {model: Counter(model) for model in listing_models | catalog_models}
    expected = []
    for a in listing_models:
        candidates = (
            b
            for b in catalog_models
            if 2 * (char_counts[a] & char_counts[b]).total() >= 0.79 * len(a + b)
        )
        neg_score, best_match = min(
            ((-values.similarity(a, b), b) for b in candidates), default=(0, None)
        )
        if -neg_score >= 0.8:
            expected.append(
                {"listing_model": a, "catalog_model": best_match, "score": -neg_score}
            )
    assert_same_rows(links.approx_model_match(spark, data_dir), expected)
