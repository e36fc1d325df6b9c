"""Boundary tests for the reporting rules, using tables small enough to verify by hand."""

from decimal import Decimal

import pytest

from forecourt.analytics import dashboard, emissions, market
from forecourt.plans.listing_cleaning import clean_listings
from tests.support import make_df, collect_tuples


def table(spark, name, columns, rows):
    key = "record_id" if name == "raw_listings" else "id"
    return make_df(
        spark,
        [
            {key: index, **dict(zip(columns.split(), row))}
            for index, row in enumerate(rows)
        ],
        name,
    )


def test_headline_figures_round_half_to_even(spark):
    catalog = table(
        spark,
        "stored_catalog",
        "co2_g_km",
        [(Decimal("100.2"),), (Decimal("100.3"),), (None,)],
    )
    rows = [(7, Decimal("0.805"), 1_000), (8, None, 1_001), (None, 1, None)]
    listings = table(spark, "stored_listings", "catalog_id match_score prix_eur", rows)
    assert collect_tuples(dashboard.headline_figures(listings, catalog)) == [
        (3, 100.2, 3, 2, 1_000, 0.402, None)
    ]


def test_rollup_groups_small_brands_using_unweighted_mean_of_means(spark):
    brands = {"A": (91, 120), "B": (5, 130), "C": (3, 100), "D": (1, 200)}
    rows = [(brand, "GPL", co2) for brand, (n, co2) in brands.items() for _ in range(n)]
    rollup = emissions.fuel_brand_rollup(
        table(spark, "stored_catalog", "marque carburant co2_g_km", rows)
    )
    assert collect_tuples(rollup, "kind", "marque", "pct_global", "co2_moyen") == [
        ("brand", "A", 91, 120),
        ("brand", "B", 5, 130),
        ("fuel", "", 100, pytest.approx(121.7)),
        ("other", "AUTRES", 4, 150),
    ]


def test_constant_columns_yield_null_slope_or_correlation(spark):
    catalog = table(spark, "stored_catalog", "co2_g_km", [(Decimal("0.1"),)])
    listings = table(
        spark,
        "stored_listings",
        "catalog_id prix_eur kilometrage_km",
        [(0, 900, km) for km in range(5)],
    )
    trends = market.price_trends(listings, catalog)
    assert collect_tuples(trends, "slope", "intercept", "correlation") == [
        (None, None, None),
        (0, 900, None),
    ]


def test_filters_drop_null_categories_but_keep_null_numeric_values(spark):
    rows = [("kia", 10), ("kia", None), ("kia", 21), ("kia ", 10), (None, 10)]
    listings = table(spark, "stored_listings", "marque prix_eur", rows)
    assert collect_tuples(
        dashboard.DashboardFilters(["KIA"], prices=(10, 20)).of_listings(listings), "id"
    ) == [(0,), (1,)]
    assert dashboard.DashboardFilters().of_listings(listings).count() == len(rows)


def test_premium_brands_have_a_higher_price_limit(spark):
    valid_rows = [
        ("Dacia", None),
        ("Dacia", 1_000.0),
        ("Dacia", 80_000.0),
        ("bmw ", 300_000.0),
    ]
    invalid_rows = [
        ("Dacia", 999.0),
        ("Dacia", 80_001.0),
        ("BMW", 300_001.0),
        ("Mercedes Benz", 80_001.0),
    ]
    raw = table(spark, "raw_listings", "marque prix_eur", valid_rows + invalid_rows)
    assert (
        collect_tuples(
            clean_listings(
                raw, make_df(spark, [], "stored_catalog"), ["marque", "prix_eur"]
            )
        )
        == valid_rows
    )
