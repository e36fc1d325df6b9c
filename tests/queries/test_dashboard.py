"""Test that the published dashboard contains every view, computed from the filtered or unfiltered tables."""

import duckdb

from forecourt.analytics.dashboard import UNFILTERED_VIEWS, publish_dashboard
from forecourt.queries import dashboard, dashboard_sql, market_sql
from forecourt.sources.tables import read_warehouse
from tests.support import assert_same_rows

LABEL_FILTER = """
    upper(marque) IN ('RENAULT', 'PEUGEOT', 'CITROEN', 'VOLKSWAGEN', 'BMW')
    AND upper(carburant) IN ('ESSENCE', 'DIESEL', 'GAZOLE')
"""
RANGE_FILTER = "(prix_eur IS NULL OR prix_eur BETWEEN 5000 AND 40000) AND (annee IS NULL OR annee BETWEEN 2012 AND 2024)"
LISTING_VIEWS = ("price_vs_co2", "price_vs_mileage", "price_by_year", "listing_preview")
CATALOG_VIEWS = (
    "fuel_brand_rollup",
    "co2_by_fuel_class",
    "co2_box_stats",
    "new_price_box_stats",
    "top_brands_by_co2",
    "catalog_preview",
)
VIEWS = (*UNFILTERED_VIEWS, *LISTING_VIEWS, *CATALOG_VIEWS)


def expected_view(data_dir, view):
    filters = {
        "stored_listings": (
            f"{LABEL_FILTER} AND {RANGE_FILTER}" if view in LISTING_VIEWS else "true"
        ),
        "stored_catalog": LABEL_FILTER if view in CATALOG_VIEWS else "true",
    }
    with duckdb.connect() as conn:
        for table, condition in filters.items():
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet' WHERE {condition}"
            )
        cursor = conn.execute({**vars(market_sql), **vars(dashboard_sql)}[view.upper()])
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def test_published_views(spark, data_dir, tmp_path):
    version = publish_dashboard(
        *read_warehouse(spark, data_dir), dashboard.SELECTION, str(tmp_path)
    )
    assert version.tables() == sorted(VIEWS)
    for view in VIEWS:
        assert_same_rows(version.read(view), expected_view(data_dir, view))


def test_dashboard_publish_treats_missing_tables_as_empty(spark, tmp_path):
    expected = [
        {
            "view_name": view,
            "filtered": view not in UNFILTERED_VIEWS,
            "n_rows": int(view == "dashboard_kpis"),
        }
        for view in VIEWS
    ]
    assert_same_rows(dashboard.dashboard_publish(spark, str(tmp_path)), expected)
