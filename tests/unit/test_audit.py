"""Tests for warehouse data quality rules and catalog schema drift detection, using hand-computed cases."""

from datetime import date
from decimal import Decimal

from forecourt.analytics.audit import find_rule_violations, detect_schema_drift
from forecourt.queries import landing, refresh
from tests.brute_force import deliveries, group_by
from tests.support import make_df, collect_tuples


def test_rules_flag_values_just_outside_their_bounds(spark):
    vehicles = [
        {
            "id": 1,
            "marque": "KIA",
            "modele": "RIO",
            "carburant": "ESS+ELEC HR",
            "co2_g_km": 500,
            "prix_neuf_eur": 40_000,
        },
        {
            "id": 2,
            "marque": "KIA",
            "modele": " ",
            "carburant": "",
            "co2_g_km": Decimal("500.0001"),
        },
    ]
    cases = [
        ({}, ""),
        (
            {"prix_eur": 80_000, "kilometrage_km": 0, "annee": 1990, "match_score": 0},
            "",
        ),
        (
            {
                "marque": " BMW",
                "prix_eur": 300_000,
                "kilometrage_km": 500_000,
                "annee": 2029,
            },
            "",
        ),
        (
            {"prix_eur": Decimal("80000.01"), "kilometrage_km": -1, "annee": 1989},
            "mileage price year",
        ),
        (
            {"prix_eur": Decimal("999.99"), "kilometrage_km": 500_001, "annee": 2030},
            "mileage price year",
        ),
        (
            {"catalog_id": 9, "match_score": Decimal("0.7199"), "carburant": "GPL"},
            "dangling_link weak_link",
        ),
        (
            {
                "catalog_id": 1,
                "match_score": Decimal("0.72"),
                "carburant": "hybride",
                "prix_eur": 2_000,
            },
            "",
        ),
        (
            {"catalog_id": 1, "carburant": "Diesel", "prix_eur": 1_999},
            "depreciation fuel_conflict",
        ),
        ({"catalog_id": 1, "prix_eur": 40_000}, "depreciation"),
        ({"catalog_id": 2, "carburant": "Diesel", "prix_eur": 5_000}, ""),
    ]
    listings = make_df(
        spark, [row | {"id": n} for n, (row, _) in enumerate(cases)], "stored_listings"
    )
    assert collect_tuples(
        find_rule_violations(listings, make_df(spark, vehicles, "stored_catalog"))
    ) == [
        ("stored_catalog", 2, "blank_name"),
        ("stored_catalog", 2, "co2"),
        *(
            ("stored_listings", n, rule)
            for n, (_, violations) in enumerate(cases)
            for rule in violations.split()
        ),
    ]


def test_audit_finds_all_orphaned_catalog_ids_in_sample_data(spark, data_dir, tables):
    valid_ids = {None, *(vehicle["id"] for vehicle in tables["stored_catalog"])}
    actual = refresh.warehouse_audit(spark, data_dir).filter(
        "rule_name = 'dangling_link'"
    )
    assert collect_tuples(actual, "id") == sorted(
        (listing["id"],)
        for listing in tables["stored_listings"]
        if listing["catalog_id"] not in valid_ids
    )


def test_schema_drift_detects_added_dropped_and_renamed_columns(spark, any_size):
    first, second, third, fourth = (date(2026, 6, day) for day in (1, 5, 6, 9))
    records = [
        (
            "cars",
            first,
            2,
            1,
            {"Marque": "A", "lib_mod": "", "Modèle": "x", "Doors": None},
        ),
        ("cars", first, 2, 2, {"Marque": "A", "lib_mod": None, "Modèle": "x"}),
        (
            "cars",
            second,
            1,
            1,
            {"Modèle": "x", "lib_mod": "y", "MARQUE": "", "CO2": "1"},
        ),
        ("vans", third, 1, 1, {}),
        ("vans", fourth, 1, 1, {"Doors": "3"}),
    ]
    schema = "resource STRING, snapshot_date DATE, record_count BIGINT, record_no BIGINT, record MAP<STRING,STRING>"
    assert collect_tuples(detect_schema_drift(make_df(spark, records, schema))) == [
        ("cars", first, "doors", None, "initial", False, 2, 0),
        ("cars", first, "marque", None, "initial", True, 2, 2),
        ("cars", first, "modele", None, "initial", True, 2, 1),
        ("cars", second, "co2_g_km", first, "added", True, 1, 1),
        ("cars", second, "doors", first, "dropped", False, 1, 0),
        ("cars", second, "marque", first, "renamed", True, 1, 0),
        ("cars", second, "modele", first, "kept", True, 1, 1),
        ("vans", fourth, "doors", third, "added", False, 1, 1),
    ]


def test_schema_drift_lists_columns_of_every_sample_snapshot(spark, data_dir, tables):
    snapshots = group_by(
        deliveries.landed_records(tables),
        lambda row: (row["resource"], row["snapshot_date"]),
    )
    normalized = {
        key: [deliveries.normalize_record(row["record"]) for row in rows]
        for key, rows in snapshots.items()
    }
    expected = [
        (
            *key,
            column,
            len(records),
            sum(bool(record.get(column)) for record in records),
        )
        for key, records in normalized.items()
        for column in set().union(*records)
    ]
    actual = landing.catalog_schema_drift(spark, data_dir).filter("status != 'dropped'")
    assert collect_tuples(
        actual, "resource", "snapshot_date", "column_name", "record_count", "n_filled"
    ) == sorted(expected)
