"""Edge-case tests for the batch jobs: missing tables, empty batches, rejected records, replays and failures."""

import json
from datetime import date, datetime

import pytest
from forecourt.models.price import PriceModel, fit_price_model
from forecourt.plans import rebuild
from forecourt.plans.landed import refresh_listings_from_lake
from forecourt.plans.rebuild import find_latest_build, rebuild_warehouse
from forecourt.plans.warehouse import refresh_from_lake
from forecourt.sources.tables import read_catalog, read_warehouse
from tests.support import make_df, collect_tuples, write_rows

DAY, NOW = date(2026, 6, 1), datetime(2026, 7, 1)
RECORD_SCHEMA = "record_id BIGINT, marque STRING, modele STRING, carburant STRING, co2_g_km STRING, id STRING"
STORED_AD = {
    "id": 4,
    "url_annonce": "u",
    "catalog_id": 7,
    "created_at": NOW,
    "updated_at": NOW,
}


def test_lake_refresh_reports_unreadable_files_and_requires_a_snapshot(spark, tmp_path):
    files = [
        (
            "good",
            "raw/catalog/a.json",
            json.dumps(
                {"data": [{"Marque": "KIA", "Modèle": "RIO", "Energie": "GPL"}]}
            ),
        ),
        (
            "good",
            "raw/scraping/a.json",
            json.dumps({"annonces": [{"url_annonce": "u", "nom_complet": "Kia Rio"}]}),
        ),
        ("bad", "raw/scraping/a.json", "{"),
    ]
    objects = [
        (index, bucket, name, NOW, body)
        for index, (bucket, name, body) in enumerate(files)
    ]
    write_rows(tmp_path / "lake_objects.parquet", objects, "lake_objects")
    _, listings = refresh_from_lake(spark, str(tmp_path), f"{tmp_path}/out", NOW)
    assert collect_tuples(listings.read(), "url_annonce", "marque", "catalog_id") == [
        ("u", "kia", 1)
    ]
    assert collect_tuples(listings.read("unreadable_files"), "bucket_name") == [
        ("bad",)
    ]

    stored_listings, catalog = read_warehouse(spark, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        refresh_listings_from_lake(
            make_df(spark, objects[:1], "lake_objects"),
            catalog,
            stored_listings,
            f"{tmp_path}/out",
            NOW,
        )


def test_rebuild_resolves_columns_per_file_and_publishes_atomically(
    spark, tmp_path, monkeypatch
):
    rio = {"marque": "KIA", "modele": "RIO", "energie": "GPL"}
    files = [
        (
            "catalog",
            3,
            {
                "data": [
                    rio | {"id": None},
                    rio | {"modele": "CEED"},
                    rio | {"energie": None},
                ]
            },
        ),
        (
            "catalog",
            1,
            {"data": [rio | {"id": "own", "doors": "5", "type_de_boite": "M"}]},
        ),
        (
            "scraping",
            4,
            {"annonces": [{"url_annonce": "u", "nom_complet": "Kia Ceed"}]},
        ),
        (
            "scraping",
            2,
            {
                "annonces": [
                    {"url_annonce": "u", "prix_eur": price} for price in (8_000, 9_000)
                ]
            },
        ),
        ("scraping", 5, []),
    ]
    objects = [
        (n, "b", f"raw/{feed}/{n}.json", datetime(2026, 6, day), json.dumps(body))
        for n, (feed, day, body) in enumerate(files)
    ]
    output_dir = str(tmp_path)
    empty_build = rebuild_warehouse(make_df(spark, [], "lake_objects"), output_dir)
    assert [table.count() for table in read_warehouse(spark, empty_build.path)] == [
        0,
        0,
    ]

    build = rebuild_warehouse(make_df(spark, objects, "lake_objects"), output_dir)
    vehicles = read_catalog(spark, build.path, all_columns=True)
    assert collect_tuples(vehicles, "id", "feed_id", "doors", "boite_vitesses_m") == [
        (1, None, "5", 1),
        (2, None, None, 0),
    ]
    listings = build.read("stored_listings.parquet").selectExpr(
        "catalog_id", "prix_eur", "day(created_at)", "n_loads"
    )
    assert collect_tuples(listings) == [(2, None, 2, 2)]
    assert collect_tuples(build.read("rejects"), "rejection_reason") == [("no fuel",)]
    assert collect_tuples(build.read("unreadable_files"), "object_id") == [(4,)]

    monkeypatch.setattr(rebuild, "lake_listings", None)
    with pytest.raises(TypeError):
        rebuild_warehouse(make_df(spark, [], "lake_objects"), output_dir)
    assert find_latest_build(spark, output_dir) == build.path


def test_saved_price_model_predicts_prices_for_unseen_listings(spark, tmp_path):
    catalog = make_df(spark, [], "stored_catalog")
    unseen_listings = make_df(
        spark,
        [{"id": 1}, {"id": 2, "marque": "New", "annee": 2**31 - 1}],
        "stored_listings",
    )
    assert fit_price_model(unseen_listings, catalog, str(tmp_path)) is None
    fit_price_model(
        make_df(spark, [{"id": 3, "prix_eur": 5_000}], "stored_listings"),
        catalog,
        str(tmp_path),
    )
    estimates = PriceModel.load(spark, str(tmp_path)).estimate(unseen_listings, catalog)
    assert [row[2:] for row in collect_tuples(estimates)] == [
        pytest.approx((5_000,) * 3)
    ] * 2
