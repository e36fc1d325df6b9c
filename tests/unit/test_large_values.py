"""Test that unusually large values are processed without truncation. All test data is synthetic."""

import json
from datetime import datetime

from forecourt.analytics.matching import suggest_models
from forecourt.plans.harvest import parse_cards
from forecourt.sources import lake
from forecourt.sources.api_pages import read_api_pages
from forecourt.sources.csv_files import read_csv_downloads
from forecourt.sources.html_cards import extract_cards
from tests.support import make_df, collect_tuples

NOW = datetime(2026, 7, 1)


def test_reads_api_page_with_ten_thousand_records(spark):
    records = [{"text": 'a "quoted" 1 \\ ' * 5}] * 9_998 + [
        {"text": '\\"' * 100_000},
        {"text": 0.0001},
    ]
    pages = make_df(
        spark, [(1, 1, 10_000, 200, json.dumps({"data": records}))], "catalog_api_pages"
    )
    last_records = (
        read_api_pages(pages)
        .records.filter("record_no >= 9999")
        .selectExpr("record_no", "record['text']")
    )
    assert collect_tuples(last_records) == [
        (9_999, '\\"' * 100_000),
        (10_000, "0.0001"),
    ]


def test_reads_csv_with_many_records_and_a_large_field(spark):
    content = ("a;b\n" + "1;2\n" * 5_000 + '"' + "x\n" * 200_000 + '";end').encode()
    fetches = make_df(spark, [(1, "cars", NOW, None, content)], "catalog_fetches")
    last_record = read_csv_downloads(fetches).filter("record_no > 5000")
    assert collect_tuples(
        last_record.selectExpr("length(record['a'])", "record['b']")
    ) == [(400_000, "end")]


def test_format_detection_includes_last_record_of_large_file(spark):
    body = json.dumps(
        {"annonces": [{"prix_eur": 1}] * 5_000 + [{"prix_brut": "2 000 €"}]}
    )
    files = lake.snapshot_files(
        make_df(
            spark, [(1, "bucket", "raw/scraping/a.json", NOW, body)], "lake_objects"
        )
    )
    price_counts = (
        lake.listing_records(lake.parse_envelopes(files)).groupBy("prix_eur").count()
    )
    assert collect_tuples(price_counts) == [(None, 5_000), (2_000, 1)]


def test_parses_deeply_nested_card_with_long_title(spark):
    html = f"<article><h2>{'mot ' * 5_000}Kia Rio</h2>{'<div>' * 5_000}<b>9000 €</b>2019 Diesel"
    listings = parse_cards(
        extract_cards(
            make_df(spark, [(1, NOW, NOW, "page", 200, html)], "result_pages")
        )
    )
    assert collect_tuples(listings, "modele", "prix_eur", "annee", "carburant") == [
        ("Rio", 9_000, 2019, "DIESEL")
    ]


def test_extract_cards_yields_rows_without_buffering_entire_partition(spark):
    html_expr = "concat('<article><h2>', id, '</h2>', repeat('mot ', 2000))"
    pages = spark.range(6_000, numPartitions=1).selectExpr(
        "id AS page_id",
        *(
            f"TIMESTAMP_NTZ '{NOW}' AS {column}"
            for column in ("crawl_at", "fetched_at")
        ),
        "200 AS http_status",
        f"if(id < 5000, {html_expr}, raise_error('too many pages are held at once')) AS html",
    )
    assert extract_cards(pages).first().title == "0"


def test_suggest_models_distinguishes_long_names_by_suffix(spark):
    prefix = "".join(f"x{n}" for n in range(150))
    listings = make_df(spark, [(f"{prefix}abc",)], "modele STRING")
    catalog = [(f"{prefix}aaa",), (f"{prefix}abd",)]
    suggestions = suggest_models(listings, make_df(spark, catalog, "modele STRING"))
    assert collect_tuples(suggestions, "catalog_model") == [(f"{prefix}abd",)]
