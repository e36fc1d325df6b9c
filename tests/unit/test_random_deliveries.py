"""Compare the readers with row-by-row reference implementations on random synthetic pages, files and fetches."""

import json
import random
from datetime import datetime

from forecourt.plans.harvest import parse_cards
from forecourt.sources import lake
from forecourt.sources.api_pages import read_api_pages
from forecourt.sources.csv_files import read_csv_downloads
from forecourt.sources.html_cards import extract_cards
from tests.brute_force import deliveries, group_by, pages
from tests.support import assert_same_rows, make_df, collect_tuples

NOW = datetime(2026, 7, 1)
MARKUP = """
    <article>|<article data-testid>|</article>|</ARTICLE >|<div class='x ListItem'>|<div>|</div>|<h2>|<h2>|</h2>|<br/>
    <a href="/a?b=1&amp;c">|<a class=Title>|<a href>|</a>|<span data-testid="title">|<span class="price">|</span>
    <p data-testid="a-Price">|<p>|</p>|<img alt="2015 > 1">|<!-- <h2> -->|<script>"<article>5 €"</script>|</em>
    Kia Rio |ford|12&nbsp;990| €|9000 &euro;| KM|85 000 km|2019|1985 |Diesel|&Eacute;lectrique|&#8239;
""".replace("\n    ", "|").split("|")


def test_random_pages(spark):
    rng = random.Random(1)
    result_pages = [
        dict(
            page_id=index,
            crawl_at=NOW,
            fetched_at=NOW,
            http_status=200,
            html="".join(rng.choices(MARKUP, k=40)),
        )
        for index in range(1_500)
    ]
    cards_df = extract_cards(make_df(spark, result_pages, "result_pages"))
    assert_same_rows(
        cards_df.select("page_id", "card_no", "title", "price_text", "href"),
        pages.cards(result_pages),
    )
    assert_same_rows(parse_cards(cards_df), pages.listings(result_pages))


def test_random_csv_files(spark):
    rng = random.Random(2)
    cells = ["a", "a", "é", "", " 1 ", '""', '"x;y,z"', '"q""\r\n"', "€"]

    def make_csv_file(fetch_id):
        separator = rng.choice(";,")
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            separator.join(rng.choices(cells, k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        content = f"h{separator}{line_ending.join(lines)}".encode(
            rng.choice(["utf-8", "utf-8-sig", "cp1252"])
        )
        declared_encoding = rng.choice(
            [None, "", "UTF-8", "windows-1252", "nonsense", "hex"]
        )
        return {
            "fetch_id": fetch_id,
            "csv_bytes": content,
            "declared_encoding": declared_encoding,
        }

    files = [make_csv_file(fetch_id) for fetch_id in range(1_000)]
    expected = [
        (fetch["fetch_id"], record_no, *map(list, zip(*record)))
        for fetch in files
        for record_no, record in enumerate(deliveries.csv_records(fetch), start=1)
    ]
    records_df = read_csv_downloads(make_df(spark, files, "catalog_fetches"))
    assert (
        collect_tuples(
            records_df.selectExpr(
                "* EXCEPT (record)", "map_keys(record)", "map_values(record)"
            )
        )
        == expected
    )


def test_random_api_fetches(spark, any_size):
    rng = random.Random(3)

    def make_page(fetch_id, page_no):
        meta = rng.choice([None, {}, *({"total": total} for total in range(12))])
        body = json.dumps(
            {
                "data": [{"n": rng.random()} for _ in range(rng.choice([0, 2, 2, 3]))],
                "meta": meta,
            }
        )
        return {
            "fetch_id": fetch_id,
            "page": page_no,
            "page_size": rng.choice([1, 2, 2, 3]),
            "http_status": rng.choice([200] * 20 + [400, 404, 500]),
            "body": body if rng.random() < 0.9 else body[: rng.randrange(len(body))],
        }

    api_pages = [
        make_page(fetch_id, page_no)
        for fetch_id in range(500)
        for page_no in rng.sample(range(1, 6), 4)
    ]
    expected = {
        key: deliveries.api_fetch(group)
        for key, group in group_by(api_pages, lambda row: row["fetch_id"]).items()
    }
    result = read_api_pages(
        make_df(spark, api_pages + api_pages[::9], "catalog_api_pages")
    )
    assert dict(collect_tuples(result.outcomes, "fetch_id", "outcome")) == {
        key: outcome for key, (outcome, _) in expected.items()
    }
    assert collect_tuples(
        result.records, "fetch_id", "record_no", "page", "record"
    ) == [
        (fetch_id, record_no, *page_and_record)
        for fetch_id, (_, records) in expected.items()
        for record_no, page_and_record in enumerate(records, start=1)
    ]


def test_random_listing_files(spark):
    rng = random.Random(4)
    fields = ["prix_eur", "prix_brut", "kilometrage", "kilometrage_km", "annee"]
    field_values = [
        None,
        0,
        -5,
        2019,
        12.345,
        1e11,
        0.0001,
        20190000.5,
        "",
        "12.345",
        "2019",
        "1,5 €",
        '"prix_brut"',
    ]

    def make_record():
        return {
            field: rng.choice(field_values)
            for field in rng.sample(fields, rng.randrange(4))
        }

    def make_listing_file(object_id):
        envelope = {
            name: [make_record() for _ in range(rng.randrange(3))]
            for name in ("data", "annonces")
        }
        return {
            "object_id": object_id,
            "object_name": "raw/scraping/a.json",
            "body": json.dumps(envelope),
        }

    files = [make_listing_file(object_id) for object_id in range(1_000)]
    expected = [
        listing
        for file in files
        for listing in deliveries.typed_listings(deliveries.parse_envelope(file))
    ]
    envelopes_df = lake.parse_envelopes(
        lake.snapshot_files(make_df(spark, files, "lake_objects"))
    )
    assert_same_rows(
        lake.listing_records(envelopes_df).drop("last_modified", "unparsed"), expected
    )
