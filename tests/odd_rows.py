"""Rows added to the sample tables to cover the edge cases of every rule.

All rows are synthetic, and the malformed files and pages are intentional.
"""

import json
from datetime import date, datetime
from decimal import Decimal

NBSP = "\N{NO-BREAK SPACE}"
NNBSP = "\N{NARROW NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
NAN, INF = float("nan"), float("inf")
DAY = date(2026, 6, 30)
NOON = datetime(2026, 6, 30, 12, 0, 0, 123456)
FIRST_ID = 9 * 10**15


def make_rows_with_ids(key: str, defaults: dict, overrides: list[dict]) -> list[dict]:
    return [
        {key: FIRST_ID + index, **defaults, **override}
        for index, override in enumerate(overrides)
    ]


BASE_AD = {
    "source": "odd",
    "nom_complet": "Zorg Mégane",
    "marque": "Zorg",
    "modele": "Mégane",
    "version": "",
    "carburant": "Diesel",
    "url_annonce": "https://odd.example/a",
    "scraped_at": "2026-06-30T10:00:00",
}
TYPED_AD = BASE_AD | {"annee": 2020, "kilometrage_km": 50_000.0, "prix_eur": 10_000.0}
LEGACY_AD = BASE_AD | {
    "annee": "03/2020",
    "kilometrage": "50.000 km",
    "prix_brut": "10 000 €",
}

RAW_LISTINGS = [
    {},
    {},
    {"prix_eur": 9_500.0},
    {"prix_eur": 9_025.01},
    {"prix_eur": NAN, "url_annonce": "https://odd.example/nan"},
    {"prix_eur": None, "url_annonce": "https://odd.example/nan"},
    {"prix_eur": INF, "kilometrage_km": -INF, "url_annonce": "https://odd.example/inf"},
    {
        "prix_eur": 1_000.005,
        "kilometrage_km": 50_000.5,
        "url_annonce": "https://odd.example/half",
    },
    {"url_annonce": "https://odd.example/a "},
    {
        "url_annonce": "https://odd.example/A",
        "modele": f"Me{ACUTE}gane II 1.5 dCi 110ch",
    },
    {"url_annonce": f"{NBSP}\t"},
    {"url_annonce": "🚗" * 499 + "xy", "version": "é" * 201, "source": ""},
    {
        "url_annonce": "🚗" * 499 + "xz",
        "marque": f"{NNBSP}Bmw\n",
        "prix_eur": 300_000.0,
    },
    {
        "url_annonce": "https://odd.example/b",
        "marque": NBSP,
        "nom_complet": "ZORG MOTORSgt 5",
    },
    {"url_annonce": "https://odd.example/c", "marque": None, "nom_complet": "★"},
    {"url_annonce": "https://odd.example/d", "marque": "", "nom_complet": "zorg"},
    {
        "url_annonce": "https://odd.example/e",
        "modele": "sport_1 øsw 2.0l e-tech",
        "carburant": None,
    },
    {
        "url_annonce": "https://odd.example/f",
        "modele": "GTI",
        "annee": 1989,
        "scraped_at": "2026-02-30T10:00:00",
    },
    {
        "url_annonce": "https://odd.example/g",
        "carburant": "kérosène",
        "scraped_at": "2026-06-30T10:00:00Z",
    },
    {
        "url_annonce": "https://odd.example/h",
        "marque": "Zorgg",
        "scraped_at": "2026-03-29T02:30:00.5",
    },
    dict.fromkeys(TYPED_AD),
]

LEGACY_LISTINGS = [
    {},
    {
        "prix_brut": "25,000.00",
        "kilometrage": "12,5",
        "annee": "1985 ou 2001",
        "url_annonce": "o1",
    },
    {"prix_brut": "1e999", "kilometrage": ".5", "annee": "é2019", "url_annonce": "o2"},
    {
        "prix_brut": "0",
        "kilometrage": "5.",
        "annee": "2019_",
        "nom_complet": f"Ford{NBSP}Ka / renault",
    },
    {
        "prix_brut": "1.2.3,4,5",
        "kilometrage": "1.2.3",
        "annee": "2030",
        "nom_complet": "vw Golf, CITROËN",
    },
    {
        "prix_brut": "9990\n",
        "kilometrage": "9" * 400,
        "nom_complet": "Mercedes-Benz A",
        "url_annonce": "o3",
    },
    dict.fromkeys(LEGACY_AD),
]

RAW_VEHICLE = {
    "marque": "ZORG",
    "libell_modle": "NOVA",
    "energie": "GAZOLE",
    "type_de_boite": "M 6",
}
RAW_CATALOG = [
    {},
    {"libell_modle": None, "modle": "NOVA"},
    {"libell_modle": "", "modle": "NOVA"},
    {"marque": NNBSP},
    {"energie": None},
    {
        "energie": "%",
        "co2_vitesse_mixte_min": " +1,3e2 ",
        "essai_nox": "1e999",
        "puissance_maximale": "0x10",
    },
    {"energie": "gaz'ole\\", "description_commerciale": "🚗" * 255},
    {"carrosserie": "x" * 256},
    {"libell_modle": "MEGANE", "co2_vitesse_mixte_min": "501"},
]

PAGES = [
    {"html": None},
    {"html": "", "http_status": None},
    {"html": "<article><h2>Ford Ka</h2>9 000 €</article>", "http_status": 403},
    {
        "html": """<ARTICLE data-testid data-first="1999"><article data-testid=x><H2> Audi <b>A&eacute;</b></h2>
            <a name=top></a><a href="/x?a=1&amp;b=2"></span><p>ESSENCE <i>Diesel</i> <br>12&#8239;990,50 €</p>
            <script>"5 km 2001"</script><!-- 7 km 2002 --><li>à 3 KM</article><h2>Outer</h2>"""
    },
    {
        "html": '<div class="aListItem"><a class="TITLE" href>Kia Rio 2030 2020</a><span class=Price>500</span> km'
    },
    {
        "html": "<article><h2> </h2><p data-testid=price>900</p></article><article><h2>x</h2>499 €<article"
    },
    {"html": "<p>refused</p>", "crawl_at": datetime(2026, 7, 2, 23)},
]


def api_page(
    fetch_index: int, page: int, body, page_size: int = 1, status: int = 200
) -> dict:
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "fetch_id": FIRST_ID + fetch_index,
        "page": page,
        "page_size": page_size,
        "http_status": status,
        "body": text,
    }


def single_record_body(total: int) -> dict:
    return {
        "data": [{"Marque": "ZORG", "Modèle": "API", "Energie": "GPL"}],
        "meta": {"total": total},
    }


FETCHES = [
    {
        "csv_bytes": b'a;b;a;c\r\n1;"x;""y""\r\nz";3\r\n\r\n;;;;surplus\n""\n4\r5;\x00',
        "resource": "odd/0",
    },
    {
        "csv_bytes": "marque,modèle,Id\nZORG,Œ,7".encode("utf-16"),
        "declared_encoding": "UTF-16",
        "resource": "odd/1",
    },
    {
        "csv_bytes": b"\xef\xbb\xbfa,b;c\n\xe9,\x81",
        "declared_encoding": "windows-1252",
        "resource": "",
    },
    {"csv_bytes": b"\xef\xbb\xbf,\n1,2", "declared_encoding": "", "resource": "odd=3"},
    {"csv_bytes": b"only;header\n"},
    *[{"csv_bytes": b"never\nused"}] * 9,
]
API_PAGES = [
    *(api_page(fetch_index, 1, None, status=404) for fetch_index in (0, 1, 2, 4)),
    api_page(3, 1, single_record_body(5)),
    api_page(3, 2, "{}", status=400),
    api_page(
        5,
        1,
        '{"data": [{"n": 1.50, "tiny": 0.0001, "e": -1E+3, "t": true, "s": "1 \\" 2\\\\", "z": null}]}',
    ),
    api_page(6, 1, json.dumps(single_record_body(1)) + " rubbish"),
    api_page(7, 1, json.dumps([single_record_body(1)])),
    api_page(8, 2, single_record_body(1)),
    api_page(9, 1, single_record_body(3)),
    api_page(9, 3, None, status=404),
    api_page(10, 1, single_record_body(2)),
    api_page(11, 1, {"data": None, "meta": {"total": 4}}),
    api_page(11, 2, single_record_body(4)),
    api_page(12, 0, None, status=500),
    *[api_page(12, 1, single_record_body(2))] * 2,
    api_page(12, 2, single_record_body(2)),
    api_page(12, 3, None, status=404),
]

LAKE_OBJECTS = [
    {
        "body": json.dumps(
            {
                "record_count": 3.0,
                "data": [LEGACY_AD, TYPED_AD, LEGACY_AD],
                "annonces": [TYPED_AD],
            }
        )
    },
    {
        "body": json.dumps(
            {
                "record_count": None,
                "total_annonces": 1,
                "data": [],
                "annonces": [TYPED_AD],
            }
        )
    },
    {
        "body": json.dumps(
            {
                "record_count": "1",
                "annonces": [TYPED_AD | {"prix_brut": None, "annee": 2019.0}],
            }
        )
    },
    {
        "body": json.dumps(
            {
                "annonces": [
                    TYPED_AD | {"prix_eur": 12.345},
                    TYPED_AD | {"prix_eur": "12.345"},
                    {},
                ]
            }
        )
    },
    {"body": '{"total_annonces": 0}'},
    {"body": '{"total_annonces": 0} {}'},
    {"body": "{'total_annonces': 0}"},
    {"body": '{"annonces": [{"version": nu'},
    {"body": "[]"},
    {"body": "null"},
    {
        "body": json.dumps({"record_count": 1, "annonces": [TYPED_AD]}),
        "object_name": "raw/catalog/a.json",
    },
    {
        "body": json.dumps(
            {
                "data": [
                    {
                        "LIB_MOD": None,
                        "Modèle": "LAKE",
                        "marque": "ZORG",
                        "Energie": "GPL",
                        "X y": "1",
                    }
                ]
            }
        ),
        "object_name": "raw/catalog/sub/é.json",
    },
]

STORED_VEHICLE = {
    "marque": "ZORG",
    "modele": "MEGANE",
    "carburant": "GAZOLE",
    "created_at": NOON,
    "updated_at": NOON,
}
STORED_CATALOG = [
    {
        "prix_neuf_eur": Decimal(20_000),
        "co2_g_km": Decimal(5),
        "puissance_kw": Decimal(10),
    },
    {"modele": "MEGANE II", "carburant": "", "co2_g_km": Decimal("4.9999")},
    {
        "marque": "ZORG MOTORS",
        "modele": "GT",
        "carburant": f"ess elec{NBSP}",
        "co2_g_km": Decimal(95),
    },
    {"marque": "???", "modele": "SPORT"},
    {"marque": "bmw", "modele": ' "a",\\b\r\nc ', "boite_vitesses": ""},
]

STORED_AD = {
    "marque": "bmw",
    "carburant": "Diesel",
    "catalog_id": FIRST_ID,
    "created_at": NOON,
    "updated_at": NOON,
}
STORED_LISTINGS = [
    {
        "url_annonce": "https://odd.example/g",
        "prix_eur": Decimal(1_000),
        "match_score": Decimal(1),
    },
    {"url_annonce": "https://odd.example/g ", "prix_eur": Decimal("999.99")},
    {
        "url_annonce": "https://odd.example/G",
        "prix_eur": Decimal(20_000),
        "version": ' #"x",\\\r\n\ry\n ',
    },
    {"url_annonce": "🚗" * 500, "modele": "", "source": "\\N", "catalog_id": -1},
    {
        "url_annonce": "s1",
        "version": "v" * 201,
        "prix_eur": Decimal("-5.5"),
        "kilometrage_km": Decimal(-1),
        "annee": 2020,
    },
]

EDGE_CASE_ROWS = {
    "raw_listings": make_rows_with_ids(
        "record_id", TYPED_AD | {"snapshot_date": DAY}, RAW_LISTINGS
    )
    + [{"record_id": -1, "snapshot_date": date(2026, 7, 9)}],
    "legacy_listings": make_rows_with_ids(
        "record_id", LEGACY_AD | {"snapshot_date": DAY}, LEGACY_LISTINGS
    ),
    "raw_catalog": make_rows_with_ids(
        "record_id", RAW_VEHICLE | {"snapshot_date": date(2026, 6, 29)}, RAW_CATALOG
    ),
    "result_pages": make_rows_with_ids(
        "page_id",
        {
            "crawl_at": datetime(2026, 7, 2),
            "fetched_at": NOON,
            "url": "u",
            "http_status": 200,
        },
        PAGES,
    ),
    "catalog_fetches": make_rows_with_ids(
        "fetch_id", {"resource": "odd", "fetched_at": NOON}, FETCHES
    ),
    "catalog_api_pages": API_PAGES,
    "lake_objects": [
        row | {"bucket_name": f"odd-{row['object_id']}"}
        for row in make_rows_with_ids(
            "object_id",
            {"object_name": "raw/scraping/a.json", "last_modified": NOON},
            LAKE_OBJECTS,
        )
    ],
    "stored_catalog": make_rows_with_ids("id", STORED_VEHICLE, STORED_CATALOG),
    "stored_listings": make_rows_with_ids("id", STORED_AD, STORED_LISTINGS),
}
