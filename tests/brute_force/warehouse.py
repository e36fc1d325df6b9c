"""Reference implementation of cleaning, record linkage and upserts, one row and one snapshot at a time."""

from datetime import datetime, time
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from statistics import mean, median

from forecourt import rules
from forecourt.schemas import CATALOG_KEY, LISTING_TEXT_WIDTHS
from tests.brute_force import group_by, values, deduplicate
from tests.brute_force.deliveries import normalize_record


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def clean_catalog(records: list[dict]) -> list[dict]:
    columns = dict.fromkeys(
        [*CATALOG_KEY, *(column for record in records for column in record)]
    )
    rows = [columns | row for row in deduplicate(records)]
    rows = [
        row
        for row in rows
        if not values.is_blank(row["marque"]) and not values.is_blank(row["modele"])
    ]
    measures = [measure for measure in rules.MEASURES if measure in columns]
    model_groups = group_by(rows, lambda row: (row["marque"], row["modele"])).values()
    for measure in measures:
        for row in rows:
            row[measure] = values.number((row[measure] or "").strip().replace(",", "."))
        for group in (*model_groups, rows):
            fill_value = median(non_null_values(group, measure) or [None])
            for row in group:
                row[measure] = fill_value if row[measure] is None else row[measure]
    for measure in measures:
        if non_null_values(rows, measure):
            low, high = values.fences(non_null_values(rows, measure))
            rows = [row for row in rows if low - 1e-9 <= row[measure] <= high + 1e-9]
    return [
        row | {"source": "CATALOG"} for row in rows if (row.get("co2_g_km") or 0) <= 500
    ]


def get_category_flags(row: dict) -> dict[str, str]:
    """Map each categorical column in the row to the name of its active one-hot flag."""
    return {
        c: f"{c}_{values.to_snake_case('INCONNU' if row[c] is None else row[c])}"
        for c in rules.CATEGORIES
        if c in row
    }


def to_decimal(value: float | None, scale: int) -> Decimal | None:
    if value is None or abs(value) >= 10 ** (10 - scale):
        return None
    return Decimal(repr(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


class Table:
    """An in-memory keyed table that is upserted one row at a time."""

    def __init__(self, rows: list[dict], key: tuple[str, ...]):
        self.key = key
        self.rows = {
            tuple(row[column] for column in key): row | {"action": "kept"}
            for row in rows
        }
        self.ids = count(max((row["id"] for row in rows), default=0) + 1)

    def upsert(self, row: dict, now: datetime) -> dict:
        key = tuple(row[column] for column in self.key)
        if key not in self.rows:
            self.rows[key] = {
                "id": next(self.ids),
                "created_at": now,
                "action": "inserted",
            }
        stored = self.rows[key]
        stored |= row | {
            "id": stored["id"],
            "updated_at": now,
            "action": stored["action"].replace("kept", "updated"),
        }
        return stored


class Warehouse:
    def __init__(self, tables: dict):
        self.catalog = Table(tables["stored_catalog"], CATALOG_KEY)
        self.listings = Table(tables["stored_listings"], ("url_annonce",))

    def load_catalog(self, records: list[dict], now: datetime) -> int:
        cleaned = clean_catalog(records)
        for row in cleaned:
            too_long = any(
                isinstance(value, str) and len(value) > 255 for value in row.values()
            )
            too_large = any(
                abs(round(row.get(measure) or 0, 4)) >= 1e8
                for measure in rules.MEASURES
            )
            if row["carburant"] is not None and not too_long and not too_large:
                stored = self.catalog.upsert(row, now)
                for category, flag in get_category_flags(row).items():
                    stored |= {
                        column: 0
                        for column in stored
                        if column.startswith(f"{category}_")
                    } | {flag: 1}
        return len(cleaned)

    def clean(self, raw_listings: list[dict]) -> list[dict]:
        brands = {
            values.brand_key(vehicle["marque"])
            for vehicle in self.catalog.rows.values()
        } - {""}
        raw_listings = [
            {
                k: values.finite_or_none(v) if isinstance(v, float) else v
                for k, v in row.items()
            }
            for row in raw_listings
        ]
        rows = []
        for row in deduplicate(raw_listings):
            row["annee"] = values.parse_year(row["annee"])
            if "prix_brut" in row:
                row["prix_eur"] = values.parse_price(row["prix_brut"])
                row["kilometrage_km"] = values.parse_mileage(row["kilometrage"])
            if values.is_blank(row["marque"]):
                title = values.brand_key(row["nom_complet"])
                row["marque"] = max(
                    filter(title.startswith, brands), default=title.split(" ")[0]
                )
                row["modele"] = title.removeprefix(row["marque"]).strip().split(" ")[0]
            max_price = (
                300_000
                if row["marque"].strip().lower() in rules.PREMIUM_BRANDS
                else 80_000
            )
            is_valid_price = (
                row["prix_eur"] is None or 1_000 <= row["prix_eur"] <= max_price
            )
            if is_valid_price and (row["kilometrage_km"] or 0) <= 500_000:
                rows.append(row)
        if len(non_null_values(rows, "kilometrage_km")) < 10:
            return rows
        low, high = values.fences(non_null_values(rows, "kilometrage_km"))
        return [
            row
            for row in rows
            if row["kilometrage_km"] is None or low <= row["kilometrage_km"] <= high
        ]

    def link(self, rows: list[dict]) -> list[dict]:
        vehicles = sorted(self.catalog.rows.values(), key=lambda vehicle: vehicle["id"])
        vehicles_by_brand = group_by(
            vehicles, lambda vehicle: values.brand_key(vehicle["marque"])
        )
        match_keys = {(row["marque"], row["modele"], row["carburant"]) for row in rows}
        matches = {
            key: dict(
                zip(
                    ("catalog_id", "match_score"),
                    _match_vehicle(*key, vehicles_by_brand),
                )
            )
            for key in match_keys
        }
        return [
            row | matches[row["marque"], row["modele"], row["carburant"]]
            for row in rows
        ]

    def load_clean_listings(self, rows: list[dict], now: datetime) -> int:
        rows = [
            row for row in self.link(rows) if not values.is_blank(row["url_annonce"])
        ]
        for row in rows:
            text_fields = {
                column: (row[column] or "")[:width] or None
                for column, width in LISTING_TEXT_WIDTHS.items()
            }
            text_fields["source"] = "" if row["source"] == "" else text_fields["source"]
            numeric_fields = {
                "prix_eur": to_decimal(row["prix_eur"], 2),
                "kilometrage_km": to_decimal(row["kilometrage_km"], 0),
            }
            self.listings.upsert(
                row | text_fields | numeric_fields | {"scraped_date": now.date()}, now
            )
        return len(rows)

    def load_listings(self, raw_listings: list[dict], now: datetime) -> int:
        return self.load_clean_listings(self.clean(raw_listings), now)

    def load_by_day(
        self, raw_catalog: list[dict], raw_listings: list[dict]
    ) -> "Warehouse":
        vehicles_by_day = group_by(
            map(normalize_record, raw_catalog), lambda row: row["snapshot_date"]
        )
        listings_by_day = group_by(raw_listings, lambda row: row["snapshot_date"])
        for day in sorted({*vehicles_by_day, *listings_by_day}):
            self.load_catalog(vehicles_by_day[day], datetime.combine(day, time()))
            self.load_listings(listings_by_day[day], datetime.combine(day, time()))
        return self

    def headline_figures(self) -> dict:
        def average(
            numbers: list, scale: int, default: float | None = None
        ) -> float | None:
            non_null = [
                Decimal(str(number)) for number in numbers if number is not None
            ]
            return float(round(mean(non_null), scale)) if non_null else default

        def to_stored_decimal(value) -> Decimal | None:
            return to_decimal(value, 4) if isinstance(value, float) else value

        vehicles = self.catalog_rows()
        ads = self.listing_rows()
        matched = [ad for ad in ads if ad["catalog_id"] is not None]
        prices = [
            (ad["prix_eur"] or 0, to_stored_decimal(ad["prix_neuf_eur"]) or 0)
            for ad in ads
        ]
        return {
            "n_catalog": len(vehicles),
            "avg_co2": average(
                [to_stored_decimal(vehicle["co2_g_km"]) for vehicle in vehicles], 1
            ),
            "n_listings": len(ads),
            "n_matched": len(matched),
            "avg_prix": average([ad["prix_eur"] for ad in ads], 0, 0.0),
            "avg_match_score": average(
                [to_stored_decimal(ad["match_score"] or 0) for ad in matched], 3, 0.0
            ),
            "avg_decote_pct": average(
                [
                    100 - 100 * used / new
                    for used, new in prices
                    if used < new <= 20 * used
                ],
                1,
            ),
        }

    def history(self, raw_catalog: list[dict], raw_listings: list[dict]) -> list[dict]:
        feeds = [
            group_by(feed, lambda row: row["snapshot_date"])
            for feed in (raw_catalog, raw_listings)
        ]
        return [
            self.load_by_day(*(feed[day] for feed in feeds)).headline_figures()
            | {"snapshot_date": day}
            for day in sorted({*feeds[0], *feeds[1]})
        ]

    def catalog_rows(self) -> list[dict]:
        null_defaults = dict.fromkeys([*rules.CATALOG_COLUMNS, "gamme", "carrosserie"])
        prefixes = tuple(f"{category}_" for category in rules.CATEGORIES)
        return [
            null_defaults
            | row
            | {
                "flags_set": ",".join(
                    sorted(c for c in row if c.startswith(prefixes) and row[c] == 1)
                )
            }
            for row in self.catalog.rows.values()
        ]

    def listing_rows(self) -> list[dict]:
        vehicles_by_id = {
            vehicle["id"]: vehicle for vehicle in self.catalog.rows.values()
        }
        columns_by_alias = {f"catalog_{column}": column for column in CATALOG_KEY} | {
            "prix_neuf_eur": "prix_neuf_eur"
        }
        return [
            row
            | {
                alias: vehicles_by_id.get(row["catalog_id"], {}).get(column)
                for alias, column in columns_by_alias.items()
            }
            for row in self.listings.rows.values()
        ]


def _match_vehicle(
    brand, model, fuel, vehicles_by_brand: dict[str, list[dict]]
) -> tuple[int | None, float]:
    brand, model, fuel_family = (
        values.brand_key(brand),
        values.model_key(model),
        values.fuel_family(fuel),
    )
    ranked_brands = sorted(
        (-values.similarity(brand, catalog_brand), catalog_brand)
        for catalog_brand in vehicles_by_brand
    )
    candidates = [
        (
            -negated_score,
            values.similarity(model, values.model_key(vehicle["modele"])),
            -vehicle["id"],
        )
        for negated_score, catalog_brand in ranked_brands[:1]
        for vehicle in vehicles_by_brand[catalog_brand]
        if -negated_score >= 0.8
        and len({fuel_family, values.fuel_family(vehicle["carburant"])} - {""}) <= 1
    ]
    if not candidates:
        return None, 0.0
    brand_score, model_score, negated_id = max(candidates)
    score = 0.4 * brand_score + 0.6 * model_score if model else 0.5 * brand_score
    return -negated_id if score >= 0.72 or not model else None, score
