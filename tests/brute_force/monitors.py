"""Expected results for the monitoring streams, computed in one batch over the full input."""

import re
from datetime import datetime
from itertools import pairwise
from statistics import fmean

from tests.brute_force import deliveries, group_by, pages, values, deduplicate


def has_plausible_price(row: dict) -> bool:
    return 1_000 <= (row["prix_eur"] or 0) <= 300_000


def group_by_ad(raw: list[dict], *order: str) -> list[list[dict]]:
    rows = sorted(
        (row for row in raw if not values.is_blank(row["url_annonce"])),
        key=lambda row: [row[c] for c in order],
    )
    return list(group_by(rows, lambda row: row["url_annonce"]).values())


def brand_stats(raw: list[dict]) -> list[dict]:
    stats = []
    latest_ads = (observations[-1] for observations in group_by_ad(raw, "record_id"))
    for brand, ads in group_by(
        latest_ads, lambda ad: values.brand_key(ad["marque"])
    ).items():
        prices = [ad["prix_eur"] for ad in ads if has_plausible_price(ad)]
        price_stats = {
            f"{name}_prix": agg_fn(prices) if prices else None
            for name, agg_fn in dict(avg=fmean, min=min, max=max).items()
        }
        stats.append(
            {
                "brand_key": brand,
                "n_ads": len(ads),
                "n_priced": len(prices),
                **price_stats,
            }
        )
    return stats


def scrape_hour(row: dict) -> datetime | None:
    try:
        scraped_at = datetime.strptime(
            re.sub(r"\.\d{1,6}\Z", "", row["scraped_at"] or ""), "%Y-%m-%dT%H:%M:%S"
        )
    except ValueError:
        return None
    return scraped_at.replace(minute=0, second=0)


def hourly_intake(raw: list[dict]) -> list[dict]:
    distinct_rows = deduplicate(
        {k: v if v == v else None for k, v in row.items()} for row in raw
    )
    return [
        {
            "hour_start": hour,
            "n_records": len(rows),
            "n_late": sum(hour.date() < row["snapshot_date"] for row in rows),
            "n_no_brand": sum(values.is_blank(row["marque"]) for row in rows),
        }
        for hour, rows in group_by(distinct_rows, scrape_hour).items()
        if hour
    ]


def price_drops(raw: list[dict]) -> list[dict]:
    return [
        current
        | {
            "previous_prix": previous["prix_eur"],
            "drop_pct": (1 - current["prix_eur"] / previous["prix_eur"]) * 100,
        }
        for observations in group_by_ad(
            list(filter(has_plausible_price, raw)), "snapshot_date", "record_id"
        )
        for previous, current in pairwise(observations)
        if 20 * current["prix_eur"] <= 19 * previous["prix_eur"]
    ]


def crawl_yield(saved: list[dict]) -> list[dict]:
    stats = []
    for crawl_at, crawl_pages in group_by(
        {page["page_id"]: page for page in saved}.values(), lambda p: p["crawl_at"]
    ).items():
        successful_page_ids = {
            page["page_id"] for page in crawl_pages if page["http_status"] == 200
        }
        listings = pages.listings(crawl_pages)
        stats.append(
            {
                "crawl_at": crawl_at,
                "n_pages": len(crawl_pages),
                "n_failed": len(crawl_pages) - len(successful_page_ids),
                "n_cards": len(pages.cards(crawl_pages)),
                "n_listings": len(listings),
                "n_barren": len(
                    successful_page_ids - {listing["page_id"] for listing in listings}
                ),
            }
        )
    return stats


def freshness(tables: dict) -> list[dict]:
    sorted_fetches = sorted(
        deliveries.fetch_results(tables), key=lambda f: (f["fetched_at"], f["fetch_id"])
    )
    rows = []
    for resource, fetches in group_by(
        sorted_fetches, lambda fetch: fetch["resource"]
    ).items():
        non_empty = [fetch for fetch in fetches if fetch["records"]]
        n_days = len({fetch["snapshot_date"] for fetch in non_empty})
        latest = (
            non_empty[-1] | {"n_records": len(non_empty[-1]["records"])}
            if non_empty
            else {}
        )
        rows.append(
            {
                column: latest.get(column)
                for column in ("snapshot_date", "fetch_id", "fetched_at", "n_records")
            }
            | dict(
                resource=resource,
                n_fetches=len(fetches),
                n_snapshots=n_days,
                n_superseded=len(non_empty) - n_days,
            )
            | dict(
                n_missed=(
                    fetches[::-1].index(non_empty[-1]) if non_empty else len(fetches)
                )
            )
        )
    return rows
