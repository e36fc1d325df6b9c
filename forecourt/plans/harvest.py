"""Ingest used-car listings from saved search result pages into one raw snapshot per day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from forecourt import rules
from forecourt.functions.numbers import all_digits, first_year
from forecourt.functions.titles import absolute_url, extract_fuel
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.repair import split_titles
from forecourt.runtime import coalesce_if_tiny, stage, staging_scope
from forecourt.schemas import LISTING_FIELDS
from forecourt.sources.html_cards import deduplicate_cards, extract_cards
from forecourt.sources.snapshots import SnapshotFolder

LISTING_SCHEMA = """
    crawl_at TIMESTAMP_NTZ, page_id BIGINT, card_no INT, source STRING, nom_complet STRING,
    marque STRING, modele STRING, version STRING, annee INT, carburant STRING,
    kilometrage_km DOUBLE, prix_eur DOUBLE, url_annonce STRING, scraped_at TIMESTAMP_NTZ
"""
SNAPSHOT_SCHEMA = f"{LISTING_SCHEMA}, total_annonces BIGINT, snapshot_date DATE"


@dataclass(frozen=True)
class Marketplace:
    """The site that the pages were scraped from."""

    source: str = "annonces-exemple"
    base_url: str = "https://annonces.example"


def get_listing_snapshot_folder(spark: SparkSession, output_dir: str) -> SnapshotFolder:
    return SnapshotFolder(spark, f"{output_dir}/raw/listings", SNAPSHOT_SCHEMA)


def parse_cards(cards: DataFrame, site: Marketplace = Marketplace()) -> DataFrame:
    """Parse cards into deduplicated raw listings.

    Cards without a title or a plausible price are not car ads and are dropped.
    """
    valid_cards = cards.withColumn("prix_eur", all_digits("price_text")).filter(
        f"title != '' AND prix_eur >= {rules.MIN_CARD_PRICE}"
    )
    fields = {
        "source": lit(site.source),
        "nom_complet": col("title"),
        "version": lit(""),
        "annee": first_year("markup"),
        "carburant": extract_fuel("text"),
        "kilometrage_km": all_digits("mileage_text"),
        "url_annonce": absolute_url("href", site.base_url),
        "scraped_at": col("fetched_at"),
    }
    listings = split_titles(valid_cards, "title").withColumns(fields)
    return deduplicate_cards(
        listings.select("crawl_at", "page_id", "card_no", *LISTING_FIELDS)
    )


def harvest_listings(
    pages: DataFrame, output_dir: str, site: Marketplace = Marketplace()
) -> DataFrame:
    """Write the listings in ``pages`` to ``raw/listings`` and return the snapshots as read back from storage.

    Each daily snapshot uses that day's latest non-empty crawl, so a blocked crawl does not overwrite existing data.
    """
    snapshot_folder = get_listing_snapshot_folder(pages.sparkSession, output_dir)
    with staging_scope():
        listings = stage(parse_cards(extract_cards(pages), site))
        crawls = (
            coalesce_if_tiny(listings)
            .groupBy(expr("date(crawl_at) AS snapshot_date"), "crawl_at")
            .agg(expr("count(*) AS total_annonces"))
        )
        return snapshot_folder.write(
            listings, get_latest_per_key(crawls, ["snapshot_date"], ["crawl_at"])
        )
