"""Queries for used-car prices and depreciation."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import depreciation, market, trims
from forecourt.operators.columns import rename_columns
from forecourt.operators.linkage import SPELLING_COLUMNS, link_listings
from forecourt.plans.catalog_cleaning import parse_records
from forecourt.plans.listing_cleaning import clean_listings
from forecourt.plans.listing_loading import current_prices
from forecourt.sources.tables import (
    read_catalog,
    read_listings,
    read_table,
    read_warehouse,
)


def depreciation_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate depreciation by fuel type after cleaning, linking and merging the raw listings."""
    stored_listings, catalog = read_warehouse(spark, data_dir)
    return depreciation.by_fuel(
        current_prices(
            read_table(spark, data_dir, "raw_listings"), catalog, stored_listings
        ),
        catalog,
    )


def listing_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked listing's depreciation from the list price, excluding implausible values."""
    listings, catalog = read_warehouse(spark, data_dir)
    return depreciation.losses(
        listings.select("id", "catalog_id", "prix_eur"),
        catalog.select("id", "prix_neuf_eur"),
    )


def trim_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cleaned listing to a trim in the raw catalog and compute depreciation from that trim's list price."""
    catalog = read_catalog(spark, data_dir)
    columns = ["record_id", "nom_complet", *SPELLING_COLUMNS, "prix_eur"]
    linked = link_listings(
        clean_listings(read_table(spark, data_dir, "raw_listings"), catalog, columns),
        catalog,
    )
    return trims.compute_trim_depreciation(
        linked,
        catalog,
        parse_records(rename_columns(read_table(spark, data_dir, "raw_catalog"))),
    )


def best_buy_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's Pareto-optimal listings by price, CO2, mileage and age."""
    return market.pareto_optimal_listings(*read_warehouse(spark, data_dir))


def depreciation_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate depreciation by model and registration year."""
    return depreciation.by_model_year(*read_warehouse(spark, data_dir))


def mix_adjusted_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price curve by registration year, adjusted for changes in the vehicle mix."""
    return depreciation.mix_adjusted_curve(read_listings(spark, data_dir))


def enriched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored listing with the CO2, power and list price of its catalog vehicle."""
    listings, catalog = read_warehouse(spark, data_dir)
    return market.enrich_listings(
        listings.drop("url_annonce", "created_at", "updated_at"), catalog
    )


def price_vs_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for listing price against official CO2 emissions."""
    return market.price_vs_co2(*read_warehouse(spark, data_dir))


def price_vs_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for listing price against mileage."""
    return market.price_vs_mileage(read_listings(spark, data_dir))


def price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median listing price per registration year, along with the overall mean list price."""
    return market.price_by_year(*read_warehouse(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per registration year and fuel type."""
    return market.price_bands(read_listings(spark, data_dir))


def price_trends_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress listing price separately on mileage and on official CO2 emissions, per fuel type."""
    return market.price_trends(*read_warehouse(spark, data_dir))


def comparable_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's price against the interquartile range for its vehicle, year and mileage band."""
    return market.comparable_prices(read_listings(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for the catalog and the stored listings."""
    return market.summary(*read_warehouse(spark, data_dir))


def top_brands_by_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five brands with the most listings."""
    return market.top_brands(read_listings(spark, data_dir))
