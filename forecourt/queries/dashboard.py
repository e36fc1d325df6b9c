"""Dashboard queries: KPIs, filters, emission charts, previews and exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import dashboard, emissions
from forecourt.plans.publish import publish_listings
from forecourt.queries import RUN_TIME
from forecourt.runtime import new_shared_path
from forecourt.sources.database import Database
from forecourt.sources.tables import read_catalog, read_listings, read_warehouse

# Mainstream petrol and diesel cars in a typical price range.
SELECTION = dashboard.DashboardFilters(
    brands=("RENAULT", "PEUGEOT", "CITROEN", "VOLKSWAGEN", "BMW"),
    fuels=("ESSENCE", "DIESEL", "GAZOLE"),
    prices=(5_000, 40_000),
    years=(2012, 2024),
)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with table row counts, mean CO2, mean price, match quality and mean depreciation."""
    return dashboard.headline_figures(*read_warehouse(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the brand and fuel filters."""
    return dashboard.facet_values(*read_warehouse(spark, data_dir))


def facet_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds for the price and year filters."""
    return dashboard.facet_bounds(read_listings(spark, data_dir))


def market_facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market metrics for every combination of the brand, fuel and year filters."""
    return dashboard.facet_cube(*read_warehouse(spark, data_dir))


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most expensive listings."""
    return dashboard.listing_preview(*read_warehouse(spark, data_dir))


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 vehicles ordered by brand and model."""
    return dashboard.catalog_preview(read_catalog(spark, data_dir))


def fuel_brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and mean CO2 by fuel and brand."""
    return emissions.fuel_brand_mix(read_catalog(spark, data_dir))


def fuel_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel and brand rollup with per-fuel subtotals, grouping low-share brands into one category."""
    return emissions.fuel_brand_rollup(read_catalog(spark, data_dir))


def co2_by_fuel_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median CO2 per fuel class."""
    return emissions.co2_by_class(read_catalog(spark, data_dir))


def co2_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for CO2 per combustion fuel class."""
    return emissions.co2_boxplot_stats(read_catalog(spark, data_dir))


def new_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for list price per fuel type."""
    return emissions.list_price_boxplot_stats(read_catalog(spark, data_dir))


def top_brands_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 brands with the highest mean CO2."""
    return emissions.dirtiest_brands(read_catalog(spark, data_dir))


def listing_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings matching ``SELECTION`` to CSV and read them back."""
    listings_df, catalog_df = read_warehouse(spark, data_dir)
    return dashboard.export_listings(
        listings_df,
        catalog_df,
        SELECTION,
        new_shared_path(spark, "export"),
        RUN_TIME.date(),
    )


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vehicles matching ``SELECTION`` to CSV and read them back."""
    catalog_df = read_catalog(spark, data_dir)
    return dashboard.export_catalog(
        catalog_df, SELECTION, new_shared_path(spark, "export"), RUN_TIME.date()
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every view for ``SELECTION`` and return the row count of each."""
    version = dashboard.publish_dashboard(
        *read_warehouse(spark, data_dir), SELECTION, new_shared_path(spark, "views")
    )
    count_dfs = (
        version.read(view).selectExpr(
            f"'{view}' AS view_name",
            f"{view not in dashboard.UNFILTERED_VIEWS} AS filtered",
            "count(*) AS n_rows",
        )
        for view in version.tables()
    )
    return reduce(DataFrame.union, count_dfs)


def listing_database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored listings to the database at ``spark.forecourt.jdbc.url`` and read them back.

    If the URL is unset, a new embedded database is used, which is only accessible to a single-process session.
    """
    output_dir = new_shared_path(spark, "publish")
    url = spark.conf.get("spark.forecourt.jdbc.url", None)
    database = (
        Database(url) if url else Database.embedded(spark, f"{output_dir}/database")
    )
    publish_listings(
        read_listings(spark, data_dir), database, output_dir, table="listings"
    )
    return database.read(spark, "listings")
