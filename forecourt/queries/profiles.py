"""Queries that profile the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.history import approximate_mileage_fences
from forecourt.operators import profile
from forecourt.operators.columns import rename_columns
from forecourt.plans.catalog_cleaning import parse_records
from forecourt.plans.catalog_loading import PROFILED_MEASURES
from forecourt.rules import MEASURES
from forecourt.runtime import stage
from forecourt.sources.tables import read_table


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the raw catalog and the raw listings by missing value count."""
    catalog_profile, listings_profile = (
        profile.summarize_missing_values(read_table(spark, data_dir, table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in ("raw_catalog", "raw_listings")
    )
    return catalog_profile.union(listings_profile)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, maximum and standard deviation of each catalog measure before imputation."""
    return profile.summarize_numeric_columns(
        _read_parsed_catalog(spark, data_dir), MEASURES
    )


def profile_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values and the exact cardinality of each text column in the raw catalog."""
    return profile.find_frequent_values(read_table(spark, data_dir, "raw_catalog"))


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CO2 and power values outside their IQR fences before imputation."""
    measures = stage(_read_parsed_catalog(spark, data_dir).select(*PROFILED_MEASURES))
    return profile.summarize_outliers(measures, PROFILED_MEASURES)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each text column of the raw listings."""
    return profile.estimate_cardinality(read_table(spark, data_dir, "raw_listings"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs, titles, brands and models that each make up 1% or more of the raw listings."""
    columns = ("url_annonce", "nom_complet", "marque", "modele")
    return profile.find_heavy_hitters(
        read_table(spark, data_dir, "raw_listings"), columns
    )


def approx_mileage_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's mileage IQR fences from approximate quartiles and report the outliers."""
    return approximate_mileage_fences(read_table(spark, data_dir, "raw_listings"))


def _read_parsed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(rename_columns(read_table(spark, data_dir, "raw_catalog")))
