"""Queries that fit a model, score every row outside the training set, and report evaluation metrics.

IDs divisible by 5 are held out of training so that the metrics are computed on unseen data.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.co2 import PREDICTORS, evaluate_co2_estimates, estimate_co2
from forecourt.models.fuel import (
    evaluate_fuel_predictions,
    get_latest_ads,
    predict_fuel,
)
from forecourt.models.price import fit_price_model, evaluate_price_estimates
from forecourt.operators.columns import rename_columns
from forecourt.plans.catalog_cleaning import parse_records
from forecourt.rules import MAX_CO2
from forecourt.runtime import new_shared_path, stage
from forecourt.schemas import CATALOG_KEY
from forecourt.sources.tables import read_table, read_warehouse, write_table


def used_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price and an 80% prediction interval for each held-out or unpriced listing, and save the model."""
    output_dir = new_shared_path(spark, "price_estimates")
    listings_df, catalog_df = read_warehouse(spark, data_dir)
    train_df, scoring_df = _split_holdout(listings_df, "id", "prix_eur > 0")
    if model := fit_price_model(train_df, catalog_df, output_dir):
        estimates_df = model.estimate(scoring_df, catalog_df)
    else:
        null_exprs = (
            f"double(NULL) AS price_{suffix}" for suffix in ("estimate", "low", "high")
        )
        estimates_df = scoring_df.selectExpr(
            "id", "double(prix_eur) AS prix_eur", *null_exprs
        )
    estimates_df = write_table(estimates_df, f"{output_dir}/rows")
    evaluate_price_estimates(estimates_df).write.parquet(f"{output_dir}/errors")
    return estimates_df


def co2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO2 emissions for each catalog record that is held out or has no plausible CO2 value."""
    output_dir = new_shared_path(spark, "co2_estimates")
    parsed_df = parse_records(
        rename_columns(read_table(spark, data_dir, "raw_catalog"))
    )
    vehicles_df = stage(
        parsed_df.select("record_id", *CATALOG_KEY, "co2_g_km", *PREDICTORS)
    )
    train_df, scoring_df = _split_holdout(
        vehicles_df, "record_id", f"co2_g_km BETWEEN 0 AND {MAX_CO2}"
    )
    estimates_df = write_table(estimate_co2(train_df, scoring_df), f"{output_dir}/rows")
    evaluate_co2_estimates(train_df, estimates_df).write.parquet(f"{output_dir}/errors")
    return estimates_df.select("record_id", "co2_g_km", "co2_estimate")


def fuel_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel family for each ad that is held out or has no recognized fuel type."""
    output_dir = new_shared_path(spark, "fuel_predictions")
    ads_df = stage(get_latest_ads(read_table(spark, data_dir, "raw_listings")))
    train_df, scoring_df = _split_holdout(
        ads_df, "record_id", "stated_family IS NOT NULL"
    )
    predictions_df = write_table(
        predict_fuel(train_df, scoring_df).drop("nom_complet"), f"{output_dir}/rows"
    )
    evaluate_fuel_predictions(predictions_df).write.parquet(f"{output_dir}/accuracy")
    return predictions_df


def _split_holdout(
    df: DataFrame, key: str, has_label: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a training set and a scoring set of all remaining (held-out or unlabeled) rows."""
    is_training = f"({has_label} AND {key} % 5 != 0)"
    return df.filter(is_training), df.filter(f"{is_training} IS NOT TRUE")
