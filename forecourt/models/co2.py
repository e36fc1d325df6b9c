"""Estimate a vehicle's CO2 emissions from its other measures, improving on per-model median imputation.

Burning a litre of a given fuel emits a fixed mass of CO2, so the estimator uses one factor per fuel and measure.
Factors are medians, and a vehicle's estimates are cross-checked against each other, because some values in the
feed are off by a power of ten.
"""

from pyspark.sql import DataFrame

from forecourt.functions.text import label
from forecourt.operators.lookup import join_group_statistics
from forecourt.operators.quantiles import compute_medians
from forecourt.rules import MAX_CO2, MEASURES

# Ordered from most to least predictive.
PREDICTORS = (
    *(measure for measure in MEASURES if measure.startswith("conso_")),
    "masse_min_kg",
    "puissance_kw",
)
# Maximum relative deviation from the median estimate before a predictor's estimate is rejected as an outlier.
AGREEMENT_TOLERANCE = 0.25


def estimate_co2(training: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``co2_estimate`` to parsed catalog rows, fitting only on ``training``. It is null if ``training`` is empty."""
    factors = [f"per_{predictor}" for predictor in PREDICTORS] + ["level"]
    ratios = _with_fuel_label(training).selectExpr(
        "_fuel",
        "co2_g_km AS level",
        *(f"if({p} > 0, co2_g_km / {p}, NULL) AS per_{p}" for p in PREDICTORS),
    )
    with_factors = join_group_statistics(
        _with_fuel_label(vehicles),
        compute_medians(ratios, factors, ["_fuel"], prefix="fuel_"),
        ["_fuel"],
    )
    with_factors = join_group_statistics(
        with_factors, compute_medians(ratios, factors, prefix="any_")
    )

    estimate_exprs = (
        f"if({p} > 0, {p} * nvl2(fuel_level, fuel_per_{p}, any_per_{p}), NULL)"
        for p in PREDICTORS
    )
    first_inlier = f"get(filter(guesses, guess -> abs(guess - consensus) <= {AGREEMENT_TOLERANCE} * consensus), 0)"
    return (
        with_factors.selectExpr(
            "*", f"array_compact(array({', '.join(estimate_exprs)})) AS guesses"
        )
        .selectExpr(
            "*", "get(sort_array(guesses), int(size(guesses) / 2)) AS consensus"
        )
        .selectExpr(
            *vehicles.columns,
            f"nvl2(any_level, least(coalesce({first_inlier}, fuel_level, any_level), {MAX_CO2}), NULL) AS co2_estimate",
        )
    )


def evaluate_co2_estimates(training: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the mean absolute error of the estimates and of median imputation, on rows with CO2 in the valid range."""
    model_keys = ["marque", "modele"]
    evaluation_set = estimates.filter(f"co2_g_km BETWEEN 0 AND {MAX_CO2}")
    evaluation_set = join_group_statistics(
        evaluation_set,
        compute_medians(training, ["co2_g_km"], model_keys, prefix="model_"),
        model_keys,
    )
    return join_group_statistics(
        evaluation_set, compute_medians(training, ["co2_g_km"], prefix="any_")
    ).selectExpr(
        "count(*) AS n",
        "avg(abs(co2_estimate - co2_g_km)) AS mean_error",
        "avg(abs(coalesce(model_co2_g_km, any_co2_g_km) - co2_g_km)) AS median_fill_mean_error",
    )


def _with_fuel_label(vehicles: DataFrame) -> DataFrame:
    # Use the label rather than the fuel key, which would merge petrol and diesel hybrids.
    return vehicles.withColumn("_fuel", label("carburant"))
