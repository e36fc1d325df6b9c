"""Estimate used car prices with an 80% prediction interval for the asking price.

The log price is a linear function of age, mileage and list price, plus a brand effect and a model
effect that shrink towards zero where there are few listings. The fitted model is stored as three small
tables, so scoring a listing takes only two lookup joins and arithmetic.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, ln

from forecourt.analytics.market import enrich_listings
from forecourt.functions.keys import brand_key, model_key
from forecourt.operators.lookup import join_group_statistics, lookup_join
from forecourt.operators.quantiles import compute_quantiles
from forecourt.runtime import stage, staging_scope
from forecourt.sources.versions import Version, Versions

# Missing inputs are imputed as 0 and get an indicator feature. Outlier years and mileages are clipped.
FEATURES = {
    "years": "nvl2(annee, least(greatest(annee, 1990), 2030) - 2020, 0)",
    "no_year": "annee IS NULL",
    "distance": "nvl2(kilometrage_km, least(greatest(kilometrage_km, 0), 500000) / 1e5, 0)",
    "no_distance": "kilometrage_km IS NULL",
    "list_price": "coalesce(ln(prix_neuf_catalog) - 10, 0)",
    "no_list_price": "ln(prix_neuf_catalog) IS NULL",
}
# Listings without a list price get separate effects, since brand and model must explain more of their price.
BRAND_GROUP_COLUMNS = ["no_list_price", "brand_key"]
MODEL_GROUP_COLUMNS = [*BRAND_GROUP_COLUMNS, "model_key"]
# Shrinkage pseudo-count: each group is fitted as if it had this many extra listings with zero effect.
PRIOR_LISTINGS = 3
# Log-price residuals are clipped to this magnitude.
MAX_RESIDUAL = 1.5


@dataclass(frozen=True)
class PriceModel:
    """A fitted model, as published by ``fit_price_model``."""

    version: Version

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "PriceModel":
        version = Versions(spark, f"{output_dir}/price_model").latest()
        if version is None:
            raise FileNotFoundError(f"no price model has been fitted in {output_dir}")
        return cls(version)

    def estimate(self, listings: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return each listing's id and price with its ``price_estimate``, ``price_low`` and ``price_high``."""
        features_df = join_group_statistics(
            _build_features(listings, catalog), self.version.read()
        )
        features_df = lookup_join(
            features_df, self.version.read("brands"), BRAND_GROUP_COLUMNS
        )
        features_df = lookup_join(
            features_df, self.version.read("models"), MODEL_GROUP_COLUMNS
        )
        trend_sql = " + ".join(f"weight_{feature} * {feature}" for feature in FEATURES)
        return features_df.selectExpr(
            "id",
            "prix_eur",
            f"exp(intercept + {trend_sql} + coalesce(brand_effect, 0) + coalesce(model_effect, 0)) AS price_estimate",
            "price_estimate * low_factor AS price_low",
            "price_estimate * high_factor AS price_high",
        )


def fit_price_model(
    listings: DataFrame, catalog: DataFrame, output_dir: str
) -> PriceModel | None:
    """Fit on the listings with a positive price and publish ``price_model``; return None if there are none."""
    with staging_scope():
        train_df = stage(
            _build_features(listings.filter("prix_eur > 0"), catalog).withColumn(
                "label", ln("prix_eur")
            )
        )
        if train_df.isEmpty():
            return None
        assembled_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(train_df)
        lr_model = LinearRegression(solver="normal", regParam=1e-4).fit(assembled_df)
        weights = dict(zip(FEATURES, map(float, lr_model.coefficients)))

        trend_sql = " + ".join(
            [
                f"{lr_model.intercept}D",
                *(f"{weight}D * {feature}" for feature, weight in weights.items()),
            ]
        )
        residual_sql = f"least(greatest(label - ({trend_sql}), -{MAX_RESIDUAL}), {MAX_RESIDUAL}) AS residual"
        residuals = train_df.selectExpr("id", *MODEL_GROUP_COLUMNS, residual_sql)
        residual_sums = stage(
            residuals.groupBy(*MODEL_GROUP_COLUMNS).agg(
                expr("count(*) AS n"), expr("sum(residual) AS total")
            )
        )
        brand_effects = residual_sums.groupBy(*BRAND_GROUP_COLUMNS).agg(
            expr(f"sum(total) / (sum(n) + {PRIOR_LISTINGS}) AS brand_effect")
        )
        model_effect_sql = (
            f"(total - n * brand_effect) / (n + {PRIOR_LISTINGS}) AS model_effect"
        )
        model_effects = lookup_join(
            residual_sums, brand_effects, BRAND_GROUP_COLUMNS
        ).selectExpr("*", model_effect_sql)

        # Leave-one-out errors exclude each listing from its own model effect, to mimic unseen data.
        loo_error_sql = f"(residual - brand_effect - model_effect) * (n + {PRIOR_LISTINGS}) / (n + {PRIOR_LISTINGS} - 1)"
        errors = lookup_join(residuals, model_effects, MODEL_GROUP_COLUMNS).selectExpr(
            f"{loo_error_sql} AS error"
        )
        parameters = compute_quantiles(
            errors, "error", {"low": 0.1, "high": 0.9}
        ).selectExpr(
            f"{lr_model.intercept}D AS intercept",
            *(f"{weight}D AS weight_{feature}" for feature, weight in weights.items()),
            "exp(least(low, 0)) AS low_factor",
            "exp(greatest(high, 0)) AS high_factor",
        )
        tables = {
            "rows": parameters,
            "brands": brand_effects,
            "models": model_effects.select(*MODEL_GROUP_COLUMNS, "model_effect"),
        }
        return PriceModel(
            Versions(listings.sparkSession, f"{output_dir}/price_model").publish(tables)
        )


def evaluate_price_estimates(estimates: DataFrame) -> DataFrame:
    """Return the median relative error and interval coverage over listings with a positive price."""
    errors = estimates.filter("prix_eur > 0").selectExpr(
        "*", "abs(price_estimate - prix_eur) / prix_eur AS error"
    )
    coverage_sql = "avg(int(prix_eur BETWEEN price_low AND price_high)) AS coverage"
    return compute_quantiles(
        errors, "error", {"median_relative_error": 0.5}, also=[coverage_sql]
    )


def _build_features(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    df = listings.select(
        "id", "marque", "modele", "annee", "kilometrage_km", "prix_eur", "catalog_id"
    )
    return enrich_listings(df, catalog).select(
        "id",
        "prix_eur",
        brand_key("marque").alias("brand_key"),
        model_key("modele").alias("model_key"),
        *(
            expr(f"double({feature_sql}) AS {feature}")
            for feature, feature_sql in FEATURES.items()
        ),
    )
