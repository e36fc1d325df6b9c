"""Used-car price and depreciation analytics over the stored listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from forecourt.functions.keys import brand_key, fuel_key
from forecourt.functions.sql import name
from forecourt.operators.lookup import join_group_statistics, lookup_join
from forecourt.operators.quantiles import compute_quantiles
from forecourt.operators.skyline import compute_skyline
from forecourt.runtime import stage

# Registration years covered by the price curves, and the minimum number of listings per data point.
CURVE_YEARS = "annee BETWEEN 2005 AND 2026"
MIN_GROUP_SIZE = 5
MILEAGE_BAND = 20_000


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for analysis."""
    columns = (
        (name(column), dtype.startswith("decimal")) for column, dtype in df.dtypes
    )
    return df.selectExpr(
        *(
            f"double({column}) AS {column}" if is_decimal else column
            for column, is_decimal in columns
        )
    )


def enrich_listings(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog CO2, power and list price to each listing (null if unmatched). Fill null match scores with 0."""
    vehicles = catalog.selectExpr(
        "id AS catalog_id",
        "co2_g_km AS co2_catalog",
        "puissance_kw AS puissance_catalog",
        "prix_neuf_eur AS prix_neuf_catalog",
    )
    enriched = lookup_join(
        cast_decimals_to_double(listings),
        cast_decimals_to_double(vehicles),
        ["catalog_id"],
    )
    return (
        enriched.fillna(0, ["match_score"])
        if "match_score" in listings.columns
        else enriched
    )


def price_vs_co2(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a scatter point per listing with a price and catalog CO2, sized by power (default 100 kW, minimum 30)."""
    columns = ("modele", "annee", "kilometrage_km", "prix_eur")
    return (
        enrich_listings(
            listings.select("id", "marque", *columns, "catalog_id"), catalog
        )
        .dropna(subset=["prix_eur", "co2_catalog"])
        .selectExpr(
            "id",
            "upper(marque) AS marque_upper",
            *columns,
            "co2_catalog",
            "greatest(coalesce(puissance_catalog, 100), 30) AS puissance_kw",
        )
    )


def price_vs_mileage(listings: DataFrame) -> DataFrame:
    """Return a scatter point per listing with a non-null price and mileage."""
    points = listings.filter("prix_eur IS NOT NULL AND kilometrage_km IS NOT NULL")
    return cast_decimals_to_double(
        points.select(
            "id", "kilometrage_km", "prix_eur", "carburant", "marque", "modele", "annee"
        )
    )


def price_by_year(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return mean and median price per registration year, with the listings' overall mean list price as a baseline."""
    priced_listings = listings.filter(f"prix_eur IS NOT NULL AND {CURVE_YEARS}")
    list_prices = enrich_listings(priced_listings.select("id", "catalog_id"), catalog)
    baseline = list_prices.selectExpr("nullif(greatest(avg(prix_neuf_catalog), 0), 0)")
    yearly_stats = compute_quantiles(
        priced_listings,
        "prix_eur",
        {"prix_median": 0.5},
        ["annee"],
        ["avg(double(prix_eur)) AS prix_moyen"],
    )
    return yearly_stats.filter(f"n >= {MIN_GROUP_SIZE}").select(
        "annee",
        "n",
        "prix_moyen",
        "prix_median",
        baseline.scalar().alias("prix_neuf_moyen"),
    )


def price_bands(listings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute approximate price quartiles per year and fuel, with a relative rank error of at most ``1 / accuracy``."""
    quartiles_expr = (
        f"percentile_approx(double(prix_eur), array(0.25, 0.5, 0.75), {accuracy}) AS at"
    )
    return (
        listings.filter(f"prix_eur IS NOT NULL AND {CURVE_YEARS}")
        .groupBy("annee", fuel_key("carburant").alias("fuel_key"))
        .agg(expr("count(*) AS n"), expr(quartiles_expr))
        .filter(f"n >= {MIN_GROUP_SIZE}")
        .selectExpr(
            "annee",
            "fuel_key",
            "n",
            "at[0] AS q1",
            "at[1] AS median_value",
            "at[2] AS q3",
        )
    )


def price_trends(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of price against mileage and against catalog CO2, per fuel."""
    priced_listings = listings.filter("prix_eur IS NOT NULL")
    points = (
        enrich_listings(
            priced_listings.select(
                "id", "carburant", "prix_eur", "kilometrage_km", "catalog_id"
            ),
            catalog,
        )
        .select(
            fuel_key("carburant").alias("fuel_key"),
            "prix_eur",
            "kilometrage_km",
            "co2_catalog",
        )
        .unpivot(
            ["fuel_key", "prix_eur"], ["kilometrage_km", "co2_catalog"], "driver", "x"
        )
        .filter("x IS NOT NULL")
    )
    # Floating-point error can give a constant column a tiny variance, so detect constants by comparing min and max.
    moment_exprs = (
        "count(*) AS n",
        "avg(x) AS mean_x",
        "avg(prix_eur) AS mean_price",
        "if(min(x) < max(x), var_pop(x), NULL) AS variance_x",
        "if(min(prix_eur) < max(prix_eur), var_pop(prix_eur), NULL) AS variance_price",
        "covar_pop(x, prix_eur) AS covariance",
    )
    return (
        points.groupBy("fuel_key", "driver")
        .agg(*map(expr, moment_exprs))
        .filter(f"n >= {MIN_GROUP_SIZE}")
        .selectExpr(
            "fuel_key",
            "driver",
            "n",
            "covariance / variance_x AS slope",
            "mean_price - slope * mean_x AS intercept",
            "covariance / sqrt(variance_x * variance_price) AS correlation",
        )
    )


def comparable_prices(listings: DataFrame) -> DataFrame:
    """Compare each listing's price with the quartiles for the same vehicle, year and mileage band."""
    group_keys = ["catalog_id", "annee", "km_band"]
    band_expr = f"floor(double(kilometrage_km) / {MILEAGE_BAND}) AS km_band"
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in (*group_keys, "prix_eur")
    )
    valid_listings = listings.selectExpr(
        "id", "catalog_id", "annee", band_expr, "double(prix_eur) AS prix_eur"
    ).filter(is_complete)
    quantiles = {"price_low": 0.25, "price_mid": 0.5, "price_high": 0.75}
    verdict_expr = f"""
        CASE WHEN n < {MIN_GROUP_SIZE} THEN 'unknown'
             WHEN prix_eur < price_low THEN 'below'
             WHEN prix_eur > price_high THEN 'above'
             ELSE 'within'
        END AS verdict
    """
    return join_group_statistics(
        valid_listings,
        compute_quantiles(valid_listings, "prix_eur", quantiles, group_keys),
        group_keys,
    ).selectExpr(
        "id",
        "prix_eur",
        "km_band",
        "n AS n_comparables",
        *(
            f"if(n >= {MIN_GROUP_SIZE}, {column}, NULL) AS {column}"
            for column in quantiles
        ),
        verdict_expr,
    )


def summary(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a single row with the row counts and means of both tables."""
    catalog_stats = catalog.selectExpr(
        "struct(count(*) AS n_catalog, avg(double(co2_g_km)) AS avg_co2, avg(double(prix_neuf_eur)) AS avg_prix_neuf)"
    )
    listing_stats = listings.selectExpr(
        "count(*) AS n_listings",
        "avg(double(prix_eur)) AS avg_prix",
        "avg(double(kilometrage_km)) AS avg_km",
    )
    return listing_stats.withColumn("vehicles", catalog_stats.scalar()).select(
        "vehicles.*", *listing_stats.columns
    )


def top_brands(listings: DataFrame, top: int = 5) -> DataFrame:
    """Return the top brands by listing count, with their mean price. Brand names are not normalized."""
    brand_stats = listings.groupBy("marque").agg(
        expr("count(*) AS n"), expr("avg(double(prix_eur)) AS avg_prix")
    )
    top_brand_stats = brand_stats.orderBy(desc("n"), asc_nulls_last("marque")).limit(
        top
    )
    return top_brand_stats.selectExpr(
        "row_number() OVER (ORDER BY n DESC, marque NULLS LAST) AS position", "*"
    )


def pareto_optimal_listings(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the offers on each catalog brand's Pareto frontier for price, CO2, mileage and age.

    An offer is a linked listing with all four values. Ties are kept or dropped together. ``n_offers`` is per brand.
    """
    vehicles = catalog.filter("co2_g_km IS NOT NULL").select(
        col("id").alias("catalog_id"),
        brand_key("marque").alias("brand_key"),
        col("co2_g_km").alias("co2_catalog"),
    )
    valid_listings = listings.filter(
        "prix_eur > 0 AND kilometrage_km >= 0 AND annee IS NOT NULL"
    )
    valid_listings = valid_listings.selectExpr(
        "id",
        "catalog_id",
        "prix_eur",
        "kilometrage_km",
        "annee",
        "-bigint(annee) AS age",
    )
    offers = lookup_join(
        cast_decimals_to_double(valid_listings),
        cast_decimals_to_double(vehicles),
        ["catalog_id"],
        "inner",
    )
    cost_columns = ["co2_catalog", "age", "prix_eur", "kilometrage_km"]
    offer_counts = offers.groupBy("brand_key").agg(expr("count(*) AS n_offers"))
    frontier = stage(
        join_group_statistics(
            stage(compute_skyline(offers, ["brand_key"], cost_columns)),
            offer_counts,
            ["brand_key"],
        )
    )
    return lookup_join(offers, frontier, ["brand_key", *cost_columns], "inner").select(
        "id",
        "brand_key",
        "catalog_id",
        "prix_eur",
        "co2_catalog",
        "kilometrage_km",
        "annee",
        "n_offers",
    )
