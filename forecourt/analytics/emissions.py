"""CO2 and list price statistics for the catalog, by fuel and by brand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, when

from forecourt.analytics.market import MIN_GROUP_SIZE
from forecourt.functions.keys import fuel_class
from forecourt.functions.sql import sql_literals
from forecourt.functions.text import label
from forecourt.operators.outliers import compute_box_statistics
from forecourt.operators.quantiles import compute_quantiles

# Fuel classes in reporting order. The electric class is reported last.
COMBUSTION_CLASSES = (
    "DIESEL",
    "ESSENCE",
    "HYBRIDE DIESEL",
    "HYBRIDE ESSENCE",
    "GPL/GNV",
)
ELECTRIC_CLASS = "ELECTRIQUE"
# The European fleet target and the threshold below which a vehicle counts as zero-emission, both in g/km.
CO2_TARGET = 95
ZERO_EMISSION_THRESHOLD = 5
# Brands below this percentage of a fuel's vehicles are grouped together.
MIN_BRAND_SHARE = 5

_BOXPLOT_COLUMNS = (
    "n",
    "mean_value",
    "q1",
    "median_value",
    "q3",
    "whisker_low",
    "whisker_high",
    "n_outliers",
)
# Divide the exact sum so that equal means compare equal regardless of row order.
_MEAN_CO2 = "double(sum(co2_g_km) / count(*)) AS co2_moyen"


def fuel_brand_mix(catalog: DataFrame) -> DataFrame:
    """Return the vehicle count and mean CO2 per fuel and brand, with the brand's fraction of that fuel's vehicles."""
    return _aggregate_by_fuel_and_brand(catalog).selectExpr(
        "carburant", "marque", "n", "co2_moyen", "n / n_fuel AS pct_in_carb"
    )


def fuel_brand_rollup(catalog: DataFrame) -> DataFrame:
    """Roll up each fuel into a ``brand`` row per major brand, an ``other`` row for the rest and a ``fuel`` subtotal.

    CO2 in the ``other`` row is the unweighted mean of the brand means. The subtotal is weighted by vehicle count.
    """
    is_major_brand = f"100 * n >= {MIN_BRAND_SHARE} * n_fuel"
    brand_stats = (
        _aggregate_by_fuel_and_brand(catalog)
        .groupBy("carburant", expr(f"if({is_major_brand}, marque, NULL) AS marque"))
        .agg(expr("sum(n) AS n"), expr("avg(co2_moyen) AS co2_moyen"))
    )
    rollup = brand_stats.groupingSets(
        [["carburant", "marque"], ["carburant"]], "carburant", "marque"
    ).agg(
        expr("grouping(marque) = 1 AS is_fuel"),
        expr("sum(n) AS n"),
        expr("sum(n * co2_moyen) / sum(n) AS co2_moyen"),
    )
    return rollup.withColumn(
        "n_all", catalog.selectExpr("count(co2_g_km)").scalar()
    ).selectExpr(
        "CASE WHEN is_fuel THEN 'fuel' WHEN marque IS NULL THEN 'other' ELSE 'brand' END AS kind",
        "carburant",
        "if(is_fuel, '', coalesce(marque, 'AUTRES')) AS marque",
        "n",
        "co2_moyen",
        "100 * n / n_all AS pct_global",
    )


def co2_by_class(catalog: DataFrame) -> DataFrame:
    """Return mean and median CO2 per fuel class, numbered in reporting order. Electric vehicles count as 0 g/km."""
    classified = _filter_by_fuel_class(
        catalog, (*COMBUSTION_CLASSES, ELECTRIC_CLASS)
    ).selectExpr(
        "fuel_class", f"if(fuel_class = '{ELECTRIC_CLASS}', 0, double(co2_g_km)) AS co2"
    )
    return compute_quantiles(
        classified, "co2", {"co2_median": 0.5}, ["fuel_class"], ["avg(co2) AS co2_mean"]
    ).selectExpr(
        "fuel_class",
        f"int(array_position(array({sql_literals((*COMBUSTION_CLASSES, ELECTRIC_CLASS))}), fuel_class)) AS position",
        "n",
        "co2_mean",
        "co2_median",
    )


def co2_boxplot_stats(catalog: DataFrame) -> DataFrame:
    """Compute CO2 box-plot statistics per combustion class, with the number of vehicles above the target."""
    above_target_expr = f"count_if(value > {CO2_TARGET}) AS n_above_target"
    box_stats = compute_box_statistics(
        _filter_by_fuel_class(catalog, COMBUSTION_CLASSES),
        "co2_g_km",
        ["fuel_class"],
        [above_target_expr],
    )
    return box_stats.select("fuel_class", *_BOXPLOT_COLUMNS, "n_above_target")


def list_price_boxplot_stats(catalog: DataFrame) -> DataFrame:
    """Compute list price box-plot statistics per fuel label."""
    prices = catalog.select(label("carburant").alias("carburant"), "prix_neuf_eur")
    return compute_box_statistics(prices, "prix_neuf_eur", ["carburant"]).select(
        "carburant", *_BOXPLOT_COLUMNS
    )


def dirtiest_brands(catalog: DataFrame, top: int = 15) -> DataFrame:
    """Return the brands with the highest mean CO2, numbered in ascending order, with min-max scaled means."""
    top_brands = (
        catalog.filter("co2_g_km IS NOT NULL")
        .groupBy(label("marque").alias("marque"))
        .agg(expr("count(*) AS n"), expr(_MEAN_CO2))
        .filter(f"n >= {MIN_GROUP_SIZE}")
        .orderBy(desc("co2_moyen"), "marque")
        .limit(top)
    )
    min_co2 = "min(co2_moyen) OVER ()"
    max_co2 = "max(co2_moyen) OVER ()"
    return top_brands.selectExpr(
        "marque",
        "row_number() OVER (ORDER BY co2_moyen, marque) AS position",
        "n",
        "co2_moyen",
        f"(co2_moyen - {min_co2}) / ({max_co2} - {min_co2} + 1e-9) AS co2_scaled",
    )


def _aggregate_by_fuel_and_brand(catalog: DataFrame) -> DataFrame:
    fuel = when(
        expr(f"co2_g_km < {ZERO_EMISSION_THRESHOLD}"), "ZERO EMISSION"
    ).otherwise(label("carburant"))
    return (
        catalog.filter("co2_g_km IS NOT NULL")
        .groupBy(fuel.alias("carburant"), label("marque").alias("marque"))
        .agg(expr("count(*) AS n"), expr(_MEAN_CO2))
        .selectExpr("*", "sum(n) OVER (PARTITION BY carburant) AS n_fuel")
    )


def _filter_by_fuel_class(catalog: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    classified = catalog.filter("co2_g_km IS NOT NULL").select(
        fuel_class("carburant").alias("fuel_class"), "co2_g_km"
    )
    return classified.filter(f"fuel_class IN ({sql_literals(classes)})")
