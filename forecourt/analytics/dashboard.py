"""Dashboard tables: filter facets, KPIs, previews and exports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    expr,
    isnull,
    row_number,
    upper,
)

from forecourt.analytics import emissions, market
from forecourt.analytics.depreciation import with_loss
from forecourt.functions.sql import sql_literals, summary_rows
from forecourt.operators.ordering import with_running_sums
from forecourt.runtime import run_concurrently, stage, staging_scope
from forecourt.sources.csv_export import export_csv
from forecourt.sources.versions import Version, Versions

# Columns included in previews and exports.
LISTING_VIEW_COLUMNS = """
    marque modele version annee prix_eur kilometrage_km carburant match_score co2_catalog
    prix_neuf_catalog source
""".split()
CATALOG_VIEW_COLUMNS = """
    marque modele carburant boite_vitesses co2_g_km puissance_kw puissance_fiscale
    conso_mixte_min_l100 prix_neuf_eur
""".split()
UNFILTERED_VIEWS = ("dashboard_kpis", "facet_values", "facet_bounds")


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter settings. An empty list or a range of ``None`` disables that filter.

    Brands and fuels are values from ``facet_values``. Range filters are inclusive and keep nulls.
    """

    brands: Sequence[str] = ()
    fuels: Sequence[str] = ()
    prices: tuple[float, float] | None = None
    years: tuple[int, int] | None = None

    def of_catalog(self, catalog: DataFrame) -> DataFrame:
        return self._with_labels(catalog)

    def of_listings(self, listings: DataFrame) -> DataFrame:
        for column, bounds in (("prix_eur", self.prices), ("annee", self.years)):
            if bounds:
                listings = listings.filter(
                    isnull(column) | col(column).between(*bounds)
                )
        return self._with_labels(listings)

    def _with_labels(self, df: DataFrame) -> DataFrame:
        for column, selected_values in (
            ("marque", self.brands),
            ("carburant", self.fuels),
        ):
            if selected_values:
                df = df.filter(f"upper({column}) IN ({sql_literals(selected_values)})")
        return df


def headline_figures(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a single row of KPIs over all listings and catalog vehicles, using half-even rounding."""

    def rounded_mean_expr(sum_expr: str, count_expr: str, scale: int) -> str:
        return (
            f"double(bround(try_divide(sum({sum_expr}), count({count_expr})), {scale}))"
        )

    catalog_stats = catalog.selectExpr(
        f"struct(count(*) AS n_catalog, {rounded_mean_expr('co2_g_km', 'co2_g_km', 1)} AS avg_co2)"
    )
    projected = listings.select("id", "catalog_id", "prix_eur", "match_score")
    listing_stats = with_loss(
        projected, catalog.select("id", "prix_neuf_eur")
    ).selectExpr(
        "count(*) AS n_listings",
        "count(catalog_id) AS n_matched",
        f"coalesce({rounded_mean_expr('prix_eur', 'prix_eur', 0)}, 0) AS avg_prix",
        f"coalesce({rounded_mean_expr('nvl2(catalog_id, match_score, NULL)', 'catalog_id', 3)}, 0) AS avg_match_score",
        "bround(avg(decote_pct), 1) AS avg_decote_pct",
    )
    return listing_stats.withColumn("vehicles", catalog_stats.scalar()).select(
        "vehicles.*", *listing_stats.columns
    )


def facet_values(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct upper-case brands and fuels of both tables, numbered in code point order per facet."""
    labels = listings.select("marque", "carburant").union(
        catalog.select("marque", "carburant")
    )
    raw_values = labels.unpivot([], ["marque", "carburant"], "facet", "value").filter(
        "value IS NOT NULL"
    )
    distinct_values = stage(
        raw_values.selectExpr("facet", "upper(value) AS value").distinct()
    )
    return with_running_sums(
        distinct_values, ["facet"], ["value"], {"position": "1"}
    ).selectExpr("facet", "value", "int(position) AS position")


def facet_bounds(listings: DataFrame) -> DataFrame:
    """Return the integer min and max of price and year, keeping only facets where min is less than max."""
    bound_exprs = (
        f"'{facet}' AS facet, bigint(min({facet})) AS min_value, bigint(max({facet})) AS max_value"
        for facet in ("prix_eur", "annee")
    )
    return summary_rows(listings, bound_exprs).filter("min_value < max_value")


def facet_cube(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a cube of market metrics over brand, fuel and year.

    ``rolled_up`` is the grouping ID bitmask: 4 for brand, 2 for fuel and 1 for year. Listings are pre-aggregated at
    the finest grain, so the cube's eightfold row expansion applies only to the aggregates.
    """
    facets = ("marque", "carburant", "annee")
    mean_columns = {
        "avg_prix": "prix_eur",
        "avg_km": "kilometrage_km",
        "avg_decote_pct": "decote_pct",
    }
    projected = listings.select(
        "id", *facets, "catalog_id", "prix_eur", "kilometrage_km"
    )
    pre_aggregated = (
        with_loss(projected, catalog.select("id", "prix_neuf_eur"))
        .groupBy(*facets)
        .agg(
            expr("count(*) AS n"),
            expr("count(catalog_id) AS n_matched"),
            *(
                expr(f"struct(sum(double({c})) AS total, count({c}) AS n) AS {c}")
                for c in mean_columns.values()
            ),
        )
        .withColumns({"marque": upper("marque"), "carburant": upper("carburant")})
    )
    cube = pre_aggregated.cube(*facets).agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(n) AS n"),
        expr("sum(n_matched) AS n_matched"),
        *(
            expr(f"try_divide(sum({c}.total), sum({c}.n)) AS {alias}")
            for alias, c in mean_columns.items()
        ),
    )
    return cube.select("rolled_up", *facets, "n", "n_matched", *mean_columns)


def listing_preview(
    listings: DataFrame, catalog: DataFrame, size: int = 500
) -> DataFrame:
    """Return the ``size`` most expensive listings with their catalog attributes and the total row count."""
    top_listings = _top_n_with_total(
        listings, [desc_nulls_last("prix_eur"), asc("url_annonce"), asc("id")], size
    )
    return market.enrich_listings(top_listings, catalog).select(
        "position", "total_rows", *LISTING_VIEW_COLUMNS
    )


def catalog_preview(catalog: DataFrame, size: int = 500) -> DataFrame:
    """Return the first ``size`` vehicles sorted by brand and model, with the total row count."""
    top_vehicles = _top_n_with_total(
        catalog, [asc("marque"), asc("modele"), asc("id")], size
    )
    return market.cast_decimals_to_double(
        top_vehicles.select("position", "total_rows", *CATALOG_VIEW_COLUMNS)
    )


def _top_n_with_total(df: DataFrame, order: list[Column], size: int) -> DataFrame:
    top_rows = (
        df.orderBy(*order)
        .limit(size)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )
    return top_rows.withColumn("total_rows", df.selectExpr("count(*)").scalar())


def export_listings(
    listings: DataFrame,
    catalog: DataFrame,
    filters: DashboardFilters,
    output_dir: str,
    run_date: date,
) -> DataFrame:
    """Export the filtered listings to CSV by descending price and return the data read back from the export."""
    sorted_listings = market.enrich_listings(
        filters.of_listings(listings), catalog
    ).orderBy(desc_nulls_last("prix_eur"), "id")
    return export_csv(
        sorted_listings.select(*LISTING_VIEW_COLUMNS),
        f"{output_dir}/exports",
        "listings",
        run_date,
    )


def export_catalog(
    catalog: DataFrame, filters: DashboardFilters, output_dir: str, run_date: date
) -> DataFrame:
    """Export the filtered vehicles to CSV sorted by brand and model and return the data read back from the export."""
    sorted_vehicles = (
        filters.of_catalog(catalog)
        .orderBy("marque", "modele", "id")
        .select(*CATALOG_VIEW_COLUMNS)
    )
    return export_csv(
        market.cast_decimals_to_double(sorted_vehicles),
        f"{output_dir}/exports",
        "catalog",
        run_date,
    )


def publish_dashboard(
    listings: DataFrame, catalog: DataFrame, filters: DashboardFilters, output_dir: str
) -> Version:
    """Publish all views as a new ``dashboard`` version that atomically replaces the previous one.

    Filters apply to every view except ``UNFILTERED_VIEWS``. Filtered listings are still enriched
    from the full catalog.
    """
    spark = listings.sparkSession
    filtered_listings = filters.of_listings(listings)
    filtered_catalog = filters.of_catalog(catalog)
    view_builders = {
        "dashboard_kpis": partial(headline_figures, listings, catalog),
        "facet_values": partial(facet_values, listings, catalog),
        "facet_bounds": partial(facet_bounds, listings),
        "price_vs_co2": partial(market.price_vs_co2, filtered_listings, catalog),
        "price_vs_mileage": partial(market.price_vs_mileage, filtered_listings),
        "price_by_year": partial(market.price_by_year, filtered_listings, catalog),
        "listing_preview": partial(listing_preview, filtered_listings, catalog),
        "fuel_brand_rollup": partial(emissions.fuel_brand_rollup, filtered_catalog),
        "co2_by_fuel_class": partial(emissions.co2_by_class, filtered_catalog),
        "co2_box_stats": partial(emissions.co2_boxplot_stats, filtered_catalog),
        "new_price_box_stats": partial(
            emissions.list_price_boxplot_stats, filtered_catalog
        ),
        "top_brands_by_co2": partial(emissions.dirtiest_brands, filtered_catalog),
        "catalog_preview": partial(catalog_preview, filtered_catalog),
    }
    with staging_scope():
        tables = dict(
            zip(view_builders, run_concurrently(spark, *view_builders.values()))
        )
        return Versions(spark, f"{output_dir}/dashboard").publish(tables)
