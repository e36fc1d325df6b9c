"""Queries that refresh the warehouse, in batch or by streaming all available input, and return the result."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.audit import find_rule_violations
from forecourt.operators.columns import rename_columns
from forecourt.operators.encoding import flags_set
from forecourt.operators.lookup import lookup_join
from forecourt.operators.merge import add_missing_columns
from forecourt.plans.catalog_loading import refresh_catalog
from forecourt.plans.change_feed import load_snapshots, read_feed
from forecourt.plans.landed import refresh_catalog_from_lake, refresh_listings_from_lake
from forecourt.plans.listing_loading import refresh_listings
from forecourt.plans.rebuild import rebuild_warehouse
from forecourt.plans.stored import LISTINGS
from forecourt.plans.warehouse import (
    DateRange,
    run_full_refresh,
    refresh_market,
    refresh_warehouse,
)
from forecourt.queries import RUN_TIME
from forecourt.rules import CATEGORIES, MEASURES, TEXT_MEASURES
from forecourt.runtime import new_shared_path, run_concurrently
from forecourt.schemas import CATALOG_KEY
from forecourt.sources.loads import LOADED_IN, LoadVersion
from forecourt.sources.tables import (
    empty_table,
    read_catalog,
    read_listings,
    read_table,
    read_warehouse,
    stream_table,
)
from forecourt.sources.versions import Versions
from forecourt.streaming.refresh import (
    dashboard_history,
    stream_catalog,
    stream_listings,
    stream_warehouse,
)

# Cutoff between the two input batches of ``refresh_handover``.
HANDOVER_TIME = datetime(2026, 6, 16)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw catalog, upsert it by brand, model and fuel, and return the catalog table."""
    records = rename_columns(
        read_table(spark, data_dir, "raw_catalog", all_columns=True)
    )
    stored_df = read_catalog(spark, data_dir, all_columns=True)
    return _catalog_view(
        refresh_catalog(
            records, stored_df, new_shared_path(spark, "warehouse"), RUN_TIME
        ).read()
    )


def lake_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest catalog file from each bucket and return the catalog table."""
    objects = read_table(spark, data_dir, "lake_objects")
    stored_df = read_catalog(spark, data_dir, all_columns=True)
    return _catalog_view(
        refresh_catalog_from_lake(
            objects, stored_df, new_shared_path(spark, "warehouse"), RUN_TIME
        ).read()
    )


def catalog_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw catalog, cleaning each snapshot independently, and return the catalog table."""
    output_dir = new_shared_path(spark, "warehouse")
    initial_df = read_catalog(spark, data_dir, all_columns=True)
    stream_catalog(
        stream_table(spark, data_dir, "raw_catalog"), initial_df, output_dir
    ).awaitTermination()
    return _catalog_view(
        _read_published_table(output_dir, "stored_catalog", initial_df)
    )


def listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and link the raw listings, upsert them by URL, and return the listing table."""
    return _refresh_listings_from_feed(spark, data_dir, "raw_listings")


def legacy_listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the legacy feed, whose numeric fields are free text, and return the listing table."""
    return _refresh_listings_from_feed(spark, data_dir, "legacy_listings")


def lake_listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest listing file from each bucket and return the listing table."""
    tables = (
        read_table(spark, data_dir, "lake_objects"),
        read_catalog(spark, data_dir),
        read_listings(spark, data_dir),
    )
    return _listing_view(
        refresh_listings_from_lake(
            *tables, new_shared_path(spark, "warehouse"), RUN_TIME
        ).read()
    )


def page_listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and upsert the listings from the saved result pages and return the listing table."""
    return _listing_view(
        refresh_market(
            spark, data_dir, new_shared_path(spark, "warehouse"), RUN_TIME
        ).read()
    )


def listing_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw listings, cleaning each snapshot independently, and return the listing table."""
    output_dir = new_shared_path(spark, "warehouse")
    initial_df = read_listings(spark, data_dir)
    feed = stream_table(spark, data_dir, "raw_listings")
    stream_listings(feed, data_dir, initial_df, output_dir).awaitTermination()
    return _listing_view(
        _read_published_table(output_dir, "stored_listings", initial_df)
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, then the listings, and return all listings joined to their vehicles."""
    catalog, listings = refresh_warehouse(
        spark, data_dir, new_shared_path(spark, "warehouse"), RUN_TIME
    )
    return _linked_view(listings.read(), catalog.read())


def warehouse_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds, linking against each day's catalog, and return all listings joined to their vehicles."""
    output_dir = new_shared_path(spark, "warehouse")
    feeds = (
        stream_table(spark, data_dir, "raw_catalog"),
        stream_table(spark, data_dir, "raw_listings"),
    )
    catalog = read_catalog(spark, data_dir, all_columns=True)
    listings = read_listings(spark, data_dir)
    stream_warehouse(
        *feeds, catalog, listings, output_dir, interval=None
    ).awaitTermination()
    return _linked_view(
        _read_published_table(output_dir, "stored_listings", listings),
        _read_published_table(output_dir, "stored_catalog", catalog),
    )


def dashboard_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the dashboard KPIs recorded after each day's loads."""
    output_dir = new_shared_path(spark, "warehouse")
    feeds = (
        stream_table(spark, data_dir, "raw_catalog"),
        stream_table(spark, data_dir, "raw_listings"),
    )
    catalog = read_catalog(spark, data_dir, all_columns=True)
    listings = read_listings(spark, data_dir)
    stream_warehouse(
        *feeds, catalog, listings, output_dir, interval=None, history=True
    ).awaitTermination()
    return dashboard_history(spark, output_dir)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both tables from all raw snapshot files and return all listings joined to their vehicles."""
    build = rebuild_warehouse(
        read_table(spark, data_dir, "lake_objects"), new_shared_path(spark, "warehouse")
    )
    listings = read_table(spark, build.path, LISTINGS, all_columns=True)
    vehicles = read_catalog(spark, build.path).selectExpr(
        "id AS catalog_id",
        *(f"{column} AS catalog_{column}" for column in CATALOG_KEY),
        "co2_g_km",
        "prix_neuf_eur",
    )
    return lookup_join(listings, vehicles, ["catalog_id"]).drop(
        "id", "catalog_id", "scraped_date"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from saved responses and pages and return its outcome with the final row counts."""
    output_dir = new_shared_path(spark, "warehouse")
    run = run_full_refresh(spark, data_dir, output_dir, RUN_TIME)
    final_dir = output_dir if run.success else data_dir
    return (
        read_listings(spark, final_dir)
        .selectExpr("count(*) AS listing_rows", "count(catalog_id) AS linked_rows")
        .withColumn(
            "catalog_rows",
            read_catalog(spark, final_dir).selectExpr("count(*)").scalar(),
        )
        .selectExpr(
            f"{run.success} AS success",
            f"{run.catalog_count}L AS catalog_count",
            f"{run.scraping_count}L AS scraping_count",
            f"{run.loaded_count}L AS loaded_count",
            "catalog_rows",
            "listing_rows",
            "linked_rows",
        )
    )


def refresh_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate manual and scheduled refreshes and return each listing with the run that last loaded it.

    The inputs arrive in two batches. For each, a manual refresh loads the saved responses and pages, and
    then the stream catches up with the raw snapshots. All four runs share one warehouse and landing zone.
    """
    output_dir = new_shared_path(spark, "warehouse")
    feed_dir = new_shared_path(spark, "feeds")
    catalog = read_catalog(spark, data_dir, all_columns=True)
    listings = read_listings(spark, data_dir)
    versions = Versions(spark, f"{output_dir}/{LISTINGS}", LoadVersion)
    first_versions = []
    tables = ("raw_catalog", "raw_listings")

    def append_to_feed(table: str, period: DateRange) -> None:
        batch_df = period.rows(read_table(spark, data_dir, table), "snapshot_date")
        batch_df.write.parquet(f"{feed_dir}/{table}.parquet", mode="append")

    for period, run_time in (
        (DateRange(before=HANDOVER_TIME.date()), HANDOVER_TIME),
        (DateRange(since=HANDOVER_TIME.date()), RUN_TIME),
    ):
        first_versions.append(versions.next_number())
        manual_refresh = partial(
            run_full_refresh,
            spark,
            data_dir,
            output_dir,
            run_time,
            resume=True,
            period=period,
        )
        # The manual refresh does not read the streaming feeds, so they can be written concurrently.
        run_concurrently(
            spark,
            manual_refresh,
            *(partial(append_to_feed, table, period) for table in tables),
        )

        first_versions.append(versions.next_number())
        feeds = (stream_table(spark, feed_dir, table) for table in tables)
        stream_warehouse(
            *feeds, catalog, listings, output_dir, interval=None
        ).awaitTermination()

    last_run_sql = " + ".join(
        f"int({LOADED_IN} >= {first_version})" for first_version in first_versions
    )
    loaded_df = (
        versions.latest().resolved().selectExpr("*", f"{last_run_sql} AS last_run")
    )
    return _linked_view(
        loaded_df,
        read_catalog(spark, output_dir),
        "last_run",
        "created_at",
        "updated_at",
    )


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing snapshots one at a time in date order and return the inserts and updates from each."""
    output_dir = new_shared_path(spark, "warehouse")
    listings, catalog = read_warehouse(spark, data_dir)
    load_snapshots(
        read_table(spark, data_dir, "raw_listings"), catalog, listings, output_dir
    )
    return read_feed(spark, output_dir)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate a rule on names, emissions, prices, mileages, years or links."""
    return find_rule_violations(*read_warehouse(spark, data_dir))


def _refresh_listings_from_feed(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    tables = (
        read_table(spark, data_dir, feed),
        read_catalog(spark, data_dir),
        read_listings(spark, data_dir),
    )
    return _listing_view(
        refresh_listings(*tables, new_shared_path(spark, "warehouse"), RUN_TIME).read()
    )


def _read_published_table(
    output_dir: str, table: str, initial_df: DataFrame
) -> DataFrame:
    """Read the latest table version a stream published, falling back to ``initial_df`` if its feed had no files."""
    version = Versions(
        initial_df.sparkSession, f"{output_dir}/{table}", LoadVersion
    ).latest()
    return (
        version.read()
        if version
        else initial_df.drop("action").selectExpr("*", "'kept' AS action")
    )


def _catalog_view(catalog: DataFrame) -> DataFrame:
    optional_columns_df = empty_table(
        catalog.sparkSession, "gamme STRING, carrosserie STRING"
    )
    return (
        add_missing_columns(catalog, optional_columns_df)
        .withColumn("flags_set", flags_set(catalog, CATEGORIES))
        .selectExpr(
            *CATALOG_KEY,
            *("id", "action", "version", "boite_vitesses"),
            *MEASURES,
            *TEXT_MEASURES,
            *(
                "gamme",
                "carrosserie",
                "flags_set",
                "source",
                "created_at",
                "updated_at",
            ),
        )
    )


def _listing_view(listings: DataFrame) -> DataFrame:
    return listings.selectExpr(
        "url_annonce", "id", "action", "* EXCEPT (url_annonce, id, action)"
    )


def _linked_view(
    listings: DataFrame,
    catalog: DataFrame,
    outcome_column: str = "action",
    *timestamp_columns: str,
) -> DataFrame:
    value_columns = (
        "marque",
        "modele",
        "annee",
        "prix_eur",
        "kilometrage_km",
        "match_score",
        "scraped_date",
    )
    listing_columns = (
        "url_annonce",
        outcome_column,
        *value_columns,
        *timestamp_columns,
    )
    vehicles = catalog.selectExpr(
        "id AS catalog_id",
        *(f"{c} AS catalog_{c}" for c in CATALOG_KEY),
        "prix_neuf_eur",
    )
    return lookup_join(
        listings.select(*listing_columns, "catalog_id"), vehicles, ["catalog_id"]
    ).drop("catalog_id")
