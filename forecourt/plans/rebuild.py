"""Rebuild both warehouse tables from scratch using every snapshot file in the data lake.

The result is equivalent to loading the files sequentially by modification time, all catalog files first. One query plan
handles any number of files: statistics are grouped by file, and the rows for each key are merged in file order.

A build is one version under ``builds`` that holds both tables. Its folder is a valid input folder for any job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from forecourt.functions.headers import canonical_header, snake_case
from forecourt.functions.sql import sql_literal, name
from forecourt.operators.columns import records_to_columns
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.linkage import LinkRule, link_listings
from forecourt.operators.lookup import lookup_join
from forecourt.operators.ordering import with_row_number
from forecourt.plans import catalog_loading, listing_loading
from forecourt.plans.catalog_cleaning import CleanedCatalog, clean_batches
from forecourt.plans.landed import lake_listings
from forecourt.plans.listing_cleaning import (
    compute_quality_funnel,
    validate_listings,
    survivors,
)
from forecourt.plans.stored import CATALOG, LISTINGS
from forecourt.runtime import stage, staging_scope
from forecourt.schemas import CATALOG_KEY, LISTING_KEY, TABLES
from forecourt.sources import lake
from forecourt.sources.tables import empty_table
from forecourt.sources.versions import Version, Versions


def rebuild_warehouse(
    objects: DataFrame, output_dir: str, rule: LinkRule = LinkRule()
) -> Version:
    """Publish both tables, with ``unreadable_files``, the catalog's ``rejects`` and the listings' ``funnel``.

    Each file is a separate batch, with its modification time as the load time. Listings also get ``n_loads``, the
    number of files they were loaded from. A build is visible only once complete, and reruns produce identical tables.
    """
    with staging_scope(), Versions(
        objects.sparkSession, f"{output_dir}/builds"
    ).draft() as build:
        envelopes = stage(lake.parse_envelopes(lake.snapshot_files(objects)))
        catalog, rejected_df = _build_catalog_table(
            envelopes.filter(col("prefix") == lake.CATALOG_PREFIX)
        )
        unreadable_files = lake.unreadable_files(envelopes)
        build.write(
            {
                f"{CATALOG}.parquet": catalog,
                "rejects": rejected_df,
                "unreadable_files": unreadable_files,
            }
        )

        catalog = build.read(f"{CATALOG}.parquet")
        raw_df = lake_listings(envelopes.filter(col("prefix") == lake.LISTING_PREFIX))
        validated_df = validate_listings(raw_df, catalog, ["object_id"])
        listings = _build_listings_table(survivors(validated_df), catalog, rule)
        build.write(
            {
                f"{LISTINGS}.parquet": listings,
                "funnel": compute_quality_funnel(validated_df, ["object_id"]),
            }
        )
    return build


def find_latest_build(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest complete build, or None if there is none."""
    build = Versions(spark, f"{output_dir}/builds").latest()
    return build.path if build else None


def _build_catalog_table(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the catalog table and return it along with the rejected rows."""
    record_id_sql = "struct(last_modified, object_id, record_no) AS record_id"
    records = stage(
        lake.catalog_records(envelopes).selectExpr(
            record_id_sql, "object_id AS _file", "record"
        )
    )
    headers = records.selectExpr(
        "_file", "explode(map_keys(record)) AS header"
    ).distinct()
    fields = collect_set(canonical_header(snake_case("header")))
    fields_by_file = stage(headers.groupBy("_file").agg(fields.alias("_fields")))
    cleaned = clean_batches(
        records_to_columns(records, keep=["record_id", "_file"]), "_file"
    )
    accepted_df, rejected_df = catalog_loading.split_rejects(cleaned.survivors)

    rows = catalog_loading.in_table_form(
        lookup_join(accepted_df, fields_by_file, ["_file"]), cleaned
    )
    value_cols = [
        column
        for column in rows.columns
        if column not in (*CATALOG_KEY, "record_id", "_file", "_fields")
    ]
    merged_df = rows.groupBy(*CATALOG_KEY).agg(
        expr("min(record_id) AS _arrival"),
        expr("max(record_id.last_modified) AS updated_at"),
        *(
            expr(_last_loaded_value_sql(column, cleaned)).alias(column)
            for column in value_cols
        ),
    )
    return _conform_to_table(merged_df, CATALOG), rejected_df.drop("_file")


def _last_loaded_value_sql(column: str, cleaned: CleanedCatalog) -> str:
    """Return SQL that selects a key's value from the latest file containing ``column``.

    One-hot flags come from the latest file containing their categorical column, and default to 0.
    """
    if column == "source":
        return "max_by(source, record_id)"
    is_flag = column in cleaned.flags
    source_field = (
        next(filter(column.startswith, cleaned.categories))
        if is_flag
        else catalog_loading.feed_field(column)
    )
    latest_value_sql = f"max_by({name(column)}, if(array_contains(_fields, {sql_literal(source_field)}), record_id, NULL))"
    return f"coalesce({latest_value_sql}, 0S)" if is_flag else latest_value_sql


def _build_listings_table(
    valid_df: DataFrame, catalog: DataFrame, rule: LinkRule
) -> DataFrame:
    keyed_df = listing_loading.with_table_key(valid_df)
    latest_per_file = get_latest_per_key(
        keyed_df,
        [*LISTING_KEY, "object_id"],
        ["record_id"],
        also=["min(record_id) AS _first"],
    )
    latest_df = get_latest_per_key(
        latest_per_file,
        LISTING_KEY,
        ["record_id"],
        also=["min(_first) AS _arrival", "count(*) AS n_loads"],
    )
    linked_df = link_listings(stage(latest_df), catalog, rule).withColumn(
        "updated_at", col("record_id.last_modified")
    )
    return _conform_to_table(
        listing_loading.in_table_form(linked_df).drop(
            "record_id", "object_id", "_first"
        ),
        LISTINGS,
    )


def _conform_to_table(rows: DataFrame, table: str) -> DataFrame:
    """Derive ``id`` and ``created_at`` from ``_arrival`` and align to the table schema, with extra columns last."""
    numbered_df = with_row_number(stage(rows), ["_arrival"], "id").withColumn(
        "created_at", col("_arrival.last_modified")
    )
    empty_df = empty_table(rows.sparkSession, TABLES[table])
    return empty_df.unionByName(numbered_df.drop("_arrival"), allowMissingColumns=True)
