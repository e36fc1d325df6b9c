"""Queries that expose each step of the catalog cleaning and loading pipeline."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics.market import cast_decimals_to_double
from forecourt.functions.sql import sql_literal, sql_literals, name, names, summary_rows
from forecourt.operators.columns import rename_columns
from forecourt.operators.encoding import flag_columns, flag_name, one_hot
from forecourt.operators.merge import insert_ignore, add_missing_columns
from forecourt.plans.catalog_cleaning import (
    METADATA_COLUMNS,
    clean_catalog,
    impute_measures,
    parse_records,
)
from forecourt.plans.catalog_loading import (
    in_table_form,
    quality_funnel,
    split_rejects,
    transform_catalog,
)
from forecourt.rules import CATEGORIES, MEASURES, TEXT_MEASURES
from forecourt.runtime import new_shared_path, stage
from forecourt.schemas import CATALOG_KEY
from forecourt.sources.tables import empty_table, read_catalog, read_table, write_table

_LABEL_COLUMNS = (
    "marque",
    "modele",
    "version",
    "carburant",
    "boite_vitesses",
    "carrosserie",
)
_RECORD_COLUMNS = ("record_id", *_LABEL_COLUMNS, *MEASURES, *TEXT_MEASURES)


def catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records that have a brand and model, with canonical column names and numeric measures."""
    return parse_records(_read_raw_catalog(spark, data_dir)).select(*_RECORD_COLUMNS)


def catalog_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the per-model median, then the global median, and count the imputed values."""
    parsed_df = parse_records(_read_raw_catalog(spark, data_dir))
    imputed_df = impute_measures(
        stage(parsed_df.select("record_id", "marque", "modele", *MEASURES))
    )
    return imputed_df.withColumnsRenamed(
        {"_group_filled": "n_group_filled", "_global_filled": "n_global_filled"}
    )


def catalog_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows within all IQR fences and return each measure's fences and removed row count, in filter order."""
    cleaned = clean_catalog(_read_raw_catalog(spark, data_dir))
    inliers_df = cleaned.imputed.filter(cleaned.fences.passes).drop(
        "_group_filled", "_global_filled"
    )
    write_table(inliers_df, new_shared_path(spark, "fenced_catalog"))
    return cleaned.fences.report(cleaned.imputed)


def catalog_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed catalog with one-hot fuel and gearbox flags, and return the flags in long format."""
    parsed_df = stage(parse_records(_read_raw_catalog(spark, data_dir)))
    encoded_df = write_table(
        one_hot(parsed_df, CATEGORIES), new_shared_path(spark, "encoded_catalog")
    )
    if flags := flag_columns(encoded_df, CATEGORIES):
        unpivot_expr = f"inline(arrays_zip(array({sql_literals(flags)}), array({names(flags)}))) AS (flag_name, flag_value)"
        return encoded_df.selectExpr("record_id", unpivot_expr)
    return empty_table(spark, "record_id BIGINT, flag_name STRING, flag_value SMALLINT")


def catalog_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned, encoded catalog and its profile, and return its rows with fuel and gearbox flag names."""
    transformed_df = transform_catalog(
        read_table(spark, data_dir, "raw_catalog"), new_shared_path(spark, "transform")
    ).read()
    flags = (
        flag_name("carburant").alias("fuel_flag"),
        flag_name("boite_vitesses").alias("gearbox_flag"),
    )
    return transformed_df.select(*_RECORD_COLUMNS, *flags, "source")


def catalog_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalog rows removed by each cleaning and loading rule, and the values imputed."""
    return quality_funnel(clean_catalog(_read_raw_catalog(spark, data_dir)))


def catalog_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalog records that violate table constraints, with the rejection reason."""
    _, rejected_df = split_rejects(
        clean_catalog(_read_raw_catalog(spark, data_dir)).survivors
    )
    return rejected_df.select("record_id", *CATALOG_KEY, "version", "rejection_reason")


def catalog_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored catalog with the batch's new columns added, and return a summary of each column."""
    stored_df = read_catalog(spark, data_dir, all_columns=True)
    cleaned = clean_catalog(_read_raw_catalog(spark, data_dir))
    batch_df = in_table_form(cleaned.survivors.drop(*METADATA_COLUMNS), cleaned)
    evolved_df = write_table(
        add_missing_columns(stored_df, batch_df, cleaned.flags),
        new_shared_path(spark, "widened_catalog"),
    )
    stored_columns = set(stored_df.columns)
    batch_columns = set(batch_df.columns)
    summary_exprs = (
        f"{sql_literal(c)} AS column_name, '{dtype}' AS data_type, {c not in stored_columns} AS added, "
        f"{c in batch_columns} AS in_batch, count(*) - count({name(c)}) AS n_null"
        for c, dtype in evolved_df.dtypes
    )
    return summary_rows(evolved_df, summary_exprs)


def catalog_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stored catalog plus the first parsed record for each new catalog key."""
    batch_df = (
        parse_records(_read_raw_catalog(spark, data_dir))
        .filter("carburant IS NOT NULL")
        .drop("snapshot_date")
    )
    merged_df = insert_ignore(
        cast_decimals_to_double(read_catalog(spark, data_dir, all_columns=True)),
        batch_df,
        CATALOG_KEY,
    )
    return write_table(merged_df, new_shared_path(spark, "extended_catalog")).select(
        *CATALOG_KEY,
        "record_id",
        "version",
        "boite_vitesses",
        "co2_g_km",
        "puissance_kw",
        "prix_neuf_eur",
    )


def _read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_columns(read_table(spark, data_dir, "raw_catalog"))
