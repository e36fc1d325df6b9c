"""Read input feeds and warehouse tables from a data folder.

A table is either ``<folder>/<name>.parquet`` or the latest version that a refresh published under
``<folder>/<name>``, so the output folder of one job is a valid input folder for the next.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.schemas import TABLES
from forecourt.sources.loads import LoadVersion
from forecourt.sources.versions import Version, Versions
from forecourt.storage import Location

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    missing_ok: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Read a table with its declared schema, or with its stored schema if ``all_columns`` is set.

    With ``missing_ok``, return an empty DataFrame if the table does not exist.
    """
    if version := Versions(spark, f"{folder}/{table}", LoadVersion).latest():
        return version.read(schema=None if all_columns else TABLES[table])
    path = f"{folder}/{table}.parquet"
    if missing_ok and not Location(spark, path).exists():
        return empty_table(spark, TABLES[table])
    reader = spark.read if all_columns else spark.read.schema(TABLES[table])
    return reader.parquet(path)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the warehouse listing table, treating a missing table as empty."""
    return read_table(spark, folder, "stored_listings", missing_ok=True)


def read_catalog(
    spark: SparkSession, folder: str, all_columns: bool = False
) -> DataFrame:
    """Read the warehouse catalog table, treating a missing table as empty. Merges require ``all_columns``."""
    return read_table(
        spark, folder, "stored_catalog", missing_ok=True, all_columns=all_columns
    )


def read_warehouse(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the listing and catalog tables.

    A refresh publishes the catalog first, so reading it last guarantees that every referenced vehicle exists.
    """
    return read_listings(spark, folder), read_catalog(spark, folder)


def read_latest(versions: Versions, table: str, schema: str) -> DataFrame:
    """Read a table from the latest version, or return an empty DataFrame if none has been published."""
    return _read_versions(
        versions.spark, filter(None, [versions.latest()]), table, schema
    )


def read_appended(
    versions: Versions, table: str, schema: str, tag: str = ".*"
) -> DataFrame:
    """Read an append-only table as the union of all versions that contain it and match ``tag``."""
    matching_versions = (
        version for version in versions.complete(tag) if table in version.tables()
    )
    return _read_versions(versions.spark, matching_versions, table, schema)


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a feed as a file stream with its declared schema. New files must have new names.

    Each micro-batch includes all available files, so a snapshot delivered at once is not split across batches.
    """
    path = f"{folder}/{table}.parquet"
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so pass a single file as a glob.
        path = f"{folder}/{{{table}.parquet}}"
    return spark.readStream.schema(TABLES[table]).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


def _read_versions(
    spark: SparkSession, versions: Iterable[Version], table: str, schema: str
) -> DataFrame:
    paths = [f"{version.path}/{table}" for version in versions]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )
