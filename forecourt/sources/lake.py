"""List and parse the JSON snapshot files that collectors write to the raw object store.

Each file is an envelope containing delivery metadata and a list of records.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    when,
    xxhash64,
)

from forecourt.functions.json_text import deduplicate_map_keys, parse_object
from forecourt.functions.numbers import parse_mileage, parse_price, parse_year
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.key_filter import KeyFilter, build_range_predicate
from forecourt.runtime import repartition_small_input, stage_observed
from forecourt.schemas import LISTING_FIELDS
from forecourt.storage import Location, escape_glob

CATALOG_PREFIX = "raw/catalog/"
LISTING_PREFIX = "raw/scraping/"

_RECENCY_ORDER = ("last_modified", "object_name", "object_id")
_ENVELOPE_SCHEMA = """
    source STRING, extracted_at STRING, scraped_date STRING, record_count VARIANT,
    total_annonces VARIANT, data ARRAY<STRING>, annonces ARRAY<STRING>
"""
_LISTING_RECORD_SCHEMA = """
    source STRING, nom_complet STRING, marque STRING, modele STRING, version STRING, annee STRING,
    carburant STRING, kilometrage_km VARIANT, kilometrage VARIANT, prix_eur VARIANT, prix_brut VARIANT,
    url_annonce STRING, scraped_at STRING
"""


def list_objects(
    spark: SparkSession, buckets: Mapping[str, str], latest_only: bool = False
) -> DataFrame:
    """List the files under each bucket's root folder, using the ``lake_objects`` table schema.

    With ``latest_only``, apply ``latest_files`` to the listing and open only the selected files.
    """

    def read_objects(bucket: str, root: str, paths: list[str]) -> DataFrame:
        name_start = len(Location(spark, root).uri().rstrip("/")) + 2
        return (
            spark.read.format("binaryFile")
            .load(paths, recursiveFileLookup=True)
            .select(
                xxhash64("path").alias("object_id"),
                lit(bucket).alias("bucket_name"),
                expr(f"substr(path, {name_start}) AS object_name"),
                expr("CAST(modificationTime AS TIMESTAMP_NTZ) AS last_modified"),
                expr("string(content) AS body"),
            )
        )

    objects = reduce(
        DataFrame.unionByName,
        (read_objects(bucket, root, [root]) for bucket, root in buckets.items()),
    )
    if not latest_only:
        return objects
    # Safe to collect: there are at most two object names per bucket.
    latest = (
        latest_files(objects.drop("body"))
        .groupBy("bucket_name")
        .agg(collect_list("object_name"))
        .collect()
    )
    dfs = (
        read_objects(
            b, buckets[b], [f"{buckets[b]}/{escape_glob(name)}" for name in names]
        )
        for b, names in latest
    )
    return reduce(DataFrame.unionByName, dfs, objects.limit(0))


def with_prefix(objects: DataFrame) -> DataFrame:
    """Add the feed's ``prefix`` to every snapshot file; it is null for all other objects."""
    cases = (
        f"WHEN startswith(object_name, '{prefix}') AND endswith(object_name, '.json') THEN '{prefix}'"
        for prefix in (CATALOG_PREFIX, LISTING_PREFIX)
    )
    return objects.withColumn("prefix", expr(f"CASE {' '.join(cases)} END"))


def snapshot_files(objects: DataFrame, prefix: str | None = None) -> DataFrame:
    """Return the snapshot files for the feed at ``prefix``, or for both feeds by default."""
    if prefix:
        objects = objects.filter(col("object_name").startswith(prefix))
    return with_prefix(objects).filter("prefix IS NOT NULL")


def latest_files(objects: DataFrame, prefix: str | None = None) -> DataFrame:
    """Return the most recently modified snapshot file per bucket and feed, selected using metadata only.

    Bodies are read afterwards, and the scan skips row groups between the selected ids. If there are too many
    ids to broadcast, a Bloom filter drops nearly all older files before any body is shuffled.
    """
    files = snapshot_files(objects, prefix)
    select_latest = partial(
        get_latest_per_key, key=["bucket_name", "prefix"], order=_RECENCY_ORDER
    )
    latest_ids, id_bounds = stage_observed(
        select_latest(files.select("bucket_name", "prefix", *_RECENCY_ORDER)).select(
            "object_id"
        ),
        lowest="coalesce(min(object_id), 0)",
        highest="coalesce(max(object_id), 0)",
    )
    key_filter = KeyFilter(latest_ids, ["object_id"])
    candidates = key_filter.sieve(
        files.filter(build_range_predicate(latest_ids, "object_id", **id_bounds))
    )
    return (
        candidates
        if key_filter.are_few
        else select_latest(candidates).select(*files.columns)
    )


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Replace ``body`` with readable, source, snapshot_time, declared_count, n_records and ``records``.

    Records are JSON strings. Listing files fall back to ``annonces`` when ``data`` is missing or empty.
    """
    declared_count = "if(to_json(envelope.record_count) != 'null', envelope.record_count, envelope.total_annonces)"
    uses_data_field = f"prefix = '{CATALOG_PREFIX}' OR array_size(envelope.data) > 0"
    return (
        repartition_small_input(files)
        .withColumn(
            "envelope", parse_object(expr("nvl2(prefix, body, NULL)"), _ENVELOPE_SCHEMA)
        )
        .selectExpr(
            "* EXCEPT (body, envelope)",
            "envelope IS NOT NULL AS readable",
            "envelope.source",
            "coalesce(envelope.extracted_at, envelope.scraped_date) AS snapshot_time",
            f"if(schema_of_variant({declared_count}) = 'BIGINT', bigint({declared_count}), NULL) AS declared_count",
            f"if({uses_data_field}, envelope.data, envelope.annonces) AS records",
            "if(readable, bigint(coalesce(array_size(records), 0)), NULL) AS n_records",
        )
    )


def unreadable_files(envelopes: DataFrame) -> DataFrame:
    """Return the files whose body is not a valid JSON object."""
    return envelopes.filter("NOT readable").select(
        "object_id", "bucket_name", "object_name", "last_modified"
    )


def audit_envelopes(objects: DataFrame) -> DataFrame:
    """Assign each object a ``status``: ignored, corrupt, miscounted, empty or ok."""
    status = """
        CASE WHEN prefix IS NULL THEN 'ignored'
             WHEN NOT readable THEN 'corrupt'
             WHEN declared_count IS DISTINCT FROM n_records THEN 'miscounted'
             WHEN n_records = 0 THEN 'empty'
             ELSE 'ok'
        END AS status
    """
    return parse_envelopes(with_prefix(objects)).selectExpr(
        "object_id", "bucket_name", "object_name", status, "declared_count", "n_records"
    )


def catalog_records(envelopes: DataFrame) -> DataFrame:
    """Explode catalog envelopes into one row per record, with its fields in the ``record`` map."""
    return (
        envelopes.selectExpr(
            "last_modified", "object_id", "posexplode(records) AS (index, json)"
        )
        .withColumn("record", from_json("json", "MAP<STRING,STRING>"))
        .withColumn("record", deduplicate_map_keys("record"))
        .selectExpr("last_modified", "object_id", "index + 1L AS record_no", "record")
    )


def listing_records(envelopes: DataFrame) -> DataFrame:
    """Explode listing envelopes into one typed row per record, supporting the current and legacy formats.

    A file is treated as legacy if any of its records uses that format. ``unparsed`` holds all of a
    record's raw fields, for deduplication.
    """
    file_cols = ("last_modified", "object_id", "snapshot_time")
    records = (
        envelopes.selectExpr(
            *file_cols,
            "records",
            f"{_any_record_has('prix_brut')} AS older_price",
            f"{_any_record_has('kilometrage')} AS older_mileage",
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (index, json)")
        .withColumn("record", from_json("json", _LISTING_RECORD_SCHEMA))
    )
    fields = {field: expr(f"record.{field}") for field in LISTING_FIELDS}
    fields["annee"] = parse_year(fields["annee"])
    fields["kilometrage_km"] = _parse_variant_number(
        "if(older_mileage, record.kilometrage, record.kilometrage_km)", parse_mileage
    )
    fields["prix_eur"] = _parse_variant_number(
        "if(older_price, record.prix_brut, record.prix_eur)", parse_price
    )
    raw_fields = "transform_values(from_json(json, 'MAP<STRING,VARIANT>'), (field, value) -> to_json(value))"
    return records.select(
        *file_cols,
        expr("index + 1L AS record_no"),
        *(value.alias(field) for field, value in fields.items()),
        expr(
            f"to_json(sort_array(filter(map_entries({raw_fields}), entry -> entry.value != 'null'))) AS unparsed"
        ),
    )


def _any_record_has(field: str) -> str:
    return f"""exists(records, r -> contains(r, '"{field}"') AND array_contains(json_object_keys(r), '{field}'))"""


def _parse_variant_number(variant: str, parse: Callable[[Column], Column]) -> Column:
    """Cast a JSON number to double, apply ``parse`` to a JSON string, and return null for any other type."""
    first_char = expr(f"left(to_json({variant}), 1)")
    return when(first_char == '"', parse(expr(f"string({variant})"))).when(
        first_char.rlike("[0-9-]"), expr(f"double({variant})")
    )
