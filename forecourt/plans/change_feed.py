"""Load listing snapshots incrementally, with a change feed of each load's inserts and updates.

All pending snapshots are cleaned, linked and compared in one query plan. Each is then published as a separate
version containing only its own URLs, so the table can be read as of any load.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.sql import names
from forecourt.operators.linkage import resolve_spellings
from forecourt.operators.merge import compute_net_changes, upsert
from forecourt.plans.listing_cleaning import validate_listings, survivors
from forecourt.plans.listing_loading import daily_rows
from forecourt.plans.stored import LISTINGS, StoredTable
from forecourt.runtime import stage, staging_scope
from forecourt.schemas import LISTING_KEY
from forecourt.sources.loads import LoadVersion
from forecourt.sources.tables import read_appended
from forecourt.sources.versions import Versions

TRACKED_COLUMNS = "marque modele version annee prix_eur kilometrage_km carburant catalog_id match_score source".split()
FEED_SCHEMA = """
    snapshot_date DATE, url_annonce STRING, id BIGINT, action STRING, changed_columns STRING, marque STRING,
    modele STRING, version STRING, annee INT, prix_eur DECIMAL(10,2), kilometrage_km DECIMAL(10,0),
    carburant STRING, catalog_id BIGINT, match_score DECIMAL(5,4), source STRING, created_at TIMESTAMP_NTZ,
    previous_updated_at TIMESTAMP_NTZ
"""


def load_snapshots(
    raw_df: DataFrame, catalog: DataFrame, initial: DataFrame, output_dir: str
) -> list[LoadVersion]:
    """Load the snapshots in ``raw_df`` into ``stored_listings`` in date order, and return their versions.

    Snapshots dated on or before the last loaded one are skipped, so reruns are idempotent and an
    interrupted run resumes where it stopped. A snapshot with no valid listings writes nothing.
    """
    table = StoredTable(output_dir, LISTINGS, initial)
    if last_version := next(table.versions.complete("snapshot-.*"), None):
        raw_df = raw_df.filter(
            col("snapshot_date")
            > date.fromisoformat(last_version.tag.removeprefix("snapshot-"))
        )
    with staging_scope():
        changes = stage(
            _detect_changes(_prepare_snapshot_rows(raw_df, catalog), table),
            partition_by="snapshot_date",
        )
        versions = []
        for (snapshot_date,) in sorted(
            changes.select("snapshot_date").distinct().collect()
        ):
            daily_changes = changes.filter(col("snapshot_date") == snapshot_date)
            reports = {"feed": daily_changes.drop("scraped_date", "updated_at")}
            target = StoredTable(output_dir, LISTINGS, initial)
            versions.append(
                target.publish(
                    daily_changes.select(table.rows.columns),
                    reports,
                    f"snapshot-{snapshot_date}",
                )
            )
        return versions


def read_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the change feed: one row per loaded snapshot and URL, with its post-load values and changed columns."""
    return read_appended(
        Versions(spark, f"{output_dir}/{LISTINGS}"),
        "feed",
        FEED_SCHEMA,
        tag="snapshot-.*",
    )


def _prepare_snapshot_rows(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one cleaned, linked row per snapshot and URL."""
    valid_df = survivors(validate_listings(raw_df, catalog, ["snapshot_date"]))
    return daily_rows(valid_df, stage(resolve_spellings(valid_df, catalog)))


def _detect_changes(snapshot_rows: DataFrame, table: StoredTable) -> DataFrame:
    """Add each URL's id and compare it with its previous load. Each window partition has only one row per day."""
    values_sql = f"struct({names([*TRACKED_COLUMNS, 'updated_at'])})"
    existing_df = table.rows_for(snapshot_rows).selectExpr(
        *LISTING_KEY, "id", "created_at", f"{values_sql} AS _stored"
    )
    net_changes = compute_net_changes(
        snapshot_rows.selectExpr(*LISTING_KEY, "_arrival AS record_id", "updated_at"),
        LISTING_KEY,
    )
    changed_columns_sql = ", ".join(
        f"if({column} <=> _before.{column}, NULL, '{column}')"
        for column in TRACKED_COLUMNS
    )
    return (
        snapshot_rows.join(
            upsert(existing_df, net_changes, LISTING_KEY, table.last_id),
            list(LISTING_KEY),
        )
        .selectExpr(
            "*",
            f"coalesce(lag({values_sql}) OVER (PARTITION BY url_annonce, id ORDER BY snapshot_date), _stored) AS _before",
        )
        .selectExpr(
            "* EXCEPT (_arrival, _stored, _before)",
            "nvl2(_before, 'updated', 'inserted') AS action",
            f"nvl2(_before, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "_before.updated_at AS previous_updated_at",
        )
    )
