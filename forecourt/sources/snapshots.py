"""Landing zone storage: raw records as JSON Lines, partitioned by landing (ingestion run) and day.

Each line holds one record plus its snapshot metadata, so Spark can split a large delivery across many
tasks. A single JSON document per snapshot could not be written or read in parallel.

Each landing writes a new folder with a manifest of its snapshots. Readers resolve each snapshot to the latest
committed landing that lists it. Files are immutable, so a failed landing leaves all snapshots unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.sql import names
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.lookup import lookup_join
from forecourt.runtime import coalesce_if_tiny, stage
from forecourt.sources.tables import empty_table, read_appended
from forecourt.sources.versions import Versions

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SnapshotFolder:
    """A store of snapshots with a declared ``schema``, keyed by ``snapshot_date`` and the ``per`` columns.

    Snapshots from the same landing and day share a partition, since partitioning by resource would create millions
    of small files. Those with a later-dated snapshot in the same landing go to a separate ``backfill`` partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, per: Sequence[str] = ()
    ):
        self.spark = spark
        self.landings = Versions(spark, path)
        self.schema = schema
        self.per = list(per)
        self.key = [*per, "snapshot_date"]

    def snapshots(self, *metadata_cols: str, where: str = "true") -> DataFrame:
        """Return each snapshot's key, ``metadata_cols`` and location from the manifests, without reading records.

        ``where`` is a SQL predicate on the key columns.
        """
        manifest = read_appended(
            self.landings, "snapshots", f"{self.schema}, landing INT, backfill BOOLEAN"
        ).filter(where)
        return get_latest_per_key(
            manifest.select(*self.key, *metadata_cols, "landing", "backfill"),
            self.key,
            ["landing"],
        )

    def read(self, snapshots: DataFrame | None = None) -> DataFrame:
        """Read the records of the given ``snapshots`` (default: all), scanning only the partitions that hold them."""
        selected = stage(
            (self.snapshots() if snapshots is None else snapshots).select(
                *self.key, "landing", "backfill"
            )
        )
        paths = {landing.number: landing.path for landing in self.landings.complete()}
        partitions = (
            coalesce_if_tiny(selected)
            .select("landing", "snapshot_date", "backfill")
            .distinct()
            .collect()
        )
        records = self._lines(
            [
                f"{paths[n]}/records/day={day}/backfill={str(backfill).lower()}"
                for n, day, backfill in partitions
            ]
        )
        snapshot_keys = selected.drop("backfill")
        return lookup_join(
            records, snapshot_keys, snapshot_keys.columns, "inner", nulls_match=True
        ).drop("landing")

    def write(
        self,
        records: DataFrame,
        snapshots: DataFrame | None = None,
        reports: Mapping[str, DataFrame] | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Atomically replace only the given snapshots and return their records, read back from storage.

        ``snapshots`` has one row per snapshot, with its key and metadata, and is joined to ``records`` on their
        shared columns. It defaults to the distinct snapshot keys in ``records``.
        """
        snapshots = (
            records.select(*self.key).distinct() if snapshots is None else snapshots
        )
        backfill = (
            f"snapshot_date < max(snapshot_date) OVER (PARTITION BY {names(self.per)})"
            if self.per
            else "false"
        )
        with self.landings.draft(tag) as landing:
            manifest = snapshots.selectExpr(
                "*", f"{landing.number} AS landing", f"{backfill} AS backfill"
            )
            landing.write({"snapshots": manifest, **(reports or {})})
            (
                lookup_join(
                    records,
                    landing.read("snapshots"),
                    sorted({*records.columns} & {*snapshots.columns}),
                    "inner",
                )
                .select(
                    *self._lines([]).columns,
                    col("snapshot_date").alias("day"),
                    "backfill",
                )
                .hint("rebalance", "day", "backfill")
                .sortWithinPartitions("day", "backfill", *self.per)
                .write.options(**_JSON_OPTIONS)
                .partitionBy("day", "backfill")
                .json(f"{landing.path}/records")
            )
        return self._lines([f"{landing.path}/records"]).drop("landing")

    def _lines(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, landing INT"
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            mode="FAILFAST", recursiveFileLookup=True, **_JSON_OPTIONS
        )
        return reader.json(list(folders))
