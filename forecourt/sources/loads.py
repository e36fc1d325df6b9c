"""Merge-on-read tables in which each load writes only a delta.

Each version stores its delta in ``loaded``. The first version, and then one in every ``LOADS_PER_BASE``, also
stores a compacted ``base``: the full table before that load. Readers apply later deltas on top of the latest base.

The base is bucketed by the table's key, so neither reads nor merges shuffle it. A merge also filters the base
and deltas to the batch's keys before resolving the latest row per key.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import StructType

from forecourt.functions.sql import name
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.key_filter import KeyFilter
from forecourt.runtime import Observed, can_broadcast, source_bytes
from forecourt.sources.buckets import Buckets
from forecourt.sources.versions import MAIN_TABLE, Table, Version, Versions

LOADS_PER_BASE = 48
# The number of the version that last wrote a row; 0 for the table's initial rows.
LOADED_IN = "_loaded_in"
# Filtering by a large batch shuffles its keys up to this many times, so the table must be that much larger to benefit.
KEY_SHUFFLES = 5


class LoadVersion(Version):
    """A version of a merge-on-read table. A version that stores plain ``rows`` instead is a full overwrite."""

    @property
    def parts(self) -> list[str]:
        """The folders that make up this version, relative to the table root: the base, then the deltas in order."""
        folder = self.path.rpartition("/")[2]
        return (
            [*(self.facts["earlier"] or [f"{folder}/base"]), f"{folder}/loaded"]
            if "earlier" in self.facts
            else []
        )

    @property
    def needs_new_base(self) -> bool:
        """Whether compaction is due because the deltas are too numerous or too large for the base's buckets."""
        if not 0 < len(self.parts) <= LOADS_PER_BASE:
            return True
        return bool(self._buckets) and not self._buckets.are_enough_for(
            self._loads(f"{LOADED_IN} INT")
        )

    def read(self, table: str = MAIN_TABLE, schema: str | None = None) -> DataFrame:
        """Read a report or the full table. Without a ``schema``, rows with ids also get this run's ``action``."""
        if table != MAIN_TABLE:
            return super().read(table, schema)
        df = self.resolved(schema)
        if "run" in self.facts and not schema:
            first_version, previous_max_id = self.facts["run"]
            action = when(col(LOADED_IN) < first_version, "kept").when(
                col("id") > previous_max_id, "inserted"
            )
            df = df.withColumn("action", action.otherwise("updated"))
        return df.drop(LOADED_IN)

    def resolved(
        self, schema: str | None = None, among: KeyFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key with ``LOADED_IN``, optionally restricted to the keys in ``among``.

        Rows written before a column was added have null in that column, or 0 if it is a flag.
        """
        if not self.parts:
            df = super().read(MAIN_TABLE, schema).withColumn(LOADED_IN, lit(0))
            return among.rows_of(df) if among else df
        read_schema = (
            StructType.fromDDL(schema)
            if schema
            else StructType.fromJson(self.facts["schema"])
        )
        deltas = self._loads(read_schema.add(LOADED_IN, "integer"))
        key = self.facts["key"]
        updates = among.rows_of(deltas) if among else deltas
        unchanged = self._untouched(read_schema, deltas, updates, among)
        latest = (
            get_latest_per_key(updates, key, [LOADED_IN])
            if key and len(self.parts) > 2
            else updates
        )
        flag_cols = [column for column, dtype in deltas.dtypes if dtype == "smallint"]
        return (
            unchanged.unionByName(latest)
            .select(*map(name, read_schema.names))
            .fillna(0, flag_cols)
        )

    @property
    def _buckets(self) -> Buckets | None:
        return Buckets(*self.facts["buckets"]) if self.facts.get("buckets") else None

    def _folders(self) -> list[str]:
        return [f"{self.path.rpartition('/')[0]}/{part}" for part in self.parts]

    def _loads(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._folders()[1:])

    def _untouched(
        self,
        schema: StructType,
        deltas: DataFrame,
        updates: DataFrame,
        among: KeyFilter | None,
    ) -> DataFrame:
        """Return the base rows matching ``among`` that are not superseded by ``updates``, the filtered ``deltas``."""
        key = self.facts["key"]
        buckets = self._buckets
        path = self._folders()[0]
        # This DataFrame's row count is an upper bound on the number of keys joined against the base.
        size_bound = among.keys if among else deltas
        use_buckets = (
            buckets
            and not can_broadcast(size_bound)
            and set(buckets.columns) <= set(schema.names)
        )
        use_buckets = use_buckets and buckets.are_enough_for(size_bound)
        base = (
            buckets.read(self.spark, path, schema)
            if use_buckets
            else self.spark.read.schema(schema).parquet(path)
        )
        base = among.rows_of(base) if among else base
        if not key:
            return base
        if not use_buckets:
            updated_keys = (
                updates.select(key).distinct() if among else updates.select(key)
            )
            return base.join(
                broadcast(updated_keys) if can_broadcast(size_bound) else updated_keys,
                key,
                "left_anti",
            )
        updated_keys = updates.select(buckets.columns).hint(
            "shuffle_hash" if buckets.can_hash(size_bound) else "merge"
        )
        return base.join(updated_keys, buckets.columns, "left_anti")


class IncrementalLoader:
    """Applies one incremental load to the table at ``path``. Without a ``key``, loads are append-only.

    The table starts from ``initial`` if nothing has been published yet or ``afresh`` is set. Use ``merge_key``
    when batches match rows on other columns. Those columns must be immutable, and a load that overwrites a row
    must overwrite all rows with the same merge key.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        key: Sequence[str] = (),
        afresh: bool = False,
        merge_key: Sequence[str] = (),
    ):
        self.versions = Versions(initial.sparkSession, path, LoadVersion)
        self.latest: LoadVersion | None = None if afresh else self.versions.latest()
        self.facts = self.latest.facts if self.latest else {}
        self._key = list(key)
        self._merge_key = list(merge_key or key)
        self._initial = initial.withColumn(LOADED_IN, lit(0))

    @property
    def rows(self) -> DataFrame:
        return self._current.drop(LOADED_IN)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the rows matching the merge keys in ``batch``, or the full table if it is small enough to broadcast.

        A small batch shuffles none of the table; a large one shuffles little more than the matching rows.
        """
        if can_broadcast(self._current):
            return self.rows
        key_filter = KeyFilter(batch, self._merge_key)
        matched = (
            self.latest.resolved(among=key_filter)
            if self.latest
            else key_filter.rows_of(self._initial)
        )
        matched = matched.drop(LOADED_IN, "action")
        return broadcast(matched) if key_filter.are_few else matched

    def rows_to_merge(self, staged: DataFrame) -> DataFrame:
        """Return ``rows_for(staged)``, or the full table if the batch is too large for key filtering to pay off."""
        is_bulk = not can_broadcast(staged) and KEY_SHUFFLES * source_bytes(
            staged
        ) >= source_bytes(self._current)
        return self.rows if is_bulk else self.rows_for(staged)

    def publish(
        self,
        loaded: DataFrame,
        reports: Mapping[str, Table],
        tag: str | None = None,
        **metadata,
    ) -> LoadVersion:
        """Publish the complete rows in ``loaded``, which may add columns. ``metadata`` persists until overwritten."""
        layout = {"key": self._key, "schema": loaded.schema.jsonValue()}
        tables = {
            "loaded": self._observe(
                loaded.withColumn(LOADED_IN, lit(self.versions.next_number()))
            ),
            **reports,
        }
        if self.latest and not self.latest.needs_new_base:
            layout["earlier"] = self.latest.parts
        else:
            buckets = (
                Buckets.sized_for(self._current, self._merge_key) if self._key else None
            )
            tables["base"] = (
                partial(buckets.write, self._current) if buckets else self._current
            )
            layout |= {"earlier": [], "buckets": buckets}
        return self.versions.publish(tables, tag, self.facts | metadata | layout)

    @cached_property
    def _current(self) -> DataFrame:
        return (self.latest.resolved() if self.latest else self._initial).drop("action")

    def _observe(self, loaded: DataFrame) -> Observed:
        return Observed(loaded, n_rows="count(*)")
