"""Load targets for the two warehouse tables, both of which use ``id`` as a surrogate key."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from forecourt.runtime import Observed, coalesce_if_tiny
from forecourt.schemas import CATALOG_KEY, LISTING_KEY
from forecourt.sources.loads import LoadVersion, IncrementalLoader
from forecourt.sources.versions import Table

CATALOG = "stored_catalog"
LISTINGS = "stored_listings"
MERGE_KEYS = {CATALOG: CATALOG_KEY, LISTINGS: LISTING_KEY}


class StoredTable(IncrementalLoader):
    """A warehouse ``table`` in ``output_dir``, initialized from ``initial`` if it does not exist or ``afresh`` is set.

    In a published version, each row's ``action`` is inserted, updated or kept. It reflects the current load or, for
    a stream, the cumulative effect of its micro-batches since another writer last wrote to the table.
    """

    def __init__(
        self, output_dir: str, table: str, initial: DataFrame, afresh: bool = False
    ):
        super().__init__(
            f"{output_dir}/{table}", initial, ["id"], afresh, MERGE_KEYS.get(table, ())
        )

    @cached_property
    def last_id(self) -> int:
        """The highest id so far. Each load records it as an observed metric, so only the first needs a table scan."""
        if self.latest and "last_id" in self.latest.figures:
            return self.latest.figures["last_id"]
        return coalesce_if_tiny(self.rows).selectExpr("greatest(max(id), 0)").first()[0]

    def publish(
        self,
        loaded: DataFrame,
        reports: Mapping[str, Table],
        tag: str | None = None,
        **metadata,
    ) -> LoadVersion:
        if not (self.latest and is_same_stream(self.latest.tag, tag)):
            metadata["run"] = [self.versions.next_number(), self.last_id]
        return super().publish(loaded, reports, tag, **metadata)

    def _observe(self, loaded: DataFrame) -> Observed:
        return Observed(
            loaded, n_rows="count(*)", last_id=f"greatest(max(id), {self.last_id})"
        )


def is_same_stream(tag: str | None, other_tag: str | None) -> bool:
    """Return whether two tags of the form ``<stream>-<number>`` belong to the same stream."""
    return (
        bool(tag and other_tag) and tag.partition("-")[0] == other_tag.partition("-")[0]
    )
