"""Atomic publishing of Parquet tables.

Plain Parquet has no transactions, so each run writes its tables to a new numbered folder and then
commits it with a success marker. Readers use only committed versions, so they never see partial output,
and a failed run leaves the previous state in place. This module never overwrites or deletes data;
expire superseded tables with the storage system's retention policies.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.runtime import Observed, run_concurrently
from forecourt.storage import Location

log = logging.getLogger(__name__)

MAIN_TABLE = "rows"
_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "_facts.json"
_FOLDER_NAME = re.compile(r"v(?P<number>\d{8})(-(?P<tag>.+))?")

# A table to publish: a DataFrame, a DataFrame with observed metrics, or a function that writes to a given path.
Table = DataFrame | Observed | Callable[[str], None]


@dataclass(frozen=True)
class Version:
    """The tables written by one run. Streaming jobs tag each version with the micro-batch that produced it."""

    spark: SparkSession
    path: str
    number: int
    tag: str | None = None
    _schemas: dict[str, StructType] = field(
        default_factory=dict, repr=False, compare=False
    )

    @cached_property
    def facts(self) -> dict:
        """Metadata recorded by the run for readers and for the next run."""
        metadata_file = Location(self.spark, f"{self.path}/{_METADATA_FILE}")
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    @property
    def figures(self) -> dict:
        """Metrics observed while writing this version's tables."""
        return self.facts.setdefault("figures", {})

    def tables(self) -> list[str]:
        return [
            child
            for child in Location(self.spark, self.path).children()
            if not child.startswith("_")
        ]

    def read(self, table: str = MAIN_TABLE, schema: str | None = None) -> DataFrame:
        read_schema = schema or self._schemas.get(table)
        return (
            self.spark.read.schema(read_schema) if read_schema else self.spark.read
        ).parquet(f"{self.path}/{table}")

    def write(self, tables: Mapping[str, Table]) -> None:
        """Write ``tables`` concurrently to this uncommitted version."""
        for metrics in run_concurrently(
            self.spark, *(partial(self._write, *entry) for entry in tables.items())
        ):
            if metrics:
                self.figures.update(metrics)

    def _write(self, table_name: str, table: Table) -> dict | None:
        if callable(table):
            return table(f"{self.path}/{table_name}")
        df = table.rows if isinstance(table, Observed) else table
        df.write.parquet(f"{self.path}/{table_name}")
        self._schemas[table_name] = df.schema
        return table.figures() if isinstance(table, Observed) else None


class Versions:
    """The versions stored in one folder, as instances of ``kind``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, kind: type[Version] = Version):
        self.spark = spark
        self.path = path
        self.kind = kind

    def complete(self, tag: str = ".*") -> Iterator[Version]:
        """Yield the committed versions whose tag matches the ``tag`` regex, newest first."""
        for folder in reversed(self._folders()):
            path = f"{self.path}/{folder[0]}"
            if (
                re.fullmatch(tag, folder["tag"] or "")
                and Location(self.spark, f"{path}/{_SUCCESS_MARKER}").exists()
            ):
                yield self.kind(self.spark, path, int(folder["number"]), folder["tag"])

    def latest(self) -> Version | None:
        return next(self.complete(), None)

    def tagged(self, tag: str) -> Version | None:
        return next(self.complete(re.escape(tag)), None)

    def next_number(self) -> int:
        return 1 + max((int(folder["number"]) for folder in self._folders()), default=0)

    @contextmanager
    def draft(self, tag: str | None = None) -> Iterator[Version]:
        """Yield the next version for writing, and commit it if the block exits without an error."""
        number = self.next_number()
        version = self.kind(
            self.spark,
            f"{self.path}/v{number:08d}" + (f"-{tag}" if tag else ""),
            number,
            tag,
        )
        yield version
        if version.facts:
            Location(self.spark, f"{version.path}/{_METADATA_FILE}").create(
                json.dumps(version.facts)
            )
        Location(self.spark, f"{version.path}/{_SUCCESS_MARKER}").create()
        log.info("published %s", version.path)

    def publish(
        self,
        tables: Mapping[str, Table],
        tag: str | None = None,
        metadata: Mapping | None = None,
    ) -> Version:
        """Write and commit ``tables`` as the next version."""
        with self.draft(tag) as version:
            version.facts.update(metadata or {})
            version.facts.pop("figures", None)
            version.write(tables)
        return version

    def _folders(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_FOLDER_NAME.fullmatch, Location(self.spark, self.path).children()),
            )
        )
