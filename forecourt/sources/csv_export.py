"""CSV exports compatible with spreadsheets and other RFC 4180 readers."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame

from forecourt.storage import Location

# By default Spark trims the values it writes and escapes quotes with a backslash.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    df: DataFrame, output_dir: str, prefix: str, run_date: date
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<prefix>_<YYYYMMDD>_<n>.csv`` and read it back.

    ``n`` is the export's sequence number for that day, and the part files preserve the row order of ``df``.
    Null and ``''`` are both written as an empty cell, which is read back as null.
    """
    existing_names = set(Location(df.sparkSession, output_dir).children())
    candidate_names = (
        f"{prefix}_{run_date:%Y%m%d}_{number}.csv" for number in count(1)
    )
    path = f"{output_dir}/{next(name for name in candidate_names if name not in existing_names)}"
    df.write.options(emptyValue="", **_DIALECT).csv(path)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.options(multiLine="true", mode="FAILFAST", **_DIALECT).csv(path)
