"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and a fixed run time, so they
are safe to rerun. To set the output path and run time, call the underlying job directly.

The ``*_sql`` modules compute the same results in DuckDB SQL as an independent check.
"""

from datetime import datetime

RUN_TIME = datetime(2026, 7, 1)
TOPICS = "landing catalog profiles listings links refresh monitors market dashboard estimates".split()
