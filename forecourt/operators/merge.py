"""Merge a batch into a target table. Each merge is a pure function; the caller writes the result."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.sql import name, names
from forecourt.operators.duplicates import get_latest_per_key, with_key_hash
from forecourt.operators.ordering import with_row_number
from forecourt.runtime import stage


def add_missing_columns(
    target_df: DataFrame, source_df: DataFrame, flag_columns: Collection[str] = ()
) -> DataFrame:
    """Add columns found only in ``source_df``, as 0 for ``flag_columns`` and null otherwise. Existing types are kept."""
    existing_columns = set(target_df.columns)
    default_exprs = (
        f"CAST({0 if column in flag_columns else 'NULL'} AS {dtype}) AS {name(column)}"
        for column, dtype in source_df.dtypes
        if column not in existing_columns
    )
    return target_df.selectExpr("*", *default_exprs)


def insert_ignore(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str], order: str = "record_id"
) -> DataFrame:
    """Insert the earliest batch row for each new key. If the two sides share no key column, append all rows."""
    key = [
        column
        for column in key
        if column in batch.columns and column in target_df.columns
    ]
    if key:
        value_columns = [column for column in batch.columns if column not in key]
        earliest_df = batch.groupBy(*key).agg(
            expr(f"min_by(struct({names(value_columns)}), {name(order)}) AS _first")
        )
        batch = earliest_df.select(*key, "_first.*").join(target_df, key, "left_anti")
    return target_df.unionByName(batch, allowMissingColumns=True)


def compute_net_changes(
    batch: DataFrame, key: Sequence[str], order: str = "record_id"
) -> DataFrame:
    """Reduce a batch to its net changes: the latest row per key by ``order``.

    ``batch`` must have a non-null ``key``, a unique ``order`` and each row's load time as ``updated_at``.
    The result has the key's first load time as ``created_at`` and its first ``order`` as ``_arrival``.
    """
    first_seen_exprs = [
        f"min({name(order)}) AS _arrival",
        f"min_by(updated_at, {name(order)}) AS created_at",
    ]
    return get_latest_per_key(
        batch, key, [order], also=first_seen_exprs, keep_hash=True
    ).drop(order)


def upsert(
    target_df: DataFrame, changes: DataFrame, key: Sequence[str], last_id: int
) -> DataFrame:
    """Apply ``changes`` from ``compute_net_changes`` to ``target_df`` and return only the updated and inserted rows.

    Columns in ``changes`` overwrite existing values, even with nulls. Existing rows keep ``id``, ``created_at`` and
    any columns missing from ``changes``; only these and the key are read from the target. New keys get sequential
    ids after ``last_id`` in order of first arrival, so the result does not depend on batch boundaries.

    For a large table, pass only the rows matching the changed keys, from ``NextLoad.rows_for`` or a ``KeyFilter``.
    """
    update_columns = set(changes.columns) - {"created_at"}
    preserved_columns = [
        column for column in target_df.columns if column not in update_columns
    ]
    existing_df = with_key_hash(target_df, key).select(
        "_hash", *key, expr(f"struct({names(preserved_columns)}) AS _old")
    )
    joined_df = stage(changes.join(existing_df, ["_hash", *key], "left"))

    updated_df = joined_df.filter("_old IS NOT NULL").selectExpr(
        "* EXCEPT (_old, created_at)", "_old.*"
    )
    inserted_df = with_row_number(
        joined_df.filter("_old IS NULL").drop("_old"), ["_arrival"], "id", after=last_id
    )
    cast_exprs = (
        f"try_cast({name(column)} AS {dtype}) AS {name(column)}"
        for column, dtype in target_df.dtypes
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True).selectExpr(
        *cast_exprs
    )
