"""Skew-tolerant joins from a large DataFrame to a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from forecourt.functions.sql import name, names
from forecourt.runtime import (
    can_broadcast,
    stage_for_size_estimate,
    sample_rows,
    shuffle_partitions,
    stage,
)

# Hot keys are detected by sampling this many rows per shuffle partition. They get several salts for each
# partition they would fill, since salts are hashed to partitions and some collide.
SAMPLES_PER_PARTITION = 50
SAMPLES_PER_SALT = 5


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df`` on ``join_keys`` and the optional SQL condition ``where``.

    A lookup table measured to be small is broadcast. Otherwise a shuffle join is used, with each hot key
    salted in proportion to its share of ``df``. Detecting hot keys takes an extra pass over ``df``. If that
    is expensive to compute, pass a DataFrame with a similar key distribution as ``keys_like``.
    """
    lookup_df = stage_for_size_estimate(lookup_df)
    if can_broadcast(lookup_df):
        return join_on(df, broadcast(lookup_df), join_keys, how, where, nulls_match)

    hot_keys = _find_hot_keys(df if keys_like is None else keys_like, join_keys)
    if not hot_keys:
        return join_on(df, lookup_df, join_keys, how, where, nulls_match)

    map_entries = ", ".join(f"{key_hash}L, {n_salts}" for key_hash, n_salts in hot_keys)
    n_salts = (
        f"coalesce(try_element_at(map({map_entries}), {key_hash_sql(join_keys)}), 1)"
    )
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    # Identical rows get the same salt, which is why callers include an id column.
    hashable_columns = [column for column, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(xxhash64({names(hashable_columns)}), {n_salts})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0L, {n_salts} - 1))")
    )
    return join_on(
        salted_df, replicated_df, [*join_keys, "_salt"], how, where, nulls_match
    ).drop("_salt")


def join_group_statistics(
    df: DataFrame, statistics: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Eagerly compute ``statistics`` and left join them to ``df`` on ``group_columns``.

    Without ``group_columns``, ``statistics`` must have at most one row, whose values are added as literals.
    """
    if group_columns:
        return lookup_join(df, stage(statistics), group_columns, nulls_match=True)
    stats_rows = statistics.collect()
    return df.withColumns(
        {
            field.name: lit(stats_rows[0][field.name] if stats_rows else None).cast(
                field.dataType
            )
            for field in statistics.schema
        }
    )


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    where: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``join_keys``, keeping only the left key columns, in their original positions."""
    right_aliases = {column: f"_table_{column}" for column in join_keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{name(left_key)} {equality_op} {name(right_key)}"
        for left_key, right_key in right_aliases.items()
    ]
    if where:
        conditions.append(f"({where})")
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def key_hash_sql(columns: Sequence[str]) -> str:
    """Return SQL that hashes the columns as strings, so equal INT and BIGINT values get the same hash."""
    return f"xxhash64({', '.join(f'string({name(column)})' for column in columns)})"


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that fills over half a shuffle partition, most frequent first."""
    sample_size = SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample_df = sample_rows(
        df.selectExpr(f"{key_hash_sql(join_keys)} AS key_hash"), sample_size
    )
    # Safe to collect: there are at most two hot keys per partition.
    hot_keys = (
        sample_df.groupBy("key_hash")
        .count()
        .filter(f"2 * count > {SAMPLES_PER_PARTITION}")
        .collect()
    )
    return [
        (key_hash, n_samples // SAMPLES_PER_SALT)
        for key_hash, n_samples in sorted(hot_keys, key=lambda row: -row["count"])
    ]
