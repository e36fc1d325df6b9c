"""Helpers for building Spark SQL expressions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, transform, try_element_at


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    return ", ".join(map(name, columns))


def sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``${...}`` to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def sql_literals(texts: Iterable[str]) -> str:
    return ", ".join(map(sql_literal, texts))


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a constant mapping, returning null if the key is missing."""
    entries = sql_literals(part for entry in mapping.items() for part in entry)
    return try_element_at(F.expr(f"map({entries})"), text)


def constant_by_group(
    group_expr: str, constants: Mapping[str, float], default: float
) -> str:
    """Build SQL that looks up the string expression ``group_expr`` in ``constants``, falling back to ``default``."""
    entries = ", ".join(
        f"{sql_literal(key)}, double('{value!r}')" for key, value in constants.items()
    )
    fallback = f"double('{default!r}')"
    return (
        f"coalesce(try_element_at(map({entries}), {group_expr}), {fallback})"
        if constants
        else fallback
    )


def row_hash(exprs: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of SQL expressions. Spark's hash skips nulls, so null indicators are hashed too."""
    return F.expr(
        f"xxhash64({seed}, {', '.join(f'{expr} IS NULL, {expr}' for expr in exprs)})"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return get(transform(array(value), func), 0)


def summary_rows(df: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """Aggregate all of ``df`` in a single pass, returning one row per SQL select list of aggregates."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"array({structs}) AS lines").selectExpr("inline(lines)")
