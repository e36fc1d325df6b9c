"""Data profiling: missing values, summary statistics, frequent values and outliers, returned as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.sql import sql_literal, sql_literals, name, summary_rows
from forecourt.operators.outliers import compute_box_statistics
from forecourt.operators.quantiles import compute_quantiles


def get_text_columns(df: DataFrame) -> list[str]:
    return [column for column, dtype in df.dtypes if dtype == "string"]


def summarize_missing_values(
    df: DataFrame, critical_columns: Sequence[str] = ("marque", "modele")
) -> DataFrame:
    """Rank the columns containing nulls or NaN by missing count. Empty strings do not count as missing."""
    column_stats = (
        f"struct(-count_if({name(c)} IS NULL{f' OR isnan({name(c)})' if dtype in ('double', 'float') else ''})"
        f" AS negated, {sql_literal(c)} AS column_name, {c in critical_columns} AS critical)"
        for c, dtype in df.dtypes
    )
    return (
        df.selectExpr(
            "count(*) AS n_rows",
            f"sort_array(array({', '.join(column_stats)})) AS lines",
        )
        .selectExpr("n_rows", "posexplode(lines) AS (index, line)")
        .filter("line.negated < 0")
        .selectExpr(
            "line.column_name",
            "n_rows",
            f"{len(df.columns)} AS n_columns",
            "-line.negated AS n_missing",
            "100 * n_missing / n_rows AS missing_pct",
            "line.critical",
            "index + 1 AS position",
        )
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, min, exact median, max and sample standard deviation per column, including all-null ones."""
    aggregates = [
        "min(value) AS min_value",
        "max(value) AS max_value",
        "stddev_samp(value) AS std_value",
    ]
    stats = compute_quantiles(
        _unpivot_non_null(df, columns, "measure"),
        "value",
        {"median_value": 0.5},
        ["measure"],
        aggregates,
    )
    measures = df.sparkSession.sql(
        f"SELECT explode(array({sql_literals(columns)})) AS measure"
    )
    return measures.join(stats, "measure", "left").selectExpr(
        "measure",
        "coalesce(n, 0) AS n",
        "min_value",
        "median_value",
        "max_value",
        "std_value",
    )


def summarize_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the quartiles, fences and outlier count for each column that has non-null values."""
    return compute_box_statistics(
        _unpivot_non_null(df, columns, "measure"), "value", ["measure"]
    ).selectExpr(
        "measure",
        "n",
        "q1",
        "q3",
        "q3 - q1 AS iqr",
        "lower_fence",
        "upper_fence",
        "n_outliers",
        "100 * n_outliers / n AS outlier_pct",
    )


def find_frequent_values(
    df: DataFrame, top_n: int = 10, n_shards: int = 1024
) -> DataFrame:
    """Return the ``top_n`` most frequent values of every string column, with the column's exact ``n_distinct``.

    Values are ranked within hash shards first, so no single task processes all of a column's values.
    """
    counts = (
        _unpivot_non_null(df, get_text_columns(df))
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS n"))
    )
    shard_window = "PARTITION BY column_name, shard"
    top_per_shard = (
        counts.selectExpr("*", f"pmod(xxhash64(value), {n_shards}) AS shard")
        .selectExpr(
            "*",
            f"row_number() OVER ({shard_window} ORDER BY n DESC, value) AS shard_rank",
            f"count(*) OVER ({shard_window}) AS shard_size",
        )
        .filter(f"shard_rank <= {top_n}")
    )
    return top_per_shard.selectExpr(
        "column_name",
        "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS position",
        "value",
        "n",
        "sum(if(shard_rank = 1, shard_size, 0)) OVER (PARTITION BY column_name) AS n_distinct",
    ).filter(f"position <= {top_n}")


def estimate_cardinality(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct count estimate for each string column.

    The default precision gives a standard error below 1%.
    """
    # Hash the values first, because the sketch ignores empty strings.
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {precision}))"
    row_exprs = (
        f"{sql_literal(c)} AS column_name, count({name(c)}) AS n_values, {estimate_sql.format(name(c))} AS approx_distinct"
        for c in get_text_columns(df)
    )
    return summary_rows(df, row_exprs)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Return the values that account for at least ``1 / inverse_support`` of a string column's non-null values.

    A Misra-Gries sketch selects at most ``2 * inverse_support`` candidates per column, and only those are counted.
    """
    candidates = df.freqItems(list(columns), support=1 / (2 * inverse_support)).first()
    struct_exprs = (
        f"struct({sql_literal(c)} AS column_name, {name(c)} IS NOT NULL AS present, "
        f"if({name(c)} IN ({sql_literals(v or '' for v in column_candidates or [''])}), {name(c)}, NULL) AS value)"
        for c, column_candidates in zip(columns, candidates)
    )
    # Non-candidate values are grouped under null so they still count towards the column's total.
    values = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        "present"
    )
    counts = values.groupBy("column_name", "value").count()
    return counts.selectExpr(
        "column_name",
        "value",
        "count AS approx_count",
        "sum(count) OVER (PARTITION BY column_name) AS n_values",
    ).filter(f"value IS NOT NULL AND {inverse_support} * approx_count >= n_values")


def _unpivot_non_null(
    df: DataFrame, columns: Sequence[str], variable_column: str = "column_name"
) -> DataFrame:
    return df.unpivot([], [name(c) for c in columns], variable_column, "value").filter(
        "value IS NOT NULL"
    )
