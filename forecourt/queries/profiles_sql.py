"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.profiles``."""

from forecourt.queries.common_sql import PARSED_CATALOG_CTES, box_statistics_cte
from forecourt.rules import MEASURES


def _missing_counts_sql(table_name: str, relation: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, column_name, count(*) AS n_rows, (count(*) OVER ())::INT AS n_columns,
               count(*) - count(value) AS n_missing
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        GROUP BY column_name
    """


_LISTINGS_NAN_AS_NULL = """(
    SELECT * REPLACE (nullif(prix_eur, 'nan') AS prix_eur, nullif(kilometrage_km, 'nan') AS kilometrage_km)
    FROM raw_listings
)"""

PROFILE_NULLS = f"""
    SELECT *, 100 * n_missing / n_rows AS missing_pct, column_name IN ('marque', 'modele') AS critical,
           (row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name))::INT AS position
    FROM ({_missing_counts_sql("raw_catalog", "raw_catalog")} UNION ALL {_missing_counts_sql("raw_listings", _LISTINGS_NAN_AS_NULL)})
    WHERE n_missing > 0
"""

PROFILE_NUMERIC = f"WITH {PARSED_CATALOG_CTES} " + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count({measure}) AS n, min({measure}) AS min_value, median({measure}) AS median_value,
               max({measure}) AS max_value, stddev_samp({measure}) AS std_value
        FROM parsed"""
    for measure in MEASURES
)

PROFILE_TEXT_VALUES = """
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INT AS position,
           value, n, count(*) OVER (PARTITION BY column_name) AS n_distinct
    FROM (
        SELECT column_name, value, count(*) AS n
        FROM raw_catalog UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, snapshot_date))))
        GROUP BY ALL
    )
    QUALIFY position <= 10
"""

PROFILE_OUTLIERS = f"""
    WITH {PARSED_CATALOG_CTES},
    {box_statistics_cte("SELECT 'co2_g_km', co2_g_km FROM parsed UNION ALL SELECT 'puissance_kw', puissance_kw FROM parsed")}
    SELECT grp AS measure, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence,
           n_outliers, 100 * n_outliers / n AS outlier_pct
    FROM box
"""
