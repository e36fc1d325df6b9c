"""DuckDB reference queries for ``queries.catalog``."""

from forecourt.queries.common_sql import PARSED_CATALOG_CTES, is_blank
from forecourt.rules import MEASURES, TEXT_MEASURES


def _flag_name_sql(column: str) -> str:
    underscored = rf"regexp_replace(lower(coalesce({column}, 'INCONNU')), '[\s\pZ/()°%.-]+', '_', 'g')"
    sanitized = f"regexp_replace(regexp_replace({underscored}, '[^a-z0-9_]', '', 'g'), '_+', '_', 'g')"
    return f"'{column}_' || coalesce(nullif(trim({sanitized}, '_'), ''), 'col_unknown')"


def _impute_sql(source: str, window_spec: str, count_column: str) -> str:
    imputed_exprs = ", ".join(
        f"coalesce({m}, median({m}) OVER w) AS {m}" for m in MEASURES
    )
    count_expr = " + ".join(
        f"(t.{m} IS NULL AND count(t.{m}) OVER w > 0)::INT" for m in MEASURES
    )
    return f"SELECT * REPLACE ({imputed_exprs}), {count_expr} AS {count_column} FROM {source} t WINDOW w AS ({window_spec})"


def _fence_step_ctes(step: int, measure: str) -> str:
    return f"""
        fences_{step} AS MATERIALIZED (
            SELECT {step} AS step_no, '{measure}' AS measure, count(*) AS n_in,
                   quantile_cont({measure}, 0.25) AS q1, quantile_cont({measure}, 0.75) AS q3,
                   q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
            FROM kept_{step - 1}
        ),
        kept_{step} AS MATERIALIZED (
            SELECT k.* FROM kept_{step - 1} k, fences_{step}
            WHERE {measure} IS NULL OR {measure} BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
        )
    """


_IMPUTED_CTES = f"""
    {PARSED_CATALOG_CTES},
    by_model AS ({_impute_sql("parsed", "PARTITION BY marque, modele", "n_group_filled")}),
    kept_0 AS MATERIALIZED ({_impute_sql("by_model", "", "n_global_filled")})
"""
_TEXT_COLUMNS = (
    "marque",
    "modele",
    "version",
    "carburant",
    "boite_vitesses",
    "carrosserie",
    *TEXT_MEASURES,
)
_CLEANED_CTES = f"""
    {_IMPUTED_CTES},
    {", ".join(_fence_step_ctes(step, measure) for step, measure in enumerate(MEASURES, start=1))},
    survivors AS (
        SELECT * EXCLUDE (n_group_filled, n_global_filled) FROM kept_14 WHERE co2_g_km IS NULL OR co2_g_km <= 500
    ),
    judged AS (
        SELECT *, CASE WHEN carburant IS NULL THEN 'no fuel'
                       WHEN greatest({", ".join(f"length({column})" for column in _TEXT_COLUMNS)}) > 255 THEN 'text too long'
                       WHEN round(greatest({", ".join(f"abs({m})" for m in MEASURES)}), 4) >= 1e8
                       THEN 'measure too large'
                  END AS rejection_reason
        FROM survivors
    )
"""

CATALOG_PARSE = f"WITH {PARSED_CATALOG_CTES} SELECT * FROM parsed"

CATALOG_MEDIAN_IMPUTE = f"""
    WITH {_IMPUTED_CTES}
    SELECT record_id, marque, modele, {", ".join(MEASURES)}, n_group_filled, n_global_filled FROM kept_0
"""

CATALOG_OUTLIER_FENCES = f"WITH {_CLEANED_CTES} " + " UNION ALL ".join(
    f"SELECT *, n_in - (SELECT count(*) FROM kept_{step}) AS n_removed FROM fences_{step}"
    for step in range(1, 15)
)

CATALOG_ONE_HOT = f"""
    WITH {PARSED_CATALOG_CTES},
    flagged AS (SELECT record_id, [{_flag_name_sql("carburant")}, {_flag_name_sql("boite_vitesses")}] AS own FROM parsed)
    SELECT record_id, flag_name, list_contains(own, flag_name)::SMALLINT AS flag_value
    FROM flagged, (SELECT DISTINCT unnest(own) AS flag_name FROM flagged)
"""

CATALOG_TRANSFORM = f"""
    WITH {_CLEANED_CTES}
    SELECT *, {_flag_name_sql("carburant")} AS fuel_flag, {_flag_name_sql("boite_vitesses")} AS gearbox_flag, 'CATALOG' AS source
    FROM survivors
"""

CATALOG_QUALITY_FUNNEL = f"""
    WITH {_CLEANED_CTES},
    accepted AS (SELECT marque, modele, carburant FROM judged WHERE rejection_reason IS NULL),
    remaining(step_no, rule_name, n_out) AS (
        SELECT 0, '', count(*) FROM raw_catalog
        UNION ALL SELECT 1, 'duplicate', count(*) FROM distinct_records
        UNION ALL SELECT 2, 'blank_marque', count(*) FROM distinct_records WHERE NOT {is_blank("marque")}
        UNION ALL SELECT 3, 'blank_modele', count(*) FROM parsed
        UNION ALL SELECT 4, 'impute', count(*) FROM kept_0
        UNION ALL SELECT 5, 'iqr', count(*) FROM kept_14
        UNION ALL SELECT 6, 'co2_cap', count(*) FROM survivors
        UNION ALL SELECT 7, 'load_reject', count(*) FROM accepted
        UNION ALL SELECT 8, 'superseded', count(*) FROM (SELECT DISTINCT * FROM accepted)
    )
    SELECT step_no, rule_name, lag(n_out) OVER (ORDER BY step_no) AS n_in, n_in - n_out AS n_removed, n_out,
           if(step_no = 4, (SELECT coalesce(sum(n_group_filled + n_global_filled), 0) FROM kept_0), 0)::BIGINT
               AS n_imputed
    FROM remaining QUALIFY step_no > 0
"""

CATALOG_LOAD_REJECTS = f"""
    WITH {_CLEANED_CTES}
    SELECT record_id, marque, modele, carburant, version, rejection_reason
    FROM judged WHERE rejection_reason IS NOT NULL
"""

CATALOG_INSERT_IGNORE = f"""
    WITH {PARSED_CATALOG_CTES}
    SELECT marque, modele, carburant, record_id, version, boite_vitesses, co2_g_km, puissance_kw, prix_neuf_eur
    FROM parsed ANTI JOIN stored_catalog USING (marque, modele, carburant)
    WHERE carburant IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY marque, modele, carburant)
    UNION ALL
    SELECT marque, modele, carburant, NULL, version, boite_vitesses, co2_g_km, puissance_kw, prix_neuf_eur
    FROM stored_catalog
"""
