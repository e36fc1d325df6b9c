"""DuckDB reference SQL for ``queries.links``. It scores every candidate, with no pruning."""

from forecourt.queries import common_sql as sql

_CLEAN_LINKED_CTES = f"{sql.listing_validation_ctes()}, {sql.linkage_ctes('clean')}"


def _distinct_models_sql(table: str) -> str:
    return f"(SELECT DISTINCT {sql.brand_key('marque')} AS brand_key, {sql.model_key('modele')} AS model FROM {table})"


MODEL_SIMILARITY = f"""
    WITH RECURSIVE by_brand AS (
        SELECT brand_key, l.model AS a, c.model AS b
        FROM {_distinct_models_sql("raw_listings")} l JOIN {_distinct_models_sql("stored_catalog")} c USING (brand_key) WHERE brand_key != ''
    ),
    pairs AS (SELECT DISTINCT a, b FROM by_brand),
    {sql.similarity_ctes("pairs")}
    SELECT brand_key, a AS listing_model, b AS catalog_model, score FROM by_brand JOIN pairs_scored USING (a, b)
"""

BRAND_MATCH = f"""
    WITH RECURSIVE {sql.linkage_ctes("raw_listings")}
    SELECT brand_key, catalog_brand, brand_score, count(*) AS n_listings FROM linked GROUP BY ALL
"""

LISTING_LINK = f"""
    WITH RECURSIVE {sql.linkage_ctes("raw_listings")}
    SELECT record_id, link_id AS catalog_id, link_score AS match_score FROM linked
"""

LINK_REPORT = f"""
    WITH RECURSIVE {_CLEAN_LINKED_CTES}
    SELECT count(*) AS n_total, count(link_id) AS n_matched, n_total - n_matched AS n_orphan,
           count(link_id) FILTER (model_key = '') AS n_brand_only,
           if(n_total = 0, 0, 100 * n_matched / n_total) AS matched_pct,
           if(n_total = 0, 0, 100 * n_orphan / n_total) AS orphan_pct,
           avg(link_score) FILTER (link_id IS NOT NULL) AS avg_match_score
    FROM linked
"""

LINK_THRESHOLD_SWEEP = f"""
    WITH RECURSIVE {_CLEAN_LINKED_CTES}
    SELECT threshold, count(link_id) AS n_linked,
           coalesce(100 * count(link_id) / nullif((SELECT count(*) FROM clean), 0), 0) AS linked_pct,
           count(*) FILTER (link_score < 1) AS n_inexact, count(DISTINCT link_id) AS n_vehicles
    FROM (SELECT unnest([0.72, 0.75, 0.80, 0.85, 0.90, 0.95, 1.00])::DECIMAL(3,2) AS threshold)
    LEFT JOIN linked ON link_id IS NOT NULL AND link_score >= threshold
    GROUP BY threshold
"""

ORPHAN_MODELS = f"""
    WITH RECURSIVE {_CLEAN_LINKED_CTES}
    SELECT brand_key, model_key, fuel_key,
           CASE WHEN catalog_brand IS NULL THEN 'brand' WHEN best_id IS NULL THEN 'fuel' ELSE 'model' END AS reason,
           link_score AS match_score, count(*) AS n_listings
    FROM linked WHERE link_id IS NULL GROUP BY ALL
"""

STORED_LISTING_RELINK = f"""
    WITH RECURSIVE {sql.linkage_ctes("stored_listings")}
    SELECT id, l.catalog_id AS old_catalog_id, link_id AS catalog_id, link_score AS match_score,
           l.catalog_id IS NOT NULL AND l.catalog_id NOT IN (SELECT id FROM stored_catalog) AS was_dangling,
           CASE WHEN l.catalog_id IS NOT DISTINCT FROM link_id THEN 'same'
                WHEN l.catalog_id IS NULL THEN 'gained'
                WHEN link_id IS NULL THEN 'lost'
                ELSE 'moved'
           END AS outcome
    FROM linked l
"""
