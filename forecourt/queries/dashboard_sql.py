"""DuckDB reference queries for ``queries.dashboard``."""

from forecourt.queries import common_sql as sql

_SELECTION_PREDICATE = """
    upper(marque) IN ('RENAULT', 'PEUGEOT', 'CITROEN', 'VOLKSWAGEN', 'BMW')
    AND upper(carburant) IN ('ESSENCE', 'DIESEL', 'GAZOLE')
"""
_CATALOG_NUMERIC_CASTS = ", ".join(
    f"{measure}::DOUBLE AS {measure}"
    for measure in (
        "co2_g_km",
        "puissance_kw",
        "puissance_fiscale",
        "conso_mixte_min_l100",
        "prix_neuf_eur",
    )
)
_FUEL_BRAND_MIX_CTE = f"""
    mix AS (
        SELECT *, n / sum(n) OVER (PARTITION BY carburant) AS pct_in_carb
        FROM (
            SELECT if(co2_g_km < 5, 'ZERO EMISSION', {sql.label("carburant")}) AS carburant,
                   {sql.label("marque")} AS marque, count(*) AS n, avg(co2_g_km) AS co2_moyen
            FROM stored_catalog WHERE co2_g_km IS NOT NULL GROUP BY ALL
        )
    )
"""
_FUEL_CLASS_CTE = f"""
    classed AS (
        SELECT co2_g_km::DOUBLE AS co2, {sql.label("carburant")} AS fuel,
               CASE WHEN fuel LIKE '%ELEC%' AND fuel NOT LIKE '%ESS%' AND fuel NOT LIKE '%GAZ%' THEN 6
                    WHEN fuel LIKE '%ESS+ELEC%' OR fuel LIKE '%ESS ELEC%' THEN 4
                    WHEN fuel LIKE '%GAZ+ELEC%' OR fuel LIKE '%GAZ ELEC%' THEN 3
                    WHEN fuel IN ('ESSENCE', 'SUPER', 'SP95', 'SP98') THEN 2
                    WHEN fuel IN ('GAZOLE', 'DIESEL', 'GASOIL') THEN 1
                    WHEN fuel IN ('GPL', 'GNV') THEN 5
               END AS place,
               ['DIESEL', 'ESSENCE', 'HYBRIDE DIESEL', 'HYBRIDE ESSENCE', 'GPL/GNV', 'ELECTRIQUE'][place] AS fuel_class
        FROM stored_catalog WHERE co2_g_km IS NOT NULL
    )
"""


def _rounded_mean_sql(total: str, count_expr: str, scale: int) -> str:
    return f"round_even((sum({total}) * {10**scale})::DOUBLE / nullif(count({count_expr}), 0), 0) / {10**scale}"


DASHBOARD_KPIS = f"""
    WITH {sql.losses()}
    SELECT *
    FROM (SELECT count(*) AS n_catalog, {_rounded_mean_sql("co2_g_km", "co2_g_km", 1)} AS avg_co2 FROM stored_catalog),
         (SELECT count(*) AS n_listings, count(catalog_id) AS n_matched,
                 coalesce({_rounded_mean_sql("prix_eur", "prix_eur", 0)}, 0) AS avg_prix
          FROM stored_listings),
         (SELECT coalesce({_rounded_mean_sql("match_score", "*", 3)}, 0) AS avg_match_score
          FROM stored_listings WHERE catalog_id IS NOT NULL),
         (SELECT {_rounded_mean_sql("decote_pct", "*", 1)} AS avg_decote_pct FROM losses)
"""

FACET_VALUES = """
    SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS position
    FROM (
        SELECT DISTINCT facet, upper(text) AS value
        FROM (SELECT marque, carburant FROM stored_catalog UNION ALL SELECT marque, carburant FROM stored_listings)
        UNPIVOT (text FOR facet IN (marque, carburant))
    )
"""

FACET_BOUNDS = """
    SELECT *
    FROM (
        SELECT 'prix_eur' AS facet, trunc(min(prix_eur))::BIGINT AS min_value, trunc(max(prix_eur))::BIGINT AS max_value
        FROM stored_listings
        UNION ALL SELECT 'annee', min(annee), max(annee) FROM stored_listings
    )
    WHERE min_value < max_value
"""

MARKET_FACET_CUBE = f"""
    WITH {sql.losses()}
    SELECT grouping(marque, carburant, annee)::INT AS rolled_up, marque, carburant, annee, count(*) AS n,
           count(catalog_id) AS n_matched, avg(prix_eur) AS avg_prix, avg(kilometrage_km) AS avg_km,
           avg(decote_pct) AS avg_decote_pct
    FROM (SELECT * REPLACE (upper(marque) AS marque, upper(carburant) AS carburant) FROM stored_listings)
    LEFT JOIN (SELECT id, decote_pct FROM losses) USING (id)
    GROUP BY CUBE (marque, carburant, annee) HAVING n > 0
"""

LISTING_PREVIEW = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT (row_number() OVER (ORDER BY prix_eur DESC NULLS LAST, url_annonce))::INT AS position,
           count(*) OVER () AS total_rows, marque, modele, version, annee, prix_eur, kilometrage_km, carburant,
           match_score, co2_catalog, prix_neuf_catalog, source
    FROM enriched QUALIFY position <= 500
"""

CATALOG_PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY marque, modele, id))::INT AS position, count(*) OVER () AS total_rows,
           marque, modele, carburant, boite_vitesses, {_CATALOG_NUMERIC_CASTS}
    FROM stored_catalog QUALIFY position <= 500
"""

FUEL_BRAND_MIX = f"WITH {_FUEL_BRAND_MIX_CTE} SELECT * FROM mix"

FUEL_BRAND_ROLLUP = f"""
    WITH {_FUEL_BRAND_MIX_CTE},
    leaves AS (
        SELECT 'brand' AS kind, carburant, marque, n, co2_moyen FROM mix WHERE pct_in_carb >= 0.05
        UNION ALL
        SELECT 'other', carburant, 'AUTRES', sum(n), avg(co2_moyen) FROM mix WHERE pct_in_carb < 0.05 GROUP BY carburant
    )
    SELECT * REPLACE (n::BIGINT AS n), 100 * n / (SELECT sum(n) FROM mix) AS pct_global
    FROM (
        SELECT * FROM leaves
        UNION ALL SELECT 'fuel', carburant, '', sum(n), sum(n * co2_moyen) / sum(n) FROM leaves GROUP BY carburant
    )
"""

CO2_BY_FUEL_CLASS = f"""
    WITH {_FUEL_CLASS_CTE}
    SELECT fuel_class, place AS position, count(*) AS n, avg(if(place = 6, 0, co2)) AS co2_mean,
           median(if(place = 6, 0, co2)) AS co2_median
    FROM classed WHERE place IS NOT NULL GROUP BY ALL
"""

CO2_BOX_STATS = f"""
    WITH {_FUEL_CLASS_CTE}, {sql.box_statistics_cte("SELECT fuel_class, co2 FROM classed WHERE place <= 5")}
    SELECT * RENAME (grp AS fuel_class) FROM box
"""

NEW_PRICE_BOX_STATS = f"""
    WITH {sql.box_statistics_cte(f"SELECT {sql.label('carburant')}, prix_neuf_eur::DOUBLE FROM stored_catalog")}
    SELECT * EXCLUDE (n_above_target) RENAME (grp AS carburant) FROM box
"""

TOP_BRANDS_BY_CO2 = f"""
    SELECT marque, (row_number() OVER (ORDER BY co2_moyen, marque))::INT AS position, n, co2_moyen,
           (co2_moyen - min(co2_moyen) OVER ()) / (max(co2_moyen) OVER () - min(co2_moyen) OVER () + 1e-9) AS co2_scaled
    FROM (
        SELECT {sql.label("marque")} AS marque, count(*) AS n, avg(co2_g_km) AS co2_moyen
        FROM stored_catalog WHERE co2_g_km IS NOT NULL GROUP BY ALL HAVING n >= 5 ORDER BY 3 DESC, 1 LIMIT 15
    )
"""

LISTING_CSV_EXPORT = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT marque, nullif(modele, '') AS modele, nullif(version, '') AS version, annee, prix_eur, kilometrage_km,
           carburant, match_score, co2_catalog, prix_neuf_catalog, nullif(source, '') AS source
    FROM enriched
    WHERE {_SELECTION_PREDICATE}
      AND coalesce(prix_eur BETWEEN 5000 AND 40000, true) AND coalesce(annee BETWEEN 2012 AND 2024, true)
"""

CATALOG_CSV_EXPORT = f"""
    SELECT marque, nullif(modele, '') AS modele, carburant, nullif(boite_vitesses, '') AS boite_vitesses,
           {_CATALOG_NUMERIC_CASTS}
    FROM stored_catalog WHERE {_SELECTION_PREDICATE}
"""

LISTING_DATABASE_PUBLISH = """
    SELECT url_annonce, * EXCLUDE (url_annonce) FROM stored_listings
    WHERE length(url_annonce) <= 500 AND coalesce(length(version), 0) <= 200 AND coalesce(length(carburant), 0) <= 50
      AND greatest(length(marque), length(modele), length(source), 0) <= 100
"""
