"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.market``."""

from forecourt.queries import common_sql as sql

DEPRECIATION_BY_FUEL = f"""
    WITH RECURSIVE {sql.listing_validation_ctes()}, {sql.linkage_ctes("clean")},
    batch AS (
        SELECT left(url_annonce, 500) AS url, link_id, annee, prix_eur::VARCHAR::DECIMAL(10,2) AS prix_eur
        FROM linked WHERE NOT {sql.is_blank("url_annonce")}
        QUALIFY record_id = max(record_id) OVER (PARTITION BY url)
    ),
    merged AS (
        SELECT id, catalog_id, annee, prix_eur FROM stored_listings ANTI JOIN batch ON url = url_annonce
        UNION ALL SELECT NULL, link_id, annee, prix_eur FROM batch
    ),
    {sql.losses("merged")}
    SELECT {sql.fuel_key("carburant")} AS fuel_key, count(*) AS n, avg(decote_pct) AS avg_decote_pct,
           median(decote_pct) AS median_decote_pct, avg(prix_eur) AS avg_prix, avg(prix_neuf_eur) AS avg_prix_neuf
    FROM losses GROUP BY ALL
"""

LISTING_DEPRECIATION = f"WITH {sql.losses()} SELECT id, catalog_id, prix_eur, prix_neuf_eur, decote_pct FROM losses"

DEPRECIATION_BY_MODEL_YEAR = f"""
    WITH {sql.losses()},
    years AS (
        SELECT {sql.label("marque")} AS marque, {sql.label("modele")} AS modele, annee, count(*) AS n,
               avg(decote_pct) AS avg_decote_pct, median(prix_eur) AS median_prix
        FROM losses WHERE annee BETWEEN 2005 AND 2026 GROUP BY ALL HAVING n >= 5
    )
    SELECT *, (avg_decote_pct - lead(avg_decote_pct) OVER model) / (lead(annee) OVER model - annee) AS points_per_year
    FROM years WINDOW model AS (PARTITION BY marque, modele ORDER BY annee)
"""

_BACKFITTING_CTES = ", ".join(f"""sweep_{iteration + 1} AS (
        SELECT catalog_id, annee, y, avg(y - vehicle_effect) OVER (PARTITION BY annee) AS effect
        FROM (SELECT *, avg(y - effect) OVER (PARTITION BY catalog_id) AS vehicle_effect FROM sweep_{iteration})
    )""" for iteration in range(10))

MIX_ADJUSTED_PRICE_CURVE = f"""
    WITH sweep_0 AS (
        SELECT catalog_id, annee, ln(prix_eur::DOUBLE) AS y, 0::DOUBLE AS effect FROM stored_listings
        WHERE catalog_id IS NOT NULL AND prix_eur > 0 AND annee BETWEEN 2005 AND 2026
        QUALIFY count(*) OVER (PARTITION BY annee) >= 5
    ),
    {_BACKFITTING_CTES}
    SELECT annee, n, 100 * exp(mean_y - first(mean_y) OVER latest) AS raw_index,
           100 * exp(effect - first(effect) OVER latest) AS adjusted_index
    FROM (SELECT annee, count(*) AS n, avg(y) AS mean_y, avg(effect) AS effect FROM sweep_10 GROUP BY annee)
    WINDOW latest AS (ORDER BY annee DESC)
"""

ENRICHED_LISTINGS = (
    f"WITH {sql.ENRICHED_CTE} SELECT * EXCLUDE (url_annonce) FROM enriched"
)

PRICE_VS_CO2 = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT id, upper(marque) AS marque_upper, modele, annee, kilometrage_km, prix_eur, co2_catalog,
           greatest(coalesce(puissance_catalog, 100), 30) AS puissance_kw
    FROM enriched WHERE prix_eur IS NOT NULL AND co2_catalog IS NOT NULL
"""

PRICE_VS_MILEAGE = """
    SELECT id, kilometrage_km::DOUBLE AS kilometrage_km, prix_eur::DOUBLE AS prix_eur, carburant, marque, modele, annee
    FROM stored_listings WHERE prix_eur IS NOT NULL AND kilometrage_km IS NOT NULL
"""

PRICE_BY_YEAR = f"""
    WITH {sql.ENRICHED_CTE}, priced AS (SELECT * FROM enriched WHERE prix_eur IS NOT NULL AND annee BETWEEN 2005 AND 2026)
    SELECT annee, count(*) AS n, avg(prix_eur) AS prix_moyen, median(prix_eur) AS prix_median,
           (SELECT avg(prix_neuf_catalog) FROM priced HAVING avg(prix_neuf_catalog) > 0) AS prix_neuf_moyen
    FROM priced GROUP BY annee HAVING n >= 5
"""

PRICE_TRENDS_BY_FUEL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT {sql.fuel_key("carburant")} AS fuel_key, driver, count(*) AS n,
           if(count(DISTINCT x) > 1, regr_slope(prix_eur, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(prix_eur, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT prix_eur) > 1, corr(prix_eur, x), NULL) AS correlation
    FROM enriched UNPIVOT (x FOR driver IN (kilometrage_km, co2_catalog))
    WHERE prix_eur IS NOT NULL GROUP BY ALL HAVING n >= 5
"""

COMPARABLE_PRICE_RANGES = """
    SELECT id, prix_eur, km_band, count(*) OVER peers AS n_comparables,
           if(n_comparables >= 5, quantile_cont(prix_eur, 0.25) OVER peers, NULL) AS price_low,
           if(n_comparables >= 5, median(prix_eur) OVER peers, NULL) AS price_mid,
           if(n_comparables >= 5, quantile_cont(prix_eur, 0.75) OVER peers, NULL) AS price_high,
           CASE WHEN n_comparables < 5 THEN 'unknown' WHEN prix_eur < price_low THEN 'below'
                WHEN prix_eur > price_high THEN 'above' ELSE 'within' END AS verdict
    FROM (
        SELECT id, catalog_id, annee, prix_eur::DOUBLE AS prix_eur, floor(kilometrage_km / 20000)::BIGINT AS km_band
        FROM stored_listings
    )
    WHERE catalog_id IS NOT NULL AND annee IS NOT NULL AND prix_eur IS NOT NULL AND km_band IS NOT NULL
    WINDOW peers AS (PARTITION BY catalog_id, annee, km_band)
"""

MARKET_SUMMARY = """
    SELECT *
    FROM (SELECT count(*) AS n_catalog, avg(co2_g_km) AS avg_co2, avg(prix_neuf_eur) AS avg_prix_neuf
          FROM stored_catalog),
         (SELECT count(*) AS n_listings, avg(prix_eur) AS avg_prix, avg(kilometrage_km) AS avg_km FROM stored_listings)
"""

TOP_BRANDS_BY_LISTINGS = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, marque NULLS LAST))::INT AS position, marque, count(*) AS n,
           avg(prix_eur) AS avg_prix
    FROM stored_listings GROUP BY marque QUALIFY position <= 5
"""

BEST_BUY_FRONTIER = f"""
    WITH offers AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY brand_key) AS n_offers
        FROM (
            SELECT l.id, {sql.brand_key("c.marque")} AS brand_key, catalog_id, prix_eur::DOUBLE AS prix_eur,
                   co2_g_km::DOUBLE AS co2_catalog, kilometrage_km::DOUBLE AS kilometrage_km, annee
            FROM stored_listings l JOIN stored_catalog c ON c.id = catalog_id
            WHERE prix_eur > 0 AND kilometrage_km >= 0 AND annee IS NOT NULL AND co2_g_km IS NOT NULL
        )
    )
    SELECT * FROM offers o
    WHERE NOT EXISTS (
        SELECT 1 FROM offers b
        WHERE b.brand_key = o.brand_key AND b.prix_eur <= o.prix_eur AND b.co2_catalog <= o.co2_catalog
          AND b.kilometrage_km <= o.kilometrage_km AND b.annee >= o.annee
          AND [b.prix_eur, b.co2_catalog, b.kilometrage_km, b.annee]
              != [o.prix_eur, o.co2_catalog, o.kilometrage_km, o.annee]
    )
"""

_TOKENIZE_TEMPLATE = r"list_distinct(regexp_extract_all(strip_accents(lower(coalesce({}, ''))), '(?:(?:[0-9]\.)*[0-9]|[a-z])+'))"

TRIM_DEPRECIATION = f"""
    WITH RECURSIVE {sql.listing_validation_ctes()}, {sql.linkage_ctes("clean")}, {sql.PARSED_CATALOG_CTES},
    titles AS MATERIALIZED (SELECT record_id, link_id, prix_eur, {_TOKENIZE_TEMPLATE.format("nom_complet")} AS title FROM linked),
    trims AS MATERIALIZED (
        SELECT c.id AS link_id, p.record_id AS trim_record_id, p.version AS trim_version,
               p.prix_neuf_eur AS trim_prix_neuf,
               {_TOKENIZE_TEMPLATE.format("p.version")} AS words, {_TOKENIZE_TEMPLATE.format("marque || ' ' || modele")} AS name
        FROM parsed p JOIN stored_catalog c USING (marque, modele, carburant) WHERE p.prix_neuf_eur > 0
    ),
    winners AS (
        SELECT record_id, trim_record_id, trim_version, trim_prix_neuf,
               len(list_filter(list_intersect(title, words), lambda w: NOT list_contains(name, w)))
               / greatest(len(list_filter(list_distinct(title || words), lambda w: NOT list_contains(name, w))), 1)
               AS trim_score
        FROM titles JOIN trims USING (link_id) WHERE trim_score > 0
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY trim_score DESC, trim_record_id DESC) = 1
    )
    SELECT record_id, link_id AS catalog_id, trim_record_id, trim_version, trim_score, trim_prix_neuf,
           if(prix_eur > 0 AND prix_eur < trim_prix_neuf AND 20 * prix_eur >= trim_prix_neuf,
              (1 - prix_eur / trim_prix_neuf) * 100, NULL) AS decote_pct
    FROM titles LEFT JOIN winners USING (record_id)
"""
