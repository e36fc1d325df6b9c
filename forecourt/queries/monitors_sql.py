"""DuckDB reference SQL for the final output of the listing streams in ``queries.monitors``."""

from forecourt.queries import common_sql as sql

MARKET_KPI_STREAM = f"""
    SELECT {sql.brand_key("marque")} AS brand_key, count(*) AS n_ads, count(price) AS n_priced,
           avg(price) AS avg_prix, min(price) AS min_prix, max(price) AS max_prix
    FROM (
        SELECT marque, if(prix_eur BETWEEN 1000 AND 300000, prix_eur, NULL) AS price
        FROM raw_listings WHERE NOT {sql.is_blank("url_annonce")}
        QUALIFY record_id = max(record_id) OVER (PARTITION BY url_annonce)
    )
    GROUP BY ALL
"""

HOURLY_INTAKE_STREAM = rf"""
    SELECT date_trunc('hour', try_cast(scraped_at AS TIMESTAMP)) AS hour_start, count(*) AS n_records,
           count(*) FILTER (try_cast(scraped_at AS TIMESTAMP) < snapshot_date) AS n_late,
           count(*) FILTER ({sql.is_blank("marque")}) AS n_no_brand
    FROM (
        SELECT DISTINCT * EXCLUDE (record_id)
            REPLACE (nullif(prix_eur, 'nan') AS prix_eur, nullif(kilometrage_km, 'nan') AS kilometrage_km)
        FROM raw_listings
    )
    WHERE regexp_full_match(scraped_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
    GROUP BY hour_start HAVING hour_start IS NOT NULL
"""

PRICE_DROP_STREAM = f"""
    SELECT record_id, url_annonce, snapshot_date,
           lag(prix_eur) OVER (PARTITION BY url_annonce ORDER BY snapshot_date, record_id) AS previous_prix,
           prix_eur, (1 - prix_eur / previous_prix) * 100 AS drop_pct
    FROM raw_listings WHERE prix_eur BETWEEN 1000 AND 300000 AND NOT {sql.is_blank("url_annonce")}
    QUALIFY 20 * prix_eur <= 19 * previous_prix
"""
