"""DuckDB reference SQL for ``queries.listings``."""

from forecourt.queries import common_sql as sql
from forecourt.rules import TITLE_BRANDS

_LISTING_CATALOG_UNION = """(
    SELECT 'listing' AS origin, record_id AS row_id, marque, modele, carburant FROM raw_listings
    UNION ALL SELECT 'catalog', id, marque, modele, carburant FROM stored_catalog
)"""

LEGACY_LISTING_PARSE = rf"""
    WITH bare AS (
        SELECT record_id, annee, regexp_replace({sql.remove_whitespace("prix_brut")}, '[€$£]', '', 'g') AS p,
               regexp_replace(kilometrage, '[^0-9,.]', '', 'g') AS k
        FROM legacy_listings
    ),
    plain AS (
        SELECT record_id, annee AS year_text,
               CASE WHEN contains(p, '.') AND contains(p, ',') THEN replace(replace(p, '.', ''), ',', '.')
                    WHEN regexp_full_match(p, '[^.,]*[.,][^.,]{{3}}') THEN regexp_replace(p, '[.,]', '')
                    ELSE replace(p, ',', '.')
               END AS price,
               replace(if(contains(k, '.') AND length(string_split(k, '.')[-1]) = 3, replace(k, '.', ''), k), ',', '')
                   AS mileage
        FROM bare
    )
    SELECT record_id, if({sql.decimal("price")} > 0, {sql.decimal("price")}, NULL) AS prix_eur,
           {sql.decimal("mileage")} AS kilometrage_km, {sql.extract_year("year_text")} AS annee
    FROM plain
"""

TITLE_SPLIT = f"""
    WITH found AS (
        SELECT record_id, nom_complet,
               list_filter([{sql.quote_literals(TITLE_BRANDS)}], lambda b: contains(upper(nom_complet), b))[1] AS brand,
               coalesce(CASE brand WHEN 'CITROËN' THEN 'CITROEN' WHEN 'VW' THEN 'VOLKSWAGEN' ELSE brand END, '')
                   AS name,
               strpos(upper(nom_complet), name) AS start
        FROM legacy_listings
    )
    SELECT record_id, name AS marque,
           if(name != '' AND start > 0, {sql.first_word("substr(nom_complet, start + length(name))")}, '') AS modele
    FROM found
"""

BRAND_KEYS = f"SELECT origin, row_id, {sql.brand_key('marque')} AS brand_key FROM {_LISTING_CATALOG_UNION}"

MODEL_KEYS = f"SELECT origin, row_id, {sql.model_key('modele')} AS model_key FROM {_LISTING_CATALOG_UNION}"

FUEL_KEYS = f"""
    SELECT origin, row_id, {sql.fuel_key("carburant")} AS fuel_key, {sql.fuel_family("fuel_key")} AS fuel_family
    FROM {_LISTING_CATALOG_UNION}
"""

BRAND_REPAIR = f"WITH {sql.brand_repair_cte('raw_listings')} SELECT record_id, marque, modele, r.repaired FROM repaired r"

LISTING_CLEAN = f"""
    WITH {sql.listing_validation_ctes()}
    SELECT record_id, url_annonce, marque, modele, version, annee, carburant, prix_eur, kilometrage_km, source,
           {sql.brand_key("marque")} AS brand_key, {sql.model_key("modele")} AS model_key
    FROM clean
"""

LISTING_QUALITY_FUNNEL = f"""
    WITH {sql.listing_validation_ctes("snapshot_date")}
    SELECT snapshot_date, sum(copies)::BIGINT AS n_in, sum(copies - 1)::BIGINT AS n_duplicate,
           count(*) FILTER (fate = 'price') AS n_price, count(*) FILTER (fate = 'cap') AS n_mileage_cap,
           count(*) FILTER (fate = 'iqr') AS n_mileage_iqr,
           count(*) FILTER (fate = 'kept' AND {sql.is_blank("url_annonce")}) AS n_blank_url,
           count(*) FILTER (fate = 'kept' AND NOT {sql.is_blank("url_annonce")}) AS n_loaded,
           count(*) FILTER (s.repaired) AS n_repaired, max(low) AS lower_fence, max(high) AS upper_fence
    FROM screened s GROUP BY snapshot_date
"""

LISTING_PRICE_HISTORY = f"""
    WITH days AS (
        SELECT url_annonce, snapshot_date, arg_max(prix_eur, record_id) AS prix_eur
        FROM raw_listings WHERE isfinite(prix_eur) AND prix_eur > 0 AND NOT {sql.is_blank("url_annonce")}
        GROUP BY ALL
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY url_annonce ORDER BY snapshot_date)
                  - row_number() OVER (PARTITION BY url_annonce, prix_eur ORDER BY snapshot_date) AS run
        FROM days
    ),
    periods AS (
        SELECT url_annonce, prix_eur, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
               count(*)::INT AS n_days
        FROM runs GROUP BY url_annonce, prix_eur, run
    )
    SELECT url_annonce, (row_number() OVER ad)::INT AS period_no, prix_eur, first_seen, last_seen, n_days,
           lead(first_seen) OVER ad AS valid_to, prix_eur - lag(prix_eur) OVER ad AS price_change
    FROM periods WINDOW ad AS (PARTITION BY url_annonce ORDER BY first_seen)
"""

SNAPSHOT_TURNOVER = f"""
    WITH ads AS (
        SELECT DISTINCT url_annonce AS url, snapshot_date AS seen, min(snapshot_date) OVER (PARTITION BY url) AS since
        FROM raw_listings WHERE NOT {sql.is_blank("url_annonce")}
    ),
    days AS (
        SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
        FROM (SELECT DISTINCT snapshot_date FROM raw_listings)
    )
    SELECT snapshot_date, count(today.url) AS n_ads, count(*) FILTER (today.since = snapshot_date) AS n_new,
           count(earlier.url) AS n_continued,
           count(*) FILTER (today.since < snapshot_date AND earlier.url IS NULL) AS n_returned,
           (SELECT count(*) FROM ads WHERE seen = previous) - count(earlier.url) AS n_gone
    FROM days
    LEFT JOIN ads today ON today.seen = snapshot_date
    LEFT JOIN ads earlier ON earlier.seen = previous AND earlier.url = today.url
    GROUP BY snapshot_date, previous
"""
