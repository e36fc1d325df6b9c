"""DuckDB SQL expressions and composable common table expressions (CTEs) shared by the ``*_sql`` modules."""

from forecourt import rules

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WORD_PATTERN = r"[^\pL\pN_]"


def quote_literals(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def remove_whitespace(expr: str) -> str:
    """Build a SQL expression that removes all whitespace from ``expr``."""
    return f"regexp_replace({expr}, '{_WHITESPACE_PATTERN}', '', 'g')"


def first_word(expr: str) -> str:
    return f"regexp_split_to_array({strip(expr)}, '{_WHITESPACE_PATTERN}')[1]"


def is_blank(expr: str) -> str:
    return f"(coalesce({strip(expr)}, '') = '')"


def label(expr: str) -> str:
    return f"upper({strip(expr)})"


def finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def decimal(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return finite_or_null(
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def extract_year(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '(?:^|{_NON_WORD_PATTERN})(199[0-9]|20[0-2][0-9])(?:$|{_NON_WORD_PATTERN})', 1) AS INT)"


def _words(expr: str) -> str:
    return f"coalesce(trim(regexp_replace({expr}, '[^a-z0-9]+', ' ', 'g')), '')"


def brand_key(expr: str) -> str:
    return _words(f"strip_accents(lower({expr}))")


def model_key(expr: str) -> str:
    # Without lookaround, a match consumes the delimiter before the next word, so a second pass is needed.
    trim_pattern = f"(^|{_NON_WORD_PATTERN})(?:{'|'.join([*rules.TRIM_WORDS, *rules.TRIM_NUMBER_PATTERNS])})($|{_NON_WORD_PATTERN})"
    first_pass = (
        rf"regexp_replace(strip_accents(lower({expr})), '{trim_pattern}', '\1 \2', 'g')"
    )
    return _words(rf"regexp_replace({first_pass}, '{trim_pattern}', '\1 \2', 'g')")


def fuel_key(expr: str) -> str:
    cases = (
        f"WHEN lower({strip(expr)}) IN ({quote_literals(synonyms)}) THEN '{key}'"
        for key, synonyms in rules.FUEL_SYNONYMS.items()
    )
    return f"CASE {' '.join(cases)} ELSE coalesce({label(expr)}, '') END"


def fuel_family(key: str) -> str:
    return f"if({key} = 'HYBRIDE RECHARGEABLE', 'HYBRIDE', {key})"


def similarity_ctes(pairs_table: str) -> str:
    """Build recursive CTEs that score the distinct string pairs as ``<pairs_table>_scored`` (a, b, score)."""
    matching_blocks = """
        flatten(list_transform(range(1, length(x) + 1), lambda i: list_transform(
            list_filter(range(1, least(length(x) - i + 1, length(y)) + 1), lambda n: contains(y, substr(x, i, n))),
            lambda n: [n, -i])))
    """
    return f"""
        {pairs_table}_blocks(a, b, size, remainders) AS (
            SELECT a, b, 0::BIGINT, [[a, b]] FROM {pairs_table}
            UNION ALL
            SELECT a, b, size, [[left(x, i - 1), left(y, j - 1)], [substr(x, i + size), substr(y, j + size)]]
            FROM (
                SELECT *, block[1] AS size, -block[2] AS i, strpos(y, substr(x, -block[2], block[1])) AS j
                FROM (
                    SELECT *, list_max({matching_blocks}) AS block
                    FROM (SELECT a, b, part[1] AS x, part[2] AS y
                          FROM (SELECT a, b, unnest(remainders) AS part FROM {pairs_table}_blocks))
                )
            )
            WHERE size > 0
        ),
        {pairs_table}_scored AS (
            SELECT a, b, 2 * sum(size)::DOUBLE / greatest(length(a) + length(b), 1) AS score
            FROM {pairs_table}_blocks GROUP BY a, b
        )
    """


def linkage_ctes(listings_table: str) -> str:
    """Build recursive CTEs that compare all pairs to produce ``linked``: listings with match keys and catalog links."""
    key_exprs = f"""
        {brand_key("marque")} AS brand_key, {model_key("modele")} AS model_key,
        {fuel_key("carburant")} AS fuel_key, {fuel_family("fuel_key")} AS family
    """
    return f"""
        keyed AS MATERIALIZED (SELECT *, {key_exprs} FROM {listings_table}),
        vehicles AS MATERIALIZED (SELECT id, {key_exprs} FROM stored_catalog),
        brand_pairs AS (
            SELECT * FROM (SELECT DISTINCT brand_key AS a FROM keyed), (SELECT DISTINCT brand_key AS b FROM vehicles)
        ),
        {similarity_ctes("brand_pairs")},
        brands AS (
            SELECT a AS brand_key, max(score) AS brand_score,
                   if(max(score) >= 0.8::DOUBLE, first(b ORDER BY score DESC, b), NULL) AS catalog_brand
            FROM brand_pairs_scored GROUP BY a
        ),
        candidates AS MATERIALIZED (
            SELECT k.*, v.id, v.model_key AS catalog_model
            FROM (SELECT DISTINCT brand_key, model_key, family FROM keyed) k
            JOIN brands USING (brand_key)
            JOIN vehicles v ON v.brand_key = catalog_brand AND (k.family = '' OR v.family = '' OR k.family = v.family)
        ),
        model_pairs AS (SELECT DISTINCT model_key AS a, catalog_model AS b FROM candidates),
        {similarity_ctes("model_pairs")},
        best AS (
            SELECT brand_key, model_key, family, max(score) AS model_score, first(id ORDER BY score DESC, id) AS best_id
            FROM candidates JOIN model_pairs_scored ON a = model_key AND b = catalog_model
            GROUP BY ALL
        ),
        linked AS (
            SELECT keyed.*, catalog_brand, coalesce(brands.brand_score, 0) AS brand_score, best_id,
                   CASE WHEN best_id IS NULL THEN 0
                        WHEN keyed.model_key = '' THEN 0.5 * brands.brand_score
                        ELSE 0.4::DOUBLE * brands.brand_score + 0.6::DOUBLE * model_score
                   END AS score,
                   if(keyed.model_key = '' OR score >= 0.72::DOUBLE, best_id, NULL) AS link_id,
                   score::DECIMAL(5,4) AS link_score
            FROM keyed LEFT JOIN brands USING (brand_key) LEFT JOIN best USING (brand_key, model_key, family)
        )
    """


def brand_repair_cte(listings_table: str) -> str:
    """Build the ``repaired`` CTE, which infers blank brands in ``listings_table`` from listing titles."""
    return f"""
        repaired AS (
            SELECT * EXCLUDE (title, found) REPLACE (
                if(repaired, found, marque) AS marque,
                if(repaired, split_part(trim(substr(title, length(found) + 1)), ' ', 1), modele) AS modele)
            FROM (
                SELECT *, coalesce(
                    (SELECT max(brand) FROM (SELECT DISTINCT {brand_key("marque")} AS brand FROM stored_catalog)
                     WHERE brand != '' AND starts_with(title, brand)),
                    split_part(title, ' ', 1)) AS found
                FROM (SELECT *, {is_blank("marque")} AS repaired, {brand_key("nom_complet")} AS title FROM {listings_table})
            )
        )
    """


def listing_validation_ctes(batch_expr: str = "1") -> str:
    """Build CTEs for ``screened`` (deduplicated raw listings with their validation status) and ``clean`` (valid rows)."""
    return f"""
        distinct_listings AS (
            SELECT * EXCLUDE (record_id), min(record_id) AS record_id, count(*) AS copies
            FROM (SELECT * REPLACE ({finite_or_null("prix_eur")} AS prix_eur, {finite_or_null("kilometrage_km")} AS kilometrage_km)
                  FROM raw_listings)
            GROUP BY ALL
        ),
        {brand_repair_cte("distinct_listings")},
        capped AS (
            SELECT * REPLACE (if(annee BETWEEN 1990 AND 2029, annee, NULL) AS annee), {batch_expr} AS batch,
                   CASE WHEN prix_eur < 1000 OR prix_eur >
                             if(lower({strip("marque")}) IN ({quote_literals(rules.PREMIUM_BRANDS)}), 300000, 80000)
                        THEN 'price'
                        WHEN kilometrage_km > 500000 THEN 'cap'
                   END AS early_fate
            FROM repaired
        ),
        fences AS (
            SELECT batch, quantile_cont(kilometrage_km, 0.25) AS q1, quantile_cont(kilometrage_km, 0.75) AS q3,
                   q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM capped WHERE early_fate IS NULL GROUP BY batch HAVING count(kilometrage_km) >= 10
        ),
        screened AS (
            SELECT *, coalesce(early_fate, if(kilometrage_km < low OR kilometrage_km > high, 'iqr', 'kept')) AS fate
            FROM capped LEFT JOIN fences USING (batch)
        ),
        clean AS (SELECT * FROM screened WHERE fate = 'kept')
    """


def box_statistics_cte(values_query: str) -> str:
    """Build the ``box`` CTE with per-group box plot statistics for ``values_query`` (grp, v)."""
    return f"""
        box AS (
            SELECT grp, count(*) AS n, avg(v) AS mean_value, q1, median_value, q3,
                   min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
                   count(*) FILTER (NOT inside) AS n_outliers, count(*) FILTER (v > 95) AS n_above_target
            FROM (
                SELECT *, v >= q1 - 1.5 * (q3 - q1) - 1e-9 AND v <= q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
                FROM (SELECT *, quantile_cont(v, 0.25) OVER g AS q1, median(v) OVER g AS median_value,
                             quantile_cont(v, 0.75) OVER g AS q3
                      FROM ({values_query}) t(grp, v) WHERE v IS NOT NULL WINDOW g AS (PARTITION BY grp))
            )
            GROUP BY ALL
        )
    """


# Source columns in raw_catalog, in the same order as rules.MEASURES.
_RAW_MEASURES = """
    co2_vitesse_mixte_min puissance_maximale puissance_fiscale conso_vitesse_mixte_min conso_vitesse_mixte_max
    conso_vitesse_basse_min conso_vitesse_basse_max conso_vitesse_haute_min conso_vitesse_haute_max
    masse_om_min masse_om_max essai_nox essai_particules prix_vhicule
""".split()
_PARSED_MEASURES = ", ".join(
    decimal(f"replace({strip('r.' + raw_column)}, ',', '.')") + f" AS {measure}"
    for raw_column, measure in zip(_RAW_MEASURES, rules.MEASURES)
)

PARSED_CATALOG_CTES = f"""
    distinct_records AS (
        SELECT * EXCLUDE (record_id, libell_modle, modle), coalesce(libell_modle, modle) AS modele,
               min(record_id) AS record_id
        FROM raw_catalog GROUP BY ALL
    ),
    parsed AS MATERIALIZED (
        SELECT record_id, marque, modele, description_commerciale AS version, energie AS carburant,
               type_de_boite AS boite_vitesses, carrosserie, {_PARSED_MEASURES},
               co2_vitesse_mixte_max AS co2_mixte_max_g_km, essai_co2_type_1 AS essai_co2_kg_km,
               essai_hc AS hc_mg_km, essai_hcnox AS hcnox_mg_km
        FROM distinct_records r WHERE NOT {is_blank("marque")} AND NOT {is_blank("modele")}
    )
"""

ENRICHED_CTE = """
    enriched AS (
        SELECT l.id, l.marque, l.modele, l.version, l.annee, l.prix_eur::DOUBLE AS prix_eur,
               l.kilometrage_km::DOUBLE AS kilometrage_km, l.carburant, l.catalog_id,
               coalesce(l.match_score, 0)::DOUBLE AS match_score, l.source, l.scraped_date,
               c.co2_g_km::DOUBLE AS co2_catalog, c.puissance_kw::DOUBLE AS puissance_catalog,
               c.prix_neuf_eur::DOUBLE AS prix_neuf_catalog, l.url_annonce
        FROM stored_listings l LEFT JOIN stored_catalog c ON c.id = l.catalog_id
    )
"""


def losses(listings_table: str = "stored_listings") -> str:
    """Build the ``losses`` CTE: listings with plausible depreciation, joined to their catalog vehicle."""
    return f"""
        losses AS (
            SELECT l.id, l.catalog_id, l.prix_eur::DOUBLE AS prix_eur, c.prix_neuf_eur::DOUBLE AS prix_neuf_eur,
                   (1 - l.prix_eur::DOUBLE / c.prix_neuf_eur::DOUBLE) * 100 AS decote_pct,
                   l.annee, c.marque, c.modele, c.carburant
            FROM {listings_table} l JOIN stored_catalog c ON c.id = l.catalog_id
            WHERE l.prix_eur > 0 AND l.prix_eur < c.prix_neuf_eur AND 20 * l.prix_eur >= c.prix_neuf_eur
        )
    """
