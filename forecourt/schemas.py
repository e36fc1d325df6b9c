"""Schema definitions for the input feeds and the two warehouse tables."""

from forecourt.rules import MEASURES, TEXT_MEASURES

CATALOG_KEY = ("marque", "modele", "carburant")
CATALOG_TEXT_WIDTH = 255
MEASURE_TYPE = "DECIMAL(12,4)"
# The smallest value that overflows MEASURE_TYPE after rounding.
MEASURE_OVERFLOW = 99_999_999.99995

LISTING_KEY = ("url_annonce",)
LISTING_TEXT_WIDTHS = {
    "url_annonce": 500,
    "marque": 100,
    "modele": 100,
    "version": 200,
    "carburant": 50,
    "source": 100,
}

# Fields recorded each time a listing is scraped.
LISTING_FIELDS = (
    "source",
    "nom_complet",
    "marque",
    "modele",
    "version",
    "annee",
    "carburant",
    "kilometrage_km",
    "prix_eur",
    "url_annonce",
    "scraped_at",
)

# Optional listing column holding the highest catalog id that existed for the listing. Brand repair and linking
# ignore vehicles added after this high-water mark.
KNOWN_UP_TO = "known_up_to"

TABLES = {
    "raw_listings": """
        record_id BIGINT, snapshot_date DATE, source STRING, nom_complet STRING, marque STRING,
        modele STRING, version STRING, annee INT, carburant STRING, kilometrage_km DOUBLE,
        prix_eur DOUBLE, url_annonce STRING, scraped_at STRING
    """,
    "legacy_listings": """
        record_id BIGINT, snapshot_date DATE, source STRING, nom_complet STRING, marque STRING,
        modele STRING, version STRING, annee STRING, carburant STRING, kilometrage STRING,
        prix_brut STRING, url_annonce STRING, scraped_at STRING
    """,
    "result_pages": """
        page_id BIGINT, crawl_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, url STRING,
        http_status INT, html STRING
    """,
    "raw_catalog": """
        record_id BIGINT, snapshot_date DATE, marque STRING, libell_modle STRING, modle STRING,
        description_commerciale STRING, energie STRING, carrosserie STRING, type_de_boite STRING,
        co2_vitesse_mixte_min STRING, puissance_maximale STRING, puissance_fiscale STRING,
        conso_vitesse_mixte_min STRING, conso_vitesse_mixte_max STRING,
        conso_vitesse_basse_min STRING, conso_vitesse_basse_max STRING,
        conso_vitesse_haute_min STRING, conso_vitesse_haute_max STRING,
        masse_om_min STRING, masse_om_max STRING, essai_nox STRING, essai_particules STRING,
        prix_vhicule STRING, co2_vitesse_mixte_max STRING, essai_co2_type_1 STRING,
        essai_hc STRING, essai_hcnox STRING
    """,
    "catalog_fetches": """
        fetch_id BIGINT, resource STRING, fetched_at TIMESTAMP_NTZ, declared_encoding STRING,
        csv_bytes BINARY
    """,
    "catalog_api_pages": "fetch_id BIGINT, page INT, page_size INT, http_status INT, body STRING",
    "lake_objects": """
        object_id BIGINT, bucket_name STRING, object_name STRING, last_modified TIMESTAMP_NTZ,
        body STRING
    """,
    # Base catalog schema. Loads add one-hot flags and any extra columns from the feed.
    "stored_catalog": f"""
        id BIGINT, marque STRING, modele STRING, carburant STRING, version STRING,
        boite_vitesses STRING,
        {", ".join(f"{measure} {MEASURE_TYPE}" for measure in MEASURES)},
        {", ".join(f"{measure} STRING" for measure in TEXT_MEASURES)},
        source STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
    """,
    "stored_listings": """
        id BIGINT, url_annonce STRING, marque STRING, modele STRING, version STRING, annee INT,
        prix_eur DECIMAL(10,2), kilometrage_km DECIMAL(10,0), carburant STRING, catalog_id BIGINT,
        match_score DECIMAL(5,4), source STRING, scraped_date DATE, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ
    """,
}
