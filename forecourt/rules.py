"""Reference values and thresholds for cleaning and validating records.

Column names are French, as in the feeds: ``marque`` is the brand, ``modele`` the model,
``carburant`` the fuel, ``annee`` the year and ``prix`` the price. The README has a glossary.
"""

# Maps each canonical catalog column to its known source headers, in snake_case.
HEADER_ALIASES = {
    "marque": ("lib_mrq_utac", "lib_mrq"),
    "modele": ("libell_modle", "modle", "lib_mod", "lib_mod_doss"),
    "version": ("description_commerciale", "dscom"),
    "carburant": ("energie", "cod_cbr", "lib_cbr"),
    "boite_vitesses": ("type_de_boite", "typ_boite_nb_rapp"),
    "co2_g_km": ("co2_vitesse_mixte_min", "co2", "co2_mixte"),
    "puissance_kw": ("puissance_maximale", "puiss_max"),
    "puissance_fiscale": ("puiss_fisc_fr", "puiss_fisc"),
    "conso_mixte_min_l100": ("conso_vitesse_mixte_min",),
    "conso_mixte_max_l100": ("conso_vitesse_mixte_max",),
    "conso_basse_min_l100": ("conso_vitesse_basse_min",),
    "conso_basse_max_l100": ("conso_vitesse_basse_max",),
    "conso_haute_min_l100": ("conso_vitesse_haute_min",),
    "conso_haute_max_l100": ("conso_vitesse_haute_max",),
    "masse_min_kg": ("masse_om_min", "masse_ordma_min"),
    "masse_max_kg": ("masse_om_max", "masse_ordma_max"),
    "nox_mg_km": ("essai_nox", "nox"),
    "particules_mg_km": ("essai_particules", "ptcl"),
    "prix_neuf_eur": ("prix_vhicule",),
    "co2_mixte_max_g_km": ("co2_vitesse_mixte_max",),
    "essai_co2_kg_km": ("essai_co2_type_1",),
    "hc_mg_km": ("essai_hc",),
    "hcnox_mg_km": ("essai_hcnox",),
}
CATALOG_COLUMNS = tuple(HEADER_ALIASES)

# Numeric catalog columns, in the order in which outlier removal is applied.
MEASURES = (
    "co2_g_km",
    "puissance_kw",
    "puissance_fiscale",
    "conso_mixte_min_l100",
    "conso_mixte_max_l100",
    "conso_basse_min_l100",
    "conso_basse_max_l100",
    "conso_haute_min_l100",
    "conso_haute_max_l100",
    "masse_min_kg",
    "masse_max_kg",
    "nox_mg_km",
    "particules_mg_km",
    "prix_neuf_eur",
)
# Catalog measures stored as strings, and the categorical columns that are one-hot encoded.
TEXT_MEASURES = ("co2_mixte_max_g_km", "essai_co2_kg_km", "hc_mg_km", "hcnox_mg_km")
CATEGORIES = ("carburant", "boite_vitesses")

# Validation thresholds for plausible values.
MAX_CO2 = 500
MAX_MILEAGE = 500_000
MIN_YEAR = 1990
MAX_YEAR = 2029
MIN_PRICE = 1_000
MAX_PRICE = 80_000
MAX_PREMIUM_PRICE = 300_000
MIN_CARD_PRICE = 500
MIN_VALUES_FOR_FENCES = 10

# Brands whose used cars may cost more than MAX_PRICE.
PREMIUM_BRANDS = "bmw mercedes mercedes-benz audi porsche alpine jaguar tesla".split()

# Brands to match in listing titles, in priority order, and aliases mapped to their canonical names.
TITLE_BRANDS = """
    RENAULT PEUGEOT CITROEN CITROËN VOLKSWAGEN VW BMW MERCEDES MERCEDES-BENZ TOYOTA FORD AUDI
    NISSAN OPEL FIAT HYUNDAI KIA SEAT SKODA VOLVO HONDA MAZDA SUZUKI DACIA MINI
""".split()
BRAND_ALIASES = {"CITROËN": "CITROEN", "VW": "VOLKSWAGEN"}

# Fuel types to match in listing card text, in priority order, with the keywords that identify them.
FUEL_KEYWORDS = {
    "ESSENCE": ("essence",),
    "DIESEL": ("diesel",),
    "ELECTRIQUE": ("electrique", "électrique"),
    "HYBRIDE": ("hybride",),
    "GPL": ("gpl",),
}

# Lowercase synonyms for each fuel key, and the keys that map to a broader fuel family for linking.
FUEL_SYNONYMS = {
    "ESSENCE": ("essence", "super", "sp95", "sp98", "ethanol", "e85"),
    "GAZOLE": ("diesel", "gazole", "gasoil"),
    "ELECTRIQUE": ("electrique", "électrique", "electric"),
    "HYBRIDE": ("hybride", "ess+elec hnr", "gaz+elec hnr"),
    "HYBRIDE RECHARGEABLE": (
        "hybride rechargeable",
        "plug-in",
        "phev",
        "ess+elec hr",
        "gaz+elec hr",
    ),
    "GPL": ("gpl",),
    "GNV": ("gnv",),
}
FUEL_FAMILIES = {"HYBRIDE RECHARGEABLE": "HYBRIDE"}

# Stop words for model names, one line each for trim levels, body styles, generations and engines.
TRIM_WORDS = """
    limited business sport sportline premium executive luxury edition pack
    sw break berline suv crossover crossback cabriolet coupe monospace mpv estate touring allroad kombi variant
    phase restyl restyle facelift ii iii iv vi vii viii
    tdi hdi dci dti cdti jtd tfsi tsi gti gtd gts e-tech plug-in phev hev bev
""".split()
# Numeric tokens that do not identify a model: displacements such as 1.6 and power ratings such as 110ch.
TRIM_NUMBER_PATTERNS = (r"[12]\.?[0-9]", r"[0-9]{2,4}(?:ch|cv|kw|bhp)")
