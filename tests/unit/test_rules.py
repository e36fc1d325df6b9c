"""Check the keyword lists and limits against hard-coded values, since other test oracles read them from the library."""

from forecourt import rules


def test_header_aliases():
    aliases = {
        "marque": "lib_mrq_utac lib_mrq",
        "modele": "libell_modle modle lib_mod lib_mod_doss",
        "version": "description_commerciale dscom",
        "carburant": "energie cod_cbr lib_cbr",
        "boite_vitesses": "type_de_boite typ_boite_nb_rapp",
        "co2_g_km": "co2_vitesse_mixte_min co2 co2_mixte",
        "puissance_kw": "puissance_maximale puiss_max",
        "puissance_fiscale": "puiss_fisc_fr puiss_fisc",
        **{
            f"conso_{speed}_{bound}_l100": f"conso_vitesse_{speed}_{bound}"
            for speed in ("mixte", "basse", "haute")
            for bound in ("min", "max")
        },
        **{
            f"masse_{bound}_kg": f"masse_om_{bound} masse_ordma_{bound}"
            for bound in ("min", "max")
        },
        "nox_mg_km": "essai_nox nox",
        "particules_mg_km": "essai_particules ptcl",
        "prix_neuf_eur": "prix_vhicule",
        "co2_mixte_max_g_km": "co2_vitesse_mixte_max",
        "essai_co2_kg_km": "essai_co2_type_1",
        "hc_mg_km": "essai_hc",
        "hcnox_mg_km": "essai_hcnox",
    }
    assert {
        column: " ".join(names) for column, names in rules.HEADER_ALIASES.items()
    } == aliases
    assert (
        rules.MEASURES + rules.TEXT_MEASURES == tuple(aliases)[5:]
        and len(rules.MEASURES) == 14
    )


def test_limits():
    assert (
        rules.MIN_CARD_PRICE,
        rules.MIN_PRICE,
        rules.MAX_PRICE,
        rules.MAX_PREMIUM_PRICE,
    ) == (500, 1e3, 8e4, 3e5)
    assert (rules.MAX_CO2, rules.MAX_MILEAGE, rules.MIN_VALUES_FOR_FENCES) == (
        500,
        500_000,
        10,
    )
    assert (rules.MIN_YEAR, rules.MAX_YEAR) == (1990, 2029)


def test_brands():
    assert (
        " ".join(rules.PREMIUM_BRANDS)
        == "bmw mercedes mercedes-benz audi porsche alpine jaguar tesla"
    )
    assert " ".join(rules.TITLE_BRANDS) == (
        "RENAULT PEUGEOT CITROEN CITROËN VOLKSWAGEN VW BMW MERCEDES MERCEDES-BENZ TOYOTA FORD AUDI "
        "NISSAN OPEL FIAT HYUNDAI KIA SEAT SKODA VOLVO HONDA MAZDA SUZUKI DACIA MINI"
    )
    assert rules.BRAND_ALIASES == {"CITROËN": "CITROEN", "VW": "VOLKSWAGEN"}


def test_fuels():
    assert {key: ", ".join(labels) for key, labels in rules.FUEL_SYNONYMS.items()} == {
        "ESSENCE": "essence, super, sp95, sp98, ethanol, e85",
        "GAZOLE": "diesel, gazole, gasoil",
        "ELECTRIQUE": "electrique, électrique, electric",
        "HYBRIDE": "hybride, ess+elec hnr, gaz+elec hnr",
        "HYBRIDE RECHARGEABLE": "hybride rechargeable, plug-in, phev, ess+elec hr, gaz+elec hr",
        "GPL": "gpl",
        "GNV": "gnv",
    }
    assert rules.FUEL_FAMILIES == {"HYBRIDE RECHARGEABLE": "HYBRIDE"}
    assert " ".join(rules.FUEL_KEYWORDS) == "ESSENCE DIESEL ELECTRIQUE HYBRIDE GPL"
    assert (
        " ".join(sum(rules.FUEL_KEYWORDS.values(), ()))
        == "essence diesel electrique électrique hybride gpl"
    )


def test_trim_words():
    assert " ".join(rules.TRIM_WORDS) == (
        "limited business sport sportline premium executive luxury edition pack "
        "sw break berline suv crossover crossback cabriolet coupe monospace mpv estate touring allroad kombi variant "
        "phase restyl restyle facelift ii iii iv vi vii viii "
        "tdi hdi dci dti cdti jtd tfsi tsi gti gtd gts e-tech plug-in phev hev bev"
    )
