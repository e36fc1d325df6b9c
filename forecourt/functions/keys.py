"""Normalized join keys for brands, models and fuels. Null input always yields an empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

from forecourt import rules
from forecourt.functions.sql import map_lookup
from forecourt.functions.text import fold_case_and_accents, label, strip, whole_word


def _words(text: Column) -> Column:
    return coalesce(trim(regexp_replace(text, "[^a-z0-9]+", " ")), lit(""))


def brand_key(brand: Column | str) -> Column:
    """Normalize a brand to lowercase ASCII words: ``Mercedes-Benz`` becomes ``mercedes benz``."""
    return _words(fold_case_and_accents(brand))


def model_key(model: Column | str) -> Column:
    """Normalize like ``brand_key`` and drop trim levels and engine specs: ``Talvo IV 1.5 dCi`` becomes ``talvo``."""
    trim_pattern = whole_word(
        "|".join([*rules.TRIM_WORDS, *rules.TRIM_NUMBER_PATTERNS])
    )
    return _words(regexp_replace(fold_case_and_accents(model), trim_pattern, " "))


def fuel_key(fuel: Column | str) -> Column:
    """Map a fuel label to its canonical key. Unknown labels are only trimmed and uppercased."""
    text = lower(strip(fuel))
    key_by_synonym = {
        synonym: key
        for key, synonyms in rules.FUEL_SYNONYMS.items()
        for synonym in synonyms
    }
    return coalesce(map_lookup(text, key_by_synonym), upper(text), lit(""))


def fuel_family(key: Column) -> Column:
    """Map a fuel key to its family. Vehicles are linked only within the same family."""
    return coalesce(map_lookup(key, rules.FUEL_FAMILIES), key)


def fuel_class(fuel: Column | str) -> Column:
    """Map a fuel to the engine class used in emissions reports. Unmapped fuels keep their label."""
    text = label(fuel)
    return (
        when(text.contains("ELEC") & ~text.rlike("ESS|GAZ"), "ELECTRIQUE")
        .when(text.rlike("ESS[+ ]ELEC"), "HYBRIDE ESSENCE")
        .when(text.rlike("GAZ[+ ]ELEC"), "HYBRIDE DIESEL")
        .when(text.isin("ESSENCE", "SUPER", "SP95", "SP98"), "ESSENCE")
        .when(text.isin("GAZOLE", "DIESEL", "GASOIL"), "DIESEL")
        .when(text.isin("GPL", "GNV"), "GPL/GNV")
        .otherwise(text)
    )
