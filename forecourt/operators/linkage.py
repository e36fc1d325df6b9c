"""Link listings to catalog vehicles with a compatible fuel by fuzzy matching on brand and model.

A link depends only on a listing's brand, model and fuel keys. Listings are therefore deduplicated to
distinct spellings and then to distinct keys, which are each resolved once. Brands are matched with a
similarity join, and model comparisons are blocked by brand.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.functions.keys import brand_key, fuel_family, fuel_key, model_key
from forecourt.operators.lookup import lookup_join
from forecourt.operators.nearest import nearest
from forecourt.operators.similarity_join import find_similar_pairs
from forecourt.runtime import (
    can_broadcast,
    coalesce_if_tiny,
    run_concurrently,
    repartition_small_input,
    stage,
)
from forecourt.schemas import KNOWN_UP_TO

SPELLING_COLUMNS = ("marque", "modele", "carburant")
FUEL_MATCH_CONDITION = "fuel_family = '' OR catalog_family IN ('', fuel_family)"


@dataclass(frozen=True)
class LinkRule:
    """Weights and thresholds for brand and model similarity. The brand threshold must be above 2/3."""

    brand_threshold: float = 0.80
    brand_weight: float = 0.4
    model_weight: float = 0.6
    threshold: float = 0.72
    # A listing without a model matches its brand's first vehicle, scored as the brand score times this weight.
    brand_only_weight: float = 0.5
    link_on_brand_only: bool = True


def with_match_keys(df: DataFrame) -> DataFrame:
    """Add ``brand_key``, ``model_key``, ``fuel_key`` and ``fuel_family`` to listings or catalog rows."""
    keys = {
        "brand_key": brand_key("marque"),
        "model_key": model_key("modele"),
        "fuel_key": fuel_key("carburant"),
    }
    return df.withColumns(keys).withColumn("fuel_family", fuel_family(col("fuel_key")))


def match_brands(
    queries: DataFrame, catalog: DataFrame, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Return distinct rows with their best ``brand_score`` and, if it meets the threshold, ``catalog_brand``.

    Even low scores are exact, so a ``brand_key`` with no close match is compared with every block of brands whose
    lengths and characters could beat its initial score. Linking needs no scores below the threshold and avoids this cost.
    """
    brands = catalog.select(brand_key("marque").alias("name")).selectExpr(
        "*", "name AS label"
    )
    return nearest(queries, "brand_key", brands).selectExpr(
        "* EXCEPT (nearest, similarity)",
        f"if(similarity >= {rule.brand_threshold}D, nearest, NULL) AS catalog_brand",
        "coalesce(similarity, 0D) AS brand_score",
    )


def resolve_spellings(
    listings: DataFrame, catalog: DataFrame, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Return one row per spelling in ``listings``, with ``n_listings``, match keys, ``catalog_id`` and ``match_score``.

    Unmatched spellings get a ``reason``: ``brand`` (no brand is similar enough), ``fuel`` (the brand has no
    vehicle with that fuel) or ``model`` (no model is similar enough). Ties are broken by the lowest catalog id.
    """
    spelling_counts = listings.groupBy(
        *_get_cutoff_columns(listings), *SPELLING_COLUMNS
    ).agg(expr("count(*) AS n_listings"))
    catalog_keys = with_match_keys(
        catalog.filter("marque IS NOT NULL AND modele IS NOT NULL")
    ).selectExpr(
        "brand_key AS catalog_brand",
        "fuel_family AS catalog_family",
        "model_key AS name",
        "id AS label",
    )
    spellings, vehicles = run_concurrently(
        listings.sparkSession,
        lambda: stage(with_match_keys(repartition_small_input(spelling_counts))),
        lambda: stage(catalog_keys),
    )
    join_keys = [
        *_get_cutoff_columns(listings),
        "brand_key",
        "model_key",
        "fuel_family",
    ]
    return lookup_join(
        spellings,
        _resolve_keys(
            coalesce_if_tiny(spellings).select(join_keys),
            coalesce_if_tiny(vehicles),
            rule,
        ),
        join_keys,
    )


def apply_links(
    listings: DataFrame, spellings: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Set each listing's ``catalog_id`` and ``match_score`` from the result of ``resolve_spellings``."""
    join_keys = [*_get_cutoff_columns(listings), *SPELLING_COLUMNS]
    links = spellings.select(*join_keys, "catalog_id", "match_score")
    return lookup_join(
        listings.drop("catalog_id", "match_score"),
        links,
        join_keys,
        nulls_match=True,
        keys_like=keys_like,
    )


def link_listings(
    listings: DataFrame, catalog: DataFrame, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Fuzzy left join to the catalog, returning exactly one row per listing with ``catalog_id`` and ``match_score``."""
    return apply_links(listings, stage(resolve_spellings(listings, catalog, rule=rule)))


def summarize_links(spellings: DataFrame) -> DataFrame:
    """Return a one-row summary of matched, unmatched and brand-only listings and the mean match score."""
    matched_filter = "FILTER (WHERE catalog_id IS NOT NULL)"
    return spellings.selectExpr(
        "coalesce(sum(n_listings), 0) AS n_total",
        f"coalesce(sum(n_listings) {matched_filter}, 0) AS n_matched",
        f"coalesce(sum(if(model_key = '', n_listings, 0)) {matched_filter}, 0) AS n_brand_only",
        f"double(sum(match_score * n_listings) {matched_filter}) AS score_sum",
    ).selectExpr(
        "n_total",
        "n_matched",
        "n_total - n_matched AS n_orphan",
        "n_brand_only",
        "coalesce(try_divide(100 * n_matched, n_total), 0D) AS matched_pct",
        "coalesce(try_divide(100 * n_orphan, n_total), 0D) AS orphan_pct",
        "try_divide(score_sum, n_matched) AS avg_match_score",
    )


def _get_cutoff_columns(df: DataFrame) -> list[str]:
    return [KNOWN_UP_TO] if KNOWN_UP_TO in df.columns else []


def _find_closest_brands(
    keys: DataFrame, vehicles: DataFrame, threshold: float
) -> DataFrame:
    """Return the closest ``catalog_brand`` per brand key and cutoff, if its ``brand_score`` meets ``threshold``."""
    cutoff_columns = _get_cutoff_columns(keys)
    catalog_brands = vehicles.groupBy("catalog_brand").agg(
        F.min("label").alias("since")
    )
    listing_brands = keys.select("brand_key").distinct()
    brand_name_dfs = (
        df.toDF("name").filter("name != ''")
        for df in (listing_brands, catalog_brands.select("catalog_brand"))
    )
    pairs = find_similar_pairs(
        *brand_name_dfs, threshold, count_pairs=not can_broadcast(vehicles)
    )
    candidates = lookup_join(
        pairs.toDF("brand_key", "catalog_brand", "score"),
        catalog_brands,
        ["catalog_brand"],
        "inner",
    )
    if cutoff_columns:
        brand_cutoffs = keys.select(KNOWN_UP_TO, "brand_key").distinct()
        candidates = lookup_join(
            brand_cutoffs, candidates, ["brand_key"], "inner", f"since <= {KNOWN_UP_TO}"
        )
    best_brand_sql = (
        "min_by(catalog_brand, struct(-score, catalog_brand)) AS catalog_brand"
    )
    return candidates.groupBy(*cutoff_columns, "brand_key").agg(
        expr(best_brand_sql), expr("max(score) AS brand_score")
    )


def _resolve_keys(keys: DataFrame, vehicles: DataFrame, rule: LinkRule) -> DataFrame:
    """Resolve the catalog link for each distinct row of ``keys``."""
    cutoff_columns = _get_cutoff_columns(keys)
    brand_matches = stage(_find_closest_brands(keys, vehicles, rule.brand_threshold))
    keys_with_brand = lookup_join(keys, brand_matches, [*cutoff_columns, "brand_key"])
    best_matches = nearest(
        keys_with_brand,
        "model_key",
        vehicles,
        ["catalog_brand"],
        FUEL_MATCH_CONDITION,
        *cutoff_columns,
    )
    score_sql = f"""
        CASE WHEN nearest IS NULL THEN 0D
             WHEN model_key = '' THEN {rule.brand_only_weight}D * brand_score
             ELSE {rule.brand_weight}D * brand_score + {rule.model_weight}D * similarity
        END
    """
    is_match_sql = f"if(model_key = '', {rule.link_on_brand_only}, {score_sql} >= {rule.threshold}D)"
    return best_matches.selectExpr(
        "* EXCEPT (brand_score, nearest, similarity)",
        f"if({is_match_sql}, nearest, NULL) AS catalog_id",
        f"CAST({score_sql} AS DECIMAL(5,4)) AS match_score",
        f"""CASE WHEN catalog_brand IS NULL THEN 'brand'
                 WHEN nearest IS NULL THEN 'fuel'
                 WHEN NOT {is_match_sql} THEN 'model'
            END AS reason""",
    )
