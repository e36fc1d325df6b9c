"""Data quality checks on warehouse and landed data: rule violations and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt import rules
from forecourt.analytics.depreciation import with_loss
from forecourt.functions.keys import fuel_family, fuel_key
from forecourt.functions.text import is_blank
from forecourt.operators.columns import to_canonical_cells
from forecourt.operators.linkage import FUEL_MATCH_CONDITION, LinkRule
from forecourt.operators.lookup import lookup_join
from forecourt.plans.listing_cleaning import is_price_implausible
from forecourt.runtime import stage

SNAPSHOT_KEYS = ["resource", "snapshot_date"]


def find_rule_violations(
    listings: DataFrame, catalog: DataFrame, link_rule: LinkRule = LinkRule()
) -> DataFrame:
    """Return ``table_name``, ``id`` and ``rule_name`` for each violation. A rule that evaluates to null passes.

    Values and links are validated as stored. The result is empty if all warehouse rows are valid.
    """
    vehicle_rules = {"blank_name": "blank_name", "co2": f"co2_g_km > {rules.MAX_CO2}"}
    listing_rules = {
        "price": "bad_price",
        "mileage": f"kilometrage_km NOT BETWEEN 0 AND {rules.MAX_MILEAGE}",
        "year": f"annee NOT BETWEEN {rules.MIN_YEAR} AND {rules.MAX_YEAR}",
        "dangling_link": "catalog_id IS NOT NULL AND catalog_family IS NULL",
        "weak_link": f"catalog_id IS NOT NULL AND match_score < {link_rule.threshold}",
        "fuel_conflict": f"NOT ({FUEL_MATCH_CONDITION})",
        "depreciation": "prix_eur > 0 AND prix_neuf_eur > 0 AND decote_pct IS NULL",
    }
    family = fuel_family(fuel_key("carburant"))
    flagged_listings = listings.withColumns(
        {"fuel_family": family, "bad_price": is_price_implausible()}
    )
    enriched_listings = with_loss(
        flagged_listings,
        catalog.select("id", "prix_neuf_eur", family.alias("catalog_family")),
    )
    vehicles = catalog.withColumn("blank_name", is_blank("marque") | is_blank("modele"))
    return _find_table_violations(vehicles, "stored_catalog", vehicle_rules).union(
        _find_table_violations(enriched_listings, "stored_listings", listing_rules)
    )


def detect_schema_drift(landed_records: DataFrame) -> DataFrame:
    """Compare the columns of each catalog snapshot with the previous snapshot of the same resource.

    Returns one row per snapshot and canonical column present in it or its predecessor. ``status`` is initial, added,
    dropped, renamed (the source headers changed) or kept. ``n_filled`` counts non-empty values.
    """
    # Both window functions run over just one row per resource and day.
    snapshot_window = "OVER (PARTITION BY resource ORDER BY snapshot_date)"
    snapshots = stage(
        landed_records.select(*SNAPSHOT_KEYS, "record_count")
        .distinct()
        .selectExpr(
            "*",
            f"lag(snapshot_date) {snapshot_window} AS previous_date",
            f"lead(snapshot_date) {snapshot_window} AS next_date",
        )
    )
    column_stats = stage(
        to_canonical_cells(
            landed_records.select(*SNAPSHOT_KEYS, "record_no", "record"), SNAPSHOT_KEYS
        )
        .groupBy(*SNAPSHOT_KEYS, "column_name")
        .agg(
            expr("count_if(value != '') AS n_filled"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(headers)))) AS headers"
            ),
        )
    )
    previous_columns = lookup_join(
        column_stats, snapshots.filter("next_date IS NOT NULL"), SNAPSHOT_KEYS, "inner"
    ).selectExpr(
        "resource",
        "next_date AS snapshot_date",
        "column_name",
        "headers AS old_headers",
    )
    status_expr = """
        CASE WHEN previous_date IS NULL THEN 'initial'
             WHEN old_headers IS NULL THEN 'added'
             WHEN headers IS NULL THEN 'dropped'
             WHEN headers != old_headers THEN 'renamed'
             ELSE 'kept'
        END AS status
    """
    return lookup_join(
        column_stats.join(previous_columns, [*SNAPSHOT_KEYS, "column_name"], "full"),
        snapshots,
        SNAPSHOT_KEYS,
        "inner",
    ).select(
        *SNAPSHOT_KEYS,
        "column_name",
        "previous_date",
        expr(status_expr),
        col("column_name").isin(*rules.CATALOG_COLUMNS).alias("known"),
        "record_count",
        expr("coalesce(n_filled, 0) AS n_filled"),
    )


def _find_table_violations(
    df: DataFrame, table_name: str, conditions: Mapping[str, str]
) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({condition}, '{rule_name}', NULL)"
        for rule_name, condition in conditions.items()
    )
    rule_results = df.selectExpr(
        f"'{table_name}' AS table_name",
        "id",
        f"explode(array({violation_exprs})) AS rule_name",
    )
    return rule_results.filter("rule_name IS NOT NULL")
