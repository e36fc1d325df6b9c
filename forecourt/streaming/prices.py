"""Live price statistics and price-drop alerts over the stream of raw listings.

Both streams persist one small row per ad in a state table. Each micro-batch reads and writes only
the rows for the ads it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from forecourt import rules
from forecourt.functions.keys import brand_key
from forecourt.functions.text import is_blank
from forecourt.operators.duplicates import get_latest_per_key
from forecourt.operators.ordering import with_previous_value
from forecourt.runtime import repartition_small_input, stage
from forecourt.sources.loads import IncrementalLoader
from forecourt.sources.tables import read_appended, read_latest
from forecourt.sources.versions import Versions
from forecourt.streaming.batches import start_loading

_PLAUSIBLE_PRICE = f"prix_eur BETWEEN {rules.MIN_PRICE} AND {rules.MAX_PREMIUM_PRICE}"
_AD_KEY = ["url_annonce"]
_OBSERVATION_ORDER = ["snapshot_date", "record_id"]
_AD_SCHEMA = "url_annonce STRING, record_id BIGINT, marque STRING, price DOUBLE"
_COUNT_SCHEMA = "brand_key STRING, price DOUBLE, n BIGINT"
_BRAND_SCHEMA = "brand_key STRING, n_ads BIGINT, n_priced BIGINT, avg_prix DOUBLE, min_prix DOUBLE, max_prix DOUBLE"
_OBSERVATION_SCHEMA = (
    "record_id BIGINT, url_annonce STRING, snapshot_date DATE, prix_eur DOUBLE"
)
_ALERT_SCHEMA = """
    record_id BIGINT, url_annonce STRING, snapshot_date DATE, previous_prix DOUBLE, prix_eur DOUBLE, drop_pct DOUBLE
"""


def stream_brand_stats(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``brand_figures`` table as ads are added or changed.

    Ads are counted per (brand, price), and a changed ad moves from its old group to its new one. Deriving the
    statistics from these counts keeps the minimum and maximum correct when a value is retracted.
    """
    price_expr = f"if({_PLAUSIBLE_PRICE}, prix_eur, NULL) AS price"
    records = feed.filter(~is_blank("url_annonce")).selectExpr(
        *_AD_KEY, "record_id", "marque", price_expr
    )
    return start_loading(
        records,
        "brands",
        _update_brand_stats,
        output_dir,
        "brand_figures",
        _AD_SCHEMA,
        _AD_KEY,
        interval,
    )


def read_brand_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return per-brand ad counts and statistics over plausible prices, using the latest record for each ad."""
    return read_latest(
        Versions(spark, f"{output_dir}/brand_figures"), "figures", _BRAND_SCHEMA
    )


def stream_price_drops(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to ``price_drops`` whenever an ad's price is at least 5% below its previous observation.

    Assumes that snapshots arrive complete and in date order.
    """
    observations = (
        feed.filter(_PLAUSIBLE_PRICE)
        .filter(~is_blank("url_annonce"))
        .select(*_AD_KEY, *_OBSERVATION_ORDER, "prix_eur")
    )
    return start_loading(
        observations,
        "drops",
        _detect_price_drops,
        output_dir,
        "price_drops",
        _OBSERVATION_SCHEMA,
        _AD_KEY,
        interval,
    )


def read_price_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all price-drop alerts emitted so far."""
    return read_appended(
        Versions(spark, f"{output_dir}/price_drops"), "alerts", _ALERT_SCHEMA
    )


def _update_brand_stats(
    batch: DataFrame, ads: IncrementalLoader
) -> tuple[DataFrame, dict[str, DataFrame]]:
    latest = stage(get_latest_per_key(batch, _AD_KEY, ["record_id"]))
    existing = ads.rows_for(latest).selectExpr(
        *_AD_KEY, "struct(record_id, marque, price) AS old"
    )
    changed = latest.join(existing, _AD_KEY, "left").filter(
        "old IS NULL OR old.record_id < record_id"
    )
    changed = stage(changed) if ads.latest else changed
    deltas = changed.selectExpr("marque", "price", "1L AS n").union(
        changed.filter("old IS NOT NULL").selectExpr("old.marque", "old.price", "-1L")
    )
    counts = (
        deltas.select(brand_key("marque").alias("brand_key"), "price", "n")
        .union(read_latest(ads.versions, "counts", _COUNT_SCHEMA))
        .groupBy("brand_key", "price")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )
    agg_exprs = (
        "sum(n) AS n_ads",
        "sum(nvl2(price, n, 0)) AS n_priced",
        "try_divide(sum(price * n), sum(nvl2(price, n, 0))) AS avg_prix",
        "min(price) AS min_prix",
        "max(price) AS max_prix",
    )
    return changed.drop("old"), {
        "counts": counts,
        "figures": counts.groupBy("brand_key").agg(*map(expr, agg_exprs)),
    }


def _detect_price_drops(
    batch: DataFrame, last_seen: IncrementalLoader
) -> tuple[DataFrame, dict[str, DataFrame]]:
    observations = stage(repartition_small_input(batch))
    if last_seen.latest:
        # The stored observation sorts first for its ad, so it cannot trigger a duplicate alert.
        previous = last_seen.rows_for(observations).join(
            observations.select(_AD_KEY).distinct(), _AD_KEY
        )
        observations = observations.unionByName(stage(previous))
    alerts = (
        with_previous_value(
            observations, _AD_KEY, _OBSERVATION_ORDER, "prix_eur", into="previous_prix"
        )
        .filter("20 * prix_eur <= 19 * previous_prix")
        .selectExpr("*", "(1 - prix_eur / previous_prix) * 100 AS drop_pct")
    )
    return get_latest_per_key(observations, _AD_KEY, _OBSERVATION_ORDER), {
        "alerts": alerts
    }
