"""Price history, turnover and reposts, computed from raw snapshots because the merged table overwrites history.

Observations are first deduplicated to one per listing and day. This bounds each listing's window or array by the
number of days, no matter how often a promoted listing appears.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from forecourt import rules
from forecourt.functions.keys import brand_key, model_key
from forecourt.functions.numbers import finite_or_null
from forecourt.functions.text import is_blank
from forecourt.operators.components import connected_components
from forecourt.operators.duplicates import with_key_hash
from forecourt.operators.lookup import lookup_join
from forecourt.operators.outliers import FENCE_EXPRESSIONS
from forecourt.runtime import stage


def price_history(raw_listings: DataFrame) -> DataFrame:
    """Return one row per listing and constant-price period (SCD Type 2), using the last price recorded each day."""
    daily_prices = (
        raw_listings.filter((finite_or_null("prix_eur") > 0) & ~is_blank("url_annonce"))
        .groupBy("url_annonce", "snapshot_date")
        .agg(expr("max_by(prix_eur, record_id) AS prix_eur"))
    )
    listing_window = "PARTITION BY _hash, url_annonce ORDER BY snapshot_date"
    unbounded_window = (
        f"{listing_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    period_starts = (
        with_key_hash(daily_prices, ["url_annonce"])
        .selectExpr(
            "*",
            f"row_number() OVER ({listing_window}) AS day_no",
            f"lag(snapshot_date) OVER ({listing_window}) AS day_before",
            f"lag(prix_eur) OVER ({listing_window}) AS price_before",
            f"count(*) OVER ({unbounded_window}) AS days_seen",
            f"max(snapshot_date) OVER ({unbounded_window}) AS last_day",
        )
        .filter("prix_eur IS DISTINCT FROM price_before")
    )
    return period_starts.selectExpr(
        "url_annonce",
        f"row_number() OVER ({listing_window}) AS period_no",
        "prix_eur",
        "snapshot_date AS first_seen",
        f"coalesce(lead(day_before) OVER ({listing_window}), last_day) AS last_seen",
        f"int(coalesce(lead(day_no) OVER ({listing_window}), days_seen + 1) - day_no) AS n_days",
        f"lead(snapshot_date) OVER ({listing_window}) AS valid_to",
        "prix_eur - price_before AS price_change",
    )


def listing_turnover(raw_listings: DataFrame) -> DataFrame:
    """Count listings per snapshot: total, new, retained from the previous snapshot, returning and removed."""
    # Records without a URL form a null group that is not counted but keeps their snapshot dates in the result.
    observations = raw_listings.select(
        when(~is_blank("url_annonce"), col("url_annonce")).alias("url"), "snapshot_date"
    )
    grouped_by_url = with_key_hash(observations, ["url"]).groupBy("_hash", "url")
    days_seen = grouped_by_url.agg(
        expr("sort_array(collect_set(snapshot_date)) AS days")
    )
    counts_by_last_seen = (
        days_seen.selectExpr(
            "url", "days", "posexplode(days) AS (index, snapshot_date)"
        )
        .groupBy("snapshot_date", expr("get(days, index - 1) AS last_seen"))
        .agg(expr("count(url) AS n"))
    )
    snapshots = counts_by_last_seen.groupBy("snapshot_date").agg(
        expr("sum(n) AS n_ads"),
        expr("sum(if(last_seen IS NULL, n, 0)) AS n_new"),
        expr("max(struct(last_seen, n)) AS freshest"),
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    date_window = "OVER (ORDER BY snapshot_date)"
    continued_expr = f"if(freshest.last_seen = lag(snapshot_date) {date_window}, freshest.n, 0) AS n_continued"
    return snapshots.selectExpr("*", continued_expr).selectExpr(
        "snapshot_date",
        "n_ads",
        "n_new",
        "n_continued",
        "n_ads - n_new - n_continued AS n_returned",
        f"lag(n_ads, 1, 0) {date_window} - n_continued AS n_gone",
    )


def repost_clusters(observations: DataFrame) -> DataFrame:
    """Cluster URLs that list the same car. ``vehicle_url`` is the cluster's minimum URL and ``n_urls`` its size.

    URLs are connected, directly or transitively, if they were observed with the same brand, model, year, mileage
    and price. Each URL gets an edge to the minimum URL sharing that key, which avoids generating all pairs.
    """
    numeric_columns = ["annee", "kilometrage_km", "prix_eur"]
    match_keys = ["brand", "model", *numeric_columns]
    deduplicated = (
        observations.filter(~is_blank("url_annonce"))
        .select("url_annonce", "marque", "modele", *numeric_columns)
        .distinct()
    )
    normalized = deduplicated.select(
        "url_annonce",
        brand_key("marque").alias("brand"),
        model_key("modele").alias("model"),
        *(finite_or_null(column).alias(column) for column in numeric_columns),
    )
    valid_observations = (
        stage(normalized).filter("brand != '' AND model != ''").dropna()
    )
    url_bounds = valid_observations.groupBy(*match_keys).agg(
        expr("min(url_annonce) AS b"), expr("max(url_annonce) AS last")
    )
    duplicate_keys = url_bounds.filter("b != last").drop("last")
    edges = lookup_join(
        valid_observations, duplicate_keys, match_keys, "inner"
    ).selectExpr("url_annonce AS a", "b")

    components = connected_components(edges)
    cluster_stats = components.groupBy("component").agg(
        expr("min(node) AS vehicle_url"), expr("count(*) AS n_urls")
    )
    reposted = lookup_join(components, cluster_stats, ["component"]).withColumnRenamed(
        "node", "url_annonce"
    )
    return (
        valid_observations.select("url_annonce")
        .distinct()
        .join(reposted, "url_annonce", "left")
        .selectExpr(
            "url_annonce",
            "coalesce(vehicle_url, url_annonce) AS vehicle_url",
            "coalesce(n_urls, 1) AS n_urls",
        )
    )


def approximate_mileage_fences(
    raw_listings: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate mileage quartiles, outlier fences and the exact count outside the fences per snapshot."""
    mileages = raw_listings.filter(
        finite_or_null("kilometrage_km") <= rules.MAX_MILEAGE
    ).select("snapshot_date", "kilometrage_km")
    daily_fences = (
        mileages.groupBy("snapshot_date")
        .agg(
            expr("count(*) AS n"),
            expr(
                f"percentile_approx(kilometrage_km, array(0.25, 0.75), {accuracy}) AS at"
            ),
        )
        .filter(f"n >= {rules.MIN_VALUES_FOR_FENCES}")
        .selectExpr(
            "snapshot_date", "n", "at[0] AS q1", "at[1] AS q3", *FENCE_EXPRESSIONS
        )
    )
    return (
        lookup_join(mileages, daily_fences, ["snapshot_date"], "inner")
        .groupBy(*daily_fences.columns)
        .agg(
            expr(
                "count_if(kilometrage_km NOT BETWEEN lower_fence AND upper_fence) AS n_outliers"
            )
        )
    )
