"""Test that the models outperform naive baselines on held-out rows."""

from collections import Counter
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from forecourt.queries import catalog, estimates
from tests.brute_force import group_by, values
from tests.brute_force.monitors import group_by_ad
from tests.brute_force.warehouse import non_null_values
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def enough_data(sample_root, pytestconfig):
    """Return the sample directory, using sf0.01 in place of sf0.001, which is too small to evaluate a model."""
    scale = pytestconfig.getoption("--scale")
    return sample_root / ("sf0.01" if scale == "sf0.001" else scale)


def split(rows, key, has_label):
    splits = group_by(rows, lambda row: bool(has_label(row) and row[key] % 5))
    return splits[True], splits[False]


def test_used_price_estimate(spark, enough_data):
    stored = pq.read_table(enough_data / "stored_listings.parquet").to_pylist()
    training, held_out = split(stored, "id", lambda row: (row["prix_eur"] or 0) > 0)
    result = estimates.used_price_estimate(spark, str(enough_data))
    assert_same_rows(result.select("id", "prix_eur"), held_out)
    rows = rows_of(result)
    assert all(
        0 < row["price_low"] <= row["price_estimate"] <= row["price_high"] < 1e7
        for row in rows
    )

    eval_rows = [row for row in rows if (row["prix_eur"] or 0) > 0]
    baseline = float(median(non_null_values(training, "prix_eur")))
    error = median(
        abs(row["price_estimate"] / row["prix_eur"] - 1) for row in eval_rows
    )
    assert error <= 0.5 * median(
        abs(baseline / row["prix_eur"] - 1) for row in eval_rows
    )
    assert (
        0.75
        <= fmean(
            row["price_low"] <= row["prix_eur"] <= row["price_high"]
            for row in eval_rows
        )
        <= 0.85
    )


def test_co2_estimate(spark, enough_data):
    def has_valid_co2(row):
        return row["co2_g_km"] is not None and 0 <= row["co2_g_km"] <= 500

    training, held_out = split(
        rows_of(catalog.catalog_parse(spark, str(enough_data))),
        "record_id",
        has_valid_co2,
    )
    result = estimates.co2_estimate(spark, str(enough_data))
    assert_same_rows(result.select("record_id", "co2_g_km"), held_out)
    predictions = dict(result.select("record_id", "co2_estimate").collect())
    assert all(0 <= estimate <= 500 for estimate in predictions.values())

    by_model = group_by(training, lambda row: (row["marque"], row["modele"]))
    eval_rows = list(filter(has_valid_co2, held_out))
    baselines = [
        median(
            non_null_values(
                by_model[row["marque"], row["modele"]] or training, "co2_g_km"
            )
        )
        for row in eval_rows
    ]
    error = fmean(
        abs(predictions[row["record_id"]] - row["co2_g_km"]) for row in eval_rows
    )
    assert error <= 0.5 * fmean(
        abs(baseline - row["co2_g_km"]) for baseline, row in zip(baselines, eval_rows)
    )


def test_fuel_from_title(spark, enough_data):
    ads = [
        observations[-1]
        for observations in group_by_ad(
            pq.read_table(enough_data / "raw_listings.parquet").to_pylist(), "record_id"
        )
    ]
    for ad in ads:
        family = values.fuel_family(ad["carburant"])
        ad["stated_family"] = (
            family
            if family in ("ESSENCE", "GAZOLE", "ELECTRIQUE", "HYBRIDE", "GPL", "GNV")
            else None
        )
    training, held_out = split(ads, "record_id", lambda ad: ad["stated_family"])
    result = estimates.fuel_from_title(spark, str(enough_data))
    assert_same_rows(result.select("record_id", "stated_family"), held_out)

    class_counts = Counter(non_null_values(training, "stated_family"))
    rows = rows_of(result)
    assert {row["predicted_family"] for row in rows} <= set(class_counts)
    eval_rows = [row for row in rows if row["stated_family"]]
    n_errors = sum(row["predicted_family"] != row["stated_family"] for row in eval_rows)
    assert n_errors <= 0.4 * sum(
        row["stated_family"] != max(class_counts, key=class_counts.get)
        for row in eval_rows
    )
