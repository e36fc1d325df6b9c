"""Test that the monitoring streams match a batch computation once all input is processed."""

import pytest

from forecourt.queries import monitors
from tests.brute_force import monitors as expected
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, feed, brute_force",
    [
        (monitors.page_harvest_stream, "result_pages", expected.crawl_yield),
        (monitors.market_kpi_stream, "raw_listings", expected.brand_stats),
        (monitors.hourly_intake_stream, "raw_listings", expected.hourly_intake),
        (monitors.price_drop_stream, "raw_listings", expected.price_drops),
    ],
)
def test_monitor(spark, data_dir, tables, query, feed, brute_force):
    assert_same_rows(query(spark, data_dir), brute_force(tables[feed]))


def test_catalog_freshness(spark, data_dir, tables):
    assert_same_rows(
        monitors.catalog_freshness_stream(spark, data_dir), expected.freshness(tables)
    )
