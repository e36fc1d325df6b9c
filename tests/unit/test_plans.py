"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from forecourt.operators.columns import rename_columns
from forecourt.plans import harvest
from forecourt.plans.catalog_cleaning import clean_catalog
from forecourt.queries import (
    dashboard,
    landing,
    links,
    market,
    monitors,
    profiles,
    refresh,
)
from forecourt.rules import MEASURES
from forecourt.runtime import stage
from forecourt.sources.tables import read_table
from forecourt.streaming import pages


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query):
        result_df = query(spark, data_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        links.brand_match,
        links.orphan_models,
        market.price_by_year,
        dashboard.dashboard_kpis,
    ],
)
def test_every_join_is_an_equi_join(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))


@pytest.mark.parametrize(
    "query", [market.enriched_listings, market.price_by_year, profiles.profile_numeric]
)
def test_only_small_tables_use_broadcast_or_percentile_aggregate(
    plan_of, any_size, query
):
    assert bool(re.search(r"BroadcastExchange|percentile\(", plan_of(query))) == (
        any_size == "small"
    )


def test_page_listings_uses_single_batch_eval_python(plan_of):
    assert re.findall(
        r"\(\d+\) (\w*(?:Python|Pandas|Arrow)\w*)", plan_of(landing.page_listings)
    ) == ["BatchEvalPython"]


def capture_staged_python_steps(module, monkeypatch) -> list[str]:
    """Patch ``module.stage`` and return a list that accumulates the Python plan nodes of each staged DataFrame."""
    python_nodes = []

    def stage_spy(df):
        python_nodes.extend(
            re.findall(
                r"\w+EvalPython|MapIn\w+",
                df._jdf.queryExecution().sparkPlan().toString(),
            )
        )
        return stage(df)

    monkeypatch.setattr(module, "stage", stage_spy)
    return python_nodes


def test_page_stream_uses_single_batch_eval_python(spark, data_dir, monkeypatch):
    python_nodes = capture_staged_python_steps(pages, monkeypatch)
    monitors.page_harvest_stream(spark, data_dir)
    assert python_nodes == ["BatchEvalPython"]


def test_page_listing_refresh_uses_single_batch_eval_python(
    spark, data_dir, monkeypatch
):
    python_nodes = capture_staged_python_steps(harvest, monkeypatch)
    refresh.page_listing_refresh(spark, data_dir)
    assert python_nodes == ["BatchEvalPython"]


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of(market.approx_price_quartiles)
    assert "GreaterThanOrEqual(annee,2005)" in plan
    assert (
        "ReadSchema: struct<annee:int,prix_eur:decimal(10,2),carburant:string>" in plan
    )


def test_catalog_outlier_filters_are_pushed_down(plan_of):
    plan = plan_of(
        lambda *args: clean_catalog(
            rename_columns(read_table(*args, "raw_catalog"))
        ).survivors
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert all(
        f"GreaterThanOrEqual({measure}," in pushed_filters for measure in MEASURES
    )
