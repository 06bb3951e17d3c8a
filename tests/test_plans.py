"""Tests for the physical plan properties that jobs need to scale, and for empty input handling."""

import inspect
import re
from datetime import date

import pytest
from candlemill.operators import screening
from candlemill.operators.features import compute_features
from candlemill.operators.requests import Selector
from candlemill.queries import (
    features,
    forecasts,
    ingest,
    market,
    models,
    reports,
    streams,
)
from candlemill.sources.tables import (
    read_table,
    filter_by_tickers_and_dates,
    table_path,
)
from tests.support import settings

ALL_QUERIES = [
    query
    for module in (features, forecasts, ingest, market, models, reports, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_all_features_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_tables, plan_of
):
    plan = plan_of(compute_features(read_table(spark, small_tables, "prices")))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("- Sort ")) == (
        1,
        1,
        2,
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_single_feature_prunes_unused_columns_and_expressions(
    spark, small_tables, plan_of
):
    plan = plan_of(features.features_rsi(spark, small_tables))
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in plan
    assert "percentile" not in plan and "stddev" not in plan


def test_feature_unpivot_and_aggregation_share_codegen_stage(
    spark, small_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(screening, "materialise", lambda df: df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(features.feature_target_correlation(spark, small_tables))
    (codegen_stage,) = re.findall(r"(\*\(\d+\)) Generate", plan)
    assert f"{codegen_stage} HashAggregate" in plan


def test_price_filters_are_pushed_down_to_every_scan_of_upserted_table(
    store, small_tables, plan_of
):
    store.prices.link(table_path(small_tables, "prices"))
    store.prices.upsert(store.prices.read().limit(3))
    plan = plan_of(
        filter_by_tickers_and_dates(store.prices.read(), ["A"], start=date(2024, 1, 2)),
        "formatted",
    )
    assert (
        plan.count("EqualTo(ticker,A)")
        == plan.count("GreaterThanOrEqual(date")
        == plan.count("ReadSchema")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        reports.top_drawdowns(spark, small_tables)
    )


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_empty_input_returns_empty_result(result):
    assert result.num_rows == 0
