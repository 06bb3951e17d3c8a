"""End-to-end tests of pipeline runs against a store: affected data, crash recovery and idempotency."""

from datetime import date

import pytest
from candlemill.plans.migrations import link_existing_tables
from candlemill.plans.restatement import readjust_prices
from candlemill.plans.watchlist import watchlist_run
from candlemill.queries.features import features_rsi
from candlemill.queries.ingest_sql import PRICES_WITH_DOWNLOADS
from candlemill.queries.models import train_then_predict
from candlemill.schemas import BAR_FILES, INGEST_RUNS, PRICES, RAW_BARS
from candlemill.sources.tables import read_table, read_tables, table_path
from tests.support import (
    assert_same_rows,
    price_rows,
    raw_bar,
    run_sql,
    stopped_before,
    to_frame,
    tuples,
)


def test_resumed_watchlist_run_matches_reference_sql_and_skips_unlisted_tickers(
    spark, store, medium_tables, tmp_path
):
    link_existing_tables(
        store,
        *(table_path(medium_tables, name) for name in ("prices", "legacy_features"))
    )
    inputs = read_tables(spark, medium_tables, "ingest_runs", "vendor_answers")
    with stopped_before("tables/prices"):
        watchlist_run(store, *inputs)
    summary = watchlist_run(store, *inputs).cache()

    assert_same_rows(store.prices.read(), run_sql(medium_tables, PRICES_WITH_DOWNLOADS))
    assert (
        store.raw_bars.read()
        .groupBy("run_id", "ticker", "line_no")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    unlisted_df = summary.filter("NOT is_listed")
    legacy_features = read_table(spark, medium_tables, "legacy_features")
    assert (
        not unlisted_df.isEmpty()
        and store.models.read().join(unlisted_df, "ticker").isEmpty()
    )
    current_features = store.features.read().select(legacy_features.columns)
    assert_same_rows(
        *(
            df.join(unlisted_df, "ticker", "left_semi")
            for df in (current_features, legacy_features)
        )
    )
    assert summary.filter("is_listed AND feature_rows < price_rows").isEmpty()

    store.prices.read().write.parquet(table_path(tmp_path, "prices"))
    expected = features_rsi(spark, tmp_path).join(
        train_then_predict(spark, tmp_path), ["ticker", "date"], "left"
    )
    expected = expected.withColumnsRenamed(
        {"date": "last_date", "rsi_14": "last_rsi_14"}
    ).drop("predicted_up")
    actual = summary.filter("is_listed AND price_rows > 0").select(expected.columns)
    assert_same_rows(
        actual,
        expected.join(actual, ["ticker", "last_date"], "left_semi"),
        tolerance=1e-7,
    )

    unscored_tickers = tuples(
        store.report("watchlist").current().read("without_prediction")
    )
    assert unscored_tickers <= tuples(
        summary.filter("is_listed AND predicted_next_close IS NULL"), "ticker"
    )
    assert (
        summary.filter("predicted_up_probability BETWEEN 0 AND 1").count()
        > len(unscored_tickers)
        > 0
    )
    assert tuples(
        store.report("exploratory").current().read("coverage"), "ticker"
    ) == tuples(summary.filter("is_default"), "ticker")


@pytest.mark.parametrize(
    "stop", ["reports/restatement", "tables/prices", "tables/applied_actions"]
)
def test_restatement_applies_each_corporate_action_exactly_once_after_crash(
    spark, store, stop
):
    initial_prices = (
        price_rows("A", [100, 200], [1, 3])
        + price_rows("B", [7], [7])
        + price_rows("BIG", [1], [2**62])
    )
    store.prices.replace(to_frame(spark, initial_prices, PRICES))
    bars = [
        raw_bar(1, "2023-01-04", 9.0, stock_splits=10.0),
        *[raw_bar(2, "2023-01-05", 8.0, stock_splits=2.0, dividends=2.0)] * 2,
        raw_bar(3, "2023-01-06", 0.0, dividends=1.0),
        raw_bar(4, "2023-01-07", 9.0, stock_splits=10.0),
        raw_bar(5, "2023-01-06", 9.0, ticker="BIG", stock_splits=4.0),
    ]
    bars = to_frame(spark, bars, RAW_BARS)
    with stopped_before(stop):
        readjust_prices(store, bars)
    for _ in range(2):
        readjust_prices(store, bars)
    assert tuples(store.prices.read(), "ticker", "close", "volume") == {
        ("A", 40, 2),
        ("A", 80, 8),
        ("B", 7, 7),
        ("BIG", 1, 2**62),
    }
    report = store.report("restatement").current()
    assert tuples(report.read("skipped"), "day(date)") == {(6,)} and tuples(
        report.read("refused")
    ) == {("BIG",)}
