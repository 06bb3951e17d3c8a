"""Price queries, data-quality checks and exploratory report sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.formulas import derive
from candlemill.operators import (
    coverage,
    distributions,
    drawdowns,
    requests,
    selections,
    trends,
)
from candlemill.operators.bars import BAR_TIME_UTC
from candlemill.operators.correlation import correlation_matrices
from candlemill.operators.selections import REQUEST_WINDOW
from candlemill.operators.skew import HotKeys, repartition_by_ticker
from candlemill.plans import reports
from candlemill.queries.stores import create_store
from candlemill.schemas import DAY_KEY
from candlemill.sources.tables import read_table, read_tables
from candlemill.storage.scratch import materialise

_WINDOW_KEY = ["window_label"]


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for every request, and return a summary per request and window."""
    store = create_store(spark, data_dir, prices="prices")
    return reports.exploratory_report(
        store, read_table(spark, data_dir, "report_requests")
    )


def query_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices matching each request's tickers and date range."""
    return requests.query_prices(
        *read_tables(spark, data_dir, "report_requests", "prices")
    )


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's window spec into named trailing windows."""
    return requests.parse_report_windows(read_table(spark, data_dir, "report_requests"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid values and missing days per ticker in the prices, legacy prices and raw bars."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("prices", "legacy_prices", "raw_bars")
    }
    sources["raw_bars"] = derive(sources["raw_bars"], date=f"date({BAR_TIME_UTC})")
    return coverage.coverage_by_source(sources)


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing business days to backfill for each ticker."""
    return coverage.missing_day_gaps(read_table(spark, data_dir, "prices"))


def enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each daily close with its unclipped return, running peak, drawdown, volume z-score and volatility."""
    return trends.add_trend_metrics(
        repartition_by_ticker(read_table(spark, data_dir, "prices"))
    ).selectExpr(
        *DAY_KEY,
        "close",
        "return_1d",
        "roll_max",
        "drawdown",
        "volume_zscore",
        "rolling_vol_20d",
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of all tickers' daily returns for the full history and each default window."""
    prices = read_table(spark, data_dir, "prices")
    returns = requests.explode_default_windows(
        materialise(trends.compute_daily_returns(prices)), prices
    )
    return distributions.histogram(
        returns, distributions.return_extents(returns, _WINDOW_KEY), _WINDOW_KEY
    )


def return_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q points of all tickers' daily returns for the full history and each default window."""
    prices = read_table(spark, data_dir, "prices")
    returns = requests.explode_default_windows(
        trends.compute_daily_returns(prices), prices
    )
    return distributions.qq_points(returns, _WINDOW_KEY, split=True)


def top_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest drawdowns across all tickers for the full history and each default window."""
    prices = read_table(spark, data_dir, "prices")
    return drawdowns.top_drawdowns(
        requests.explode_default_windows(trends.add_trend_metrics(prices), prices),
        _WINDOW_KEY,
    )


def trend_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each request's close, return, volume z-score and volatility into date-by-ticker panels."""
    series = selections.selection_series(_build_selector(spark, data_dir))
    return trends.build_panels(materialise(series.drop("drawdown")), ["request_id"])


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily ticker returns for each request and window."""
    report_requests, prices = read_tables(spark, data_dir, "report_requests", "prices")
    selector = requests.Selector(report_requests.filter("size(tickers) > 1"), prices)
    windows = requests.parse_report_windows(selector.requests)
    return correlation_matrices(
        selections.selection_series(selector), windows, ["request_id"]
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-ticker data-quality checks on the prices selected by each request."""
    return selections.selection_coverage(_build_selector(spark, data_dir))


def request_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of daily returns for each request and window."""
    returns = _load_request_returns(spark, data_dir)
    return distributions.histogram(
        returns, distributions.return_extents(returns, REQUEST_WINDOW), REQUEST_WINDOW
    )


def request_return_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q points of daily returns for each request and window."""
    returns = _load_request_returns(spark, data_dir)
    return distributions.qq_points(
        returns, REQUEST_WINDOW, split=bool(HotKeys(returns, REQUEST_WINDOW))
    )


def request_top_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest drawdowns per request and window, using only the request's selected prices."""
    return drawdowns.top_drawdowns(
        selections.window_series(_build_selector(spark, data_dir)), REQUEST_WINDOW
    )


def _load_request_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    series = selections.window_series(_build_selector(spark, data_dir))
    return materialise(
        series.select(*REQUEST_WINDOW, "ticker", "return_1d").filter(
            "return_1d IS NOT NULL"
        )
    )


def _build_selector(spark: SparkSession, data_dir: str) -> requests.Selector:
    return requests.Selector(*read_tables(spark, data_dir, "report_requests", "prices"))
