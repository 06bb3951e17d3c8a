"""Market-wide queries: trading calendar, breadth, drawdowns, tail risk and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import (
    correlation,
    distributions,
    drawdowns,
    factor,
    market,
    peers,
)
from candlemill.operators.trends import compute_daily_returns
from candlemill.sources.tables import read_table


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business day in the price table's date range with its ticker count."""
    return market.build_trading_calendar(read_table(spark, data_dir, "prices"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily prices to weekly and monthly bars with period returns."""
    return market.resample(read_table(spark, data_dir, "prices"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily breadth: advancers, decliners, mean and median return, and tickers above their SMA or at a peak."""
    return market.compute_market_breadth(read_table(spark, data_dir, "prices"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough, depth, duration and recovery date."""
    return drawdowns.drawdown_episodes(read_table(spark, data_dir, "prices"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all daily returns per month and overall, for tail risk and clipping bounds."""
    return distributions.approx_quantiles(
        compute_daily_returns(read_table(spark, data_dir, "prices"))
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ticker pairs with strongly positively correlated returns over the last year."""
    return correlation.correlated_pairs(read_table(spark, data_dir, "prices"))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five peers by correlation using approximate search."""
    return peers.find_approx_peers(read_table(spark, data_dir, "prices"))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into the connected components formed by strongly correlated pairs."""
    return correlation.correlation_clusters(read_table(spark, data_dir, "prices"))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of returns over the last year."""
    return factor.compute_market_factor(read_table(spark, data_dir, "prices"))
