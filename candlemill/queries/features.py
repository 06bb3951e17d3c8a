"""Technical feature queries: the feature table, individual feature families and feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import features, screening
from candlemill.plans import features as feature_jobs
from candlemill.plans.ingest import ingest_prices
from candlemill.queries.stores import create_store
from candlemill.schemas import DAY_KEY
from candlemill.sources.tables import read_table, read_tables

FEATURE_FAMILIES = {
    "lags": (
        "close_lag_1",
        "close_lag_3",
        "close_lag_5",
        "volume_lag_1",
        "volume_lag_3",
        "momentum_5d",
        "price_change",
    ),
    "returns": (
        "return_1d",
        "return_5d",
        "return_10d",
        "log_return_1d",
        "log_return_5d",
        "log_return_10d",
    ),
    "return_stats": (
        "rolling_mean_return_5d",
        "rolling_std_return_5d",
        "rolling_sharpe_5d",
    ),
    "moving_averages": (
        "sma_5",
        "sma_10",
        "sma_20",
        "close_to_sma_5",
        "sma_ratio_5_20",
    ),
    "ema_macd": ("ema_5", "ema_10", "ema_20", "macd_line", "macd_signal", "macd_hist"),
    "volatility_bands": (
        "rolling_std_close_5d",
        "rolling_std_close_10d",
        "rolling_std_close_20d",
        "bollinger_upper_20d",
        "bollinger_lower_20d",
        "bollinger_bandwidth_20d",
        "volatility_ratio",
    ),
    "range": (
        "true_range",
        "avg_true_range_5d",
        "high_low_spread",
        "close_position_in_range",
        "rolling_high_20d",
        "rolling_low_20d",
        "close_to_rolling_high_20d",
    ),
    "volume": (
        "volume_change",
        "volume_sma_5",
        "volume_sma_10",
        "volume_zscore_5d",
        "price_volume_trend",
    ),
    "rsi": ("rsi_14",),
    "drawdown": ("drawdown", "max_drawdown_20d"),
    "streaks": ("streak_up", "streak_down"),
}
REFRESH_SAMPLE = (
    "return_1d",
    "sma_20",
    "ema_20",
    "rsi_14",
    "drawdown",
    "price_volume_trend",
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all 51 features for every price row into the legacy feature table and return the result."""
    store = create_store(spark, data_dir, prices="prices", features="legacy_features")
    feature_jobs.build_features(store)
    return store.features.read()


def conform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy feature table through a store, conformed to the current 53-column schema."""
    return features.conform_features(
        create_store(spark, data_dir, features="legacy_features").features.read()
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features, ingest the raw bars, and return the refreshed rows of the tickers that changed."""
    store = create_store(spark, data_dir, prices="prices")
    existing_keys = store.prices.read().selectExpr(*DAY_KEY, "true AS was_known")
    feature_jobs.build_features(store)
    ingest_prices(store, *read_tables(spark, data_dir, "ingest_runs", "raw_bars"))
    refreshed = feature_jobs.refresh_features(store).join(
        existing_keys, list(DAY_KEY), "left"
    )
    return refreshed.selectExpr(
        *DAY_KEY, "was_known IS NULL AS is_new", *REFRESH_SAMPLE
    )


def features_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged closes and volumes, five-day momentum and the open-to-close change."""
    return _compute_feature_family(spark, data_dir, "lags")


def features_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winsorized simple and log returns over 1, 5 and 10 rows."""
    return _compute_feature_family(spark, data_dir, "returns")


def features_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and Sharpe ratio of the last five winsorized returns."""
    return _compute_feature_family(spark, data_dir, "return_stats")


def features_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close, plus the close-to-SMA and short-to-long SMA ratios."""
    return _compute_feature_family(spark, data_dir, "moving_averages")


def features_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD line, signal and histogram."""
    return _compute_feature_family(spark, data_dir, "ema_macd")


def features_volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling standard deviations of the close and the Bollinger bands derived from them."""
    return _compute_feature_family(spark, data_dir, "volatility_bands")


def features_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily range and the position of the close within the daily and 20-day ranges."""
    return _compute_feature_family(spark, data_dir, "range")


def features_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change, moving averages and z-score of volume, and the price-volume trend."""
    return _compute_feature_family(spark, data_dir, "volume")


def features_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index over 14 rows from unsmoothed gains and losses."""
    return _compute_feature_family(spark, data_dir, "rsi")


def features_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown from the running peak close and the maximum drawdown over 20 rows."""
    return _compute_feature_family(spark, data_dir, "drawdown")


def features_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive up and down days for each ticker."""
    return _compute_feature_family(spark, data_dir, "streaks")


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MACD crossovers, RSI extremes and Bollinger breakouts, each with its next-day return."""
    return screening.detect_indicator_signals(read_table(spark, data_dir, "prices"))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature and correlate it with the next-day return for feature selection."""
    return screening.compute_feature_target_correlation(
        read_table(spark, data_dir, "prices")
    )


def _compute_feature_family(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return features.compute_features(
        read_table(spark, data_dir, "prices"), FEATURE_FAMILIES[name]
    )
