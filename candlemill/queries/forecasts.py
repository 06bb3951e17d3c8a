"""Evaluation queries for logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import forecasts, metrics
from candlemill.operators.forecasts import MODEL_TICKER_KEY
from candlemill.operators.skew import HotKeys
from candlemill.plans.reports import forecast_metrics_report
from candlemill.queries.stores import create_store
from candlemill.sources.tables import read_table, read_tables

_HEADLINE_METRIC_FIELDS = (
    "size",
    "metrics.rmse",
    "metrics.mae",
    "metrics.r2",
    "target_stats.median",
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price forecast error metrics and target statistics per model, ticker and split."""
    return metrics.regression_metrics(
        _load_settled_forecasts(spark, data_dir), [*MODEL_TICKER_KEY, "split"]
    )


def metrics_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regression metrics as nested JSON and read them back as flat train and test columns."""
    store = create_store(spark, data_dir, prices="prices")
    report_df = forecast_metrics_report(store, read_table(spark, data_dir, "forecasts"))
    columns = [
        f"{split}.{field} AS {split}_{field.rpartition('.')[2]}"
        for split in metrics.SPLITS
        for field in _HEADLINE_METRIC_FIELDS
    ]
    return report_df.selectExpr(*MODEL_TICKER_KEY, *columns)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's price models by test RMSE relative to a naive no-change baseline."""
    return forecasts.build_leaderboard(
        _load_settled_forecasts(spark, data_dir).filter("split = 'test'")
    )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model against buy-and-hold, going long only when it forecasts a price increase."""
    return forecasts.backtest(*read_tables(spark, data_dir, "forecasts", "prices"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance, accuracy, precision, recall, F1 and ROC AUC per direction model, ticker and split."""
    keys = [*MODEL_TICKER_KEY, "split"]
    return metrics.classification_metrics(
        _load_direction_outcomes(spark, data_dir), keys, _has_hot_model(spark, data_dir)
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per direction model and ticker on the test split."""
    test_df = _load_direction_outcomes(spark, data_dir).filter("split = 'test'")
    return metrics.roc_points(
        test_df, MODEL_TICKER_KEY, _has_hot_model(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test forecasts by actual and predicted direction for each model and ticker."""
    return metrics.confusion_counts(
        _load_direction_outcomes(spark, data_dir).filter("split = 'test'"),
        MODEL_TICKER_KEY,
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rate of price increases across all tickers."""
    return metrics.calibration(
        _load_direction_outcomes(spark, data_dir), ["model_name", "split"]
    )


def _load_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.get_settled_price_forecasts(
        *read_tables(spark, data_dir, "forecasts", "prices")
    )


def _load_direction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_direction_outcomes(
        *read_tables(spark, data_dir, "forecasts", "prices")
    )


def _has_hot_model(spark: SparkSession, data_dir: str) -> bool:
    """Return whether any (model, ticker) key has too many probability forecasts to rank in a single task."""
    return bool(
        HotKeys(
            read_table(spark, data_dir, "forecasts").filter(
                "up_probability IS NOT NULL"
            ),
            MODEL_TICKER_KEY,
        )
    )
