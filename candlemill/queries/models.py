"""Dataset, training and prediction queries for the next-day models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import fitting, validation
from candlemill.operators import datasets, scoring
from candlemill.operators.features import compute_model_inputs
from candlemill.operators.skew import estimate_partition_count
from candlemill.plans import prediction, training
from candlemill.queries.stores import create_store
from candlemill.sources.tables import read_table, read_tables
from candlemill.storage.store import Store


def regression_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model inputs labelled with the next close, with a chronological train/test split per ticker."""
    return datasets.build_regression_dataset(
        _load_labelled_prices(spark, data_dir)
    ).drop("close")


def direction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model inputs with next-day direction labels, a chronological split and balanced class weights."""
    return datasets.build_direction_dataset(_load_labelled_prices(spark, data_dir))


def input_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each ticker's training-set scaling parameters and test-set drift statistics."""
    scaling = datasets.summarise_input_scaling(
        datasets.build_regression_dataset(_load_labelled_prices(spark, data_dir))
    )
    with Store.scratch(spark).report("input_scaling").publish() as report_version:
        return report_version.write("scaling", scaling)


def latest_feature_rows(
    spark: SparkSession, data_dir: str, rows: int = datasets.LATEST_ROWS
) -> DataFrame:
    """Return the model inputs for each ticker's latest rows."""
    return datasets.get_latest_rows(
        compute_model_inputs(read_table(spark, data_dir, "prices")), rows
    )


def train_linear_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model of the next close per ticker, and return its metrics."""
    return training.train(_build_store_with_inputs(spark, data_dir), training.LINEAR)


def train_logistic_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a class-balanced logistic model of the direction per ticker, and return its metrics."""
    return training.train(_build_store_with_inputs(spark, data_dir), training.LOGISTIC)


def train_boosted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save gradient-boosted trees for the next close per ticker, and return their metrics."""
    return training.train(_build_store_with_inputs(spark, data_dir), training.BOOSTED)


def train_neural_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a dense network for the next close per ticker, and return its metrics."""
    return training.train(
        _build_store_with_inputs(spark, data_dir), training.NEURAL_CLOSE
    )


def train_neural_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a dense network for the next direction per ticker, and return its metrics."""
    return training.train(
        _build_store_with_inputs(spark, data_dir), training.NEURAL_DIRECTION
    )


def pooled_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one direction model across all tickers, so that tickers with short histories also get predictions."""
    return training.train_pooled(_build_store_with_inputs(spark, data_dir))


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation strength on each ticker's holdout set, and save the best model."""
    return training.tune_logistic(_build_store_with_inputs(spark, data_dir))


def linear_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per ticker and return the actual and predicted next close for every row."""
    fits = fitting.fit_linear(
        datasets.build_regression_dataset(_load_labelled_prices(spark, data_dir))
    )
    return fitting.close_predictions(fits).drop("noise")


def walk_forward_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly walk-forward errors per ticker for a linear model refitted on an expanding window."""
    return validation.evaluate_walk_forward(
        datasets.build_regression_dataset(_load_labelled_prices(spark, data_dir))
    )


def train_then_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear and logistic models, then reload them and score the latest days."""
    store = _build_store_with_inputs(spark, data_dir)
    training.retrain(store, (training.LINEAR, training.LOGISTIC))
    return prediction.predict_from_store(store)


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close and direction for each ticker's latest five days using its current saved models."""
    prices, models = read_tables(spark, data_dir, "prices", "stored_models")
    return prediction.predict_latest(
        Store.scratch(spark), compute_model_inputs(prices), models
    )


def unscored_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that cannot be scored, with the reasons for each."""
    prices, models = read_tables(spark, data_dir, "prices", "stored_models")
    return scoring.unscored_tickers(prices, scoring.model_pairs(models))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical day using the models available at that point in time."""
    prices, models = read_tables(spark, data_dir, "prices", "stored_models")
    return scoring.score_history(compute_model_inputs(prices), models)


def model_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved model is valid and current, and which inputs its ticker requires."""
    return scoring.audit_models(read_table(spark, data_dir, "stored_models"))


def _load_labelled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.label_prices(read_table(spark, data_dir, "prices"))


def _build_store_with_inputs(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with the prices and a feature table containing only the model inputs."""
    store = create_store(spark, data_dir, prices="prices")
    prices = store.prices.read()
    store.features.replace(
        compute_model_inputs(prices), spread_over=estimate_partition_count(prices)
    )
    return store
