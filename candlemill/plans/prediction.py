"""Generate next-day predictions from saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.models.fitting import predict_nonlinear
from candlemill.models.pooled import score_with_saved_model
from candlemill.operators import scoring
from candlemill.operators.datasets import LATEST_ROWS, get_latest_rows
from candlemill.sources.tables import Tickers, filter_by_tickers_and_dates
from candlemill.storage.scratch import materialise, tidying_up
from candlemill.storage.store import Store
from candlemill.storage.table import Table


class ModelStoreError(RuntimeError):
    """Raised when no models have been saved or all saved models are malformed."""


def load_models(table: Table) -> DataFrame:
    """Read a model table, raising `ModelStoreError` if it was never written or contains only incomplete rows."""
    if table.version() == 0:
        raise ModelStoreError(f"no models have been saved in {table.folder.path}")
    models = table.read()
    is_complete = "ticker IS NOT NULL AND kind IS NOT NULL AND model IS NOT NULL"
    if models.filter(is_complete).isEmpty() and not models.isEmpty():
        raise ModelStoreError(f"the rows in {table.folder.path} are not models")
    return models


@tidying_up()
def predict_latest(
    store: Store, features: DataFrame, models: DataFrame, rows: int = LATEST_ROWS
) -> DataFrame:
    """Predict the next close and direction for each ticker's latest rows with its linear and logistic models.

    Publishes the 'predictions' report with two tables: `latest`, which is returned, and `unscored`, which lists
    the tickers that lack a usable model or feature rows.
    """
    model_pairs = materialise(scoring.model_pairs(models))
    latest_features = materialise(get_latest_rows(features, rows))
    with store.report("predictions").publish() as report_version:
        report_version.write(
            "unscored", scoring.unscored_tickers(latest_features, model_pairs)
        )
        return report_version.write(
            "latest", scoring.predict(latest_features, model_pairs)
        )


def predict_from_store(
    store: Store, rows: int = LATEST_ROWS, tickers: Tickers = None
) -> DataFrame:
    """Run `predict_latest` on the store's features and models, optionally filtered to `tickers`."""
    features, models = (
        filter_by_tickers_and_dates(df, tickers)
        for df in (store.features.read(), load_models(store.models))
    )
    return predict_latest(store, features, models, rows)


def predict_nonlinear_from_store(
    store: Store, rows: int = LATEST_ROWS, tickers: Tickers = None
) -> DataFrame:
    """Score each ticker's latest rows with its saved boosted and neural models."""
    latest_features = get_latest_rows(
        filter_by_tickers_and_dates(store.features.read(), tickers), rows
    )
    return predict_nonlinear(
        latest_features,
        filter_by_tickers_and_dates(load_models(store.nonlinear_models), tickers),
    )


def predict_pooled_from_store(
    store: Store, rows: int = LATEST_ROWS, tickers: Tickers = None
) -> DataFrame:
    """Score each ticker's latest rows with the saved pooled model."""
    report = store.report("training/pooled")
    if not report.exists():
        raise ModelStoreError(f"no pooled model has been saved in {report.folder.path}")
    latest_features = get_latest_rows(
        filter_by_tickers_and_dates(store.features.read(), tickers), rows
    )
    return score_with_saved_model(
        latest_features,
        report.current().read("model").first(),
        report.current().read("scaling"),
    )
