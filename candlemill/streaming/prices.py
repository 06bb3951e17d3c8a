"""Indicators, alerts and predictions computed from a stream of prices.

A late-arriving row can change every subsequent value in a ticker's history. The state store therefore keeps each
ticker's full history (a few numbers per calendar day), and each batch emits the histories of only the tickers it
updated. The batch operators then run on those histories, so streaming and batch results stay consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from candlemill.functions.formulas import comma_separated, to_named_columns
from candlemill.operators import scoring
from candlemill.operators.datasets import get_latest_rows
from candlemill.operators.features import compute_features, compute_model_inputs
from candlemill.operators.keyed import conform_to_schema
from candlemill.operators.trends import add_trend_metrics
from candlemill.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PREDICTIONS,
    PRICES,
    STRING,
    doubles,
    struct,
)
from candlemill.storage.scratch import materialise
from candlemill.storage.store import Store
from candlemill.storage.table import PARTITION_BY_TICKER, Table
from candlemill.streaming.runner import start

INDICATORS = (
    "close",
    "sma_20",
    "ema_20",
    "macd_line",
    "macd_signal",
    "rsi_14",
    "drawdown",
)
ALERT_ZSCORE = 3

_ALERT_SCHEMA = struct(date=DATE, volume=LONG, mean_volume=DOUBLE, volume_zscore=DOUBLE)


def live_indicators(store: Store) -> Table:
    schema = struct(struct(ticker=STRING, n_rows=LONG, date=DATE), doubles(*INDICATORS))
    return store.table("live_indicators", schema, ["ticker"], PARTITION_BY_TICKER)


def live_predictions(store: Store) -> Table:
    return store.table("live_predictions", PREDICTIONS, ["ticker"], PARTITION_BY_TICKER)


def read_volume_alerts(store: Store) -> DataFrame:
    return _get_alerts_table(store).read().selectExpr("ticker", "inline(alerts)")


def stream_indicators(
    store: Store, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the indicators for each ticker's latest date into `live_indicators`."""

    def compute_latest_indicators(history_df: DataFrame) -> DataFrame:
        features_df = compute_features(
            history_df, ["row_no", "next_close", *INDICATORS]
        )
        return features_df.filter("next_close IS NULL").withColumnRenamed(
            "row_no", "n_rows"
        )

    return _start_upsert_stream(
        store,
        live_indicators(store),
        prices,
        ["close"],
        compute_latest_indicators,
        every,
    )


def stream_volume_alerts(
    store: Store, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that records days whose 20-day volume z-score reaches `ALERT_ZSCORE`, for `read_volume_alerts`.

    A ticker's alerts are stored as one array, so overwriting it also retracts alerts invalidated by late data.
    """

    def compute_alerts(history_df: DataFrame) -> DataFrame:
        alert_expr = f"if(volume_zscore >= {ALERT_ZSCORE}, struct({comma_separated(_ALERT_SCHEMA.names)}), null)"
        return (
            add_trend_metrics(history_df)
            .groupBy("ticker")
            .agg(*to_named_columns(alerts=f"collect_list({alert_expr})"))
        )

    return _start_upsert_stream(
        store, _get_alerts_table(store), prices, ["volume"], compute_alerts, every
    )


def stream_predictions(
    store: Store, prices: DataFrame, models: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest-date prediction for each ticker with valid models into `live_predictions`.

    Models are validated once, at startup. Restart the stream to pick up new ones.
    """
    model_pairs_df = materialise(scoring.model_pairs(models))

    def compute_latest_predictions(history_df: DataFrame) -> DataFrame:
        return scoring.predict(
            materialise(get_latest_rows(compute_model_inputs(history_df), 1)),
            model_pairs_df,
        )

    return _start_upsert_stream(
        store,
        live_predictions(store),
        prices,
        ["close", "volume"],
        compute_latest_predictions,
        every,
    )


def _get_alerts_table(store: Store) -> Table:
    return store.table(
        "volume_alerts",
        struct(ticker=STRING, alerts=ArrayType(_ALERT_SCHEMA)),
        ["ticker"],
        PARTITION_BY_TICKER,
    )


def _start_upsert_stream(
    store: Store,
    table: Table,
    prices: DataFrame,
    state_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Keep each ticker's history of `state_columns`, apply `transform` to updated tickers and upsert into `table`."""
    histories_df = prices.groupBy("ticker").agg(
        *to_named_columns(
            days=f"collect_set(struct(date, {comma_separated(state_columns)}))"
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            transform(
                conform_to_schema(batch_df.selectExpr("ticker", "inline(days)"), PRICES)
            )
        )

    return start(store, table.name, histories_df, process_batch, every)
