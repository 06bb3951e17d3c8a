"""Evaluation of logged forecasts against actual prices.

The log may contain any number of duplicates and be heavily skewed towards one ticker. Rows are deduplicated
map-side before the shuffle. The join with prices is on ticker and date, never on ticker alone, and is
salted if any join key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, is_finite, to_named_columns
from candlemill.functions.series import TICKER_WINDOW, SeriesWindow
from candlemill.operators.datasets import NEXT_CLOSE_RISES, get_next_closes
from candlemill.operators.keyed import get_latest_records
from candlemill.operators.metrics import rmse
from candlemill.operators.skew import HotKeys
from candlemill.schemas import DAY_KEY

MODEL_TICKER_KEY = ("model_name", "ticker")
IS_PRICE_FORECAST = is_finite("predicted_close")


def join_price_outcomes(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return price forecasts as `predicted`, with the day's `close` and the next close as `actual`, if known."""
    joined = _join_closes(
        forecasts.filter(IS_PRICE_FORECAST),
        "predicted_close AS predicted",
        prices,
        "left",
    )
    return joined.withColumnRenamed("next_close", "actual")


def get_settled_price_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    return join_price_outcomes(forecasts, prices).filter("actual IS NOT NULL")


def join_direction_outcomes(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return direction forecasts that match a price row, with `actual_up` and `predicted_up`."""
    return derive(
        _join_closes(
            forecasts.filter("up_probability BETWEEN 0 AND 1"),
            "up_probability",
            prices,
            "inner",
        ),
        actual_up=NEXT_CLOSE_RISES,
        predicted_up="if(up_probability > 0.5, 1, 0)",
    )


def backtest(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Backtest going long when a test forecast predicts a rise, per model and ticker, without transaction costs.

    Each day uses the latest forecast logged before its target date. `hold_return` is the buy-and-hold return
    over the same forecast days. `max_drawdown` is the strategy's largest peak-to-trough decline.
    """
    outcomes = derive(
        get_next_closes(prices), next_date=TICKER_WINDOW.lead("date")
    ).filter("close > 0 AND next_date IS NOT NULL")
    has_probability = "up_probability BETWEEN 0 AND 1"
    test_forecasts = forecasts.filter(
        f"split = 'test' AND ({has_probability} OR {IS_PRICE_FORECAST})"
    )
    joined = HotKeys(test_forecasts, DAY_KEY).join(
        test_forecasts, outcomes, "forecast_id, spark_partition_id()"
    )
    signals = joined.filter("date(logged_at) < next_date").selectExpr(
        *MODEL_TICKER_KEY,
        *("date", "logged_at", "forecast_id"),
        f"if({has_probability}, up_probability > 0.5, predicted_close > close) AS is_long",
        "next_close / close AS growth",
    )
    # There is one entry per day, so the collected list's size is bounded by the date range.
    histories = (
        get_latest_records(
            signals, [*MODEL_TICKER_KEY, "date"], ["logged_at", "forecast_id"]
        )
        .groupBy(*MODEL_TICKER_KEY)
        .agg(
            *to_named_columns(
                n_days="count(*)",
                n_long="count_if(is_long)",
                days="sort_array(collect_list((date, is_long, growth)))",
            )
        )
    )
    equity = "so_far.equity * if(day.is_long, day.growth, 1D)"
    final_state = f"""aggregate(days, (1D AS equity, 1D AS held, 1D AS peak, 1D AS worst), (so_far, day) -> (
        {equity} AS equity, so_far.held * day.growth AS held,
        greatest(so_far.peak, {equity}) AS peak, least(so_far.worst, {equity} / so_far.peak) AS worst
    ))"""
    metrics = to_named_columns(
        strategy_return="end.equity - 1",
        hold_return="end.held - 1",
        max_drawdown="end.worst - 1",
    )
    return derive(histories, end=final_state).select(
        *MODEL_TICKER_KEY, "n_days", "n_long", *metrics
    )


def build_leaderboard(settled_forecasts: DataFrame) -> DataFrame:
    """Rank each ticker's models by RMSE relative to a naive no-change baseline."""
    errors = settled_forecasts.groupBy("ticker", "model_name").agg(
        *to_named_columns(
            n_rows="count(*)",
            rmse=rmse("predicted - actual"),
            baseline_rmse=rmse("close - actual"),
        )
    )
    # Round so that floating-point summation order cannot break ties between models.
    rank_window = SeriesWindow(
        ("ticker",), "round(relative_rmse, 9) NULLS LAST, model_name"
    )
    return derive(
        derive(errors, relative_rmse="try_divide(rmse, baseline_rmse)"),
        place=rank_window.position(),
    )


def _join_closes(
    forecasts: DataFrame, value_expr: str, prices: DataFrame, how: str
) -> DataFrame:
    deduplicated = forecasts.selectExpr(
        "forecast_id", *MODEL_TICKER_KEY, "date", "split", value_expr
    ).distinct()
    return HotKeys(forecasts, DAY_KEY).join(
        deduplicated, get_next_closes(prices), "forecast_id", how
    )
