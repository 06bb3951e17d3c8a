"""Corporate actions: extract dividends and splits from the raw feed and back-adjust historical prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.functions.series import SeriesWindow
from candlemill.operators.bars import filter_midnight_bars, normalise_bars
from candlemill.operators.feed import ARRIVAL_ORDER
from candlemill.operators.keyed import get_latest_records
from candlemill.schemas import ACTION_NUMERIC_COLUMNS, DAY_KEY, PRICE_COLUMNS


def get_announced_actions(raw_bars: DataFrame) -> DataFrame:
    """Return each `action` and `amount` from the latest bar per ticker and date, with its unadjusted `close`."""
    latest_bars = get_latest_records(
        filter_midnight_bars(
            normalise_bars(raw_bars, (*ACTION_NUMERIC_COLUMNS, "close"))
        ),
        DAY_KEY,
        ARRIVAL_ORDER,
    )
    unpivot_expr = (
        "stack(2, 'dividend', dividends, 'split', stock_splits) AS (action, amount)"
    )
    return latest_bars.selectExpr(*DAY_KEY, unpivot_expr, "close").filter("amount > 0")


def get_corporate_actions(raw_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the announced actions, each with the number of stored price rows that predate it.

    Actions are unioned with the ticker's price rows so that a running count can replace a range join.
    """
    ticker_window = SeriesWindow(("ticker",), "date, action NULLS LAST")
    return (
        get_announced_actions(raw_bars)
        .drop("close")
        .unionByName(prices.select(*DAY_KEY), allowMissingColumns=True)
        .transform(
            derive,
            stored_rows_before=ticker_window.running("count_if", "action IS NULL"),
        )
        .filter("action IS NOT NULL")
    )


def get_pending_actions(raw_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return weekday actions dated after the ticker's last price row, with the `multiplier` for earlier prices.

    The multiplier is null for a dividend whose bar has no positive close.
    """
    last_dates = prices.groupBy("ticker").agg(*to_named_columns(last_date="max(date)"))
    pending = (
        get_announced_actions(raw_bars)
        .join(last_dates, "ticker")
        .filter("date > last_date AND weekday(date) < 5")
    )
    multiplier = "CASE WHEN action = 'split' THEN 1 / amount WHEN close > 0 THEN close / (close + amount) END"
    return pending.selectExpr(
        *DAY_KEY, "action", "amount", f"{multiplier} AS multiplier"
    )


def compute_adjustment_factors(actions: DataFrame) -> DataFrame:
    """Return the product and count of each ticker's multipliers. A ticker has at most two per day."""
    product = "aggregate(sort_array(collect_list(multiplier)), 1D, (product, next) -> product * next)"
    return actions.groupBy("ticker").agg(
        *to_named_columns(factor=product, n_actions="count(multiplier)")
    )


def restate_prices(prices: DataFrame, factors: DataFrame) -> DataFrame:
    """Multiply prices and divide volume by the ticker's adjustment factor."""
    joined = prices.join(factors, "ticker", "left")
    joined = derive(
        joined, factor="coalesce(factor, 1D)", n_actions="coalesce(n_actions, 0)"
    )
    return derive(
        joined,
        **{name: f"{name} * factor" for name in PRICE_COLUMNS},
        volume="try_divide(volume, factor)",
    )
