"""Aggregations of the price table by day and by period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.calendar import business_days
from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.functions.series import TICKER_WINDOW, SeriesWindow
from candlemill.operators.ordered import daily_median
from candlemill.storage.scratch import materialise

# The calendar unit of each bar interval. Weeks start on Monday.
BAR_INTERVALS = {"1wk": "week", "1mo": "month"}
# A close must exceed its average by this factor, so that rounding error never flags a flat series.
ABOVE_AVERAGE_FACTOR = 1.000000001


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return the numbered business days in the date range of `prices`, with each day's ticker count."""
    counts = prices.groupBy("date").count()
    days = counts.selectExpr(
        "min(date) AS first_date", "max(date) AS last_date"
    ).selectExpr(
        f"posexplode({business_days('first_date', 'last_date')}) AS (days_before, date)"
    )
    return days.join(counts, "date", "left").selectExpr(
        "date", "days_before + 1L AS day_number", "coalesce(count, 0L) AS n_tickers"
    )


def resample(prices: DataFrame) -> DataFrame:
    """Resample prices to weekly and monthly bars with period-over-period returns, in a single shuffle."""
    periods = comma_separated(
        f"'{interval}', trunc(date, '{unit}')"
        for interval, unit in BAR_INTERVALS.items()
    )
    bars = (
        prices.repartition("ticker")
        .selectExpr(
            "*",
            f"stack({len(BAR_INTERVALS)}, {periods}) AS (bar_interval, period_start)",
        )
        .groupBy("bar_interval", "ticker", "period_start")
        .agg(
            *to_named_columns(
                open="min_by(open, date)",
                high="max(high)",
                low="min(low)",
                close="max_by(close, date)",
                volume="sum(volume)",
                n_days="count(*)",
            )
        )
    )
    return derive(
        bars,
        period_return=SeriesWindow(("ticker", "bar_interval"), "period_start").change(
            "close"
        ),
    )


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily breadth: advancers, decliners, and tickers above their 20-day SMA or at their running high."""
    indicators = materialise(
        prices.selectExpr(
            "date",
            "volume",
            f"{TICKER_WINDOW.change('close')} AS return_1d",
            f"close > {ABOVE_AVERAGE_FACTOR}D * {TICKER_WINDOW.rolling('avg', 'close', 20)} AS is_above_average",
            f"close = {TICKER_WINDOW.running('max', 'close')} AS is_at_peak",
        )
    )
    return_aggs = {
        "n_tickers": "count(*)",
        "advancers": "count_if(return_1d > 0)",
        "decliners": "count_if(return_1d < 0)",
        "unchanged": "count_if(return_1d = 0)",
        "mean_return": "avg(return_1d)",
    }
    level_aggs = {
        "above_sma_20": "count_if(is_above_average)",
        "at_peak": "count_if(is_at_peak)",
        "total_volume": "sum(volume)",
    }
    summary = indicators.groupBy("date").agg(
        *to_named_columns(**return_aggs, **level_aggs)
    )
    return summary.join(
        daily_median(indicators, "return_1d", "median_return"), "date"
    ).selectExpr("date", *return_aggs, "median_return", *level_aggs)
