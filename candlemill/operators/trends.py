"""Daily trend metrics and date-by-ticker panels for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.formulas import (
    derive,
    derive_once,
    relative_change,
    comma_separated,
    to_named_columns,
)
from candlemill.functions.series import TICKER_WINDOW, SeriesWindow
from candlemill.operators.skew import HotKeys
from candlemill.schemas import DAY_KEY

ROLLING_WINDOW_ROWS = 20
PANELS = ("close", "return_1d", "volume_zscore", "rolling_vol_20d")


def add_trend_metrics(
    prices: DataFrame, series: SeriesWindow = TICKER_WINDOW
) -> DataFrame:
    """Add the daily return, running peak, drawdown, volume z-score and rolling volatility.

    Unlike the feature of the same name, this `return_1d` is not winsorized: reports are meant to show outliers.
    """
    base_metrics = derive(
        prices,
        return_1d=series.change("close"),
        roll_max=series.running("max", "close"),
        mean_volume=series.rolling("avg", "volume", ROLLING_WINDOW_ROWS),
        std_volume=series.rolling("stddev", "volume", ROLLING_WINDOW_ROWS),
    )
    return derive(
        base_metrics,
        drawdown=relative_change("close", "roll_max"),
        volume_zscore="try_divide(volume - mean_volume, std_volume)",
        rolling_vol_20d=series.rolling(
            "stddev", "return_1d", ROLLING_WINDOW_ROWS, has_nulls=True
        ),
    )


def rebase_trend_metrics(metrics: DataFrame, series: SeriesWindow) -> DataFrame:
    """Rebase contiguous slices of full-history metrics to match `add_trend_metrics` run on each slice alone.

    A value is kept if its whole lookback lies within the slice, so only the peak and drawdown are recomputed.
    """
    min_rows_by_metric = {
        "return_1d": 2,
        "volume_zscore": ROLLING_WINDOW_ROWS,
        "rolling_vol_20d": ROLLING_WINDOW_ROWS + 1,
    }
    return derive(
        derive(
            metrics, row_no=series.position(), roll_max=series.running("max", "close")
        ),
        drawdown=relative_change("close", "roll_max"),
        **{
            name: f"if(row_no >= {min_rows}, {name}, null)"
            for name, min_rows in min_rows_by_metric.items()
        },
    ).drop("row_no", "mean_volume", "std_volume")


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the unclipped `return_1d`, dropping rows where it is null."""
    returns = prices.selectExpr(
        *DAY_KEY, f"{TICKER_WINDOW.change('close')} AS return_1d"
    )
    return returns.filter("return_1d IS NOT NULL")


def build_panels(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = PANELS
) -> DataFrame:
    """Pivot each of `columns` to one row per group and date, with sorted `tickers` and matching `cells`.

    Each panel omits tickers and dates whose values are all null. Arrays replace pivot columns because every
    group has its own tickers, so row width is bounded by the group's ticker list. The dates of a large group
    are distributed across tasks. Scans `df` multiple times.
    """
    ticker_struct = f"struct(ticker, {comma_separated(columns)})"
    headers = (
        df.groupBy(*keys, "ticker")
        .agg(*to_named_columns(**{name: f"count({name}) > 0" for name in columns}))
        .groupBy(*keys)
        .agg(*to_named_columns(header=f"sort_array(collect_list({ticker_struct}))"))
    )
    values_by_date = df.groupBy(*keys, "date").agg(
        *to_named_columns(line=f"collect_list({ticker_struct})")
    )
    null_struct = f"struct(absent AS ticker, {comma_separated(f'double(null) AS {name}' for name in columns)})"
    null_padding = (
        f"transform(array_except(header.ticker, line.ticker), absent -> {null_struct})"
    )
    aligned = derive_once(
        HotKeys(df, keys).join(values_by_date, headers, spread_by="date"),
        padded=f"sort_array(if(size(line) = size(header), line, concat(line, {null_padding})))",
    )

    def build_panel_sql(name: str) -> str:
        def drop_empty_tickers(array_expr: str) -> str:
            return f"if(array_min(header.{name}), {array_expr}, filter({array_expr}, (value, place) -> header[place].{name}))"

        return f"'{name}', {drop_empty_tickers('header.ticker')}, {drop_empty_tickers(f'padded.{name}')}"

    stack_expr = f"stack({len(columns)}, {comma_separated(map(build_panel_sql, columns))}) AS (panel, tickers, cells)"
    return (
        aligned.selectExpr(*keys, "date", stack_expr)
        .filter("array_max(cells) IS NOT NULL")
        .selectExpr(*keys, "panel", "date", "tickers", "cells")
    )


def pivot_tickers(df: DataFrame, column: str, tickers: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per given ticker, averaging duplicates and dropping empty dates."""
    filtered = df.filter(col("ticker").isin(list(tickers)) & col(column).isNotNull())
    return filtered.groupBy("date").pivot("ticker", list(tickers)).avg(column)
