"""Raw feed diagnostics: bar revision history and duplicate delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.calendar import format_month
from candlemill.functions.formulas import to_named_columns
from candlemill.operators.bars import normalise_bars
from candlemill.operators.ordered import OrderedGroups
from candlemill.operators.skew import HotKeys

ARRIVAL_ORDER = ("received_at", "bar_id")
# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def build_bar_revisions(raw_bars: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history. A version is valid from its arrival until different values arrive.

    Every run redelivers the bars of popular tickers, so one bar's deliveries may not fit in a single task.
    """
    key = ("ticker", "bar_time_utc")
    bars = normalise_bars(raw_bars.filter("bar_time IS NOT NULL"))
    deliveries = OrderedGroups.of(key, ARRIVAL_ORDER, split=bool(HotKeys(bars, key)))
    deduplicated = bars.selectExpr(
        *key, *ARRIVAL_ORDER, "close", "adj_close", "volume"
    ).distinct()
    values_expr = "struct(close, adj_close, volume)"
    with_previous = deliveries.with_previous(
        deliveries.cut(deduplicated), values_expr, "previous"
    )
    versions = deliveries.keep(
        with_previous, f"previous IS DISTINCT FROM {values_expr}"
    )
    numbered = deliveries.running_totals(versions, version_no="1")
    return deliveries.with_next(numbered, "received_at", "valid_to").selectExpr(
        *key,
        "version_no",
        "bar_id",
        "close",
        "adj_close",
        "volume",
        "received_at AS valid_from",
        "valid_to",
    )


def estimate_cardinality(raw_bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per arrival day, per month and overall ('all').

    HyperLogLog sketches are built once, by day, and then merged for the monthly and overall estimates.
    """

    def build_estimate_expr(sketch_col: str) -> str:
        # A union with itself switches a sketch to the estimator that is independent of insertion order.
        return f"hll_sketch_estimate(hll_union(hll_union_agg({sketch_col}), hll_union_agg({sketch_col})))"

    bar_hash = "if(bar_time IS NULL, null, xxhash64(ticker, bar_time_utc))"
    daily_sketches = (
        normalise_bars(raw_bars)
        .groupBy(*to_named_columns(day="date(received_at)"))
        .agg(
            *to_named_columns(
                n_rows="count(*)",
                tickers=f"hll_sketch_agg(xxhash64(ticker), {SKETCH_BITS})",
                bars=f"hll_sketch_agg({bar_hash}, {SKETCH_BITS})",
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(array(string(day), {format_month('day')}, 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            *to_named_columns(
                n_rows="sum(n_rows)",
                distinct_tickers=build_estimate_expr("tickers"),
                distinct_bars=build_estimate_expr("bars"),
            )
        )
    )
