"""Exponential moving averages (EMA) and the MACD from window sums, without recursion or Python workers.

The gap between a series and its EMA with decay d = 1 - 2/(span + 1) satisfies

    gap[t] = d * (gap[t-1] + change[t]),    gap[first] = 0,

so the gap is the sum of all changes so far, each weighted by a power of d. Using gaps keeps the price level
out of the sums: a constant series gives exactly 0, and the MACD avoids catastrophic cancellation.

The weighted sum is a running sum of change / d**step, rescaled by d**step. Because d**-step would overflow on
a long history, rows are split into chunks and the step restarts in each. The final gap of the previous chunk
is carried over, computed by aggregating the sums of all earlier chunks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from candlemill.functions.formulas import Layer
from candlemill.functions.series import TICKER_WINDOW, SeriesWindow

CHUNK_ROWS = 1024
# Short spans use smaller chunks, so that d**-step stays below exp(MAX_EXPONENT).
MAX_EXPONENT = 530
# Matches the per-ticker sort order left by `build_ema_gap_layers`, so later uses of this window need no extra sort.
CROSS_CHUNK_WINDOW = SeriesWindow(TICKER_WINDOW.keys, "chunk, date")


def gap(span: int) -> str:
    """Return the name of the column that holds a series minus its EMA."""
    return f"ema_gap_{span}"


def build_ema_gap_layers(
    change: str, row_number: str, spans: Sequence[int]
) -> list[Layer]:
    """Build layers that compute `gap(span)` for each span from a series' row-to-row `change` and `row_number`."""
    if min(spans) < 2:
        raise ValueError(f"spans must be at least 2: {spans}")
    chunk_size = min(
        CHUNK_ROWS, int(MAX_EXPONENT / -math.log(_decay_factor(min(spans))))
    )
    # The within-chunk and cross-chunk windows share one sort.
    chunk_window = SeriesWindow((*TICKER_WINDOW.keys, "chunk"))

    steps = {
        "chunk": f"({row_number} - 1) div {chunk_size}",
        "step": f"({row_number} - 1) % {chunk_size} + 1",
    }
    decay_weights = {}
    local_gaps = {}
    chunk_end_gaps = {}
    gaps = {}
    for span in spans:
        decay_weights[f"damping_{span}"] = f"pow({_decay_factor(span)}D, step)"
        scaled_change = f"try_divide(coalesce({change}, 0D) * {_decay_factor(span)}D, damping_{span})"
        local_gaps[f"own_gap_{span}"] = (
            f"damping_{span} * {chunk_window.running('sum', scaled_change)}"
        )
        chunk_end_gaps[f"ends_{span}"] = CROSS_CHUNK_WINDOW.gathered(
            f"if(step = {chunk_size}, own_gap_{span}, null)"
        )
        merge_func = (
            f"(carried, own) -> carried * {_decay_factor(span) ** chunk_size}D + own"
        )
        carryover_gap = f"if(chunk = 0, 0D, aggregate(slice(ends_{span}, 1, int(chunk)), 0D, {merge_func}))"
        gaps[gap(span)] = f"own_gap_{span} + damping_{span} * {carryover_gap}"
    return [steps, decay_weights, local_gaps, chunk_end_gaps, gaps]


def macd_line(fast_span: int, slow_span: int) -> str:
    return f"({gap(slow_span)} - {gap(fast_span)})"


def macd_signal(fast_span: int, slow_span: int, signal_span: int) -> str:
    """Compute the signal line, the EMA of the MACD line.

    Smoothing a gap of decay d with decay q gives d * (1 - q) / (d - q) times the difference between that gap
    and the gap of decay q, so the signal needs no second pass over the series.
    """
    q = _decay_factor(signal_span)

    def smooth_gap(span: int) -> str:
        d = _decay_factor(span)
        return f"{d * (1 - q) / (d - q)}D * ({gap(span)} - {gap(signal_span)})"

    return f"({smooth_gap(slow_span)} - {smooth_gap(fast_span)})"


def _decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)
