"""The 51 technical features of a price history.

All features share one shuffle by ticker. They are defined as layers of SQL expressions, each built on earlier
layers, so selecting a subset of features evaluates only the expressions that subset depends on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions import smoothing
from candlemill.functions.formulas import (
    INFINITY,
    Layer,
    derive,
    finite_or_null,
    relative_change,
    select_layered,
)
from candlemill.functions.series import TICKER_WINDOW, SeriesWindow
from candlemill.operators.keyed import conform_to_schema
from candlemill.operators.skew import repartition_by_ticker
from candlemill.schemas import (
    DAY_KEY,
    FEATURE_NAMES,
    FEATURES,
    MODEL_INPUTS,
    INTEGER_FEATURES,
)

RETURN_HORIZONS = (1, 5, 10)
MOVING_AVERAGE_LENGTHS = (5, 10, 20)
CLIP_PERCENTILES = (0.01, 0.99)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_LENGTH = 14
BOLLINGER_STDDEVS = 2

_DOUBLE_FEATURES = [name for name in FEATURE_NAMES if name not in INTEGER_FEATURES]


def compute_features(
    prices: DataFrame,
    columns: Sequence[str] = FEATURE_NAMES,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return the key and `columns` for each price row, partitioned by ticker.

    The partition count is chosen automatically unless `n_partitions` is given.
    Besides features, `columns` may name price columns and `next_close`, the close of the ticker's next row.
    Features are null during their warm-up period and are never NaN or infinite.
    """
    spans = (*MOVING_AVERAGE_LENGTHS, MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    # The EMAs need a separate sort. Compute them first so that it runs while the rows are still narrow.
    window = (
        TICKER_WINDOW
        if _build_ema_layer().keys().isdisjoint(columns)
        else smoothing.CROSS_CHUNK_WINDOW
    )
    layers = [
        {"volume": "greatest(volume, 0L)"},
        {"row_no": TICKER_WINDOW.position(), "close_lag_1": TICKER_WINDOW.lag("close")},
        *smoothing.build_ema_gap_layers("close - close_lag_1", "row_no", spans),
        _build_lag_lead_layer(window),
        {
            "move": "close - close_lag_1",
            "drawdown": relative_change("close", "peak_close"),
            **_build_unclipped_change_layer(),
        },
        *build_winsorize_layers(list(_build_unclipped_change_layer())),
        _build_rolling_layer(window),
        _nullify_non_finite(_build_ratio_layer()),
        _build_ema_layer(),
        _nullify_non_finite(
            {
                name: name
                for name in _DOUBLE_FEATURES
                if name not in _build_ratio_layer()
            }
        ),
    ]
    return select_layered(
        repartition_by_ticker(prices, n_partitions), layers, [*DAY_KEY, *columns]
    )


def compute_model_inputs(prices: DataFrame) -> DataFrame:
    return compute_features(prices, MODEL_INPUTS)


def conform_features(features: DataFrame) -> DataFrame:
    """Conform feature rows from any earlier schema to the current one, without recomputing them."""
    return derive(
        conform_to_schema(features, FEATURES),
        **{name: finite_or_null(name) for name in _DOUBLE_FEATURES},
    )


def build_winsorize_layers(columns: Sequence[str]) -> list[Layer]:
    """Build layers that clip each column to its exact 1st and 99th percentiles over the ticker's full history.

    Infinite values count towards the percentiles, but a non-finite bound is ignored.
    """
    low, high = CLIP_PERCENTILES
    bounds, clipped = {}, {}
    for name in columns:
        bounds[f"{name}_bounds"] = (
            f"percentile({name}, array({low}D, {high}D)) {TICKER_WINDOW.whole}"
        )
        lower_bound, upper_bound = (
            finite_or_null(f"get({name}_bounds, {index})") for index in (0, 1)
        )
        clipped[name] = (
            f"if({name} IS NULL, null, least(greatest({name}, {lower_bound}), {upper_bound}))"
        )
    return [bounds, clipped]


def _build_lag_lead_layer(window: SeriesWindow) -> Layer:
    return {
        "next_close": window.lead("close"),
        "peak_close": window.running("max", "close"),
        **{f"close_lag_{offset}": window.lag("close", offset) for offset in (3, 5, 10)},
        **{f"volume_lag_{offset}": window.lag("volume", offset) for offset in (1, 3)},
    }


def _build_unclipped_change_layer() -> Layer:
    """Build returns and the volume change. Infinities are emitted explicitly, as they affect the clipping bounds."""
    rises_from_zero = "volume_lag_1 = 0 AND volume > 0"
    changes = {
        "volume_change": f"if({rises_from_zero}, {INFINITY}, {relative_change('volume', 'volume_lag_1')})"
    }
    for horizon in RETURN_HORIZONS:
        ratio = f"try_divide(close, close_lag_{horizon})"
        changes[f"return_{horizon}d"] = f"{ratio} - 1"
        changes[f"log_return_{horizon}d"] = f"if({ratio} = 0, -{INFINITY}, ln({ratio}))"
    return changes


def _build_rolling_layer(window: SeriesWindow) -> Layer:
    def build_streak_expr(condition: str) -> str:
        """Count the rows since the condition last failed to hold."""
        return (
            f"bigint(row_no - {window.running('max', f'if({condition}, 0, row_no)')})"
        )

    return {
        **{
            f"sma_{length}": window.rolling("avg", "close", length)
            for length in MOVING_AVERAGE_LENGTHS
        },
        **{
            f"rolling_std_close_{length}d": window.rolling("stddev", "close", length)
            for length in MOVING_AVERAGE_LENGTHS
        },
        **{
            f"volume_sma_{length}": window.rolling("avg", "volume", length)
            for length in (5, 10)
        },
        "volume_std_5": window.rolling("stddev", "volume", 5),
        "avg_true_range_5d": window.rolling("avg", "high - low", 5),
        "rolling_high_20d": window.rolling("max", "high", 20),
        "rolling_low_20d": window.rolling("min", "low", 20),
        "rolling_mean_return_5d": window.rolling("avg", "return_1d", 5, has_nulls=True),
        "rolling_std_return_5d": window.rolling(
            "stddev", "return_1d", 5, has_nulls=True
        ),
        "max_drawdown_20d": window.rolling("min", "drawdown", 20, has_nulls=True),
        "total_gain": window.rolling("sum", "greatest(move, 0D)", RSI_LENGTH),
        "total_move": window.rolling("sum", "abs(move)", RSI_LENGTH, has_nulls=True),
        "price_volume_trend": window.running("sum", "coalesce(return_1d, 0D) * volume"),
        "streak_up": build_streak_expr("return_1d > 0"),
        "streak_down": build_streak_expr("return_1d < 0"),
    }


def _build_ratio_layer() -> Layer:
    band_offset = f"{BOLLINGER_STDDEVS} * rolling_std_close_20d"
    return {
        "momentum_5d": "try_divide(close, close_lag_5)",
        "price_change": "close - open",
        "rolling_sharpe_5d": "try_divide(rolling_mean_return_5d, rolling_std_return_5d)",
        "close_to_sma_5": relative_change("close", "sma_5"),
        "sma_ratio_5_20": "try_divide(sma_5, sma_20)",
        "bollinger_upper_20d": f"sma_20 + {band_offset}",
        "bollinger_lower_20d": f"sma_20 - {band_offset}",
        "bollinger_bandwidth_20d": f"try_divide(2 * {band_offset}, sma_20)",
        "volatility_ratio": "try_divide(rolling_std_close_5d, sma_5)",
        "volume_zscore_5d": "try_divide(volume - volume_sma_5, volume_std_5)",
        "true_range": "high - low",
        "high_low_spread": "try_divide(high - low, close)",
        "close_position_in_range": "try_divide(close - low, high - low)",
        "close_to_rolling_high_20d": "try_divide(close, rolling_high_20d)",
        "rsi_14": "if(total_move = 0, 50D, 100 * try_divide(total_gain, total_move))",
    }


def _build_ema_layer() -> Layer:
    line = smoothing.macd_line(MACD_FAST, MACD_SLOW)
    signal = smoothing.macd_signal(MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    emas = {
        f"ema_{span}": f"close - {smoothing.gap(span)}"
        for span in MOVING_AVERAGE_LENGTHS
    }
    return {
        **emas,
        "macd_line": line,
        "macd_signal": signal,
        "macd_hist": f"{line} - {signal}",
    }


def _nullify_non_finite(layer: Layer) -> Layer:
    return {name: finite_or_null(expr) for name, expr in layer.items()}
