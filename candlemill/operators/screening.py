"""Screen features against next-day returns using indicator signals and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.formulas import (
    derive,
    relative_change,
    comma_separated,
    to_named_columns,
    sample_stddev,
)
from candlemill.functions.series import TICKER_WINDOW
from candlemill.operators.features import compute_features
from candlemill.schemas import DAY_KEY, FEATURE_NAMES
from candlemill.storage.scratch import materialise

# A signal's condition is true when its excess is above this margin, so rounding errors cannot trigger it.
SIGNAL_MARGIN = 1e-6
SIGNAL_EXCESS = {
    "rsi_high": "rsi_14 - 70",
    "rsi_low": "30 - rsi_14",
    "macd_up": "macd_hist",
    "macd_down": "-macd_hist",
    "band_up": "close - bollinger_upper_20d",
    "band_down": "bollinger_lower_20d - close",
}

_NEXT_RETURN = f"{relative_change('next_close', 'close')} AS next_return"


def detect_indicator_signals(prices: DataFrame) -> DataFrame:
    """Return the rows where a signal's condition is true and was false (not null) on the previous row."""
    indicators = ["rsi_14", "macd_hist", "bollinger_upper_20d", "bollinger_lower_20d"]
    triggered_signals = comma_separated(
        f"if({name}, '{name}', null)" for name in SIGNAL_EXCESS
    )
    return (
        compute_features(prices, ["close", "next_close", *indicators])
        .transform(
            derive,
            **{
                name: f"{excess} > {SIGNAL_MARGIN}"
                for name, excess in SIGNAL_EXCESS.items()
            },
        )
        .transform(
            derive,
            **{
                name: f"{name} AND NOT {TICKER_WINDOW.lag(name)}"
                for name in SIGNAL_EXCESS
            },
        )
        .selectExpr(
            *DAY_KEY,
            f"explode(array({triggered_signals})) AS signal_name",
            "close",
            _NEXT_RETURN,
        )
        .filter("signal_name IS NOT NULL")
    )


def compute_feature_target_correlation(prices: DataFrame) -> DataFrame:
    """Profile every feature across all tickers and correlate it with the next-day return.

    The features are unpivoted directly into a partial aggregate, so each task emits only 51 rows. The grouping key
    and aggregation buffers must stay within the field limit in `session.WIDE_ROW_SETTINGS`. Above it, whole-stage
    codegen no longer fuses the aggregate with the unpivot, and the cost per value is several times higher.
    """
    unpivoted = (
        compute_features(prices, [*FEATURE_NAMES, "close", "next_close"])
        .selectExpr(_NEXT_RETURN, f"array({comma_separated(FEATURE_NAMES)}) AS values")
        .selectExpr("next_return", "posexplode_outer(values) AS (feature_no, value)")
        .transform(
            derive,
            x="if(next_return IS NULL, null, value)",
            y="if(value IS NULL, null, next_return)",
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    aggregations = {
        "n_values": "count(value)",
        "n_nulls": "count(*) - count(value)",
        # `avg` would add its own count to the aggregation buffer.
        "mean": "try_divide(sum(value), count(value))",
        "std": sample_stddev("value"),
        "n_pairs": "count(x)",
        "correlation": f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, null)",
    }
    profiles = materialise(
        unpivoted.groupBy("feature_no").agg(*to_named_columns(**aggregations))
    )
    return profiles.selectExpr(
        f"array({comma_separated(map(repr, FEATURE_NAMES))})[feature_no] AS feature_name",
        *aggregations,
    )
