"""DuckDB SQL equivalents of `queries.features`. EMAs are computed directly from their recursive definition."""

from candlemill.queries.common_sql import (
    NEXT_CLOSES,
    stddev_sql,
    finite_columns_sql,
    pearson_sql,
)
from candlemill.queries.features import FEATURE_FAMILIES, REFRESH_SAMPLE
from candlemill.queries.ingest_sql import INGESTED_PRICES
from candlemill.schemas import FEATURE_NAMES, LEGACY_FEATURES, INTEGER_FEATURES

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def _trailing_window_sql(size: int) -> str:
    return f"({_TICKER_WINDOW} ROWS {size - 1} PRECEDING)"


def _lag_sql(expr: str, offset: int) -> str:
    return f"lag({expr}, {offset}) OVER ({_TICKER_WINDOW})"


def _rolling_sql(aggregate: str, expr: str, size: int) -> str:
    window_expr = (
        stddev_sql(expr, _trailing_window_sql(size))
        if aggregate == "std"
        else f"{aggregate}({expr}) OVER {_trailing_window_sql(size)}"
    )
    return f"CASE WHEN count({expr}) OVER {_trailing_window_sql(size)} = {size} THEN {window_expr} END"


def _percentile_sql(quantile: float) -> str:
    """Build SQL for an interpolated percentile of the list `sorted`, or null if either endpoint is non-finite."""
    position = f"({quantile}::DOUBLE * (len(sorted) - 1))"
    lower = f"sorted[floor({position})::INT + 1]"
    upper = f"sorted[ceil({position})::INT + 1]"
    interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
    return f"CASE WHEN isfinite({lower}) AND isfinite({upper}) THEN {interpolated} END"


def _ema_step_sql(expr: str, previous_ema: str, span: int) -> str:
    return f"({previous_ema} + 2 / {span + 1} * ({expr} - {previous_ema}))"


def build_features_sql(
    prices_sql: str, columns: tuple[str, ...] = FEATURE_NAMES
) -> str:
    """Build a query that returns ticker, date and the feature `columns` for every row of `prices_sql`."""
    winsorized_columns = (*FEATURE_FAMILIES["returns"], "volume_change")
    spans = (5, 10, 20, 12, 26)
    macd_line = f"{_ema_step_sql('n.close', 'e.ema_12', 12)} - {_ema_step_sql('n.close', 'e.ema_26', 26)}"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER ({_TICKER_WINDOW}) AS row_no,
               {", ".join(f"{_lag_sql('close', offset)} AS close_lag_{offset}" for offset in (1, 3, 5, 10))},
               {_lag_sql("volume", 1)} AS volume_lag_1, {_lag_sql("volume", 3)} AS volume_lag_3,
               close / nullif(max(close) OVER ({_TICKER_WINDOW}), 0) - 1 AS drawdown
        FROM ({prices_sql})
    ), averages AS (
        SELECT ticker, row_no, {", ".join(f"close AS ema_{span}" for span in spans)}, 0::DOUBLE AS macd_signal
        FROM numbered WHERE row_no = 1
        UNION ALL
        SELECT n.ticker, n.row_no, {", ".join(_ema_step_sql("n.close", f"e.ema_{span}", span) for span in spans)},
               {_ema_step_sql(macd_line, "e.macd_signal", 9)}
        FROM averages e JOIN numbered n ON n.ticker = e.ticker AND n.row_no = e.row_no + 1
        WHERE {not set(columns).isdisjoint(FEATURE_FAMILIES["ema_macd"])}
    ), unclipped AS (
        SELECT ticker, row_no, unnest({list(winsorized_columns)}) AS name, unnest(
            [ratio - 1 FOR ratio IN ratios]
            || [CASE WHEN ratio = 0 THEN '-inf'::DOUBLE ELSE ln(ratio) END FOR ratio IN ratios]
            || [CASE WHEN volume_lag_1 > 0 THEN volume / volume_lag_1 - 1
                     WHEN volume_lag_1 = 0 AND volume > 0 THEN 'inf'::DOUBLE END]
        ) AS raw
        FROM (
            SELECT *, [close / nullif(base, 0) FOR base IN [close_lag_1, close_lag_5, close_lag_10]] AS ratios
            FROM numbered
        )
    ), bounds AS (
        SELECT ticker, name, {_percentile_sql(0.01)} AS lo, {_percentile_sql(0.99)} AS hi
        FROM (SELECT ticker, name, list(raw ORDER BY raw) AS sorted FROM unclipped WHERE raw NOT NULL GROUP BY ALL)
    ), winsorized AS (
        SELECT ticker, row_no, {", ".join(f"max(kept) FILTER (name = '{name}') AS {name}" for name in winsorized_columns)}
        FROM (
            SELECT *, CASE WHEN raw < lo THEN lo WHEN raw > hi THEN hi ELSE raw END AS kept
            FROM unclipped LEFT JOIN bounds USING (ticker, name)
        )
        GROUP BY ALL
    ), rolled AS (
        SELECT *,
               {", ".join(f"{_rolling_sql('avg', 'close', size)} AS sma_{size}" for size in (5, 10, 20))},
               {", ".join(f"{_rolling_sql('std', 'close', size)} AS rolling_std_close_{size}d" for size in (5, 10, 20))},
               {_rolling_sql("avg", "return_1d", 5)} AS rolling_mean_return_5d,
               {_rolling_sql("std", "return_1d", 5)} AS rolling_std_return_5d,
               {_rolling_sql("avg", "volume", 5)} AS volume_sma_5,
               {_rolling_sql("avg", "volume", 10)} AS volume_sma_10,
               {_rolling_sql("std", "volume", 5)} AS volume_std,
               {_rolling_sql("avg", "high - low", 5)} AS avg_true_range_5d,
               {_rolling_sql("max", "high", 20)} AS rolling_high_20d,
               {_rolling_sql("min", "low", 20)} AS rolling_low_20d,
               {_rolling_sql("min", "drawdown", 20)} AS max_drawdown_20d,
               sum(if(close > close_lag_1, close - close_lag_1, 0)) OVER {_trailing_window_sql(14)} AS gains,
               sum(if(close < close_lag_1, close_lag_1 - close, 0)) OVER {_trailing_window_sql(14)} AS losses,
               sum(volume * coalesce(return_1d, 0)) OVER ({_TICKER_WINDOW}) AS price_volume_trend,
               sum(if(return_1d > 0, 0, 1)) OVER ({_TICKER_WINDOW}) AS up_run,
               sum(if(return_1d < 0, 0, 1)) OVER ({_TICKER_WINDOW}) AS down_run
        FROM numbered JOIN winsorized USING (ticker, row_no) LEFT JOIN averages USING (ticker, row_no)
    ), complete AS (
        SELECT *,
               rolling_mean_return_5d / nullif(rolling_std_return_5d, 0) AS rolling_sharpe_5d,
               close / nullif(close_lag_5, 0) AS momentum_5d,
               close - open AS price_change,
               close / nullif(sma_5, 0) - 1 AS close_to_sma_5,
               sma_5 / nullif(sma_20, 0) AS sma_ratio_5_20,
               sma_20 + 2 * rolling_std_close_20d AS bollinger_upper_20d,
               sma_20 - 2 * rolling_std_close_20d AS bollinger_lower_20d,
               (bollinger_upper_20d - bollinger_lower_20d) / nullif(sma_20, 0) AS bollinger_bandwidth_20d,
               ema_12 - ema_26 AS macd_line,
               ema_12 - ema_26 - macd_signal AS macd_hist,
               high - low AS true_range,
               rolling_std_close_5d / nullif(sma_5, 0) AS volatility_ratio,
               (volume - volume_sma_5) / nullif(volume_std, 0) AS volume_zscore_5d,
               (high - low) / nullif(close, 0) AS high_low_spread,
               (close - low) / nullif(high - low, 0) AS close_position_in_range,
               close / nullif(rolling_high_20d, 0) AS close_to_rolling_high_20d,
               CASE WHEN row_no > 14 THEN coalesce(100 * gains / nullif(gains + losses, 0), 50) END AS rsi_14,
               count(*) FILTER (return_1d > 0) OVER (PARTITION BY ticker, up_run ORDER BY date) AS streak_up,
               count(*) FILTER (return_1d < 0) OVER (PARTITION BY ticker, down_run ORDER BY date) AS streak_down
        FROM rolled
    )
    SELECT ticker, date, {finite_columns_sql(*columns)} FROM complete
    """


_PRICES = "SELECT * FROM prices"

LAGS = build_features_sql(_PRICES, FEATURE_FAMILIES["lags"])
RETURNS = build_features_sql(_PRICES, FEATURE_FAMILIES["returns"])
RETURN_STATS = build_features_sql(_PRICES, FEATURE_FAMILIES["return_stats"])
MOVING_AVERAGES = build_features_sql(_PRICES, FEATURE_FAMILIES["moving_averages"])
EMA_MACD = build_features_sql(_PRICES, FEATURE_FAMILIES["ema_macd"])
VOLATILITY_BANDS = build_features_sql(_PRICES, FEATURE_FAMILIES["volatility_bands"])
RANGE_MEASURES = build_features_sql(_PRICES, FEATURE_FAMILIES["range"])
VOLUME_MEASURES = build_features_sql(_PRICES, FEATURE_FAMILIES["volume"])
RSI = build_features_sql(_PRICES, FEATURE_FAMILIES["rsi"])
DRAWDOWN = build_features_sql(_PRICES, FEATURE_FAMILIES["drawdown"])
STREAKS = build_features_sql(_PRICES, FEATURE_FAMILIES["streaks"])

_ADDED_COLUMNS = ", ".join(
    f"NULL::{'BIGINT' if name in INTEGER_FEATURES else 'DOUBLE'} AS {name}"
    for name in FEATURE_NAMES
    if name not in LEGACY_FEATURES.names
)
CONFORMED_FEATURES = f"""
SELECT ticker, date, {finite_columns_sql(*LEGACY_FEATURES.names[2:])}, {_ADDED_COLUMNS} FROM legacy_features
"""

FEATURE_STORE = f"""
SELECT * FROM ({build_features_sql(_PRICES)})
UNION ALL
SELECT * FROM ({CONFORMED_FEATURES}) ANTI JOIN prices USING (ticker, date)
"""

REFRESHED_FEATURES = f"""
WITH ingested AS MATERIALIZED ({INGESTED_PRICES}), changes AS (
    SELECT ticker, date, open, high, low, close, volume FROM ingested
    EXCEPT
    SELECT ticker, date, open, high, low, close, volume FROM prices
)
SELECT ticker, date, prices.close IS NULL AS is_new, {", ".join(REFRESH_SAMPLE)}
FROM ({build_features_sql("SELECT * FROM ingested", REFRESH_SAMPLE)}) LEFT JOIN prices USING (ticker, date)
WHERE ticker IN (SELECT ticker FROM changes)
"""

INDICATOR_SIGNALS = f"""
WITH conditions AS (
    SELECT ticker, date, close, next_close / nullif(close, 0) - 1 AS next_return,
           unnest(['rsi_high', 'rsi_low', 'macd_up', 'macd_down', 'band_up', 'band_down']) AS signal_name,
           unnest([
               rsi_14 > 70 + 1e-6, rsi_14 < 30 - 1e-6, macd_hist > 1e-6, macd_hist < -1e-6,
               close > bollinger_upper_20d + 1e-6, close < bollinger_lower_20d - 1e-6
           ]) AS holds
    FROM ({build_features_sql(_PRICES)}) JOIN ({NEXT_CLOSES}) USING (ticker, date)
)
SELECT ticker, date, signal_name, close, next_return FROM conditions
QUALIFY holds AND lag(holds) OVER (PARTITION BY ticker, signal_name ORDER BY date) = false
"""

FEATURE_TARGET_CORRELATION = f"""
WITH long AS (
    SELECT next_close / nullif(close, 0) - 1 AS next_return,
           unnest({list(FEATURE_NAMES)}) AS feature_name, unnest([{", ".join(FEATURE_NAMES)}]) AS feature
    FROM ({build_features_sql(_PRICES)}) JOIN ({NEXT_CLOSES}) USING (ticker, date)
), paired AS (
    SELECT feature_name, count(*) AS pairs, {pearson_sql("feature", "next_return")} AS correlation
    FROM long WHERE feature IS NOT NULL AND next_return IS NOT NULL GROUP BY feature_name
)
SELECT feature_name, count(feature) AS n_values, count(*) - count(feature) AS n_nulls, avg(feature) AS mean,
       {stddev_sql("feature")} AS std, coalesce(pairs, 0) AS n_pairs, correlation
FROM long LEFT JOIN paired USING (feature_name)
GROUP BY feature_name, pairs, correlation
"""
