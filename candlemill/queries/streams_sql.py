"""DuckDB SQL for the final outputs of `queries.streams`. Streaming and batch ingest produce the same price table."""

from candlemill.queries.common_sql import NEXT_CLOSES
from candlemill.queries.features_sql import build_features_sql
from candlemill.queries.ingest_sql import DISTINCT_BARS, FILE_BARS
from candlemill.queries.models_sql import LATEST_PREDICTIONS
from candlemill.queries.reports_sql import ENRICHED_PRICES

NEWEST_FILE_BARS = f"""
SELECT ticker, bar_time_utc, file_id, open, high, low, close, adj_close, volume,
       count(*) OVER (PARTITION BY ticker, bar_time_utc) AS n_deliveries
FROM ({FILE_BARS}) JOIN bar_files USING (file_id, ticker)
QUALIFY row_number() OVER (
    PARTITION BY ticker, bar_time_utc ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
"""

LATEST_BARS = f"""
SELECT ticker, bar_time_utc, bar_id, close, volume, received_at
FROM ({DISTINCT_BARS}) WHERE bar_time_utc IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time_utc DESC, received_at DESC, bar_id DESC) = 1
"""

FEED_QUALITY = """
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT bar_id) AS n_bars,
       count(*) - count(DISTINCT bar_id) AS repeated_rows,
       count(DISTINCT bar_id) FILTER (len([x FOR x IN five IF NOT isnan(x)]) < 5) AS missing_price_bars,
       count(DISTINCT bar_id) FILTER (len([x FOR x IN five IF x <= 0]) > 0) AS invalid_price_bars,
       count(DISTINCT bar_id) FILTER (volume < 0) AS negative_volume_bars,
       count(DISTINCT bar_id) FILTER (received_at - started_at > INTERVAL 1 HOUR) AS late_bars
FROM (SELECT *, [open, high, low, close, adj_close] AS five FROM raw_bars) LEFT JOIN ingest_runs USING (run_id)
GROUP BY hour_start
"""

_INDICATORS = ("sma_20", "ema_20", "macd_line", "macd_signal", "rsi_14", "drawdown")

LATEST_INDICATORS = f"""
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS n_rows, date, close, {", ".join(_INDICATORS)}
FROM prices JOIN ({build_features_sql("SELECT * FROM prices", _INDICATORS)}) USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""

VOLUME_ALERTS = f"""
SELECT ticker, date, volume,
       avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS mean_volume, volume_zscore
FROM prices JOIN ({ENRICHED_PRICES}) USING (ticker, date)
QUALIFY volume_zscore >= 3
"""

CURRENT_PREDICTIONS = f"SELECT * FROM ({LATEST_PREDICTIONS}) QUALIFY date = max(date) OVER (PARTITION BY ticker)"

FORECAST_ERRORS = f"""
SELECT model_name, ticker, count(miss) AS n_settled, count(*) - count(miss) AS n_pending, avg(miss) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM (
    SELECT *, predicted_close - next_close AS miss
    FROM (SELECT DISTINCT * FROM forecasts) LEFT JOIN ({NEXT_CLOSES}) USING (ticker, date)
    WHERE split = 'test' AND isfinite(predicted_close)
)
GROUP BY model_name, ticker
"""
