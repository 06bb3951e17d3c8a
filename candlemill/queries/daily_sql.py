"""DuckDB SQL reference implementation of `queries.daily`."""

from candlemill.queries.features_sql import build_features_sql
from candlemill.queries.ingest_sql import INGESTED_PRICES
from candlemill.queries.reports_sql import coverage_sql

STORE_SUMMARY = f"""
WITH ingested AS MATERIALIZED ({INGESTED_PRICES}), feature_counts AS (
    SELECT ticker, count(*) AS feature_rows
    FROM (SELECT ticker, date FROM ingested UNION SELECT ticker, date FROM legacy_features) GROUP BY ticker
)
SELECT ticker, n_rows AS price_rows, feature_rows, first_date, last_date, close AS last_close,
       sma_20 AS last_sma_20, rsi_14 AS last_rsi_14, ema_20 AS last_ema_20,
       invalid_price_rows, missing_business_days
FROM ingested
JOIN ({build_features_sql("SELECT * FROM ingested", ("sma_20", "rsi_14", "ema_20"))}) USING (ticker, date)
JOIN ({coverage_sql("SELECT * FROM ingested", "ticker")}) USING (ticker)
JOIN feature_counts USING (ticker)
WHERE date = last_date
"""
