"""DuckDB SQL equivalents of `queries.market`, computed without approximation."""

from candlemill.queries.common_sql import BUSINESS_DAYS, DAILY_RETURNS, pearson_sql

TRADING_CALENDAR = f"""
SELECT date, row_number() OVER (ORDER BY date) AS day_number, count(ticker) AS n_tickers
FROM ({BUSINESS_DAYS}) LEFT JOIN prices USING (date)
WHERE date BETWEEN (SELECT min(date) FROM prices) AND (SELECT max(date) FROM prices)
GROUP BY date
"""

RESAMPLED_BARS = """
WITH bars AS (
    SELECT bar_interval, ticker, period_start, first(open ORDER BY date) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_days
    FROM (
        SELECT *, '1wk' AS bar_interval, date - (isodow(date) - 1)::INT AS period_start FROM prices
        UNION ALL
        SELECT *, '1mo', date - (day(date) - 1)::INT FROM prices
    )
    GROUP BY bar_interval, ticker, period_start
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY bar_interval, ticker ORDER BY period_start), 0) - 1
    AS period_return
FROM bars
"""

MARKET_BREADTH = f"""
WITH levels AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS average
    FROM prices
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
)
SELECT date, count(*) AS n_tickers, count(*) FILTER (return_1d > 0) AS advancers,
       count(*) FILTER (return_1d < 0) AS decliners, count(*) FILTER (return_1d = 0) AS unchanged,
       avg(return_1d) AS mean_return, median(return_1d) AS median_return,
       count(*) FILTER (close > 1.000000001 * average) AS above_sma_20,
       count(*) FILTER (close = peak) AS at_peak, sum(volume)::BIGINT AS total_volume
FROM levels LEFT JOIN ({DAILY_RETURNS}) USING (ticker, date)
GROUP BY date
"""

DRAWDOWN_EPISODES = """
WITH peaks AS (
    SELECT *, max(close) OVER w AS peak, lag(date) OVER w AS previous_date, lead(date) OVER w AS next_date,
           row_number() OVER w AS row_no
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), under_water AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM peaks WHERE close < peak
)
SELECT ticker, min(previous_date) AS peak_date, first(date ORDER BY close, date) AS trough_date,
       last(next_date ORDER BY date) AS recovery_date, min(close) / min(peak) - 1 AS depth, count(*) AS n_rows
FROM under_water GROUP BY ticker, run
"""

RECENT_CORRELATIONS = f"""
WITH recent AS (SELECT * FROM ({DAILY_RETURNS}) WHERE date >= (SELECT max(date) FROM prices) - 365)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       {pearson_sql("a.return_1d", "b.return_1d")} AS correlation
FROM recent a JOIN recent b ON a.date = b.date AND a.ticker <> b.ticker
GROUP BY 1, 2 HAVING count(*) >= 60
"""

CORRELATED_PAIRS = f"SELECT * FROM ({RECENT_CORRELATIONS}) WHERE ticker_a < ticker_b AND correlation >= 0.8"

# Exact top five peers per ticker: the ground truth for the approximate peer search.
BEST_PEERS = f"""
SELECT ticker_a AS ticker, ticker_b AS peer, n_days, correlation FROM ({RECENT_CORRELATIONS})
WHERE correlation > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) <= 5
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ({RECENT_CORRELATIONS}) WHERE correlation >= 0.8
), reach AS (
    SELECT DISTINCT ticker, ticker AS other FROM prices
    UNION
    SELECT ticker, ticker_b FROM reach JOIN links ON ticker_a = other
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE ticker_a = ticker) AS n_links
FROM reach GROUP BY ticker
"""
