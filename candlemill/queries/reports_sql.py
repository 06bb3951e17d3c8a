"""DuckDB SQL equivalents of the queries in `queries.reports`."""

from candlemill.queries.common_sql import (
    BUSINESS_DAYS,
    DAILY_RETURNS,
    stddev_sql,
    pearson_sql,
)

SELECTED_PRICES = """
SELECT request_id, ticker, date, open, high, low, close, adj_close, volume
FROM (
    SELECT DISTINCT request_id, start_date, end_date, unnest(if(len(tickers) > 0, tickers, ['ZQUVOX'])) AS ticker
    FROM report_requests
) JOIN prices USING (ticker)
WHERE (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
"""

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

REPORT_WINDOWS = f"""
WITH pieces AS (
    SELECT request_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT request_id, string_split(window_spec, ',') AS parts FROM report_requests)
), parsed AS (
    SELECT request_id, place, trim(left(piece, strpos(piece, ':') - 1), {_WHITE_SPACE}) AS window_label,
           trim(substr(piece, strpos(piece, ':') + 1), {_WHITE_SPACE}) AS digits
    FROM pieces WHERE contains(piece, ':')
), named AS (
    SELECT request_id, window_label, arg_max(digits, place)::INT AS days
    FROM parsed WHERE window_label <> '' AND regexp_full_match(digits, '[-+]?[0-9]{{1,5}}') GROUP BY ALL
)
SELECT * FROM named
UNION ALL
SELECT request_id, unnest(['1m', '3m', '1y']), unnest([30, 90, 365])
FROM report_requests ANTI JOIN named USING (request_id)
UNION ALL
SELECT request_id, 'full', NULL
FROM report_requests ANTI JOIN (FROM named WHERE window_label = 'full') USING (request_id)
"""


def coverage_sql(source_sql: str, keys: str) -> str:
    return f"""
    WITH calendar AS ({BUSINESS_DAYS}), counted AS (
        SELECT {keys}, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
               count(*) - count(DISTINCT date) AS duplicate_rows,
               count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0)
                   AS invalid_price_rows,
               count(*) FILTER (volume < 0) AS negative_volume_rows,
               count(DISTINCT date) FILTER (date IN (FROM calendar)) AS present
        FROM ({source_sql}) GROUP BY {keys}
    )
    SELECT * EXCLUDE (present),
           (SELECT count(*) FROM calendar WHERE date BETWEEN first_date AND last_date) - present
               AS missing_business_days
    FROM counted
    """


COVERAGE = coverage_sql(
    """
    SELECT 'prices' AS source, ticker, date, open, high, low, close, adj_close, volume FROM prices
    UNION ALL
    SELECT 'legacy_prices', ticker, date, open, high, low, close, adj_close, volume FROM legacy_prices
    UNION ALL
    SELECT 'raw_bars', ticker, (bar_time - to_minutes(coalesce(utc_offset_minutes, 0)))::DATE,
           open, high, low, close, adj_close, volume
    FROM raw_bars WHERE bar_time IS NOT NULL
    """,
    "source, ticker",
)

MISSING_DAY_GAPS = f"""
WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_number FROM ({BUSINESS_DAYS})
), missing AS (
    SELECT ticker, date, day_number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY ticker)
    JOIN calendar ON date BETWEEN first_date AND last_date
    ANTI JOIN prices USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY ticker, run
"""


def _trend_metrics_sql(source_sql: str, keys: str) -> str:
    window_spec = f"PARTITION BY {keys} ORDER BY date"
    return f"""
    SELECT {keys}, date, close, return_1d, roll_max, close / nullif(roll_max, 0) - 1 AS drawdown,
           CASE WHEN count(*) OVER recent = 20
                THEN (volume - avg(volume) OVER recent) / nullif({stddev_sql("volume", "recent")}, 0)
           END AS volume_zscore,
           CASE WHEN count(return_1d) OVER recent = 20 THEN {stddev_sql("return_1d", "recent")} END
               AS rolling_vol_20d
    FROM (
        SELECT *, close / nullif(lag(close) OVER ({window_spec}), 0) - 1 AS return_1d,
               max(close) OVER ({window_spec}) AS roll_max
        FROM ({source_sql})
    )
    WINDOW recent AS ({window_spec} ROWS 19 PRECEDING)
    """


ENRICHED_PRICES = _trend_metrics_sql("SELECT * FROM prices", "ticker")


def _default_windows_sql(source_sql: str) -> str:
    return f"""
    SELECT * FROM ({source_sql})
    JOIN (VALUES ('full', NULL), ('1m', 30), ('3m', 90), ('1y', 365)) AS defaults(window_label, days)
      ON days IS NULL OR date >= (SELECT max(date) FROM prices) - days
    """


def _histogram_sql(source_sql: str, keys: str) -> str:
    return f"""
    WITH pooled AS (SELECT * FROM ({source_sql}) WHERE return_1d IS NOT NULL), ranges AS (
        SELECT {keys}, if(a = b, a - 0.5, a) AS lo, if(a = b, b + 0.5, b) AS hi
        FROM (SELECT {keys}, min(return_1d) AS a, max(return_1d) AS b FROM pooled GROUP BY ALL)
    ), binned AS (
        SELECT {keys}, least(floor(50 * (return_1d - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS n
        FROM pooled JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
           coalesce(n, 0) AS n_returns
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING ({keys}, bin)
    """


def _top_drawdowns_sql(source_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY drawdown, ticker, date))::INT AS place,
           ticker, date, drawdown
    FROM ({source_sql}) WHERE drawdown IS NOT NULL
    QUALIFY place <= 5
    """


RETURN_HISTOGRAM = _histogram_sql(_default_windows_sql(DAILY_RETURNS), "window_label")
TOP_DRAWDOWNS = _top_drawdowns_sql(
    _default_windows_sql(ENRICHED_PRICES), "window_label"
)

_SELECTION_SERIES = _trend_metrics_sql(SELECTED_PRICES, "request_id, ticker")

TREND_PANELS = f"""
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (roll_max, drawdown) FROM ({_SELECTION_SERIES}))
    ON close, return_1d, volume_zscore, rolling_vol_20d INTO NAME panel VALUE cell
)
SELECT request_id, panel, date, list(ticker ORDER BY ticker) AS tickers, list(cell ORDER BY ticker) AS cells
FROM (SELECT DISTINCT request_id, panel, date FROM long)
JOIN (SELECT DISTINCT request_id, panel, ticker FROM long) USING (request_id, panel)
LEFT JOIN long USING (request_id, panel, date, ticker)
GROUP BY request_id, panel, date
"""

WINDOW_SERIES = f"""
SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY request_id) AS latest FROM ({_SELECTION_SERIES}))
JOIN ({REPORT_WINDOWS}) USING (request_id)
WHERE days IS NULL OR date >= latest - days
"""

REQUEST_COVERAGE = coverage_sql(SELECTED_PRICES, "request_id, ticker")
REQUEST_HISTOGRAMS = _histogram_sql(WINDOW_SERIES, "request_id, window_label")
REQUEST_DRAWDOWNS = _top_drawdowns_sql(WINDOW_SERIES, "request_id, window_label")

RETURN_CORRELATIONS = f"""
WITH moves AS (
    SELECT request_id, window_label, ticker, date, return_1d FROM ({WINDOW_SERIES}) WHERE return_1d IS NOT NULL
), members AS (
    SELECT * FROM (SELECT DISTINCT request_id, window_label, ticker FROM moves)
    QUALIFY count(*) OVER (PARTITION BY request_id, window_label) >= 2
), pairs AS (
    SELECT request_id, window_label, a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM members a JOIN members b USING (request_id, window_label)
), shared AS (
    SELECT request_id, window_label, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
           {pearson_sql("a.return_1d", "b.return_1d")} AS correlation
    FROM moves a JOIN moves b USING (request_id, window_label, date) GROUP BY 1, 2, 3, 4
)
SELECT pairs.*, coalesce(n, 0) AS n_days, correlation
FROM pairs LEFT JOIN shared USING (request_id, window_label, ticker_a, ticker_b)
"""

REPORT_SUMMARY = f"""
WITH series AS ({WINDOW_SERIES}), extents AS (
    SELECT request_id, window_label, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
           min(date) AS first_date, max(date) AS last_date, count(return_1d) AS n_returns,
           min(return_1d) AS min_return, max(return_1d) AS max_return
    FROM series GROUP BY ALL
), worst AS (
    SELECT request_id, window_label, drawdown AS worst_drawdown, ticker AS worst_ticker, date AS worst_date
    FROM series WHERE drawdown IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, window_label ORDER BY drawdown, ticker, date) = 1
), checks AS (
    SELECT request_id, sum(invalid_price_rows)::BIGINT AS invalid_price_rows,
           sum(missing_business_days)::BIGINT AS missing_business_days
    FROM ({REQUEST_COVERAGE}) GROUP BY request_id
)
SELECT * FROM extents LEFT JOIN worst USING (request_id, window_label) JOIN checks USING (request_id)
"""
