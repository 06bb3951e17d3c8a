"""DuckDB SQL equivalents of `queries.ingest`."""

from candlemill.queries.common_sql import BUSINESS_DAYS, finite_columns_sql

_NUMERIC_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
_OPTIONAL_NUMERIC_COLUMNS = ("volume", "dividends", "stock_splits")
_PRICE_SELECT_LIST = (
    "ticker, date, timestamp_utc, open, high, low, close, adj_close, volume"
)

MIGRATED_PRICES = """
WITH old AS (
    SELECT ticker, date, if(isnan(open), NULL, open) AS o, if(isnan(high), NULL, high) AS h,
           if(isnan(low), NULL, low) AS l, if(isnan(close), NULL, close) AS c,
           if(isnan(adj_close), NULL, adj_close) AS a, volume AS v
    FROM legacy_prices
), filled AS (
    SELECT ticker, date, strftime(date, '%Y-%m-%dT00:00:00Z') AS timestamp_utc,
           coalesce(o, c, a, 0) AS open, coalesce(h, c, a, 0) AS high, coalesce(l, c, a, 0) AS low,
           coalesce(c, a, o, 0) AS close, coalesce(a, c, o, 0) AS adj_close,
           CASE WHEN v > 0 THEN v ELSE 0 END AS volume
    FROM old
)
SELECT * FROM filled WHERE least(open, high, low, close, adj_close) >= 0
"""

CONSTRAINT_VIOLATIONS = """
SELECT ticker, date, column_name,
       CASE WHEN number < 0 THEN 'negative' ELSE 'null' END AS violation,
       CASE WHEN number < 0 THEN number END AS bad_value
FROM (
    SELECT ticker, date, unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS column_name,
           unnest([open, high, low, close, adj_close, volume::DOUBLE]) AS number
    FROM legacy_prices
)
WHERE number IS NULL OR isnan(number) OR number < 0
"""

UPSERTED_PRICES = f"""
WITH target AS ({MIGRATED_PRICES})
SELECT p.*, CASE
    WHEN t.ticker IS NULL THEN 'inserted'
    WHEN {" AND ".join(f"t.{name} = p.{name}" for name in _NUMERIC_COLUMNS)} THEN 'unchanged'
    ELSE 'replaced'
END AS action
FROM prices p LEFT JOIN target t ON t.ticker = p.ticker AND t.date = p.date
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN prices USING (ticker, date)
"""

INGEST_PLAN = """
WITH wanted AS (
    SELECT DISTINCT run_id, unnest(tickers) AS ticker FROM ingest_runs
), resolved AS (
    SELECT run_id,
           coalesce(r.start_date, coalesce(r.end_date, started_at::DATE) - 365) AS start_date,
           coalesce(r.end_date, started_at::DATE) AS end_date,
           coalesce(r.bar_interval, '1d') AS bar_interval,
           (SELECT count(ticker) FROM wanted w WHERE w.run_id = r.run_id) AS n_tickers,
           (SELECT count(ticker) FROM wanted w ANTI JOIN raw_bars USING (run_id, ticker)
            WHERE w.run_id = r.run_id) AS n_without_data
    FROM ingest_runs r
)
SELECT *, CASE
    WHEN start_date >= end_date THEN 'bad_range' WHEN n_tickers = 0 THEN 'no_tickers' ELSE 'ok'
END AS status
FROM resolved
"""

DISTINCT_BARS = f"""
SELECT DISTINCT bar_id, run_id, ticker, received_at,
       bar_time - to_minutes(coalesce(utc_offset_minutes, 0)) AS bar_time_utc,
       {finite_columns_sql(*_NUMERIC_COLUMNS, "dividends", "stock_splits")}
FROM raw_bars
"""


def _adjusted_bars_sql(bars_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        open * factor AS open, high * factor AS high, low * factor AS low, adj_close AS close,
        try_cast(round_even(greatest(coalesce(volume / if(factor = 0, 1, factor), 0), 0), 0) AS BIGINT) AS volume
    )
    FROM (SELECT *, coalesce(adj_close / nullif(close, 0), 1) AS factor FROM ({bars_sql}))
    """


ADJUSTED_BARS = f"""
SELECT bar_id, run_id, ticker, bar_time_utc, factor, open, high, low, close,
       coalesce(volume, 9223372036854774784) AS volume
FROM ({_adjusted_bars_sql(DISTINCT_BARS)})
"""

REJECTED_BARS = f"""
SELECT bar_id, run_id, ticker, CASE
    WHEN status IS NULL THEN 'unknown_run'
    WHEN status <> 'ok' THEN 'invalid_run'
    WHEN bar_time_utc IS NULL THEN 'no_time'
    WHEN bar_time_utc::TIME <> TIME '00:00' THEN 'not_midnight'
    WHEN bar_time_utc::DATE < start_date OR bar_time_utc::DATE > end_date THEN 'out_of_range'
    WHEN bar_time_utc::DATE NOT IN ({BUSINESS_DAYS}) THEN 'not_business_day'
    WHEN bar_id < max(bar_id) OVER (PARTITION BY run_id, ticker, bar_time_utc) THEN 'superseded'
    WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 THEN 'negative_price'
END AS reason
FROM ({ADJUSTED_BARS}) LEFT JOIN ({INGEST_PLAN}) USING (run_id)
QUALIFY reason IS NOT NULL
"""


def _filled_bars_sql(bars_sql: str) -> str:
    """Build SQL that forward-fills adjusted bars to one row per load, ticker and business day.

    `bars_sql` must include load_id, loaded_at, start_date, end_date and sequence_no.
    """
    filled_columns = ", ".join(
        f"last_value(b.{name} IGNORE NULLS) OVER so_far AS {name}"
        for name in _NUMERIC_COLUMNS[:-1]
    )
    return f"""
    WITH bars AS (
        {_adjusted_bars_sql(bars_sql)}
        QUALIFY sequence_no = max(sequence_no) OVER (PARTITION BY load_id, ticker, bar_time_utc)
    ), grid AS (
        SELECT * FROM (SELECT DISTINCT load_id, loaded_at, ticker, start_date, end_date FROM bars)
        JOIN ({BUSINESS_DAYS}) ON date BETWEEN start_date AND end_date
    )
    SELECT g.load_id, g.loaded_at, g.ticker, g.date, {filled_columns}, if(b.load_id IS NULL, 0, b.volume) AS volume,
           strftime(g.date, '%Y-%m-%dT00:00:00Z') AS timestamp_utc
    FROM grid g
    LEFT JOIN bars b ON b.load_id = g.load_id AND b.ticker = g.ticker AND b.bar_time_utc = g.date
    WINDOW so_far AS (PARTITION BY g.load_id, g.ticker ORDER BY g.date)
    """


def _upsert_prices_sql(bars_sql: str) -> str:
    return f"""
    WITH loaded AS (
        SELECT {_PRICE_SELECT_LIST} FROM ({_filled_bars_sql(bars_sql)})
        WHERE open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND adj_close >= 0 AND volume >= 0
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, load_id DESC) = 1
    )
    SELECT * FROM loaded UNION ALL SELECT {_PRICE_SELECT_LIST} FROM prices ANTI JOIN loaded USING (ticker, date)
    """


_RUN_BARS = f"""
SELECT b.*, run_id AS load_id, started_at AS loaded_at, p.start_date, p.end_date, bar_id AS sequence_no
FROM ({DISTINCT_BARS}) b JOIN ({INGEST_PLAN}) p USING (run_id) JOIN ingest_runs USING (run_id)
WHERE status = 'ok'
"""

INGESTED_PRICES = _upsert_prices_sql(_RUN_BARS)

REJECTED_PRICE_ROWS = f"""
SELECT load_id AS run_id, {_PRICE_SELECT_LIST}, CASE
    WHEN least(open, high, low, close, adj_close) < 0 THEN 'negative_price'
    WHEN open + high + low + close + adj_close IS NULL THEN 'null_price'
    WHEN volume IS NULL THEN 'volume_overflow'
END AS reason
FROM ({_filled_bars_sql(_RUN_BARS)})
WHERE reason IS NOT NULL AND coalesce(open, high, low, close, adj_close) IS NOT NULL
"""

BAR_REVISIONS = f"""
WITH starts AS (
    SELECT * FROM ({DISTINCT_BARS}) WHERE bar_time_utc IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, bar_time_utc ORDER BY received_at, bar_id)
    QUALIFY row_number() OVER w = 1
         OR close IS DISTINCT FROM lag(close) OVER w
         OR adj_close IS DISTINCT FROM lag(adj_close) OVER w
         OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT ticker, bar_time_utc, row_number() OVER v AS version_no, bar_id, close, adj_close, volume,
       received_at AS valid_from, lead(received_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY ticker, bar_time_utc ORDER BY received_at, bar_id)
"""

_ACTIONS = f"""
WITH known AS (
    SELECT *, bar_time_utc::DATE AS date FROM ({DISTINCT_BARS}) WHERE bar_time_utc::TIME = TIME '00:00'
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time_utc ORDER BY received_at DESC, bar_id DESC) = 1
)
SELECT ticker, date, 'dividend' AS action, dividends AS amount, close FROM known WHERE dividends > 0
UNION ALL
SELECT ticker, date, 'split', stock_splits, close FROM known WHERE stock_splits > 0
"""

CORPORATE_ACTIONS = f"""
SELECT * EXCLUDE (close),
       (SELECT count(*) FROM prices p WHERE p.ticker = a.ticker AND p.date < a.date) AS stored_rows_before
FROM ({_ACTIONS}) a
"""

READJUSTED_PRICES = f"""
WITH factors AS (
    SELECT ticker, product(if(action = 'split', 1 / amount, close / (close + amount))) AS f, count(*) AS n
    FROM ({_ACTIONS}) a
    WHERE date > (SELECT max(date) FROM prices p WHERE p.ticker = a.ticker) AND isodow(date) <= 5
      AND (action = 'split' OR close > 0)
    GROUP BY ticker
)
SELECT ticker, date, {", ".join(f"{name} * coalesce(f, 1) AS {name}" for name in _NUMERIC_COLUMNS[:-1])},
       volume / coalesce(f, 1) AS volume, coalesce(f, 1) AS factor, coalesce(n, 0) AS n_actions
FROM prices LEFT JOIN factors USING (ticker)
"""

# Exact counts that the feed cardinality sketches approximate.
FEED_CARDINALITY = """
SELECT period, count(*) AS n_rows, count(DISTINCT ticker) AS distinct_tickers,
       count(DISTINCT (ticker, bar_time - to_minutes(coalesce(utc_offset_minutes, 0))))
           FILTER (bar_time IS NOT NULL) AS distinct_bars
FROM (SELECT *, received_at::TEXT AS stamp, unnest([stamp[:10], stamp[:7], 'all']) AS period FROM raw_bars)
GROUP BY period ORDER BY period
"""


def _file_lines_sql(relation: str) -> str:
    return f"""
    SELECT *, string_split(replace(lower(lines[1]), ' ', '_'), ',') AS header
    FROM (
        SELECT * EXCLUDE (body),
               string_split(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM {relation}
    )
    """


def _numeric_field_sql(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    is_decimal = rf"regexp_full_match({field}, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"


def _parsed_lines_sql(relation: str) -> str:
    """Build SQL that parses file lines, skipping malformed ones. `relation` must have file_id, ticker and body."""
    optional_columns = (
        f"if(list_contains(header, '{name}'), {_numeric_field_sql(name)}, 0) AS {name}"
        for name in _OPTIONAL_NUMERIC_COLUMNS
    )
    return rf"""
    WITH cut AS (
        SELECT *, string_split(line, ',') AS fields, fields[1] AS stamp
        FROM (
            SELECT file_id, ticker, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM ({_file_lines_sql(relation)}) WHERE list_has_all(header, ['open', 'high', 'low', 'close'])
        )
    ), typed AS (
        SELECT file_id, line_no, ticker, try_cast(stamp[:19] AS TIMESTAMP) AS bar_time,
               try_cast(stamp[20:22] AS INT) * 60 + try_cast(stamp[20] || stamp[24:25] AS INT) AS utc_offset_minutes,
               bar_time - to_minutes(coalesce(utc_offset_minutes, 0)) AS bar_time_utc,
               {", ".join(f"{_numeric_field_sql(name)} AS {name}" for name in _NUMERIC_COLUMNS[:4])},
               if(list_contains(header, 'adj_close'), {_numeric_field_sql("adj_close")}, {_numeric_field_sql("close")}) AS adj_close,
               {", ".join(optional_columns)}
        FROM cut
        WHERE line_no > 1 AND len(fields) = len(header) AND stamp >= '0001' AND regexp_full_match(
            stamp, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([-+]([01]\d|2[0-3]):[0-5]\d)?)?'
        )
    )
    SELECT * FROM typed WHERE bar_time_utc IS NOT NULL
    """


FILE_BARS = f"SELECT file_id, line_no, ticker, bar_time_utc, {', '.join(_NUMERIC_COLUMNS)} FROM ({_parsed_lines_sql('bar_files')})"

_MATCHED_RESPONSES = f"""
SELECT run_id, started_at, w.start_date, w.end_date, answer_id
FROM (
    SELECT DISTINCT p.*, started_at, unnest(tickers) AS ticker
    FROM ({INGEST_PLAN}) p JOIN ingest_runs USING (run_id) WHERE status = 'ok'
) w JOIN vendor_answers USING (ticker, start_date, end_date, bar_interval)
WHERE failure IS NULL AND answered_at >= started_at
QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY answered_at, answer_id) = 1
"""

_RESPONSE_LINES = f"""
SELECT * FROM ({_MATCHED_RESPONSES}) JOIN (SELECT answer_id, answered_at FROM vendor_answers) USING (answer_id)
JOIN ({_parsed_lines_sql("(SELECT answer_id AS file_id, ticker, body FROM vendor_answers)")}) ON file_id = answer_id
"""

# Omit bar_id because the generated values are arbitrary.
DOWNLOADED_BARS = f"""
SELECT run_id, ticker, line_no, answer_id, bar_time, utc_offset_minutes, {", ".join(_NUMERIC_COLUMNS)}, dividends, stock_splits,
       answered_at AS received_at
FROM ({_RESPONSE_LINES})
"""

PRICES_WITH_DOWNLOADS = _upsert_prices_sql(
    f"SELECT *, run_id AS load_id, started_at AS loaded_at, line_no AS sequence_no FROM ({_RESPONSE_LINES})"
)

FILE_AUDIT = f"""
WITH files AS (
    SELECT *, len([line FOR line IN lines[2:] IF line <> '']) AS n_lines,
           [name FOR name IN ['close', 'high', 'low', 'open'] IF NOT list_contains(header, name)] AS missing
    FROM ({_file_lines_sql("bar_files")})
)
SELECT file_id, ticker,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       list_contains(header, 'adj_close') AS has_adj_close, list_contains(header, 'volume') AS has_volume,
       n_lines, coalesce(n_read, 0) AS n_bars
FROM files LEFT JOIN (SELECT file_id, count(*) AS n_read FROM ({FILE_BARS}) GROUP BY ALL) USING (file_id)
"""

PRICES_WITH_FILES = _upsert_prices_sql(f"""
SELECT b.*, file_id AS load_id, fetched_at AS loaded_at, start_date, end_date, line_no AS sequence_no
FROM ({FILE_BARS}) b JOIN bar_files USING (file_id)
WHERE start_date < end_date
""")
