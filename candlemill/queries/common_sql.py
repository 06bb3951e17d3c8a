"""DuckDB SQL fragments shared by the reference queries."""

# Business day calendar from 1900 to 2199.
BUSINESS_DAYS = """
WITH days AS (
    SELECT range::DATE AS date FROM range(DATE '1900-01-01', DATE '2200-01-02', INTERVAL 1 DAY)
), holidays AS (
    SELECT date + CASE isodow(date) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS date
    FROM days
    WHERE strftime(date, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
       OR (strftime(date, '%m-%d') = '06-19' AND year(date) >= 2021)
    UNION ALL
    SELECT date
    FROM (SELECT date, (day(date) + 6) // 7 AS nth, isodow(date) AS dow, month(date) AS mon FROM days)
    WHERE (dow = 1 AND mon = 1 AND nth = 3 AND year(date) >= 1986)
       OR (dow = 1 AND mon = 2 AND nth = 3)
       OR (dow = 1 AND mon = 5 AND month(date + 7) = 6)
       OR (dow = 1 AND mon = 9 AND nth = 1)
       OR (dow = 1 AND mon = 10 AND nth = 2)
       OR (dow = 4 AND mon = 11 AND nth = 4)
)
SELECT date FROM days WHERE isodow(date) <= 5 EXCEPT SELECT date FROM holidays
"""

DAILY_RETURNS = """
SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS return_1d
FROM prices
QUALIFY return_1d IS NOT NULL
"""

NEXT_CLOSES = """
SELECT ticker, date, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close FROM prices
"""


def finite_columns_sql(*columns: str) -> str:
    """Build a select list that replaces NaN and infinities with null, preserving column names."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def stddev_sql(value: str, window: str = "") -> str:
    """Build a sample standard deviation expression, optionally over a named window. Constant input yields exactly 0."""
    over_clause = f" OVER {window}" if window else ""
    is_constant = f"count({value}){over_clause} > 1 AND min({value}){over_clause} = max({value}){over_clause}"
    return f"CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({value}){over_clause} END"


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation expression, null if either column is constant. Both must be null on the same rows."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
