"""DuckDB SQL equivalents of `queries.forecasts`."""

from candlemill.queries.common_sql import NEXT_CLOSES, stddev_sql

_SETTLED_FORECASTS = f"""
SELECT *, predicted_close - next_close AS miss
FROM (SELECT DISTINCT * FROM forecasts) JOIN ({NEXT_CLOSES}) USING (ticker, date)
WHERE isfinite(predicted_close) AND next_close IS NOT NULL
"""

# Parquet statistics exclude NaN, so without isfinite DuckDB may treat the range predicate as always true.
_DIRECTION_OUTCOMES = f"""
SELECT *, if(next_close > close, 1, 0) AS actual_up, if(up_probability > 0.5, 1, 0) AS predicted_up
FROM (SELECT DISTINCT * FROM forecasts) JOIN ({NEXT_CLOSES}) USING (ticker, date)
WHERE isfinite(up_probability) AND up_probability BETWEEN 0 AND 1
"""

REGRESSION_METRICS = f"""
SELECT model_name, ticker, split, count(*) AS n_rows, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
       CASE
           WHEN count(*) = 1 THEN NULL
           WHEN min(next_close) = max(next_close) THEN bool_and(miss = 0)::INT
           ELSE 1 - sum(miss ** 2) / sum((next_close - mean_close) ** 2)
       END AS r2,
       avg(next_close) AS target_mean, {stddev_sql("next_close")} AS target_std, min(next_close) AS target_min,
       max(next_close) AS target_max, median(next_close) AS target_median
FROM (SELECT *, avg(next_close) OVER (PARTITION BY model_name, ticker, split) AS mean_close FROM ({_SETTLED_FORECASTS}))
GROUP BY model_name, ticker, split
"""

_REPORTED_METRICS = {
    "size": "n_rows",
    "rmse": "rmse",
    "mae": "mae",
    "r2": "r2",
    "median": "target_median",
}
_SPLIT_PIVOT_COLUMNS = ", ".join(
    f"max({column}) FILTER (split = '{split}') AS {split}_{metric}"
    for split in ("train", "test")
    for metric, column in _REPORTED_METRICS.items()
)
METRICS_BY_SPLIT = f"""
SELECT model_name, ticker, {_SPLIT_PIVOT_COLUMNS} FROM ({REGRESSION_METRICS}) WHERE split IN ('train', 'test') GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""
WITH errors AS (
    SELECT ticker, model_name, count(*) AS n_rows, sqrt(avg(miss ** 2)) AS rmse,
           sqrt(avg((close - next_close) ** 2)) AS baseline_rmse, rmse / nullif(baseline_rmse, 0) AS relative_rmse
    FROM ({_SETTLED_FORECASTS}) WHERE split = 'test' GROUP BY ticker, model_name
)
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY round(relative_rmse, 9) NULLS LAST, model_name))::INT
    AS place
FROM errors
"""

CLASSIFICATION_METRICS = f"""
WITH scored AS ({_DIRECTION_OUTCOMES}), pairs AS (
    SELECT model_name, ticker, split, avg((sign(p.up_probability - n.up_probability) + 1) / 2) AS roc_auc
    FROM scored p JOIN scored n USING (model_name, ticker, split)
    WHERE p.actual_up = 1 AND n.actual_up = 0 GROUP BY ALL
), rates AS (
    SELECT model_name, ticker, split, count(*) AS n_rows, count(*) FILTER (actual_up = 1) AS positives,
           count(*) FILTER (actual_up = 0) AS negatives, avg(actual_up) AS positive_rate,
           avg((actual_up = predicted_up)::INT) AS accuracy,
           coalesce(avg(actual_up) FILTER (predicted_up = 1), 0) AS precision,
           coalesce(avg(predicted_up) FILTER (actual_up = 1), 0) AS recall
    FROM scored GROUP BY ALL
)
SELECT rates.*, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, roc_auc
FROM rates LEFT JOIN pairs USING (model_name, ticker, split)
"""

ROC_POINTS = f"""
WITH scored AS (SELECT * FROM ({_DIRECTION_OUTCOMES}) WHERE split = 'test')
SELECT model_name, ticker, threshold,
       avg((up_probability >= threshold)::INT) FILTER (actual_up = 0) AS fpr,
       avg((up_probability >= threshold)::INT) FILTER (actual_up = 1) AS tpr
FROM (SELECT DISTINCT model_name, ticker, up_probability AS threshold FROM scored)
JOIN scored USING (model_name, ticker)
GROUP BY ALL
"""

CONFUSION_COUNTS = f"""
SELECT model_name, ticker, (cell // 2)::INT AS actual_up, (cell % 2)::INT AS predicted_up,
       count(*) FILTER (cell = outcome) AS n_forecasts
FROM (
    SELECT model_name, ticker, 2 * actual_up + predicted_up AS outcome, unnest(range(4)) AS cell
    FROM ({_DIRECTION_OUTCOMES}) WHERE split = 'test'
)
GROUP BY model_name, ticker, cell
"""

PROBABILITY_CALIBRATION = f"""
SELECT model_name, split, least(floor(10 * up_probability), 9)::INT AS bin, count(*) AS n_forecasts,
       avg(up_probability) AS mean_probability, avg(actual_up) AS up_rate,
       avg((up_probability - actual_up) ** 2) AS brier
FROM ({_DIRECTION_OUTCOMES}) GROUP BY ALL
"""

BACKTEST = """
WITH days AS (
    SELECT ticker, date, close, lead(close) OVER w AS next_close, lead(date) OVER w AS next_date
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), calls AS (
    SELECT model_name, ticker, date, next_close / close AS growth, CASE
        WHEN isfinite(up_probability) AND up_probability BETWEEN 0 AND 1 THEN up_probability > 0.5
        WHEN isfinite(predicted_close) THEN predicted_close > close
    END AS is_long
    FROM forecasts JOIN days USING (ticker, date)
    WHERE split = 'test' AND close > 0 AND logged_at < next_date AND is_long IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, ticker, date ORDER BY logged_at DESC, forecast_id DESC) = 1
), walked AS (
    SELECT *, product(if(is_long, growth, 1)) OVER (PARTITION BY model_name, ticker ORDER BY date) AS equity FROM calls
), peaked AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY model_name, ticker ORDER BY date), 1) AS peak FROM walked
)
SELECT model_name, ticker, count(*) AS n_days, count(*) FILTER (is_long) AS n_long,
       arg_max(equity, date) - 1 AS strategy_return, product(growth) - 1 AS hold_return,
       min(equity / peak) - 1 AS max_drawdown
FROM peaked GROUP BY model_name, ticker
"""
