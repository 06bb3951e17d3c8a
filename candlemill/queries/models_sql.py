"""DuckDB SQL equivalents of the queries in `queries.models` that require no model fitting."""

from candlemill.queries.common_sql import NEXT_CLOSES
from candlemill.queries.features_sql import build_features_sql
from candlemill.schemas import MODEL_INPUTS

_INPUTS = ", ".join(MODEL_INPUTS)
_INPUT_ROWS = f"""
SELECT * REPLACE (volume_lag_1::DOUBLE AS volume_lag_1) FROM ({build_features_sql("SELECT * FROM prices", MODEL_INPUTS)})
"""


def _train_test_split_sql(target: str, condition: str) -> str:
    return f"""
    SELECT ticker, date, {_INPUTS}, {target},
           if(row_number() OVER (whole ORDER BY date) <= 4 * count(*) OVER whole // 5, 'train', 'test') AS split
    FROM ({_INPUT_ROWS}) JOIN ({NEXT_CLOSES}) USING (ticker, date)
    WHERE {" + ".join(MODEL_INPUTS)} IS NOT NULL AND {condition}
    WINDOW whole AS (PARTITION BY ticker)
    QUALIFY count(*) OVER whole >= 2
    """


REGRESSION_DATASET = _train_test_split_sql(
    "next_close AS target_close_next_day", "next_close IS NOT NULL"
)

DIRECTION_DATASET = f"""
WITH dataset AS ({_train_test_split_sql("if(next_close > close, 1, 0) AS target_direction_next_day", "true")})
SELECT *, CASE WHEN trainable AND split = 'train' THEN
    count(*) OVER (PARTITION BY ticker, split)
    / (2 * count(*) OVER (PARTITION BY ticker, split, target_direction_next_day))
END AS class_weight
FROM dataset JOIN (
    SELECT ticker, count(DISTINCT target_direction_next_day) = 2 AS trainable
    FROM dataset WHERE split = 'train' GROUP BY ticker
) USING (ticker)
"""

INPUT_SCALING = f"""
WITH long AS (
    UNPIVOT ({REGRESSION_DATASET}) ON {_INPUTS} INTO NAME input_name VALUE x
), fitted AS (
    SELECT ticker, input_name, min(x) AS lo, max(x) AS hi, if(lo = hi, lo, avg(x)) AS mean,
           if(lo = hi OR stddev_pop(x) < 1e-12, 1, stddev_pop(x)) AS scale
    FROM long WHERE split = 'train' GROUP BY ticker, input_name
)
SELECT ticker, input_name, mean, scale, avg((x - mean) / scale) AS test_mean,
       count(*) FILTER (x < lo - 1e-9 OR x > hi + 1e-9) AS n_test_outside
FROM long JOIN fitted USING (ticker, input_name) WHERE split = 'test' GROUP BY ALL
"""

LATEST_FEATURE_ROWS = f"""
SELECT ticker, date, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INT AS recency, {_INPUTS}
FROM ({_INPUT_ROWS}) QUALIFY recency <= 5
"""

_CHECKED_MODELS = f"""
SELECT *, row_number() OVER (PARTITION BY ticker, kind ORDER BY saved_at DESC, model_id DESC) = 1 AS is_current,
    CASE
        WHEN model IS NULL THEN 'no_model'
        WHEN feature_columns IS NULL OR len(feature_columns) = 0 THEN 'no_features'
        WHEN len([name FOR name IN feature_columns IF name IN {MODEL_INPUTS}]) < len(feature_columns)
            THEN 'unknown_feature'
        WHEN len(model.means) IS DISTINCT FROM len(feature_columns)
          OR len(model.scales) IS DISTINCT FROM len(feature_columns)
          OR len(model.weights) IS DISTINCT FROM len(feature_columns) THEN 'bad_shape'
        WHEN len([x FOR x IN model.means || model.scales || model.weights || [model.intercept] IF isfinite(x)])
                 <= 3 * len(feature_columns)
          OR len([x FOR x IN model.scales IF x = 0]) > 0 THEN 'bad_number'
        ELSE 'ok'
    END AS status
FROM stored_models
"""

MODEL_AUDIT = f"""
WITH checked AS ({_CHECKED_MODELS}), needed AS (
    SELECT ticker, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT DISTINCT ticker, unnest(feature_columns) AS name FROM checked WHERE is_current AND status = 'ok')
    GROUP BY ticker
)
SELECT model_id, ticker, kind, is_current, status, coalesce(names, '') AS ticker_inputs
FROM checked LEFT JOIN needed USING (ticker)
"""

UNSCORED_TICKERS = f"""
WITH newest AS (SELECT * FROM ({_CHECKED_MODELS}) WHERE is_current AND kind IN ('linear', 'logistic'))
SELECT ticker, ticker IN (SELECT ticker FROM prices) AS has_features,
       coalesce(a.status, 'missing') AS linear_status, coalesce(b.status, 'missing') AS logistic_status
FROM (SELECT ticker FROM prices UNION SELECT ticker FROM newest)
LEFT JOIN (FROM newest WHERE kind = 'linear') a USING (ticker)
LEFT JOIN (FROM newest WHERE kind = 'logistic') b USING (ticker)
WHERE NOT (has_features AND linear_status = 'ok' AND logistic_status = 'ok')
"""

_SCORE = f"""
CASE WHEN status = 'ok' THEN list_reduce([model.intercept] || [
    model.weights[i] * ([{_INPUTS}][list_position({list(MODEL_INPUTS)}, feature_columns[i])] - model.means[i])
        / model.scales[i]
    FOR i IN range(1, len(feature_columns) + 1)
], lambda total, term: total + term) END
"""

LATEST_PREDICTIONS = f"""
WITH scores AS (
    SELECT ticker, date, kind, {_SCORE} AS score
    FROM ({LATEST_FEATURE_ROWS}) JOIN ({_CHECKED_MODELS}) USING (ticker) WHERE is_current AND status = 'ok'
)
SELECT ticker, date, a.score AS predicted_next_close, (b.score > 0)::INT AS predicted_up,
       1 / (1 + exp(-b.score)) AS predicted_up_probability
FROM scores a JOIN scores b USING (ticker, date) WHERE a.kind = 'linear' AND b.kind = 'logistic'
"""

SCORED_HISTORY = f"""
WITH in_force AS (
    SELECT * FROM ({_INPUT_ROWS}) JOIN ({_CHECKED_MODELS}) USING (ticker)
    WHERE kind IN ('linear', 'logistic') AND saved_at::DATE < date
    QUALIFY row_number() OVER (PARTITION BY ticker, date, kind ORDER BY saved_at DESC, model_id DESC) = 1
)
SELECT ticker, date, kind, model_id, if(kind = 'linear', score, 1 / (1 + exp(-score))) AS prediction
FROM (SELECT *, {_SCORE} AS score FROM in_force)
"""
