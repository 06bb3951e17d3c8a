"""Schema definitions for the input tables and store tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
# Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
TIME = TimestampNTZType()
STRINGS = ArrayType(STRING)
DOUBLES = ArrayType(DOUBLE)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the named `fields`."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def doubles(*names: str) -> StructType:
    return struct(**dict.fromkeys(names, DOUBLE))


DAY_KEY = ("ticker", "date")
DOWNLOAD_KEY = ("run_id", "ticker")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")
ACTION_NUMERIC_COLUMNS = ("dividends", "stock_splits")

# The 51 features, in the feature table's column order.
FEATURE_NAMES = (
    "close_lag_1",
    "close_lag_3",
    "close_lag_5",
    "volume_lag_1",
    "volume_lag_3",
    "return_1d",
    "return_5d",
    "return_10d",
    "log_return_1d",
    "log_return_5d",
    "log_return_10d",
    "rolling_mean_return_5d",
    "rolling_std_return_5d",
    "rolling_sharpe_5d",
    "momentum_5d",
    "price_change",
    "sma_5",
    "sma_10",
    "sma_20",
    "ema_5",
    "ema_10",
    "ema_20",
    "close_to_sma_5",
    "sma_ratio_5_20",
    "rolling_std_close_5d",
    "rolling_std_close_10d",
    "rolling_std_close_20d",
    "bollinger_upper_20d",
    "bollinger_lower_20d",
    "bollinger_bandwidth_20d",
    "macd_line",
    "macd_signal",
    "macd_hist",
    "true_range",
    "avg_true_range_5d",
    "volatility_ratio",
    "volume_change",
    "volume_sma_5",
    "volume_sma_10",
    "volume_zscore_5d",
    "price_volume_trend",
    "high_low_spread",
    "close_position_in_range",
    "rolling_high_20d",
    "rolling_low_20d",
    "close_to_rolling_high_20d",
    "drawdown",
    "max_drawdown_20d",
    "rsi_14",
    "streak_up",
    "streak_down",
)
INTEGER_FEATURES = ("volume_lag_1", "volume_lag_3", "streak_up", "streak_down")

# The features every next-day model is trained on.
MODEL_INPUTS = (
    "close_lag_1",
    "close_lag_3",
    "return_1d",
    "rolling_mean_return_5d",
    "rsi_14",
    "volume_lag_1",
)

TICKER_DAY = struct(ticker=STRING, date=DATE)

INGEST_RUNS = struct(
    run_id=LONG,
    started_at=TIME,
    tickers=STRINGS,
    start_date=DATE,
    end_date=DATE,
    bar_interval=STRING,
)
RAW_BARS = struct(
    struct(
        bar_id=LONG, run_id=LONG, ticker=STRING, bar_time=TIME, utc_offset_minutes=INT
    ),
    doubles(*BAR_NUMERIC_COLUMNS, *ACTION_NUMERIC_COLUMNS),
    received_at=TIME,
)
LANDED_BARS = struct(RAW_BARS, answer_id=LONG, line_no=LONG)
VENDOR_ANSWERS = struct(
    struct(
        answer_id=LONG,
        ticker=STRING,
        start_date=DATE,
        end_date=DATE,
        bar_interval=STRING,
    ),
    answered_at=TIME,
    failure=STRING,
    body=STRING,
)
DOWNLOADS = struct(
    run_id=LONG,
    ticker=STRING,
    answer_id=LONG,
    n_bars=LONG,
    n_unreadable=LONG,
    reason=STRING,
    beginning=STRING,
)
FILE_MANIFEST = struct(
    file_id=LONG, ticker=STRING, start_date=DATE, end_date=DATE, fetched_at=TIME
)
BAR_FILES = struct(FILE_MANIFEST, body=STRING)
SKIPPED_FILES = struct(
    name=STRING, file_id=LONG, ticker=STRING, status=STRING, missing_columns=STRING
)

LEGACY_PRICES = struct(TICKER_DAY, doubles(*PRICE_COLUMNS), volume=LONG)
PRICES = struct(
    TICKER_DAY, struct(timestamp_utc=STRING), doubles(*PRICE_COLUMNS), volume=LONG
)
REJECTED_PRICES = struct(struct(source=STRING, load_id=LONG), PRICES, reason=STRING)
REJECTED_BARS = struct(RAW_BARS, reason=STRING)
APPLIED_ACTIONS = struct(TICKER_DAY, action=STRING, amount=DOUBLE, multiplier=DOUBLE)

LEGACY_FEATURES = struct(
    TICKER_DAY,
    doubles("close_lag_1", "close_lag_3", "close_lag_5"),
    volume_lag_1=LONG,
    volume_lag_3=LONG,
)
FEATURES = struct(
    TICKER_DAY,
    **{name: LONG if name in INTEGER_FEATURES else DOUBLE for name in FEATURE_NAMES},
)

REPORT_REQUESTS = struct(
    request_id=LONG,
    requested_at=TIME,
    tickers=STRINGS,
    start_date=DATE,
    end_date=DATE,
    window_spec=STRING,
)

SCALING = struct(means=DOUBLES, scales=DOUBLES)
COEFFICIENTS = struct(weights=DOUBLES, intercept=DOUBLE)
_MODEL_METADATA = struct(
    model_id=LONG, ticker=STRING, kind=STRING, saved_at=TIME, feature_columns=STRINGS
)
STORED_MODELS = struct(_MODEL_METADATA, model=struct(SCALING, COEFFICIENTS))
NONLINEAR_MODELS = struct(_MODEL_METADATA, model=struct(SCALING, parameters=BINARY))
PREDICTIONS = struct(
    TICKER_DAY,
    predicted_next_close=DOUBLE,
    predicted_up=INT,
    predicted_up_probability=DOUBLE,
)

FORECASTS = struct(
    struct(forecast_id=LONG, model_name=STRING),
    TICKER_DAY,
    split=STRING,
    predicted_close=DOUBLE,
    up_probability=DOUBLE,
    logged_at=TIME,
)
