"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill import schemas
from candlemill.operators.skew import broadcast_if_small

INPUT_SCHEMAS = {
    "ingest_runs": schemas.INGEST_RUNS,
    "raw_bars": schemas.RAW_BARS,
    "bar_files": schemas.BAR_FILES,
    "prices": schemas.PRICES,
    "legacy_prices": schemas.LEGACY_PRICES,
    "legacy_features": schemas.LEGACY_FEATURES,
    "report_requests": schemas.REPORT_REQUESTS,
    "stored_models": schemas.STORED_MODELS,
    "forecasts": schemas.FORECASTS,
    "vendor_answers": schemas.VENDOR_ANSWERS,
}

# A list of tickers, a DataFrame of distinct `ticker` values, or None for all tickers.
type Tickers = Sequence[str] | DataFrame | None


def table_path(data_dir: str, name: str) -> str:
    """Return the path `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def filter_by_tickers_and_dates(
    df: DataFrame,
    tickers: Tickers = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter `df` to `tickers` and the inclusive date range from `start` to `end`. Unset filters are skipped.

    Date and ticker-list predicates are pushed down to the Parquet scan.
    """
    if isinstance(tickers, DataFrame):
        df = df.join(broadcast_if_small(tickers), "ticker", "left_semi")
    elif tickers:
        df = df.filter(col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.filter(col("date") >= start)
    if end is not None:
        df = df.filter(col("date") <= end)
    return df
