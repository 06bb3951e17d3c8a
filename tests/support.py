"""Test helpers for building small tables, running reference SQL, and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.sources.tables import INPUT_SCHEMAS, table_path
from candlemill.storage.files import Folder

BUSINESS_DAY = pd.offsets.CustomBusinessDay(calendar=USFederalHolidayCalendar())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def business_dates(count: int, start: str = "2023-01-03") -> list[date]:
    return np.busday_offset(
        start, np.arange(count), roll="forward", busdaycal=BUSINESS_DAY.calendar
    ).tolist()


def random_walk(count: int, seed: int, level: float = 100.0) -> list[float]:
    return (
        level * np.exp(np.random.default_rng(seed).normal(0, 0.02, count).cumsum())
    ).tolist()


def price_rows(
    ticker: str,
    closes: Sequence[float],
    volumes: Sequence[int] | None = None,
    dates: Sequence[date] | None = None,
) -> list[dict]:
    dates = business_dates(len(closes)) if dates is None else dates
    volumes = (
        [1000 + 37 * i * i % 911 for i in range(len(closes))]
        if volumes is None
        else volumes
    )
    return [
        {
            "ticker": ticker,
            "date": day,
            "timestamp_utc": f"{day}T00:00:00Z",
            "open": close * 0.995,
            "high": close * (1.02 + day.day / 1000),
            "low": close * (0.99 - day.weekday() / 500),
            "close": float(close),
            "adj_close": float(close),
            "volume": volume,
        }
        for day, close, volume in zip(dates, closes, volumes, strict=True)
    ]


def raw_bar(
    bar_id: int,
    time: str | None,
    price: float | None,
    run_id: int = 1,
    ticker: str = "A",
    **fields,
) -> dict:
    return {
        "bar_id": bar_id,
        "run_id": run_id,
        "ticker": ticker,
        "bar_time": time and datetime.fromisoformat(time),
        **dict.fromkeys(("open", "high", "low", "close", "adj_close"), price),
        "volume": 100.0,
        "dividends": 0.0,
        "stock_splits": 0.0,
        "received_at": datetime(2024, 3, 1, 6, 30),
        **fields,
    }


def ingest_run(
    run_id: int,
    start: str | None,
    end: str | None,
    started: str = "2024-03-01 06:00",
    **fields,
) -> dict:
    return {
        "run_id": run_id,
        "started_at": datetime.fromisoformat(started),
        "tickers": ["A"],
        "start_date": start and date.fromisoformat(start),
        "end_date": end and date.fromisoformat(end),
        **fields,
    }


def bar_file(file_id: int, body: str | None, ticker: str = "A", **fields) -> dict:
    return {
        "file_id": file_id,
        "ticker": ticker,
        "start_date": date(2024, 1, 2),
        "end_date": date(2024, 1, 10),
        "fetched_at": datetime(2024, 3, 1),
        "body": body,
        **fields,
    }


def to_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def to_frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with nulls."""
    return spark.createDataFrame(to_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return df.orderBy(*(order_by or ["date"])).toArrow()[column].to_pylist()


def tuples(df: DataFrame, *columns: str) -> set[tuple]:
    return {tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use `tolerance` as both atol and rtol."""
    actual, expected = (
        _sorted(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for column in expected.column_names:
        _assert_same_values(
            actual[column].combine_chunks(),
            expected[column].combine_chunks(),
            tolerance,
            column,
        )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before(path_fragment: str) -> Iterator[None]:
    """Simulate a crash just before a commit marker or journal entry is written to a path containing `path_fragment`."""
    original_write_text = Folder.write_text

    def write_or_crash(folder: Folder, name: str, text: str = "") -> None:
        if path_fragment in f"{folder.path}/{name}":
            raise SimulatedCrash("stopped on purpose")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "write_text", write_or_crash)
        yield


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, tolerance: float, column: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {column}"
    )
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual) == pc.list_value_length(expected), column
        _assert_same_values(actual.flatten(), expected.flatten(), tolerance, column)
        return
    assert actual.type == expected.type, column
    actual, expected = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if expected.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=column
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=column)
