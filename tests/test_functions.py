from datetime import date, datetime

import numpy as np
import pandas as pd

from candlemill.functions.calendar import business_days, hour_start, to_utc
from candlemill.functions.formulas import finite_or_null, sample_stddev
from tests.support import BUSINESS_DAY


def evaluate(spark, expr):
    return spark.sql(f"SELECT {expr}").first()[0]


def test_business_days_match_pandas_federal_calendar(spark):
    days = evaluate(spark, business_days("DATE '1971-01-01'", "DATE '2100-12-31'"))
    assert days == [
        day.date()
        for day in pd.date_range("1971-01-01", "2100-12-31", freq=BUSINESS_DAY)
    ]
    assert date(2021, 12, 31) not in days
    assert {date(2024, 3, 29), date(2020, 6, 19), date(1985, 1, 21)} <= set(days)


def test_reversed_range_has_no_business_days(spark):
    assert (
        evaluate(spark, business_days("DATE '2024-01-10'", "DATE '2024-01-02'")) == []
    )


def test_timestamp_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_ts = "TIMESTAMP_NTZ '2024-03-10 02:45:10'"
    assert evaluate(spark, hour_start(dst_gap_ts)) == datetime(2024, 3, 10, 2)
    assert evaluate(spark, to_utc(dst_gap_ts, "-30")) == datetime(
        2024, 3, 10, 3, 15, 10
    )
    assert evaluate(spark, to_utc(dst_gap_ts, "null")) == datetime(
        2024, 3, 10, 2, 45, 10
    )


def test_non_finite_values_become_null(spark):
    array_expr = "array(double('nan'), double('inf'), double('-inf'), null, -1.5D)"
    assert evaluate(spark, f"transform({array_expr}, x -> {finite_or_null('x')})") == [
        None,
        None,
        None,
        None,
        -1.5,
    ]


def test_stddev_of_constant_column_is_zero_regardless_of_partitioning(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).selectExpr("0.1D + id * 0 AS x")
    assert constant_df.selectExpr(sample_stddev("x")).first()[0] == 0
    assert constant_df.limit(1).selectExpr(sample_stddev("x")).first()[0] is None
