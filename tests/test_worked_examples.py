"""Test queries on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from statistics import NormalDist

import pytest

from candlemill.queries import features, forecasts, ingest, market, models, reports
from tests.support import business_dates, price_rows, raw_bar, write_tables


def january_date(day):
    """Return a date in January 2023. Price rows start on Tuesday the 3rd; Monday the 16th is a holiday."""
    return date(2023, 1, day)


def forecast_row(forecast_id, day, model_name="m", **overrides):
    fields = {"split": "test", "logged_at": datetime(2023, 1, day, 22), **overrides}
    return {
        "forecast_id": forecast_id,
        "model_name": model_name,
        "ticker": "A",
        "date": january_date(day),
        **fields,
    }


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables and rounds doubles in the result to nine decimals."""

    def run_query(query, **tables):
        rows = query(spark, write_tables(tmp_path, **tables)).collect()
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query


def test_weekly_and_monthly_bars(answer):
    rows = price_rows("A", [10, 14, 8, 12, 15], [1, 2, 3, 4, 5])
    rows = [
        row
        | {"open": row["close"] - 1, "high": row["close"] + 1, "low": row["close"] - 2}
        for row in rows
    ]
    assert answer(market.resample_bars, prices=rows) == {
        ("1wk", "A", january_date(2), 9, 15, 6, 12, 10, 4, None),
        ("1wk", "A", january_date(9), 14, 16, 13, 15, 5, 1, 0.25),
        ("1mo", "A", january_date(1), 9, 16, 6, 15, 15, 5, None),
    }


def test_drawdown_episodes(answer):
    assert answer(
        market.drawdown_episodes, prices=price_rows("A", [10, 5, 5, 10, 20, 15])
    ) == {
        ("A", january_date(3), january_date(4), january_date(6), -0.5, 2),
        ("A", january_date(9), january_date(10), None, -0.25, 1),
    }


def test_correction_retracts_corporate_action(answer):
    bars = [
        raw_bar(1, "2023-01-04", 5.0, dividends=0.5),
        raw_bar(2, "2023-01-04", 5.0),
        raw_bar(3, "2023-01-05", 5.0, dividends=0.25, stock_splits=2.0),
        raw_bar(4, "2023-01-06 09:00", 5.0, dividends=1.0),
    ]
    assert answer(
        ingest.corporate_actions, raw_bars=bars, prices=price_rows("A", [1, 1, 1])
    ) == {
        ("A", january_date(5), "dividend", 0.25, 2),
        ("A", january_date(5), "split", 2, 2),
    }


def test_invalid_price_rows_are_rejected_with_reason(answer):
    run = {"run_id": 1, "started_at": datetime(2023, 1, 10), "tickers": ["A"]}
    bars = [
        raw_bar(1, "2023-01-03", None),
        raw_bar(2, "2023-01-04", 5.0, open=None),
        raw_bar(3, "2023-01-05", 5.0, volume=1e19),
        raw_bar(4, "2023-01-09", 5.0, low=-1.0),
    ]
    rejected_rows = answer(ingest.rejected_price_rows, ingest_runs=[run], raw_bars=bars)
    assert {(row[2].day, *row[-2:]) for row in rejected_rows} == {
        (4, 100, "null_price"),
        (5, None, "volume_overflow"),
        (9, 100, "negative_price"),
        (10, 0, "negative_price"),
    }


def test_price_jump_after_flat_month_triggers_each_upward_signal_once(answer):
    signal_date = business_dates(26)[-1]
    assert answer(
        features.indicator_signals, prices=price_rows("A", [10] * 25 + [20, 30])
    ) == {
        ("A", signal_date, signal, 20, 0.5)
        for signal in ("rsi_high", "macd_up", "band_up")
    }


def test_score_history_uses_point_in_time_model(answer):
    def make_model_row(model_id, day, scale):
        params = {
            "means": [10.0],
            "scales": [scale],
            "weights": [4.0],
            "intercept": 1.0,
        }
        metadata = {"ticker": "A", "kind": "linear", "feature_columns": ["close_lag_1"]}
        return metadata | {
            "model_id": model_id,
            "saved_at": datetime(2023, 1, day, 8),
            "model": params,
        }

    model_rows = [make_model_row(7, 3, 2.0), make_model_row(8, 5, 0.0)]
    assert answer(
        models.score_history,
        prices=price_rows("A", [11, 13, 15, 17]),
        stored_models=model_rows,
    ) == {
        ("A", january_date(4), "linear", 7, 3),
        ("A", january_date(5), "linear", 7, 7),
        ("A", january_date(6), "linear", 8, None),
    }


def test_leaderboard_ranks_models_against_naive_baseline(answer):
    forecast_rows = [
        forecast_row(1, 3, "far", predicted_close=22.0),
        *[forecast_row(2, 3, "near", predicted_close=13.0)] * 2,
    ]
    assert answer(
        forecasts.model_leaderboard,
        forecasts=forecast_rows,
        prices=price_rows("A", [10, 14]),
    ) == {
        ("A", "near", 1, 1, 4, 0.25, 1),
        ("A", "far", 1, 8, 4, 2, 2),
    }


def test_calibration_bins(answer):
    forecast_rows = [
        forecast_row(i, day, up_probability=prob)
        for i, (day, prob) in enumerate([(3, 0.9), (4, 1.0), (3, 0.2)])
    ]
    assert answer(
        forecasts.probability_calibration,
        forecasts=forecast_rows,
        prices=price_rows("A", [10, 14]),
    ) == {
        ("m", "test", 9, 2, 0.95, 0.5, 0.505),
        ("m", "test", 2, 1, 0.2, 1, 0.64),
    }


def test_backtest_uses_latest_forecast_logged_before_cutoff(answer):
    forecast_rows = [
        forecast_row(1, 3, up_probability=0.9),
        forecast_row(2, 4, up_probability=0.5),
        forecast_row(3, 4, predicted_close=21.0),
        forecast_row(4, 5, up_probability=0.1, predicted_close=99.0),
        forecast_row(5, 5, up_probability=0.9, logged_at=datetime(2023, 1, 6)),
        forecast_row(6, 6, up_probability=0.9),
    ]
    assert answer(
        forecasts.backtest_forecasts,
        forecasts=forecast_rows,
        prices=price_rows("A", [10, 20, 15, 30]),
    ) == {("m", "A", 3, 2, 0.5, 2, -0.25)}


def test_report_windows(answer):
    requests = [
        {"request_id": 1, "window_spec": " a : 5,b,a:-7,c:123456,full:+2"},
        {"request_id": 2, "window_spec": ":1"},
    ]
    assert answer(reports.report_windows, report_requests=requests) == {
        *((1, "a", -7), (1, "full", 2)),
        *((2, "1m", 30), (2, "3m", 90), (2, "1y", 365), (2, "full", None)),
    }


def test_request_return_qq_points(answer):
    requests = [
        {
            "request_id": 1,
            "tickers": ["A"],
            "start_date": january_date(4),
            "window_spec": "today:0",
        }
    ]
    quartile = round(NormalDist().inv_cdf(0.75), 9)
    assert answer(
        reports.request_return_qq_points,
        report_requests=requests,
        prices=price_rows("A", [1, 10, 20, 15]),
    ) == {
        (1, "full", 1, -0.25, -quartile),
        (1, "full", 2, 1, quartile),
        (1, "today", 1, -0.25, 0),
    }


def test_missing_day_gaps_span_weekends_and_holidays(answer):
    rows = price_rows(
        "A", [1] * 4, dates=[january_date(day) for day in (10, 12, 14, 18)]
    )
    assert answer(reports.missing_day_gaps, prices=rows) == {
        ("A", january_date(11), january_date(11), 1),
        ("A", january_date(13), january_date(17), 2),
    }


def test_scaling_is_fitted_on_training_rows_only(answer):
    """Rows 15 to 17 have all features and a target. The first two are training rows, with lagged closes of 14 and 15."""
    actual = answer(
        models.input_scaling, prices=price_rows("A", range(1, 19), [7] * 18)
    )
    assert ("A", "close_lag_1", 14.5, 0.5, 3, 1) in actual
    assert {("A", "rsi_14", 100, 1, 0, 0), ("A", "volume_lag_1", 7, 1, 0, 0)} < actual
