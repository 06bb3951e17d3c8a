"""Small edge-case input tables. All rows, including the corrupted text, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from math import inf, nan

from candlemill.schemas import MODEL_INPUTS
from tests.support import (
    bar_file,
    business_dates,
    ingest_run,
    price_rows,
    random_walk,
    raw_bar,
)

DAYS = business_dates(130, "2023-07-03")
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def make_tables() -> dict[str, list[dict]]:
    tables = {
        "prices": prices(),
        "ingest_runs": ingest_runs(),
        "raw_bars": raw_bars(),
        "bar_files": bar_files(),
        "legacy_prices": legacy_prices(),
        "legacy_features": legacy_features(),
        "report_requests": report_requests(),
        "stored_models": stored_models(),
        "forecasts": make_forecasts(),
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return tables


def prices() -> list[dict]:
    def make_recent_rows(ticker, closes, volumes=None):
        return price_rows(ticker, closes, volumes, DAYS[-len(closes) :])

    base_closes = random_walk(130, 1)
    noise_factors = random_walk(130, 2, level=1)
    irregular_dates = [
        date(2023, 11, 4),
        date(2023, 11, 8),
        date(2023, 11, 11),
        date(2023, 11, 15),
        date(2023, 11, 19),
    ]
    return [
        *make_recent_rows(
            "A",
            base_closes,
            [50_000 if i in (40, 90) else 1000 + i % 7 for i in range(130)],
        ),
        *make_recent_rows(
            "a",
            [close * noise**0.2 for close, noise in zip(base_closes, noise_factors)],
        ),
        *make_recent_rows("Ö/^ x", [close * 3 for close in base_closes[-70:]]),
        *make_recent_rows(
            "ZQUVOX",
            random_walk(100, 3),
            [0 if i % 5 == 0 else 2**33 + i for i in range(100)],
        ),
        *make_recent_rows("", random_walk(30, 4, level=0.001)),
        *make_recent_rows("FLAT", [2_400_000.1] * 70, [7] * 70),
        *make_recent_rows("UP", [10 + i + i % 3 / 4 for i in range(90)]),
        *make_recent_rows("DOWN", [500 - i - i % 3 / 4 for i in range(40)]),
        *make_recent_rows(
            "ZEROS",
            [0, 0, 0, 0, 0, 0, *random_walk(20, 5), 0, *random_walk(25, 6), 0, 5],
        ),
        *make_recent_rows("NOTHING", [0] * 22, [0] * 22),
        *make_recent_rows("ONE", [5]),
        *make_recent_rows("TWO", [5, 4]),
        *make_recent_rows("SEVENTEEN", random_walk(17, 7)),
        *make_recent_rows("TIES", [4, 2, 2, 4, 2, 4, 4, 2]),
        *price_rows(
            "GAPS", random_walk(40, 8), dates=DAYS[:20] + DAYS[26:36] + DAYS[37:47]
        ),
        *price_rows("WEEKENDS", random_walk(5, 9), dates=irregular_dates),
    ]


def ingest_runs() -> list[dict]:
    return [
        ingest_run(
            1, "2024-01-02", "2024-01-19", tickers=["A", "A", None, "", "B", " A"]
        ),
        ingest_run(2, "2024-01-04", "2024-01-10", started="2024-03-02 06:00"),
        ingest_run(
            3,
            "2024-01-04",
            "2024-01-09",
            started="2024-03-02 06:00",
            bar_interval="1wk",
        ),
        ingest_run(4, None, None, started="2024-01-12 23:30", tickers=["B"]),
        ingest_run(5, "2024-01-05", "2024-01-05"),
        ingest_run(6, "2024-01-02", "2024-01-09", tickers=None),
        ingest_run(7, "2024-01-02", "2024-01-09", tickers=[None]),
        ingest_run(8, "2021-12-29", "2022-01-04", tickers=["NEWYEAR"]),
    ]


def raw_bars() -> list[dict]:
    late_received_at = datetime(2024, 3, 10, 2, 30)
    bars = [
        raw_bar(1, "2024-01-02", 10.0, open=None),
        raw_bar(2, "2024-01-03", 10.0, adj_close=5.0, volume=1.25, dividends=0.5),
        raw_bar(3, "2024-01-04", 10.0, volume=3.5, stock_splits=2.0, dividends=0.1),
        raw_bar(
            4,
            "2024-01-04",
            11.0,
            volume=-5.0,
            stock_splits=2.0,
            received_at=late_received_at,
        ),
        raw_bar(
            5,
            "2024-01-05 09:00",
            12.0,
            utc_offset_minutes=540,
            high=nan,
            volume=nan,
            dividends=inf,
        ),
        raw_bar(6, "2024-01-06", 13.0),
        raw_bar(7, "2024-01-08 14:30", 13.0),
        raw_bar(8, "2024-01-08 19:00", 14.0, utc_offset_minutes=-300, close=0.0),
        raw_bar(9, "2024-01-11", 15.0, low=-1.0),
        raw_bar(10, "2024-01-15", 16.0),
        raw_bar(11, "2024-01-17", 17.0, adj_close=0.0, volume=None),
        raw_bar(12, "2024-01-22", inf, volume=-inf),
        raw_bar(13, None, 18.0),
        raw_bar(14, "2024-01-03", 20.0, run_id=2, dividends=0.25),
        raw_bar(15, "2024-01-05", 21.0, run_id=2, received_at=late_received_at),
        raw_bar(16, "2024-01-08", 22.0, run_id=3),
        raw_bar(17, "2024-01-09", 23.0, run_id=3, close=-23.0),
        raw_bar(18, "2024-01-10", 30.0, run_id=4, ticker="B", stock_splits=0.5),
        raw_bar(19, "2024-01-11", None, run_id=4, ticker="B"),
        raw_bar(20, "2024-01-05", 12.0, run_id=5, volume=None),
        raw_bar(21, "2024-01-05", 40.0, run_id=6),
        raw_bar(22, "2024-01-05", 12.0, run_id=99, volume=inf),
        raw_bar(23, "2021-12-30", 50.0, run_id=8, ticker="NEWYEAR"),
        raw_bar(24, "2021-12-31", 51.0, run_id=8, ticker="NEWYEAR"),
        raw_bar(
            25,
            "2024-01-18",
            60.0,
            ticker="UNLISTED",
            received_at=datetime(2024, 3, 1, 7, 0),
        ),
        raw_bar(
            26,
            "2024-01-19",
            61.0,
            ticker="UNLISTED",
            received_at=datetime(2024, 3, 1, 7, 0, 1),
        ),
        raw_bar(27, "2024-01-18", 70.0, ticker="HUGE", volume=2.0**63),
        raw_bar(28, "2024-01-17", None, ticker="HUGE"),
    ]
    return bars + [bars[3]] * 12 + [bars[4], bars[12]]


def bar_files() -> list[dict]:
    malformed_lines = [
        "2024-02-30,1,1,1,1,1,1",
        "2024-1-3,1,1,1,1,1,1",
        " 2024-01-03,1,1,1,1,1,1",
        "2024-01-03T00:00:00,1,1,1,1,1,1",
        "2024-01-03 24:00:00,1,1,1,1,1,1",
        "2024-01-03+01:00,1,1,1,1,1,1",
        "2024-01-03,1,1",
        "2024-01-03,1,1,1,1,1,1,1",
        "",
    ]
    numeric_edge_cases = [
        "2024-01-04,null,NaN,N/A,,Infinity,1e999",
        "2024-01-05,+1.,.5,1E-1, 2,2d,0x10",
    ]
    return [
        bar_file(
            1,
            "\n".join(
                [
                    HEADER,
                    "2024-01-02,2,3,1,2,1,5",
                    *malformed_lines,
                    *numeric_edge_cases,
                    "",
                ]
            ),
        ),
        bar_file(
            2,
            "date,CLOSE,Low,High,Open,close\r\n2024-01-08,4,3,5,4,9\r\n2024-01-08,6,3,7,4,9\r\n",
        ),
        bar_file(
            3,
            f"{HEADER}\n2024-01-08 19:00:00-05:00,7,7,7,7,7,7\n2024-01-10 05:30:00+05:30,8,8,-8,8,8,8",
        ),
        bar_file(
            4, f"{HEADER}\n2024-01-08,9,9,9,9,9,9\r", fetched_at=datetime(2024, 2, 1)
        ),
        bar_file(
            5,
            "Price,Close,High,Low,Open\nTicker,B,B,B,B\nDate,,,,\n2024-01-09,1,2,1,1\n",
            ticker="Ö/^ x",
        ),
        bar_file(
            6,
            f"{HEADER}\n2024-01-10,1,1,1,1,1,1\n",
            ticker="C",
            start_date=date(2024, 1, 10),
        ),
        bar_file(7, "Date,Open,Close\n2024-01-03,1,1\n"),
        bar_file(8, "<html>\n<body>503, try again</body>\n</html>"),
        bar_file(9, f"{HEADER}\r\n\r\n"),
        bar_file(10, ""),
        bar_file(-11, None),
        bar_file(12, f"\n{HEADER}\n2024-01-03,1,1,1,1,1,1\n"),
    ]


def legacy_prices() -> list[dict]:
    columns = ("open", "high", "low", "close", "adj_close", "volume")
    row_values = [
        (None, None, None, None, None, None),
        (1.0, None, None, None, None, -5),
        (None, nan, None, None, 2.0, 0),
        (nan, 4.0, 2.0, 3.0, None, 7),
        (1.0, 1.0, -1.0, 1.0, 1.0, 7),
        (None, 1.0, 1.0, -2.0, 1.0, None),
        (0.0, 0.0, 0.0, 0.0, 0.0, 0),
    ]
    rows = [
        {
            "ticker": "A",
            "date": date(2023, 6, 29) + timedelta(offset),
            **dict(zip(columns, values)),
        }
        for offset, values in enumerate(row_values)
    ]
    return rows + [row for row in prices() if row["ticker"] == "TWO"]


def legacy_features() -> list[dict]:
    return [
        {"ticker": "A", "date": DAYS[0], "close_lag_1": 1.0, "volume_lag_1": 5},
        {
            "ticker": "A",
            "date": date(2025, 1, 2),
            "close_lag_1": nan,
            "close_lag_3": -inf,
            "close_lag_5": 2.0,
        },
        {"ticker": "RETIRED", "date": DAYS[0], "volume_lag_3": 2**40},
    ]


def report_requests() -> list[dict]:
    all_tickers = sorted({row["ticker"] for row in prices()})
    requests = [
        {},
        {"tickers": [], "window_spec": ""},
        {"tickers": [None], "window_spec": "x:,:1,a:1:2,b:1.5,c:123456, :3,d:+-1,e:٣"},
        {
            "tickers": all_tickers,
            "window_spec": "\t1w : +7\n,1W:0,ahead:-5,1w:14,1w:x,année:007",
        },
        {
            "tickers": ["A", "A", None, " A", "GAPS", "FLAT"],
            "end_date": DAYS[60],
            "window_spec": "full:20",
        },
        {
            "tickers": ["GAPS", "TWO", "ONE"],
            "start_date": DAYS[10],
            "window_spec": "all time:99999",
        },
        {"tickers": ["A"], "start_date": DAYS[9], "end_date": DAYS[3]},
        {"tickers": ["NOTHING"]},
    ]
    return [
        {"request_id": i, "requested_at": datetime(2024, 3, 1), **fields}
        for i, fields in enumerate(requests)
    ]


def stored_models() -> list[dict]:
    def make_model(ticker, kind, saved_at, feature_columns=MODEL_INPUTS, **overrides):
        n_features = len(feature_columns or [])
        default_params = {
            "means": [1.5 * (i + 1) for i in range(n_features)],
            "scales": [400.0 * (i + 1) for i in range(n_features)],
            "weights": [(-1.0) ** i / (i + 1) for i in range(n_features)],
            "intercept": 0.25,
        }
        return {
            "ticker": ticker,
            "kind": kind,
            "saved_at": datetime.fromisoformat(saved_at),
            "feature_columns": feature_columns and list(feature_columns),
            "model": default_params | overrides,
        }

    models = [
        make_model("A", "linear", "2023-10-02 23:59", intercept=9.0),
        make_model(
            "A", "linear", "2023-10-02 23:59", ["rsi_14", "close_lag_1", "rsi_14"]
        ),
        make_model("A", "linear", "2023-08-01"),
        make_model("A", "linear", "2023-09-01", scales=[1.0, 1.0, 1.0, -0.0, 1.0, 1.0]),
        make_model("A", "logistic", "2023-07-05 12:00", MODEL_INPUTS[::-1]),
        make_model("A", "Linear", "2023-12-01", ["volume_lag_1"]),
        make_model("a", "linear", "2023-08-01"),
        make_model("a", "logistic", "2023-08-01"),
        make_model("a", "logistic", "2023-11-01", intercept=nan),
        make_model("ZEROS", "linear", "2023-01-01", ["close_lag_1"]),
        make_model("ZEROS", "logistic", "2023-01-01", ["return_1d"], weights=[1e9]),
        make_model("ABSENT", "linear", "2023-01-01"),
        make_model("ABSENT", "logistic", "2023-01-01"),
        make_model("UP", "linear", "2023-09-01", None),
        make_model("UP", "linear", "2023-10-01", []),
        make_model("UP", "linear", "2023-11-01", ["rsi_14", None]),
        make_model("UP", "logistic", "2023-09-01", ["sma_5"]),
        make_model("UP", "logistic", "2023-10-01", weights=[1.0]),
        make_model("UP", "logistic", "2023-11-01", means=None),
        make_model("DOWN", "linear", "2023-01-01", ["rsi_14"], means=[None]),
        make_model("DOWN", "logistic", "2023-01-01", ["rsi_14"], intercept=None),
        {**make_model("ONE", "linear", "2023-01-01"), "model": None},
    ]
    return [{"model_id": i, **fields} for i, fields in enumerate(models)]


def make_forecasts() -> list[dict]:
    rng = random.Random(2)
    rows = []
    for ticker in ("A", "FLAT", "UP", "NOTHING", "TWO", "ONE", "Ö/^ x", "ABSENT"):
        for day in [*DAYS[-9:], DAYS[-2], date(2023, 12, 30)]:
            common_fields = {
                "ticker": ticker,
                "date": day,
                "split": "train" if day < DAYS[-6] else "test",
            }
            for name in ("steady", "Steady", "rêve/2 =x", ""):
                close = (
                    0.0
                    if name.lower() == "steady"
                    else rng.choice([90.0, 101.5, 2_400_000.1, nan, inf, None])
                )
                rows.append(
                    {**common_fields, "model_name": name, "predicted_close": close}
                )
            for name in ("coin", "sure"):
                up_probability = (
                    1.0
                    if name == "sure"
                    else rng.choice([0.0, 0.3, 0.3, 0.5, 0.7, 1.0, 1.5, -0.1, nan])
                )
                rows.append(
                    {
                        **common_fields,
                        "model_name": name,
                        "up_probability": up_probability,
                    }
                )
    rows.append(
        {
            "ticker": "A",
            "date": DAYS[3],
            "split": "other",
            "model_name": "lone",
            "predicted_close": 1.0,
        }
    )
    for row in rows[::3] + rows[1::3]:
        row["logged_at"] = datetime.combine(row["date"], time(rng.choice([20, 22])))
    rows = [
        {"forecast_id": i, "logged_at": datetime(2024, 3, 1), **row}
        for i, row in enumerate(rows)
    ]
    return rows + rows[::7]
