import json

import pytest

from candlemill.cli import main
from candlemill.schemas import PRICES
from candlemill.streaming.prices import live_predictions
from tests.support import (
    business_dates,
    price_rows,
    random_walk,
    stopped_before,
    to_frame,
    tuples,
)

DAYS = business_dates(60)


@pytest.fixture
def run(spark, store):
    return lambda *args: main([*map(str, args), "--store", store.folder.path], spark)


def write_settings_file(folder, **query):
    """Write a settings file and one mock vendor CSV per ticker, each including one bar dated on a Saturday."""
    for seed, ticker in enumerate("AB"):
        lines = [
            f"{day},{p},{p},{p},{p},{int(p * 7)}"
            for day, p in zip([*DAYS, "2023-01-07"], random_walk(61, seed))
        ]
        (folder / f"{ticker}.csv").write_text(
            "\n".join(["Date,Open,High,Low,Close,Volume", *lines])
        )
    ingest = {
        "tickers": ["A", "B", "UNKNOWN"],
        "start_date": str(DAYS[0]),
        "end_date": str(DAYS[-1]),
    }
    (folder / "settings.json").write_text(
        json.dumps({"ingest": ingest, "query": query})
    )
    return folder / "settings.json"


def test_each_stage_runs_independently_for_configured_tickers(
    spark, store, run, tmp_path
):
    store.prices.replace(
        to_frame(spark, price_rows("OTHER", random_walk(60, 9)), PRICES)
    )
    settings_args = "--settings", write_settings_file(tmp_path, tickers=None)
    run("download", *settings_args, "--vendor", tmp_path)
    run("ingest", *settings_args)
    assert store.prices.read().count() == 180
    assert tuples(store.rejected_bars.read(), "ticker", "reason") == {
        (ticker, "not_business_day") for ticker in "AB"
    }

    run("features", *settings_args)
    assert tuples(store.features.read(), "ticker") == {("A",), ("B",)}
    run("train", "pooled", *settings_args, "--output", tmp_path / "tested")
    run("predict", "--pooled", *settings_args, "--output", tmp_path / "predicted")
    test_df, pred_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("tested", "predicted")
    )
    assert (
        test_df.join(pred_df, ["ticker", "date"])
        .filter("up_probability = predicted_up_probability")
        .count()
        == 10
    )

    run("report", *settings_args)
    assert tuples(
        store.report("exploratory").current().read("coverage"), "ticker", "n_rows"
    ) == {("A", 60)}
    settings_path = write_settings_file(
        tmp_path, default_ticker="B", end_date=str(DAYS[0])
    )
    run("query", "--settings", settings_path, "--output", tmp_path / "selected")
    assert tuples(spark.read.parquet(str(tmp_path / "selected")), "ticker", "date") == {
        ("B", DAYS[0])
    }


def test_resumed_daily_run_writes_no_duplicates_and_quarantines_invalid_bars(
    store, run, tmp_path
):
    command = (
        "daily",
        "--settings",
        write_settings_file(tmp_path),
        "--vendor",
        tmp_path,
        "--run-name",
        "monday",
    )
    for crash_point in ("monday/download", "journals/ingested_bars"):
        with stopped_before(crash_point):
            run(*command)
    run(*command, "--stages", "download", "ingest")
    tables = store.runs, store.raw_bars, store.prices, store.rejected_bars
    assert [table.read().count() for table in tables] == [1, 122, 120, 2]


def test_end_to_end_from_settings_file_to_predictions(
    spark, store, run, tmp_path, capsys
):
    write_settings_file(tmp_path, tickers=["A", "B"], windows="1w:7")
    run(
        "daily",
        "--settings",
        tmp_path / "settings.json",
        "--vendor",
        tmp_path,
        "--output",
        tmp_path / "summary",
    )
    summary = spark.read.parquet(str(tmp_path / "summary"))
    assert tuples(summary, "ticker", "price_rows", "feature_rows") == {
        ("A", 60, 60),
        ("B", 60, 60),
    }
    assert tuples(
        store.report("exploratory").current().read("summary"), "window_label"
    ) == {("full",), ("1w",)}

    run("train", "linear")
    run("train", "tuned_logistic")
    run("predict", "--tickers", "B", "--rows", 2, "--output", tmp_path / "predicted")
    pred_df = spark.read.parquet(str(tmp_path / "predicted"))
    assert tuples(pred_df, "ticker", "date") == {("B", day) for day in DAYS[-2:]}

    run("query", "--tickers", "A", "--end", DAYS[40], "--output", tmp_path / "selected")
    run("stream", "predictions", "--prices", tmp_path / "selected")
    assert tuples(live_predictions(store).read(), "ticker", "date") == {("A", DAYS[40])}

    capsys.readouterr()
    run("compact")
    unused_paths = capsys.readouterr().out.splitlines()
    assert [path for path in unused_paths if "/prices/" in path] == [
        f"{store.prices.folder.path}/00000001-upsert"
    ]
    live_files = [
        file
        for table in (store.prices, store.features, store.models)
        for file in table.read().inputFiles()
    ]
    assert not any(f"{path}/" in file for path in unused_paths for file in live_files)


def test_bulk_export_is_adjusted_and_forward_filled(spark, store, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "Ticker,Date,Open,High,Low,Close,Adj Close\nA,2024-01-04,8,8,8,8,4\nB,2024-01-08,1,1,1,1,1\n"
    )
    date_range_args = ["--start", "2024-01-02", "--end", "2024-01-05"]
    main(
        [
            "ingest-export",
            str(export_path),
            *date_range_args,
            "--store",
            store.folder.path,
        ],
        spark,
    )
    assert tuples(store.prices.read(), "ticker", "day(date)", "open") == {
        ("A", 4, 4),
        ("A", 5, 4),
    }


def test_missing_input_error_names_required_option(spark, store):
    with pytest.raises(SystemExit, match="--runs"):
        main(["ingest", "--store", store.folder.path], spark)
