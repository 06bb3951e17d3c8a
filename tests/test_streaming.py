"""Test that streaming results match batch results regardless of arrival order or failure point."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from candlemill.queries import ingest_sql, streams_sql
from candlemill.schemas import BAR_FILES, INGEST_RUNS, PRICES
from candlemill.sources.inbox import Inbox
from candlemill.sources.tables import INPUT_SCHEMAS, read_table, table_path
from candlemill.storage.store import Store
from candlemill.storage.table import Table
from candlemill.streaming import feed, files, forecasts, ingest, prices
from candlemill.streaming.runner import replay_as_stream, watch
from tests import awkward
from tests.support import (
    assert_same_rows,
    bar_file,
    business_dates,
    ingest_run,
    price_rows,
    raw_bar,
    run_sql,
    stopped_before,
    to_frame,
    to_table,
    tuples,
)


class StreamingInputs:
    """File stream sources with one directory per input table and one micro-batch per file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def send(self, table_name, rows):
        (self.folder / table_name).mkdir(exist_ok=True)
        staging_path = self.folder / "draft.parquet"
        pq.write_table(to_table(rows, INPUT_SCHEMAS[table_name]), staging_path)
        staging_path.rename(self.folder / table_name / f"{next(self.numbers)}.parquet")

    def stream(self, table_name):
        return watch(
            self.spark,
            str(self.folder / table_name),
            INPUT_SCHEMAS[table_name],
            files_per_batch=1,
        )


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingInputs(spark, tmp_path)


def table_reader(get_table):
    return lambda store: get_table(store).read()


# Each case: job, streaming inputs, static inputs, table whose commit is interrupted, output reader, reference SQL.
RESTART_CASES = [
    (
        ingest.stream_ingest_prices,
        ["raw_bars"],
        ["ingest_runs"],
        "tables/prices",
        lambda store: store.prices.read(),
        ingest_sql.INGESTED_PRICES,
    ),
    (
        feed.stream_latest_bars,
        ["raw_bars"],
        [],
        "tables/latest_bars",
        table_reader(feed.latest_bars),
        streams_sql.LATEST_BARS,
    ),
    (
        feed.stream_feed_quality,
        ["raw_bars"],
        ["ingest_runs"],
        "tables/feed_quality",
        feed.read_feed_quality,
        streams_sql.FEED_QUALITY,
    ),
    (
        prices.stream_indicators,
        ["prices"],
        [],
        "tables/live_indicators",
        table_reader(prices.live_indicators),
        streams_sql.LATEST_INDICATORS,
    ),
    (
        prices.stream_volume_alerts,
        ["prices"],
        [],
        "tables/volume_alerts",
        prices.read_volume_alerts,
        streams_sql.VOLUME_ALERTS,
    ),
    (
        prices.stream_predictions,
        ["prices"],
        ["stored_models"],
        "tables/live_predictions",
        table_reader(prices.live_predictions),
        streams_sql.CURRENT_PREDICTIONS,
    ),
    (
        forecasts.stream_forecast_errors,
        ["forecasts", "prices"],
        [],
        "tables/forecast_errors",
        forecasts.read_forecast_errors,
        streams_sql.FORECAST_ERRORS,
    ),
]


@pytest.mark.parametrize(
    "job, streamed, static, table, read, sql",
    RESTART_CASES,
    ids=[case[3] for case in RESTART_CASES],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, store, arrivals, awkward_tables, job, streamed, static, table, read, sql
):
    def process_available_batches():
        static_dfs = [read_table(spark, awkward_tables, name) for name in static]
        job(store, *map(arrivals.stream, streamed), *static_dfs).awaitTermination()

    store.prices.link(table_path(awkward_tables, "prices"))
    rows_by_table = awkward.make_tables()
    for name in streamed:
        arrivals.send(name, rows_by_table[name][::2])
    process_available_batches()
    for name in streamed:
        arrivals.send(name, rows_by_table[name][1::2])
    with stopped_before(table):
        process_available_batches()
    process_available_batches()
    assert_same_rows(read(store), run_sql(awkward_tables, sql))


def test_late_corrections_invalidate_and_restore_stored_rows(spark, store, arrivals):
    runs = [
        ingest_run(1, "2023-01-04", "2023-01-05"),
        ingest_run(2, "2023-01-03", "2023-01-06", "2024-03-02"),
    ]
    store.prices.replace(to_frame(spark, price_rows("A", [1]), PRICES))

    def ingest_and_get_closes(bar):
        arrivals.send("raw_bars", [bar])
        query = ingest.stream_ingest_prices(
            store, arrivals.stream("raw_bars"), to_frame(spark, runs, INGEST_RUNS)
        )
        query.awaitTermination()
        return dict(tuples(store.prices.read(), "day(date)", "close"))

    assert ingest_and_get_closes(raw_bar(10, "2023-01-03", 5.0, run_id=2)) == {
        3: 5,
        4: 5,
        5: 5,
        6: 5,
    }
    assert ingest_and_get_closes(raw_bar(1, "2023-01-05", 2.0, run_id=1)) == {
        3: 5,
        4: 5,
        5: 5,
        6: 5,
    }
    assert ingest_and_get_closes(raw_bar(11, "2023-01-03", -5.0, run_id=2)) == {
        3: 1,
        5: 2,
    }
    assert store.rejected_prices.read().count() == 4
    assert ingest_and_get_closes(raw_bar(12, "2023-01-06", 7.0, run_id=2)) == {
        3: 1,
        5: 2,
        6: 7,
    }
    assert tuples(store.rejected_prices.read(), "day(date)") == {(3,), (4,), (5,)}


def test_malformed_and_empty_batches_preserve_unaffected_rows(spark, store, arrivals):
    existing_rows = price_rows("A", [1, 2])
    store.prices.replace(
        to_frame(
            spark,
            [*existing_rows, existing_rows[0], existing_rows[0] | {"ticker": None}],
            PRICES,
        )
    )
    runs_df = to_frame(
        spark, [ingest_run(1, "2023-01-03", "2023-01-05")] * 2, INGEST_RUNS
    )
    # Synthetic bars: a negative price, a duplicate, and rows with a null ticker, timestamp or run ID.
    malformed_bars = [
        raw_bar(1, "2023-01-03", -5.0),
        *[raw_bar(2, "2023-01-04", 7.0)] * 2,
        raw_bar(3, "2023-01-03", 8.0, ticker=None),
        raw_bar(4, None, 8.0),
        raw_bar(5, "2023-01-03", 8.0, run_id=None),
    ]
    for batch in (malformed_bars, [], malformed_bars):
        arrivals.send("raw_bars", batch)
        ingest.stream_ingest_prices(
            store, arrivals.stream("raw_bars"), runs_df
        ).awaitTermination()
        actual = tuples(
            store.prices.read()
            .selectExpr("ticker", "day(date)", "close")
            .groupBy(1, 2, 3)
            .count()
        )
        assert actual == {
            ("A", 3, 1, 2),
            (None, 3, 1, 1),
            ("A", 4, 7, 1),
            ("A", 5, 7, 1),
        }
        assert tuples(store.rejected_prices.read(), "day(date)", "reason") == {
            (3, "negative_price")
        }


def test_late_row_retracts_volume_alert(store, arrivals):
    rows = price_rows(
        "A", [1] * 22, [9000 if i in (15, 21) else 100 + i for i in range(22)]
    )
    for batch, expected_count in ((rows[:15] + rows[16:], 1), (rows[14:16], 0)):
        arrivals.send("prices", batch)
        prices.stream_volume_alerts(store, arrivals.stream("prices")).awaitTermination()
        assert prices.read_volume_alerts(store).count() == expected_count


@pytest.mark.parametrize("days_apart", [1, 50])
def test_late_price_updates_forecast_errors(store, arrivals, days_apart):
    rows = price_rows(
        "A", [10, 20, 30], dates=business_dates(3 * days_apart)[::days_apart]
    )
    forecast = {
        **rows[0],
        "forecast_id": 1,
        "model_name": "m",
        "split": "test",
        "predicted_close": 21.0,
    }
    for row, expected in (
        (rows[0], (0, 1, None)),
        (rows[2], (1, 0, -9)),
        (rows[1], (1, 0, 1)),
    ):
        arrivals.send("forecasts", [forecast])
        arrivals.send("prices", [row])
        forecasts.stream_forecast_errors(
            store, *map(arrivals.stream, ("forecasts", "prices"))
        ).awaitTermination()
        assert tuples(
            forecasts.read_forecast_errors(store), "n_settled", "n_pending", "bias"
        ) == {expected}


def test_file_batch_replay_is_idempotent(spark, store, tmp_path):
    def make_csv(close):
        return f"Date,Open,High,Low,Close\n2024-01-02,1,1,1,{close}\n"

    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.deliver(to_frame(spark, [bar_file(2, make_csv(20))], BAR_FILES))
    files.stream_bar_files(store, inbox).awaitTermination()
    inbox.deliver(
        to_frame(spark, [bar_file(1, make_csv(10)), bar_file(3, None)], BAR_FILES)
    )
    (tmp_path / "inbox" / "files" / "4.csv").write_text(make_csv(40))
    with stopped_before("tables/skipped_files"):
        files.stream_bar_files(store, inbox).awaitTermination()
    files.stream_bar_files(store, inbox).awaitTermination()
    assert tuples(
        files.get_file_bars_table(store).read(), "file_id", "close", "n_deliveries"
    ) == {(2, 20, 2)}
    assert tuples(store.skipped_files.read(), "file_id", "status") == {
        (3, "empty"),
        (4, "unlisted"),
    }


def test_unlisted_file_is_loaded_when_manifest_row_arrives(spark, store, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    (tmp_path / "files").mkdir()
    for name in ("7.csv", "notes.csv"):
        (tmp_path / "files" / name).write_text(
            "Date,Open,High,Low,Close\n2024-01-02,1,1,1,70\n"
        )
    files.stream_bar_files(store, inbox).awaitTermination()
    assert tuples(store.skipped_files.read(), "file_id", "status") == {
        (7, "unlisted"),
        (None, "misnamed"),
    }

    inbox.deliver(to_frame(spark, [bar_file(7, None)], BAR_FILES))
    with stopped_before("tables/file_bars"):
        files.stream_bar_files(store, inbox).awaitTermination()
    files.stream_bar_files(store, inbox).awaitTermination()
    assert tuples(
        files.get_file_bars_table(store).read(), "file_id", "close", "n_deliveries"
    ) == {(7, 70, 1)}
    assert tuples(store.skipped_files.read(), "status") == {("misnamed",)}


def deliver_bars(spark, store, inputs, batch_id, days):
    inputs.send(
        "raw_bars",
        [
            raw_bar(day.toordinal(), str(day), day.day - 2.0, run_id=batch_id)
            for day in days
        ],
    )
    runs_df = to_frame(
        spark, [ingest_run(batch_id, str(days[0]), str(days[-1]))], INGEST_RUNS
    )
    ingest.stream_ingest_prices(
        store, inputs.stream("raw_bars"), runs_df
    ).awaitTermination()


def deliver_file(spark, store, inputs, batch_id, days):
    inbox = Inbox(spark, str(inputs.folder / "inbox"))
    csv_text = "\n".join(
        ["Date,Open,High,Low,Close", *(f"{day},1,1,1,1" for day in days)]
    )
    inbox.deliver(to_frame(spark, [bar_file(batch_id, csv_text)], BAR_FILES))
    files.stream_bar_files(store, inbox).awaitTermination()


def deliver_forecasts(spark, store, inputs, batch_id, days):
    rows = price_rows("A", [1] * len(days), dates=days)
    forecast = {"model_name": "m", "split": "test", "predicted_close": 2}
    inputs.send("prices", rows)
    inputs.send(
        "forecasts",
        [row | forecast | {"forecast_id": row["date"].toordinal()} for row in rows],
    )
    forecasts.stream_forecast_errors(
        store, *map(inputs.stream, ("forecasts", "prices"))
    ).awaitTermination()


@pytest.mark.parametrize("deliver", [deliver_bars, deliver_file, deliver_forecasts])
def test_small_batch_scan_size_does_not_grow_with_history(spark, tmp_path, deliver):
    days = business_dates(630)
    original_scan = Table._scan

    def count_scanned_rows(history_days):
        store = Store(spark, f"{tmp_path}/{history_days}/store")
        inputs = StreamingInputs(spark, tmp_path / str(history_days))
        inputs.folder.mkdir()
        deliver(spark, store, inputs, 1, days[-30 - history_days : -30])
        deliver(spark, store, inputs, 2, days[-4:-2])
        scanned_dfs = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                Table,
                "_scan",
                lambda *args: scanned_dfs.append(df := original_scan(*args)) or df,
            )
            deliver(spark, store, inputs, 3, days[-2:])
        return sum(df.count() for df in scanned_dfs)

    assert 0 < count_scanned_rows(600) <= count_scanned_rows(60)


def test_running_stream_picks_up_new_files(store, arrivals):
    arrivals.send("raw_bars", [raw_bar(1, "2024-01-03", 1.0)])
    query = feed.stream_latest_bars(
        store, arrivals.stream("raw_bars"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrivals.send(
            "raw_bars", [raw_bar(2, "2024-01-04", 2.0), raw_bar(3, "2024-01-02", 3.0)]
        )
        # The first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(feed.latest_bars(store).read(), "bar_id") == {(2,)}


def test_single_file_is_replayed_as_multiple_micro_batches(spark, store, small_tables):
    stream_df = replay_as_stream(
        spark,
        table_path(small_tables, "raw_bars"),
        INPUT_SCHEMAS["raw_bars"],
        batches=4,
    )
    feed.stream_latest_bars(store, stream_df).awaitTermination()
    assert feed.latest_bars(store).version() == 4
