"""Tests for write amplification, shuffle counts and memory usage."""

import io
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from candlemill.models import neural
from candlemill.operators import bars, skew
from candlemill.operators.features import compute_features
from candlemill.schemas import LONG, PRICES, RAW_BARS, STRING, struct
from candlemill.sources.tables import read_table, read_tables, table_path
from candlemill.storage import table as table_module
from candlemill.storage.scratch import materialise
from candlemill.storage.table import PARTITION_BY_TICKER
from candlemill.streaming.ingest import stream_ingest_prices
from candlemill.streaming.runner import replay_as_stream
from tests.support import (
    assert_same_rows,
    ingest_run,
    price_rows,
    random_walk,
    raw_bar,
    settings,
    to_frame,
    tuples,
    write_tables,
)


def make_price_histories(spark, tickers, n_days=40):
    rows = [
        row
        for seed, ticker in enumerate(tickers)
        for row in price_rows(ticker, random_walk(n_days, seed))
    ]
    return to_frame(spark, rows, PRICES)


def make_packed_series_group(returns):
    """Build a single group of packed series, one per row of the returns matrix, in descending ticker order."""
    n_series, n_days = returns.shape
    tickers = [f"T{i:05}" for i in reversed(range(n_series))]
    cells = [[0]] * n_series
    series = {
        "ticker": tickers,
        "days": [np.arange(n_days, dtype=np.int32)] * n_series,
        "returns": list(returns),
    }
    return pa.table(series | {"left_cells": cells, "right_cells": cells})


def count_rows_on_disk(table):
    """Count the rows in all of a table's Parquet files, including unreferenced files."""
    return table.spark.read.parquet(
        *map(str, Path(table.folder.path).rglob("*.parquet"))
    ).count()


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the physical plan of each DataFrame written to a table."""
    plans = []
    original_write = table_module.write_parquet

    def explain_and_write(df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(table_module, "write_parquet", explain_and_write)
    return plans


@pytest.mark.parametrize("broadcast_threshold", ["1", "-1"])
def test_prepartitioned_upsert_preserves_unmatched_rows(
    spark, store, broadcast_threshold
):
    table = store.table(
        "days",
        struct(ticker=STRING, day=LONG, amount=LONG),
        ["ticker", "day"],
        PARTITION_BY_TICKER,
    )
    unmatched = [("A", 1, 0), ("A", None, 0), (None, 2, 0), ("D", 2, 0)]
    existing = [*unmatched, ("A", 2, 0), ("B", 2, 0), ("C", 2, 0)]
    updates = [("A", 2, 1), ("B", 2, 1), ("E", 2, 1)]
    table.replace(
        spark.createDataFrame(existing, table.schema).repartition(1, "ticker"),
        spread_over=1,
    )
    keys = spark.createDataFrame([*updates, ("C", 2, 0)], table.schema).drop("amount")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        written_df = table.upsert_spread(
            spark.createDataFrame(updates, table.schema).repartition(2, "ticker"),
            keys,
            2,
        )
    assert tuples(written_df) == set(updates)
    assert tuples(table.read()) == {*unmatched, *updates} and table.read().count() == 7

    table.upsert_spread(written_df.limit(0), keys.limit(0), 2)
    assert [Path(path).name for path in store.unused_paths()] == ["00000001-full"]


def test_bars_without_skew_are_shuffled_once(spark, awkward_tables, capsys):
    bars.resolve_run_bars(
        *read_tables(spark, awkward_tables, "ingest_runs", "raw_bars")
    ).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "ticker"
    ]


def test_hot_ticker_handling_does_not_change_resolved_bars(
    spark, awkward_tables, split_everything
):
    runs, raw_bars = read_tables(spark, awkward_tables, "ingest_runs", "raw_bars")
    renamed_bars = bars.rename_raw_bar_columns(raw_bars)
    assert (
        0
        < bars.find_hot_tickers(renamed_bars).among(renamed_bars).count()
        < renamed_bars.count()
    )
    daily_bars = bars.join_to_loads(
        bars.get_daily_bars(renamed_bars),
        bars.runs_to_loads(runs),
        skew.HotKeys(renamed_bars, ["load_id"]),
    )
    assert_same_rows(
        bars.resolve_run_bars(runs, raw_bars),
        bars.resolve_latest_bars(bars.forward_fill_business_days(daily_bars)),
        tolerance=0,
    )


@pytest.mark.parametrize("words, most_marked", [(1, 10_000), (skew.FILTER_WORDS, 110)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_marked
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    matches = skew.mark_bloom_matches(
        spark.range(10_000), spark.range(100), "marked"
    ).filter("marked")
    assert matches.filter("id < 100").count() == 100 and matches.count() <= most_marked


def test_upsert_shuffles_existing_and_new_rows_once(
    spark, store, write_plans, split_everything
):
    table = store.table("amounts", struct(name=STRING, amount=LONG), ["name"])
    existing_df, updates_df, deletes_df = (
        materialise(
            spark.createDataFrame(
                [(name, amount) for name in (*names, None)], table.schema
            )
        )
        for amount, names in enumerate(("abcd", "bce", "cdf"))
    )
    table.replace(existing_df)
    table.upsert(updates_df, delete=deletes_df, materialised=True)
    assert tuples(table.read()) == {
        ("a", 0),
        (None, 0),
        ("b", 1),
        ("c", 1),
        ("e", 1),
        (None, 1),
    }
    assert write_plans[-1].count("Exchange") == 1 and count_rows_on_disk(table) == 5 + 6


@pytest.mark.parametrize("is_flood", [False, True])
def test_stream_logs_bars_with_minimal_shuffles_and_retains_no_batch_copies(
    spark, store, tmp_path, monkeypatch, write_plans, is_flood
):
    if is_flood:
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    revisions = [raw_bar(i, "2024-01-02", float(i)) for i in range(1, 7)]
    data_dir = write_tables(
        tmp_path,
        ingest_runs=[ingest_run(1, "2024-01-02", "2024-01-03")],
        raw_bars=revisions,
    )
    stream_df = replay_as_stream(
        spark, table_path(data_dir, "raw_bars"), RAW_BARS, batches=2
    )
    stream_ingest_prices(
        store, stream_df, read_table(spark, data_dir, "ingest_runs")
    ).awaitTermination()
    assert tuples(store.prices.read(), "day(date)", "close", "volume") == {
        (2, 6.0, 100),
        (3, 6.0, 0),
    }
    assert count_rows_on_disk(store.prices) == 2 * 2
    assert write_plans[0].count("Exchange hashpartitioning") == 1 + is_flood


def test_stream_reads_each_batch_twice_and_prunes_valid_partition_when_writing_rejects(
    spark, store, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    raw_bars = [
        raw_bar(i, "2024-01-02", i - 0.5, ticker=ticker)
        for i, ticker in enumerate("ABCD")
    ]
    data_dir = write_tables(
        tmp_path,
        ingest_runs=[ingest_run(1, "2024-01-02", "2024-01-03")],
        raw_bars=raw_bars,
    )
    stream_df = replay_as_stream(
        spark, table_path(data_dir, "raw_bars"), RAW_BARS, batches=2
    )
    query = stream_ingest_prices(
        store, stream_df, read_table(spark, data_dir, "ingest_runs")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        raw_bars
    )
    (rejects_plan,) = (plan for plan in write_plans if "negative_price" in plan)
    assert re.search(r"PartitionFilters: \[[^]]*NOT is_valid", rejects_plan)


def test_single_pass_hot_key_detection_matches_two_pass(spark, split_everything):
    tickers = ["A"] * 40 + [None] * 20 + list("BCDEFGHIJK") * 4
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(tickers, 2).map(
        lambda ticker: rows_read.add(1) or (ticker,)
    )
    df = spark.createDataFrame(counting_rdd, struct(ticker=STRING))
    single_pass_keys = bars.find_hot_tickers(df)
    assert single_pass_keys and rows_read.value == len(tickers)
    two_pass_keys = skew.HotKeys(
        df, ["ticker"], sensitivity=bars.HOT_TICKER_SENSITIVITY
    )
    assert (
        tuples(single_pass_keys._slots)
        == tuples(two_pass_keys._slots)
        == {("A", 26), (None, 13)}
    )
    assert not bars.find_hot_tickers(df.filter("ticker = 'Z'"))


def test_adam_step_allocates_no_temporary_arrays():
    rng = np.random.default_rng(1)
    parameters = np.zeros(8_001, np.float32)
    network = neural.Network(np.array([6, 1_000, 1]), parameters, 0.0, 1.0, False)
    trainer = neural.Trainer(network, neural.CLOSE_NETWORK, rng)
    trainer.gradient[:] = rng.choice([-2, 3], len(parameters))
    tracemalloc.start()
    try:
        trainer.descend()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        parameters, -0.001 * np.sign(trainer.gradient), rtol=1e-5
    )
    assert peak_bytes < parameters.nbytes / 4


def test_partition_count_scales_with_file_size_not_join_estimate(spark, monkeypatch):
    df = materialise(spark.range(10_000))
    monkeypatch.setattr(skew, "MAX_TASK_BYTES", skew.estimated_bytes(df) // 20)
    assert skew.estimate_partition_count(df) == 20
    assert skew.estimate_partition_count(df.join(df, "id")) == 40
