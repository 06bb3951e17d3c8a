"""Streaming jobs run as backfills over the tables in a data directory. Each returns its output table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.skew import get_shuffle_partitions
from candlemill.queries.stores import get_inbox, create_store
from candlemill.session import preferring
from candlemill.sources.tables import INPUT_SCHEMAS, read_table, table_path
from candlemill.storage.store import Store
from candlemill.streaming import feed, files, forecasts, ingest, prices
from candlemill.streaming.runner import REPLAY_BATCHES, replay_as_stream


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw bars into the price table and return the updated table."""
    store = create_store(spark, data_dir, prices="prices")
    runs = read_table(spark, data_dir, "ingest_runs")
    ingest.stream_ingest_prices(
        store, _replay_table(spark, data_dir, "raw_bars"), runs
    ).awaitTermination()
    return store.prices.read()


def stream_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor files from a watched directory and return the latest version of each bar."""
    store = Store.scratch(spark)
    inbox = get_inbox(store)
    bar_files = read_table(spark, data_dir, "bar_files")
    inbox.deliver(bar_files)
    files_per_batch = max(1, math.ceil(bar_files.count() / REPLAY_BATCHES))
    # Cap file listing parallelism: by default, Spark launches one task per file in the batch.
    with preferring(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
                spark
            )
        },
    ):
        files.stream_bar_files(store, inbox, files_per_batch).awaitTermination()
    return (
        files.get_file_bars_table(store)
        .read()
        .drop("fetched_at", "line_no", "batch_id")
    )


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each ticker."""
    store = Store.scratch(spark)
    feed.stream_latest_bars(
        store, _replay_table(spark, data_dir, "raw_bars")
    ).awaitTermination()
    return feed.latest_bars(store).read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of duplicate, invalid and late bars in the feed."""
    store = Store.scratch(spark)
    runs = read_table(spark, data_dir, "ingest_runs")
    feed.stream_feed_quality(
        store, _replay_table(spark, data_dir, "raw_bars"), runs
    ).awaitTermination()
    return feed.read_feed_quality(store)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's current moving averages, MACD, RSI and drawdown."""
    store = Store.scratch(spark)
    prices.stream_indicators(
        store, _replay_table(spark, data_dir, "prices")
    ).awaitTermination()
    return prices.live_indicators(store).read()


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's volume spiked relative to its 20-day average."""
    store = Store.scratch(spark)
    prices.stream_volume_alerts(
        store, _replay_table(spark, data_dir, "prices")
    ).awaitTermination()
    return prices.read_volume_alerts(store)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's current next-day prediction from its saved models."""
    store = Store.scratch(spark)
    models = read_table(spark, data_dir, "stored_models")
    prices.stream_predictions(
        store, _replay_table(spark, data_dir, "prices"), models
    ).awaitTermination()
    return prices.live_predictions(store).read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error metrics per model and ticker from the forecast and price streams."""
    store = Store.scratch(spark)
    streams = (_replay_table(spark, data_dir, name) for name in ("forecasts", "prices"))
    forecasts.stream_forecast_errors(store, *streams).awaitTermination()
    return forecasts.read_forecast_errors(store)


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])
