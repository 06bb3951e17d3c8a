"""Helpers for starting streaming queries and replaying tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.session import is_local, preferring
from candlemill.storage.scratch import new_scratch_folder, tidying_up
from candlemill.storage.store import Store

REPLAY_BATCHES = 3
REPLAY_FILES_PER_BATCH = 3


def watch(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read an existing Parquet table as a stream of about `batches` micro-batches, to backfill a streaming job.

    A micro-batch consists of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < batches:
        path = new_scratch_folder(spark, "replay").path
        n_files = batches * REPLAY_FILES_PER_BATCH
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return watch(spark, path, schema, math.ceil(len(df.inputFiles()) / batches))


def start(
    store: Store,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`, resuming from its checkpoint.

    If `every` is a trigger interval such as '1 minute', the query runs indefinitely. Otherwise it processes
    the input available at startup and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", store.stream_checkpoint(checkpoint_name)
    )
    # Every state partition writes files in every batch, so Spark's default of 200 is too many for one machine.
    parallelism = store.spark.sparkContext.defaultParallelism
    with preferring(
        store.spark,
        {"spark.sql.shuffle.partitions": parallelism} if is_local(store.spark) else {},
    ):
        return (
            writer.trigger(**trigger).foreachBatch(tidying_up()(process_batch)).start()
        )
