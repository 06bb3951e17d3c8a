"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import WIDE_ROW_SETTINGS, is_local, preferring
from candlemill.storage.files import Folder

# Shuffle files are not read again once a result is written. By default, they stay on the
# executors' disks until the application runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Slower to write than Spark's default codec but compresses better, which suits long-lived or text-heavy files.
HIGH_COMPRESSION_CODEC = "zstd"
# By default, Spark sorts a task's rows by partition before writing, even if they all belong to one partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 40}

_open_stages: ContextVar[list[_StagingFolder] | None] = ContextVar(
    "open_stages", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under a per-application directory, which can be deleted once the application ends."""
    app_folder = (
        get_shared_folder(spark) / f"candlemill-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{prefix}-{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame, folder: Folder, *partition_by: str, codec: str | None = None
) -> None:
    # Double columns have high cardinality, so attempting dictionary encoding only slows the write.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    with preferring(df.sparkSession, WIDE_ROW_SETTINGS | SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**encoding_options).parquet(
            folder.path, partitionBy=list(partition_by) or None, compression=codec
        )


def write_and_reload(
    df: DataFrame, folder: Folder, codec: str | None = None
) -> DataFrame:
    write_parquet(df, folder, codec=codec)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def materialise(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    The result is staged as Parquet in the shared directory. It survives executor loss, still supports column
    pruning, and gives the planner size statistics for choosing a join strategy.
    """
    return _write_stage(df, _open_stages.get(), codec)


def materialise_partitioned(
    df: DataFrame, flag_column: str, codec: str | None = None
) -> DataFrame:
    """Materialise `df` partitioned by a boolean column, so that filters on it use partition pruning."""
    staging_folder = _new_stage(df.sparkSession, _open_stages.get())
    with preferring(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        write_parquet(df, staging_folder, flag_column, codec=codec)
    return staging_folder.spark.read.schema(df.schema).parquet(staging_folder.path)


def leaving_only_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to run eagerly and clean up its intermediate files.

    The operator must take a DataFrame. Shuffle files are removed after each step and staged data at the end.
    The result is staged in the caller's cleanup scope, as if by `materialise`.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_staging_folders = _open_stages.get()
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with preferring(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS), tidying_up():
            return _write_stage(operator(*args, **kwargs), caller_staging_folders)

    return wrapper


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete the data that `materialise` staged within the block or decorated job.

    DataFrames that outlive the block must not read that data. Data staged outside such a block is retained.
    """
    staging_folders: list[_StagingFolder] = []
    token = _open_stages.set(staging_folders)
    try:
        yield
    finally:
        _open_stages.reset(token)
        for staging_folder in staging_folders:
            staging_folder.discard()


def _write_stage(
    df: DataFrame,
    staging_folders: list[_StagingFolder] | None,
    codec: str | None = None,
) -> DataFrame:
    return write_and_reload(df, _new_stage(df.sparkSession, staging_folders), codec)


def _new_stage(
    spark: SparkSession, staging_folders: list[_StagingFolder] | None
) -> _StagingFolder:
    staging_folder = _StagingFolder(spark)
    if staging_folders is not None:
        staging_folders.append(staging_folder)
    return staging_folder


class _StagingFolder(Folder):
    """A staging directory with a unique random name. It is the only kind of path that this package deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_folder(spark, "stage").path)

    def discard(self) -> None:
        filesystem, hadoop_path = self._locate()
        filesystem.delete(hadoop_path, True)
