"""Reports: sets of Parquet and JSON tables that are published atomically."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlemill.storage import versions
from candlemill.storage.files import Folder
from candlemill.storage.scratch import HIGH_COMPRESSION_CODEC, write_and_reload


class ReportVersion:
    """The output tables of a single report run."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream tables can be derived from it."""
        return write_and_reload(rows, self.folder / name, HIGH_COMPRESSION_CODEC)

    def write_json(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Write `rows` as JSON Lines, including null fields."""
        rows.write.partitionBy(*partition_by).json(
            (self.folder / name).path, ignoreNullFields=False
        )

    def read(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)

    def read_json(self, name: str, schema: StructType) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        return reader.json(
            (self.folder / name).path, mode="FAILFAST", recursiveFileLookup=True
        )


class Report:
    """A versioned report. Readers see the latest committed version."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @contextmanager
    def publish(self) -> Iterator[ReportVersion]:
        """Yield an empty version that becomes current if the block exits without an error."""
        with versions.commit(self.folder, "edition") as folder:
            yield ReportVersion(folder)

    def exists(self) -> bool:
        return any(versions.iter_committed_versions(self.folder))

    def current(self) -> ReportVersion:
        latest_version = next(versions.iter_committed_versions(self.folder), None)
        if latest_version is None:
            raise FileNotFoundError(
                f"no report has been published in {self.folder.path}"
            )
        return ReportVersion(latest_version.folder)
