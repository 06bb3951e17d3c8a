"""Landing directory for vendor files.

`files/<file_id>.csv` holds the raw vendor text. A file does not identify its ticker or date range, so
`manifest/` holds one Parquet row per file, which may arrive before or after it. Files with no manifest entry
or a non-numeric name are reported.

Tasks can choose file names only on a mounted file system. Elsewhere, `deliver` uses Spark's text writer,
which produces `files/file_id=<file_id>/<any name>.txt` and appends a newline. Reads support both layouts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from candlemill.functions.formulas import derive, comma_separated
from candlemill.schemas import FILE_MANIFEST
from candlemill.sources.task_files import (
    is_mounted,
    resolve_filesystem,
    prepare_task_output_uri,
    write_atomic,
)
from candlemill.sources.vendor_text import audit_files
from candlemill.storage.files import Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ID_PATTERN = r"/(?:file_id=)?(-?[0-9]+)(?:\.csv|/[^/]+\.txt)\z"


class Inbox:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Folder(spark, path) / "files"
        self._manifest = Folder(spark, path) / "manifest"

    def deliver(self, bar_files: DataFrame) -> None:
        """Append manifest entries and write each row's `body` to its own file, skipping existing files."""
        bar_files.selectExpr(*FILE_MANIFEST.names).write.mode("append").parquet(
            self._manifest.path
        )
        bar_files = bar_files.join(
            self._bodies(self.spark.read).select("file_id"), "file_id", "left_anti"
        )
        # Spark skips zero-byte files, so write an empty body as a single newline.
        bodies = bar_files.selectExpr("file_id", r"if(body != '', body, '\n') AS body")
        if is_mounted(uri := prepare_task_output_uri(self._files)):
            _write_named_files(bodies, uri)
        else:
            bodies.write.mode("append").partitionBy("file_id").text(uri)

    def manifest(self) -> DataFrame:
        """Return the manifest, deduplicated across repeated deliveries."""
        return self._announcements(self.spark.read).distinct()

    def read(self) -> DataFrame:
        """Return each manifest entry with its file's `body`, which is null if the file is missing."""
        manifest = self.manifest()
        bodies = self._bodies(self.spark.read).drop("name")
        # An outer join could not broadcast the manifest and would shuffle the file contents instead.
        missing = manifest.join(bodies.select("file_id"), "file_id", "left_anti")
        return manifest.join(bodies, "file_id").unionByName(
            missing, allowMissingColumns=True
        )

    def strays(self) -> DataFrame:
        """Return the `name` of each file not listed in the manifest: its file ID, or its path if it has none."""
        return (
            self._bodies(self.spark.read)
            .join(self.manifest(), "file_id", "left_anti")
            .select("name")
            .distinct()
        )

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream files and manifest entries. Each row has a `name` and either a `body` or an `announcement`."""
        bodies = self._bodies(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )
        manifest_entries = self._announcements(self.spark.readStream).selectExpr(
            "string(file_id) AS name",
            f"struct({comma_separated(FILE_MANIFEST.names)}) AS announcement",
        )
        return bodies.select("name", "body").unionByName(
            manifest_entries, allowMissingColumns=True
        )

    def _announcements(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self._manifest.create()
        return reader.schema(FILE_MANIFEST).parquet(self._manifest.path)

    def _bodies(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        self._files.create()
        file_reader = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        file_id_expr = (
            f"try_cast(regexp_extract(path, r'{_FILE_ID_PATTERN}') AS bigint)"
        )
        return derive(
            file_reader.load(self._files.path), file_id=file_id_expr
        ).selectExpr(
            "file_id",
            "coalesce(string(file_id), path) AS name",
            "string(if(endswith(path, '.txt'), substring(content, 1, length(content) - 1), content)) AS body",
        )


def skipped_files(listed_files: DataFrame, unlisted_files: DataFrame) -> DataFrame:
    """Return the listed files that cannot be loaded and all unlisted files, with the skip reason in `status`."""
    invalid_files = derive(
        audit_files(listed_files).filter("status != 'ok'"), name="string(file_id)"
    )
    unlisted_with_id = unlisted_files.selectExpr(
        "name", "try_cast(name AS bigint) AS file_id"
    )
    unlisted_with_status = derive(
        unlisted_with_id, status="if(file_id IS NULL, 'misnamed', 'unlisted')"
    )
    return invalid_files.unionByName(unlisted_with_status, allowMissingColumns=True)


def _write_named_files(bodies: DataFrame, uri: str) -> None:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = resolve_filesystem(uri)
        for batch in batches:
            for file_id, body in zip(
                batch["file_id"].to_pylist(),
                batch["body"].cast(pa.binary()).to_pylist(),
            ):
                write_atomic(filesystem, folder, f"{file_id}.csv", body)
            yield batch.select(["file_id"])

    bodies.mapInArrow(write_batches, "file_id bigint").count()
