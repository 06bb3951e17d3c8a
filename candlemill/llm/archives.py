"""Convert legacy ARC web archives to deduplicated WARC files, and read WARC files.

Payloads are never shuffled. A first pass indexes all records, Spark selects an original for each payload, and a second
pass converts every file, writing duplicates as revisit records. Each task holds one record in memory at a time.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.archive_formats import (
    ArcRecord,
    build_capture_record,
    digest,
    read_arc,
    read_warc,
    make_record_id,
    split_http,
    decompress_stream,
    build_warcinfo_record,
)
from candlemill.operators.skew import salted_join, get_shuffle_partitions
from candlemill.sources.task_files import (
    resolve_filesystem,
    prepare_task_output_uri,
    writing_whole,
)
from candlemill.storage.files import Folder
from candlemill.storage.scratch import leaving_only_result, materialise

# The capture with the highest priority becomes a payload's original. This default selects the earliest one.
EARLIEST_DATE_PRIORITY = "-CAST(translate(date, '-:TZ', '') AS long)"
BATCH_BYTES = 1 << 20

INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "label": pa.string(),
        "payload_sha256": pa.binary(),
    }
)
CONVERSION_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
        "damage": pa.list_(pa.struct({"offset": pa.int64(), "problem": pa.string()})),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "is_intact": pa.bool_(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Return the `path` of every file under `folder` whose name matches the glob `pattern`."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


@leaving_only_result
def convert_arc_files(
    files_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    priority_expr: str = EARLIEST_DATE_PRIORITY,
    label_header: str = "ETag",
    compression_level: int = 1,
) -> DataFrame:
    """Convert the ARC file at each `path` of `files_df` to a WARC file in `output_dir`, gzipped per record.

    HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated across all files: the one
    with the highest `priority_expr` stays a response, and the others become revisits of it. `priority_expr` is a
    SQL expression over `url`, `date` and `label`, the value of the HTTP header `label_header`. Nulls rank lowest,
    and ties are broken by the highest record ID.

    Returns one row per file: `source`, the output `path`, `n_records`, `n_revisits`, and the skipped corrupt ranges
    in `damage`. Empty payloads, very large payloads and repeated records are all preserved. Null paths, duplicate
    paths and other columns are ignored, and empty input returns no rows. File names and contents are deterministic
    and writes are atomic, so task retries and reruns are idempotent.
    """
    files_df = materialise(files_df.select("path").dropna().distinct())
    output_uri = prepare_task_output_uri(Folder(files_df.sparkSession, output_dir))

    def index_captures(path: str) -> Iterator[tuple]:
        with _open_archive(path) as stream:
            for entry in read_arc(stream):
                if (
                    isinstance(entry, ArcRecord)
                    and entry.head
                    and len(entry.payload) >= min_revisit_bytes
                ):
                    metadata = (
                        make_record_id(path, entry.offset),
                        entry.url,
                        entry.date,
                        entry.http_header(label_header),
                    )
                    # Unlike the SHA-1 used in WARC headers, SHA-256 has no known collisions.
                    yield path, entry.offset, *metadata, hashlib.sha256(
                        entry.payload
                    ).digest()

    def convert_group(source_table: pa.Table, revisits_table: pa.Table) -> pa.Table:
        originals_by_offset = dict(
            zip(
                revisits_table["offset"].to_pylist(),
                revisits_table["original"].to_pylist(),
            )
        )
        summary = _convert_file(
            source_table["path"][0].as_py(),
            originals_by_offset,
            output_uri,
            compression_level,
        )
        return pa.Table.from_batches(_to_record_batches([summary], CONVERSION_SCHEMA))

    captures_df = materialise(_flat_map_files(files_df, index_captures, INDEX_SCHEMA))
    original_expr = f"max(struct({priority_expr} AS rank, record_id, url, date))"
    originals_df = (
        captures_df.groupBy("payload_sha256")
        .agg(*to_named_columns(original=original_expr, n="count(*)"))
        .where("n > 1")
    )
    revisits_df = salted_join(
        captures_df,
        materialise(originals_df),
        ["payload_sha256"],
        spread_by="record_id",
    )
    revisits_df = revisits_df.where("record_id != original.record_id").select(
        "path", "offset", "original"
    )
    cogrouped = (
        _repartition_files(files_df)
        .groupBy("path")
        .cogroup(revisits_df.groupBy("path"))
    )
    return cogrouped.applyInArrow(convert_group, from_arrow_schema(CONVERSION_SCHEMA))


def read_warc_files(files_df: DataFrame) -> DataFrame:
    """Read the WARC file at each `path` into one `RECORD_SCHEMA` row per record, skipping `warcinfo` records.

    `is_intact` indicates whether the block matches its declared SHA-1 digest, and is null if none is declared.
    Revisits have an empty payload; use `resolve_revisits` to join them to their originals.
    """

    def read_records(path: str) -> Iterator[tuple]:
        with _open_archive(path) as stream:
            for fields, block in read_warc(stream):
                if fields["warc-type"] == "warcinfo":
                    continue
                is_http = fields.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                declared_digest = fields.get("warc-block-digest", "")
                is_intact = (
                    declared_digest == digest(block)
                    if declared_digest.startswith("sha1:")
                    else None
                )
                field_names = (
                    "warc-type",
                    "warc-record-id",
                    "warc-refers-to",
                    "warc-target-uri",
                    "warc-date",
                )
                yield path, *map(fields.get, field_names), is_intact, head.decode(
                    "latin-1"
                ), payload

    return _flat_map_files(
        files_df.select("path").dropna(), read_records, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct of `columns`, from the referenced record for revisits and the record itself otherwise.

    The struct is null if the referenced record is missing from `records_df`. The input is scanned twice.
    """
    struct_expr = f"struct({', '.join(columns)})"
    non_revisits_df = records_df.where("record_type != 'revisit'").selectExpr(
        "*", f"{struct_expr} AS original"
    )
    originals_df = non_revisits_df.selectExpr("record_id AS refers_to", "original")
    revisits_df = records_df.where("record_type = 'revisit'")
    return non_revisits_df.unionByName(
        salted_join(
            revisits_df, originals_df, ["refers_to"], spread_by="record_id", how="left"
        )
    )


def _convert_file(
    source: str,
    originals_by_offset: dict[int, dict],
    output_uri: str,
    compression_level: int,
) -> tuple:
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2], count=1)
    # Hash the source path, because files in different folders may share a name.
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    counts, corrupt_ranges = Counter(), []
    with _open_archive(source) as stream, writing_whole(
        *resolve_filesystem(output_uri), filename
    ) as output:
        for entry in read_arc(stream):
            if not isinstance(entry, ArcRecord):
                corrupt_ranges.append(entry)
                continue
            records = (
                [] if counts else [build_warcinfo_record(source, filename, entry.date)]
            )
            records.append(
                build_capture_record(
                    source, entry, originals_by_offset.get(entry.offset)
                )
            )
            output.write(
                b"".join(
                    zlib.compress(record, compression_level, wbits=31)
                    for record in records
                )
            )
            counts[entry.offset in originals_by_offset] += 1
    return (
        source,
        f"{output_uri}/{filename}",
        counts.total(),
        counts[True],
        corrupt_ranges,
    )


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield decompress_stream(io.BufferedReader(stream))


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by path. The rows are so small that Spark would otherwise assign all files to one task."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession), "path")


def _flat_map_files(
    files_df: DataFrame, read_rows: Callable[[str], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            (row for path in paths for row in read_rows(path)), schema
        )

    return _repartition_files(files_df).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about `BATCH_BYTES`, assuming the last field dominates each row's size."""
    buffered_rows, estimated_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        estimated_bytes += len(row[-1]) + 1000
        if estimated_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema)
            buffered_rows, estimated_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema)
