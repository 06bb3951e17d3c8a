"""Suffix-array deduplication: remove every long byte string that occurs more than once.

A Burrows-Wheeler transform (BWT) of the whole corpus would not fit in one task, so suffixes are partitioned by content:

1. The *anchor* (minimizer) of a byte window is the smallest hash of its k-grams, so equal windows have equal
   anchors. Consecutive windows of a text with the same anchor form a *segment*.
2. A segment with a unique anchor contains no duplicates. Identical segments are counted and stored once.
3. Anchors are hash-partitioned into buckets of bounded size. A BWT is built for each shard of a bucket; merging them
   by interleave refinement gives the common prefixes of adjacent suffixes, and therefore the duplicate spans.
4. Segments of a skewed anchor, one too frequent for a bucket, are split recursively using longer k-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.arrays import (
    HASH_BASES,
    lengths_to_bounds,
    from_binaries,
    segment_indices,
    merge_spans,
    powers,
    mix64,
    is_run_start,
    to_binaries,
)
from candlemill.llm.blocks import (
    BLOCK_BYTES,
    BlockPartitioner,
    count_addresses,
    lookup_key_counts,
)
from candlemill.llm.bwt import (
    BurrowsWheelerTransform,
    merge,
    find_repeated_starts,
    transform,
)
from candlemill.llm.documents import select_keyed_texts
from candlemill.operators.skew import salted_join, get_shuffle_partitions
from candlemill.storage.scratch import leaving_only_result, materialise

# Mean bucket size, small enough for a bucket's arrays to fit in the CPU cache.
BUCKET_BYTES = 128 << 10
SHARDS_PER_BUCKET = 5
# An anchor is skewed, and is split again, if its distinct segments would fill more than this many buckets.
SKEW_THRESHOLD_BUCKETS = 8
# Each recursive split reduces the maximum number of windows per segment by this factor.
WIDTH_REDUCTION_FACTOR = 16
# Number of windows hashed at a time.
SLICE_SIZE = 1 << 16

SPANS_TYPE = "array<struct<start: long, end: long>>"
SEGMENT_SCHEMA = "offset long, anchor long, segment binary"
RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs_df: DataFrame,
    length: int = 400,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping and same-document ones; matches never cross documents.
    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` byte ranges,
    and the `kept` bytes, which may end or start in the middle of a character.

    Null texts are treated as empty, and texts are never truncated. Ids do not affect matching and may be null or
    duplicated, so duplicate rows are treated like any other repeated text. Other columns are ignored, and empty
    input produces empty output.
    """
    if length < 2:
        raise ValueError("a repeated string needs at least two bytes")
    blocks = BlockPartitioner(
        select_keyed_texts(docs_df), "octet_length(text)", block_bytes
    )
    width = length // 2 + 1

    def segment_block(rows: pa.Table) -> _Segments:
        return _segment_texts(rows["text"], length, width)

    def select_candidate_segments(
        rows: pa.Table, anchor_counts: np.ndarray
    ) -> pa.Table:
        segments = segment_block(rows)
        candidates = segments.to_table(
            lookup_key_counts(segments.occurrences, anchor_counts)[
                : len(segments.anchors)
            ]
            > 1
        )
        return candidates.add_column(
            0, "owner", pa.repeat(rows["block"][0], len(candidates))
        )

    counts = blocks.count(
        lambda rows: segment_block(rows).occurrences,
        count_addresses,
        2 * blocks.total_bytes / width,
    )
    segments_df = blocks.map(
        select_candidate_segments, f"owner int, {SEGMENT_SCHEMA}", counts
    )
    spans_df = _find_repeated_spans(segments_df, length, width, bucket_bytes)
    return blocks.cogroup(
        spans_df.withColumnRenamed("owner", "block"), _remove_spans, RESULT_SCHEMA
    )


@leaving_only_result
def _find_repeated_spans(
    segments_df: DataFrame, length: int, width: int, bucket_bytes: int
) -> DataFrame:
    """Return the `start` and `end` of each duplicate span within its `owner`. A segment has up to `width` windows."""
    segments_df = materialise(
        segments_df.selectExpr("*", "unhex(sha2(segment, 256)) AS digest")
    )
    flagged_df = segments_df.groupBy("anchor", "digest", "segment").agg(
        *to_named_columns(is_copied="count(*) > 1")
    )
    distinct_df = materialise(flagged_df.selectExpr("*", "length(segment) AS size"))
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        *to_named_columns(load="sum(size)", is_settled="every(is_copied)")
    )
    anchor_sizes_df = materialise(
        anchor_sizes_df.filter("NOT is_settled").drop("is_settled")
    )

    # An anchor that hashes the whole window has only one distinct segment, barring hash collisions.
    is_skewed = (
        f"load > {SKEW_THRESHOLD_BUCKETS * bucket_bytes}" if width > 1 else "false"
    )
    unskewed_bytes, has_skew = anchor_sizes_df.selectExpr(
        f"sum(if({is_skewed}, 0, load))", f"any({is_skewed})"
    ).first()

    def filter_segments(condition: str) -> DataFrame:
        return salted_join(
            distinct_df,
            anchor_sizes_df.filter(condition),
            ["anchor"],
            spread_by="digest",
        )

    num_buckets = max(1, math.ceil((unskewed_bytes or 0) / bucket_bytes))
    duplicates_df = _compare_suffixes(
        filter_segments(f"NOT {is_skewed}"), num_buckets, length, width
    )
    duplicates_df = duplicates_df.union(
        distinct_df.filter("is_copied").selectExpr("digest", "0L", "size")
    )
    if has_skew:
        reduced_width = math.ceil(width / WIDTH_REDUCTION_FACTOR)
        subsegments_df = _split_segments(
            filter_segments(is_skewed), length, reduced_width
        )
        duplicates_df = duplicates_df.union(
            _find_repeated_spans(subsegments_df, length, reduced_width, bucket_bytes)
        )

    duplicates_df = materialise(
        duplicates_df.groupBy("digest").agg(
            *to_named_columns(spans="collect_set(struct(start, end))")
        )
    )
    joined_df = salted_join(
        segments_df.select("owner", "offset", "digest"),
        duplicates_df,
        ["digest"],
        "owner, offset",
    )
    spans_df = joined_df.selectExpr("owner", "offset", "inline(spans)")
    return spans_df.selectExpr(
        "owner", "offset + start AS start", "offset + end AS end"
    )


def _compare_suffixes(
    segments_df: DataFrame, num_buckets: int, length: int, width: int
) -> DataFrame:
    """Return the `digest`, `start` and `end` of the duplicate spans among distinct segments."""

    def transform_shard(shard: pa.Table) -> pa.Table:
        symbols, first_rows = transform(*from_binaries(shard["segment"]))
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "symbols": [symbols.astype("<u2").tobytes()],
                "first_rows": [first_rows],
                "digests": [shard["digest"].to_pylist()],
            }
        )

    def merge_bucket(shards: pa.Table) -> pa.Table:
        transforms = [
            BurrowsWheelerTransform(
                np.frombuffer(symbols.as_buffer(), "<u2"), first_rows.values.to_numpy()
            )
            for symbols, first_rows in zip(shards["symbols"], shards["first_rows"])
        ]
        is_repeated = find_repeated_starts(merge(transforms, length), length, width)
        segment_ids, run_bounds = np.nonzero(
            np.diff(is_repeated, prepend=False, append=False)
        )
        digests = pc.list_flatten(shards["digests"]).take(segment_ids[::2])
        return pa.table(
            {
                "digest": digests,
                "start": run_bounds[::2],
                "end": run_bounds[1::2] - 1 + length,
            }
        )

    num_partitions = get_shuffle_partitions(segments_df.sparkSession)
    bucketed_df = segments_df.selectExpr(
        f"pmod(anchor, {num_buckets}L) AS bucket",
        f"pmod(hash(digest), {SHARDS_PER_BUCKET}) AS shard",
        "digest",
        "segment",
    )
    by_shard = bucketed_df.repartition(num_partitions, "bucket", "shard").groupBy(
        "bucket", "shard"
    )
    transforms_df = by_shard.applyInArrow(
        transform_shard,
        "bucket long, symbols binary, first_rows array<long>, digests array<binary>",
    )
    by_bucket = transforms_df.repartition(num_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(merge_bucket, "digest binary, start long, end long")


def _split_segments(segments_df: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into subsegments whose `owner` is the parent segment's digest."""
    rows_per_slice = max(1, SLICE_SIZE // length)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                segments = _segment_texts(rows["segment"], length, width)
                parent_indices = (
                    np.searchsorted(segments.bounds, segments.starts, side="right") - 1
                )
                subsegments = segments.to_table(slice(None)).set_column(
                    0, "offset", [segments.starts - segments.bounds[parent_indices]]
                )
                yield from subsegments.add_column(
                    0, "owner", rows["digest"].take(parent_indices)
                ).to_batches()

    repartitioned_df = segments_df.select("digest", "segment").repartition(
        get_shuffle_partitions(segments_df.sparkSession), "digest"
    )
    return repartitioned_df.mapInArrow(split_batches, f"owner binary, {SEGMENT_SCHEMA}")


class _Segments(NamedTuple):
    content: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    # All anchors, followed by those that occur more than once within a segment.
    occurrences: np.ndarray

    def to_table(self, selection: np.ndarray | slice) -> pa.Table:
        starts = self.starts[selection]
        content = self.content.tobytes()
        segments = [
            content[start:end]
            for start, end in zip(starts.tolist(), self.ends[selection].tolist())
        ]
        anchors = self.anchors[selection].view(np.int64)
        return pa.table(
            {
                "offset": starts,
                "anchor": anchors,
                "segment": pa.array(segments, pa.binary()),
            }
        )


def _segment_texts(
    texts: pa.Array | pa.ChunkedArray, length: int, width: int
) -> _Segments:
    """Split `texts` into segments. Each `length`-byte window belongs to exactly one segment and has `width` k-grams."""
    content, bounds = from_binaries(texts)
    sizes = np.diff(bounds)
    window_counts = np.maximum(sizes - length + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    base_powers = powers(HASH_BASES[0], SLICE_SIZE + length)
    inverse_powers = powers(pow(HASH_BASES[0], -1, 1 << 64), SLICE_SIZE + length)
    kgram_length = length - width + 1

    runs = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.uint64),
            np.empty(0, np.uint64),
        )
    ]
    for start, stop in _iter_slices(bounds, len(content) - length + 1):
        chunk = content[start : stop + length - 1]
        prefix_sums = np.cumulative_sum(
            chunk * base_powers[: len(chunk)], include_initial=True
        )
        hashes = (
            prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]
        ) * inverse_powers[: len(prefix_sums) - kgram_length]
        minimizers = _sliding_minimum(hashes, width)
        is_valid = is_window_start[start:stop]
        run_starts = np.flatnonzero(is_run_start(minimizers, is_valid))
        run_lengths = np.diff(run_starts, append=len(minimizers))
        is_valid_run = is_valid[run_starts]
        outgoing_indices = np.flatnonzero(
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        repeat_indices = outgoing_indices[
            is_valid[outgoing_indices]
            & (minimizers[outgoing_indices + 1] == minimizers[outgoing_indices])
        ]
        runs.append(
            (
                start + run_starts[is_valid_run],
                run_lengths[is_valid_run],
                minimizers[run_starts[is_valid_run]],
                np.unique(minimizers[repeat_indices]),
            )
        )
    starts, run_lengths, anchors, repeated_anchors = map(np.concatenate, zip(*runs))

    # Only periodic text has the same anchor for more than `width` consecutive windows.
    run_ids, part_ids = segment_indices(-(-run_lengths // width))
    ends = (
        starts[run_ids]
        + np.minimum(run_lengths[run_ids], (part_ids + 1) * width)
        + length
        - 1
    )
    occurrences = mix64(np.concatenate([anchors[run_ids], repeated_anchors]))
    return _Segments(
        content,
        bounds,
        starts[run_ids] + part_ids * width,
        ends,
        occurrences[: len(run_ids)],
        occurrences,
    )


def _iter_slices(bounds: np.ndarray, end: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of up to `SLICE_SIZE` offsets covering [0, `end`), split at text boundaries where possible."""
    start = 0
    while start < end:
        boundary = int(
            bounds[np.searchsorted(bounds, start + SLICE_SIZE, side="right") - 1]
        )
        stop = min(boundary if boundary > start else start + SLICE_SIZE, end)
        yield start, stop
        start = stop


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    content, bounds = from_binaries(rows["text"])
    is_removed, removed_spans = merge_spans(
        spans["start"].to_numpy(), spans["end"].to_numpy(), bounds
    )
    lengths = pc.subtract(
        removed_spans.values.field("end"), removed_spans.values.field("start")
    ).to_numpy()
    cumulative_removed = lengths_to_bounds(lengths)[removed_spans.offsets.to_numpy()]
    return pa.table(
        {
            "doc_id": pc.struct_field(rows["key"], "doc_id"),
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "removed": removed_spans,
            "kept": to_binaries(content[~is_removed], bounds - cumulative_removed),
        }
    )
