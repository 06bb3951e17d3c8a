"""Mitigate data skew with hot key detection, salting, broadcasting and partition sizing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from candlemill.functions.formulas import derive, comma_separated, to_named_columns

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 2_000
# Salt buckets are smaller than a task's share because hash partitioning can assign several to the same task.
SALT_BUCKETS_PER_SHARE = 4
# Minimum input size that justifies an additional task once all cores are in use.
MIN_TASK_BYTES = 1 << 20
# Rows take about ten times their Parquet size during a sort, so larger task inputs may spill.
MAX_TASK_BYTES = 16 << 20
# Ticker and run lists are tiny compared with their daily rows or bars, so broadcast them up to this size.
MAX_BROADCAST_BYTES = 16 << 20
# Bloom filter size in 64-bit words.
FILTER_WORDS = 1 << 19
# The default JSON formats truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on input file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, allowance: int = 0) -> bool:
    """Return whether `rows` fit the session's broadcast threshold or `allowance`. False if broadcasts are disabled."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(rows) <= max(threshold, allowance)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fit within `MAX_BROADCAST_BYTES` or the session's broadcast threshold."""
    return broadcast(rows) if fits_broadcast(rows, MAX_BROADCAST_BYTES) else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, or the default parallelism if that is higher."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_partition_count(*inputs: DataFrame) -> int:
    """Estimate the partition count for a stage that is compute-heavy relative to the size of its `inputs`.

    AQE coalesces partitions by size, which would leave cores idle in such a stage. It never adds partitions, so
    the estimate exceeds the session's partition count when the inputs are too large for it.
    """
    spark = inputs[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        get_shuffle_partitions(spark),
        sum(map(_get_input_file_bytes, inputs)) // MAX_TASK_BYTES,
    )
    if cores == max_partitions:
        return cores
    input_bytes = sum(map(estimated_bytes, inputs))
    return max(
        cores,
        min(get_shuffle_partitions(spark), input_bytes // MIN_TASK_BYTES),
        min(max_partitions, input_bytes // MAX_TASK_BYTES),
    )


def repartition_by_ticker(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition by ticker for compute-heavy work. Downstream windows and aggregations by ticker reuse this shuffle."""
    return rows.repartition(tasks or estimate_partition_count(rows), "ticker")


class HotKeys:
    """Detects keys that hold more than one task's share of `rows` and assigns each a number of salt buckets.

    There are fewer hot keys than tasks, so they are safe to collect and broadcast. They are counted lazily,
    in two passes over the key columns. `rows` can be any cheap table with a similar key distribution, including
    a pre-aggregated one where each row represents `size` rows: hot keys only affect partitioning and never
    change a result.

    For fan-out joins, a `sensitivity` of n divides the hot key threshold by n. For low-cardinality keys,
    `one_pass` scans the rows once and derives the total from the per-key counts.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        size: str = "1",
        sensitivity: int = 1,
        one_pass: bool = False,
    ):
        self.keys = list(keys)
        self._rows = rows
        self._size = size
        self._sensitivity = sensitivity
        self._one_pass = one_pass

    def __bool__(self) -> bool:
        return self._slots is not None

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the DataFrames returned by `salt`."""
        return [*self.keys, "slot"] if self else self.keys

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        spread_by: str,
        how: str = "inner",
        allowance: int = 0,
    ) -> DataFrame:
        """Run an inner or left join on the keys without sending all fact rows of a hot key to one task.

        The lookup is broadcast if it fits the session's broadcast threshold or `allowance`, which avoids
        shuffling the facts. Otherwise, both sides are salted and shuffled.
        """
        if fits_broadcast(lookup, allowance):
            return facts.join(broadcast(lookup), self.keys, how)
        facts, lookup = self.salt(facts, lookup, spread_by)
        return facts.join(lookup, self.join_keys, how).drop("slot")

    def salt(
        self, facts: DataFrame, lookup: DataFrame, spread_by: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign facts a salt bucket (`slot`) by hashing `spread_by`, and replicate lookup rows to their key's buckets."""
        if not self:
            return facts, lookup

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return self._match(df, "left").selectExpr(
                *df.columns, f"{salt_expr} AS slot"
            )

        return (
            add_salt(facts, f"pmod(xxhash64({spread_by}), coalesce(_slots, 1L))"),
            add_salt(lookup, "explode(sequence(0L, coalesce(_slots, 1L) - 1))"),
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._match(rows, "left_semi") if self else rows.limit(0)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._match(rows, "left_anti") if self else rows

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        """Null-safe join `rows` to the hot keys. Null keys never match in an equi-join but still skew the shuffle."""
        join_condition = " AND ".join(f"{key} <=> _hot_{key}" for key in self.keys)
        return rows.join(self._slots, expr(join_condition), how)

    @cached_property
    def _slots(self) -> DataFrame | None:
        return (
            self._count_in_one_pass() if self._one_pass else self._count_in_two_passes()
        )

    def _count_in_one_pass(self) -> DataFrame | None:
        """Find hot keys in a single scan. Both uses of `key_counts` reuse the same shuffle."""
        key_counts = self._rows.groupBy(*self.keys).agg(
            *to_named_columns(_size=f"sum({self._size})")
        )
        threshold = f"(greatest(_total / {get_shuffle_partitions(key_counts.sparkSession)}, {MIN_HOT_ROWS}D) / {self._sensitivity})"
        hot_keys = key_counts.withColumn(
            "_total", key_counts.selectExpr("sum(_size)").scalar()
        ).filter(f"_size > {threshold}")
        key_aliases = [f"{key} AS _hot_{key}" for key in self.keys]
        return _broadcast_as_literal(
            hot_keys.selectExpr(
                *key_aliases,
                f"ceil({SALT_BUCKETS_PER_SHARE} * _size / {threshold}) AS _slots",
            )
        )

    def _count_in_two_passes(self) -> DataFrame | None:
        spark = self._rows.sparkSession
        count_expr = f"sum({self._size})"
        total = self._rows.selectExpr(count_expr).first()[0] or 0
        threshold = (
            max(total / get_shuffle_partitions(spark), MIN_HOT_ROWS) / self._sensitivity
        )
        if total <= threshold:
            return None
        hot_keys = (
            self._rows.groupBy(*self.keys)
            .agg(*to_named_columns(_size=count_expr))
            .filter(f"_size > {threshold}D")
        )
        key_aliases = [f"{key} AS _hot_{key}" for key in self.keys]
        return _broadcast_as_literal(
            hot_keys.selectExpr(
                *key_aliases,
                f"ceil({SALT_BUCKETS_PER_SHARE} * _size / {threshold}D) AS _slots",
            )
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run `HotKeys.join` with hot keys detected from `facts`, which should be cheap to scan."""
    return HotKeys(facts, keys).join(facts, lookup, spread_by, how)


def apply_by_ticker(
    rows: DataFrame, hot_tickers: HotKeys, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ticker once and apply `transform`, whose groupings all use the ticker plus other keys.

    Rows of `hot_tickers` skip the repartition and are distributed by the finer keys of the transform's own shuffles.
    """
    non_hot_result = transform(repartition_by_ticker(hot_tickers.outside(rows)))
    return (
        non_hot_result.unionByName(transform(hot_tickers.among(rows)))
        if hot_tickers
        else non_hot_result
    )


def mark_bloom_matches(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add `flag_column`, true for all rows matching `keys` plus some false positives, without shuffling `rows`.

    Each key sets one bit in a Bloom filter of bounded size, so more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({comma_separated(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(pmod({key_hash}, 64)))"
    bloom_filter = keys.groupBy(*to_named_columns(_word=word_index)).agg(
        *to_named_columns(_bits=f"bit_or({bit_mask})")
    )
    joined = derive(rows, _word=word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.selectExpr(
        *rows.columns, f"(coalesce(_bits, 0L) & {bit_mask}) != 0 AS {flag_column}"
    )


def _get_input_file_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows`. Unlike `estimated_bytes`, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(
        size
        for table in tables
        if (size := table.relation().sizeInBytes()) != unknown_size
    )


def _broadcast_as_literal(small_df: DataFrame) -> DataFrame | None:
    """Collect a small DataFrame once and broadcast it as a single JSON literal. Return None if it is empty.

    Strings are serialized as binary to preserve malformed UTF-8.
    """
    binary_df = small_df.withColumns(
        {
            name: col(name).cast("binary")
            for name, dtype in small_df.dtypes
            if dtype == "string"
        }
    )
    json_rows = [
        text
        for (text,) in binary_df.select(
            to_json(struct("*"), JSON_TIMESTAMP_OPTIONS)
        ).collect()
    ]
    if not json_rows:
        return None
    parsed_rows = from_json(
        lit(f"[{','.join(json_rows)}]"),
        ArrayType(binary_df.schema),
        JSON_TIMESTAMP_OPTIONS,
    )
    typed_rows = parsed_rows.cast(ArrayType(small_df.schema.toNullable()))
    return broadcast(
        small_df.sparkSession.range(1, numPartitions=1).select(inline(typed_rows))
    )
