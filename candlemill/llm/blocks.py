"""Multi-pass processing of a corpus in bounded-size blocks, with corpus-wide queries between passes.

Each block queries its distinct keys through an `Exchange` and recomputes the keys in the pass that consumes the
responses. A key costs one entry per block, regardless of how often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.exchange import Exchange, ShardedQuery, restore_entry_order
from candlemill.operators.skew import get_shuffle_partitions
from candlemill.storage.scratch import materialise

# A task needs about 40x the block size in memory. Documents are never split, regardless of length.
BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 1 << 20
# Per-row memory overhead in a task, excluding the row's content.
ROW_BYTES = 32

type Counter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BlockPartitioner:
    """Partitions `rows` into blocks by `key`. `size` is a SQL expression for a row's size in bytes.

    Block assignment and row order depend only on the keys, so every pass and every retried task sees the
    same block. Passes within one Spark query share a single shuffle. If the duplicates of one row would overflow a
    block, the rows are instead assigned row ids, materialized once, and partitioned by those ids.
    """

    def __init__(self, rows: DataFrame, size: str, block_bytes: int = BLOCK_BYTES):
        spark = rows.sparkSession
        key_sizes = rows.groupBy("key").agg(
            *to_named_columns(
                load=f"sum({size} + {ROW_BYTES}L)", is_repeated="count(*) > 1"
            )
        )
        totals = key_sizes.selectExpr(
            "coalesce(sum(load), 0)", f"any(is_repeated AND load > {block_bytes})"
        )
        self.total_bytes, has_hot_key = totals.first()
        source = (
            materialise(rows.withColumn("serial", monotonically_increasing_id()))
            if has_hot_key
            else rows
        )
        self._cores = spark.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(self.total_bytes / block_bytes), self._cores)
        self._tasks = min(num_blocks, get_shuffle_partitions(spark))
        block_expr = (
            f"pmod(xxhash64({'serial' if has_hot_key else 'key'}), {num_blocks}L)"
        )
        self._grouped = self._by_block(
            source.selectExpr(*rows.columns, f"{block_expr} AS block")
        )

    def cogroup(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the rows of `other` with the same `block` id."""
        grouped = self._grouped.cogroup(self._by_block(other))
        return grouped.applyInArrow(
            lambda rows, other_rows: func(rows.sort_by("key"), other_rows), schema
        )

    def map(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block, also passing that block's portion of each of the earlier `responses`."""
        if not responses:
            return self._grouped.applyInArrow(
                lambda rows: func(rows.sort_by("key")), schema
            )
        num_rounds = len(responses)

        def apply_with_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
            round_ids = messages["round"].to_numpy()
            return func(
                rows,
                *(
                    restore_entry_order(messages.filter(round_ids == i))
                    for i in range(num_rounds)
                ),
            )

        tagged_responses = (
            response.withColumn("round", lit(i)) for i, response in enumerate(responses)
        )
        messages = reduce(DataFrame.union, tagged_responses).withColumnRenamed(
            "sender", "block"
        )
        return self.cogroup(messages, apply_with_responses, schema)

    def ask(
        self,
        build_entries: Callable[..., Sequence[np.ndarray]],
        query: ShardedQuery,
        expected_entries: float,
        *responses: DataFrame,
    ) -> DataFrame:
        """Run `query` on about `expected_entries` entries in total and return responses for `map` or a later query.

        `build_entries` is called as in `map`. It returns ascending 64-bit key hashes, followed by the entry fields.
        """
        exchange = Exchange(
            query, max(math.ceil(expected_entries / KEYS_PER_SHARD), self._cores)
        )

        def build_messages(rows: pa.Table, *prior_responses: np.ndarray) -> pa.Table:
            return exchange.messages(
                rows["block"][0].as_py(), *build_entries(rows, *prior_responses)
            )

        return exchange.answers(self.map(build_messages, exchange.schema, *responses))

    def count(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        counter: Counter,
        expected_keys: float,
    ) -> DataFrame:
        """Count how often each block's keys occur across all blocks. Read the result with `lookup_key_counts`.

        A key is sent as its 32-bit address within its shard, so collisions may inflate a count but never lower it.
        """

        def build_entries(rows: pa.Table) -> Sequence[np.ndarray]:
            keys, counts = np.unique(extract_keys(rows), return_counts=True)
            return keys, keys & 0xFFFFFFFF, np.minimum(counts, 255)

        def sum_counts(counts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
            return np.minimum(np.add.reduceat(counts, run_starts, dtype=np.int64), 255)

        return self.ask(
            build_entries,
            ShardedQuery(["<u4", "u1"], counter, sum_counts),
            expected_keys,
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        """Group by block, assigning blocks to tasks round-robin. Hashing would give some tasks several times as many."""
        with_block_id = rows.withColumn("block", col("block").cast("int"))
        return with_block_id.repartitionById(self._tasks, "block").groupBy("block")


def lookup_key_counts(keys: np.ndarray, response: np.ndarray) -> np.ndarray:
    """Look up the count of each of a block's `keys` in its response from `BlockPartitioner.count`."""
    return response[np.unique(keys, return_inverse=True)[1]]


def count_addresses(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum counts by address. Totals above 128 are log-scaled (plus one per doubling) to fit in a byte."""
    group_ids = np.unique(addresses, return_inverse=True)[1]
    totals = np.bincount(group_ids, counts)
    return np.minimum(totals, 121 + np.log2(totals))[group_ids]
