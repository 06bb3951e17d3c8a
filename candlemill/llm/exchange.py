"""Corpus-wide queries over hashed keys, batched to avoid one Spark row per key.

The hash range is partitioned into *shards* with a bounded number of keys. A sender packs its entries for a shard into
one message and gets back one byte per entry in the same order, so positions and document ids are never shuffled.

In a very large corpus there are more shards than entries per sender, and messages would shrink to single entries.
They are then routed through *relays*. A relay handles a range of shards for a group of senders, pre-aggregates their
entries by key, and queries the shards on their behalf. This keeps messages large, and even a key shared by every
sender fits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    from_binaries,
    hash_to_bucket,
    is_run_start,
    to_binaries,
)

# Maximum number of shards that a sender writes to directly.
FAN_OUT = 8192

RESPONSE_SCHEMA = "sender long, receiver long, answer binary"


@dataclass(frozen=True)
class ShardedQuery:
    """A query over entries whose fields have the NumPy dtypes `kinds`: the key fields, followed by one value field.

    `answer` receives one array per field, holding a shard's entries from all senders, and returns one byte per entry.
    `merge` reduces each run of values, given the runs' start offsets, to a single value. An entry whose value is
    greater than the merged value gets a response of at least 1.
    """

    kinds: Sequence[str]
    answer: Callable[..., np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]


class Exchange:
    def __init__(self, query: ShardedQuery, num_shards: int):
        self._question, self._shards = query, num_shards
        self._per_relay = math.isqrt(num_shards) if num_shards > FAN_OUT else 0
        self._fields = {f"field{i}": dtype for i, dtype in enumerate(query.kinds)}
        self._sent = (
            {"shard": "<u4", **self._fields} if self._per_relay else self._fields
        )
        self.schema = _message_schema(self._sent)

    def messages(self, sender: int, keys: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Pack one sender's entries into rows matching `schema`. `keys` are their 64-bit hashes in ascending order."""
        shard_ids = hash_to_bucket(keys, self._shards)
        if self._per_relay:
            return _pack_messages(
                sender, shard_ids // self._per_relay, self._sent, [shard_ids, *fields]
            )
        return _pack_messages(sender, shard_ids, self._sent, fields)

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return all responses as `RESPONSE_SCHEMA` rows. Sorting by `receiver` restores a sender's entry order."""
        if not self._per_relay:
            return self._ask_shards(messages)
        num_ranges = math.ceil(self._shards / self._per_relay)
        relays = messages.selectExpr(
            "*", f"sender DIV {num_ranges} * {num_ranges} + receiver AS relay"
        ).groupBy("relay")
        answers = self._ask_shards(
            relays.applyInArrow(
                lambda messages: self._forward(messages), _message_schema(self._fields)
            )
        )
        cogrouped = relays.cogroup(answers.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda messages, answers: self._pass_back(messages, answers),
            RESPONSE_SCHEMA,
        )

    def _ask_shards(self, messages: DataFrame) -> DataFrame:
        def evaluate_shard(messages: pa.Table) -> pa.Table:
            fields, bounds = _unpack_messages(messages, self._fields)
            return _build_responses(messages, self._question.answer(*fields), bounds)

        return messages.groupBy("receiver").applyInArrow(
            evaluate_shard, RESPONSE_SCHEMA
        )

    def _forward(self, messages: pa.Table) -> pa.Table:
        (shard_ids, *fields), _ = self._merged(
            _unpack_messages(messages, self._sent)[0]
        )
        return _pack_messages(
            messages["relay"][0].as_py(), shard_ids, self._fields, fields
        )

    def _pass_back(self, messages: pa.Table, answers: pa.Table) -> pa.Table:
        fields, bounds = _unpack_messages(messages, self._sent)
        merged, inverse = self._merged(fields)
        return _build_responses(
            messages,
            np.maximum(
                restore_entry_order(answers)[inverse], fields[-1] > merged[-1][inverse]
            ),
            bounds,
        )

    def _merged(
        self, fields: Sequence[np.ndarray]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Aggregate entries by key. Returns the sorted result and each original entry's index into it."""
        order = np.lexsort(fields[-2::-1])
        *key_fields, values = (field[order] for field in fields)
        is_first = is_run_start(*key_fields)
        inverse = np.empty_like(order)
        inverse[order] = is_first.cumsum() - 1
        merged = self._question.merge(values, np.flatnonzero(is_first))
        return [*(field[is_first] for field in key_fields), merged], inverse


def restore_entry_order(answers: pa.Table) -> np.ndarray:
    """Unpack one sender's responses into one byte per entry, in the original entry order."""
    return from_binaries(answers.sort_by("receiver")["answer"])[0]


def _message_schema(dtypes: dict[str, str]) -> str:
    return ", ".join(
        ["sender long, receiver long", *(f"{name} binary" for name in dtypes)]
    )


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    dtypes: dict[str, str],
    fields: Sequence[np.ndarray],
) -> pa.Table:
    run_starts = np.flatnonzero(is_run_start(receivers))
    bounds = np.append(run_starts, len(receivers))
    packed = {
        name: to_binaries(field.astype(dtype), bounds)
        for (name, dtype), field in zip(dtypes.items(), fields)
    }
    return pa.table(
        {
            "sender": np.full(len(run_starts), sender),
            "receiver": receivers[run_starts].astype(np.int64),
            **packed,
        }
    )


def _unpack_messages(
    messages: pa.Table, dtypes: dict[str, str]
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    fields, bounds = zip(
        *(from_binaries(messages[name], dtype) for name, dtype in dtypes.items())
    )
    return fields, bounds[0]


def _build_responses(
    messages: pa.Table, answers: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return messages.select(["sender", "receiver"]).append_column(
        "answer", to_binaries(answers.astype(np.uint8), bounds)
    )
