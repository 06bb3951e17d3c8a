"""Sequence batching with optimal length bucketing.

Every sequence is padded to the length of its bucket. Dynamic programming over the length histogram finds the bucket
boundaries that minimise padding, and each bucket is then split into batches that fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.llm.documents import (
    explode_copies,
    select_keyed_texts,
    repartition_if_small,
)
from candlemill.llm.tokens import Tokenizer
from candlemill.operators.skew import salted_join
from candlemill.storage.scratch import leaving_only_result, materialise

# Hash shards (lanes) per bucket, each numbered independently. Fixed so that batches do not depend on the cluster.
NUM_LANES = 4096
# Columns that uniquely identify a sequence.
SEQUENCE_KEY = "doc_id, text_hash, copy, token_start"


@leaving_only_result
def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token in `docs` to a batch of at most `token_budget` tokens, including padding.

    Each document is split into sequences of `max_length` tokens plus a shorter remainder. Returns one row per
    sequence: its document's `doc_id`, `text_hash` and `copy`, its `token_start` and `n_tokens`, its bucket's
    `padded_length`, and its `batch_id` and `slot`. Batch ids are consecutive from 0, only the last batch of a bucket
    may be partial, and sequences are shuffled by hash within a bucket.

    A null or empty text gives one zero-token sequence with null `padded_length`, `batch_id` and `slot`. Nothing is
    truncated. Ids may be null or duplicated. Duplicate rows are distinguished by the 1-based `copy` index, and each
    gets its own slots. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of the greatest length"
        )
    texts = repartition_if_small(select_keyed_texts(docs))
    lengths = texts.select(
        "key.doc_id", "key.text_hash", tokenizer.lengths("text").alias("n")
    )
    token_start_expr = (
        f"explode(sequence(0L, greatest(n - 1, 0L), {max_length}L)) AS token_start"
    )
    copy_counts = materialise(
        lengths.groupBy("doc_id", "text_hash", "n").agg(
            *to_named_columns(copies="count(*)")
        )
    )
    sequences = explode_copies(copy_counts).selectExpr("*", token_start_expr)
    sequences = derive(
        sequences, n_tokens=f"least(n - token_start, {max_length}L)"
    ).drop("n")

    non_empty = sequences.filter("n_tokens > 0")
    # Safe to collect: the histogram has at most `max_length` rows.
    histogram = non_empty.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    boundaries = find_optimal_boundaries(
        histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets
    )
    when_clauses = " ".join(
        f"WHEN n_tokens <= {boundary} THEN {boundary}L"
        for boundary in boundaries or [max_length]
    )
    batched = _assign_batches(
        derive(non_empty, padded_length=f"CASE {when_clauses} END"), token_budget
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per batch in `plan`: `batch_id`, the unpadded sequence `lengths` and the padded `input_ids`."""
    texts = select_keyed_texts(docs).dropDuplicates(["key"])
    sequences = plan.filter("batch_id IS NOT NULL").selectExpr(
        "struct(doc_id IS NULL AS has_no_id, doc_id, text_hash) AS key",
        "copy",
        "struct(batch_id, slot, int(token_start) AS start, int(n_tokens) AS n, int(padded_length) AS size) AS part",
    )
    # Each collected list holds only the sequences of one copy of one document.
    sequences = sequences.groupBy("key", "copy").agg(
        *to_named_columns(parts="collect_list(part)")
    )
    with_text = salted_join(sequences, texts, ["key"], spread_by="copy")
    padded_ids_expr = f"concat(slice(ids, part.start + 1, part.n), array_repeat({tokenizer.padding_id}, part.size - part.n))"
    padded_sequences = with_text.select(
        "parts", tokenizer.ids("text").alias("ids")
    ).selectExpr(
        f"inline(transform(parts, part -> struct(part.batch_id, part.slot, part.n, {padded_ids_expr} AS ids)))"
    )
    batches = padded_sequences.groupBy("batch_id").agg(
        *to_named_columns(rows="sort_array(collect_list(struct(slot, n, ids)))")
    )
    return batches.selectExpr("batch_id", "rows.n AS lengths", "rows.ids AS input_ids")


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to `buckets` padded lengths that minimise padding, given ascending `lengths` and their `counts`.

    Ties are broken in favour of the solution whose last buckets are widest.
    """
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumulative_sum(counts, dtype=np.int64, include_initial=True)
    # cost[b, i]: minimum padded token count for the first i lengths in b buckets; the last starts at bucket_start[b, i].
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    bucket_start = np.zeros_like(cost)
    for end in range(1, len(lengths) + 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
        )
        bucket_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = bucket_start[bucket, end]
    return boundaries[::-1]


def _assign_batches(sequences: DataFrame, token_budget: int) -> DataFrame:
    """Assign `batch_id` and `slot`, numbering rows per hash shard (`lane`) so that no task processes a whole bucket."""
    hashed = derive(sequences, draw=f"xxhash64({SEQUENCE_KEY})")
    hashed = derive(
        hashed,
        lane=f"pmod(draw, {NUM_LANES})",
        capacity=f"{token_budget} DIV padded_length",
    )

    # Both tables are safe to broadcast: their sizes are bounded by the number of buckets and lanes.
    lane_offsets = hashed.groupBy("padded_length", "capacity", "lane").agg(
        *to_named_columns(n="count(*)")
    )
    bucket_offsets = lane_offsets.groupBy("padded_length", "capacity").agg(
        *to_named_columns(n="(sum(n) + capacity - 1) DIV capacity")
    )
    offset_expr = "sum(n) OVER (PARTITION BY padded_length ORDER BY lane) - n"
    lane_offsets = lane_offsets.selectExpr(
        "padded_length", "lane", f"{offset_expr} AS ahead"
    )
    bucket_offsets = bucket_offsets.selectExpr(
        "padded_length", "sum(n) OVER (ORDER BY padded_length) - n AS first_batch"
    )

    row_number_expr = f"row_number() OVER (PARTITION BY padded_length, lane ORDER BY draw, {SEQUENCE_KEY})"
    numbered = derive(hashed, turn=f"{row_number_expr} - 1").join(
        broadcast(lane_offsets), ["padded_length", "lane"]
    )
    return numbered.join(broadcast(bucket_offsets), "padded_length").select(
        *sequences.columns,
        *to_named_columns(
            batch_id="first_batch + (ahead + turn) DIV capacity",
            slot="(ahead + turn) % capacity",
        ),
    )
