import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import size

from candlemill.llm.packing import fill_batches, find_optimal_boundaries, plan_batches
from candlemill.llm.tokens import Tokenizer
from tests.llm.support import (
    collect_row_counts,
    make_df,
    edge_case_documents,
    generate_text,
)

ROWS = [
    *((n, generate_text(1 + n * n % 90, n)) for n in range(300)),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def plan(spark, tokenizer):
    return plan_batches(
        make_df(spark, ROWS), tokenizer, max_length=128, buckets=5, token_budget=1000
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_bucket_boundaries_minimise_padding(buckets):
    rng = np.random.default_rng(buckets)
    for _ in range(20):
        lengths, counts = np.sort(rng.permutation(60)[:10] + 1), rng.integers(1, 50, 10)

        def count_padded_tokens(boundaries):
            return np.array(boundaries)[np.searchsorted(boundaries, lengths)] @ counts

        candidates = [
            (*inner, lengths[-1])
            for inner in combinations(lengths[:-1], min(buckets, 10) - 1)
        ]
        assert count_padded_tokens(
            find_optimal_boundaries(lengths, counts, buckets)
        ) == min(map(count_padded_tokens, candidates))


def test_batches_are_contiguous_full_and_within_token_budget(plan):
    assignments = plan.where("n_tokens > 0").toPandas()
    batches = assignments.groupby("batch_id").agg(
        length=("padded_length", "max"), slots=("slot", sorted)
    )
    assert list(batches.index) == list(range(len(batches)))
    assert all(slots == list(range(len(slots))) for slots in batches.slots)
    free_slots = 1000 // batches.length - batches.slots.map(len)
    assert (free_slots >= 0).all() and (
        free_slots[batches.length.duplicated(keep="last")] == 0
    ).all()
    boundaries = np.array(
        find_optimal_boundaries(*np.unique(assignments.n_tokens, return_counts=True), 5)
    )
    assert (
        assignments.padded_length
        == boundaries[np.searchsorted(boundaries, assignments.n_tokens)]
    ).all()
    assert collect_row_counts(
        plan.where("n_tokens = 0"), "doc_id", "batch_id"
    ) == Counter([(900, None), (901, None), (None, None)])


def test_filled_batches_contain_each_token_exactly_once(spark, plan, tokenizer):
    sequence_counts = Counter()
    for batch in fill_batches(plan, make_df(spark, ROWS), tokenizer).collect():
        assert len({len(ids) for ids in batch.input_ids}) == 1
        for length, ids in zip(batch.lengths, batch.input_ids):
            assert set(ids[length:]) <= {tokenizer.padding_id}
            sequence_counts[tuple(ids[:length])] += 1
    encoded = [tokenizer.encode(text or "") for _, text in ROWS]
    assert sequence_counts == Counter(
        tuple(ids[start : start + 128])
        for ids in encoded
        for start in range(0, len(ids), 128)
    )


def test_per_word_token_counts_match_full_tokenization(spark, tokenizer):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " the",
        "it",
        "'s",
        "\n",
        "\n\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "é",
        "12",
        "!",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(3000)]
    texts += ["a" * 200_000, " " * 50_000, "<|endoftext|>", None]
    docs = make_df(spark, enumerate(texts))
    assert (
        docs.where(tokenizer.lengths("text") != size(tokenizer.ids("text"))).collect()
        == []
    )


def test_empty_input(spark, tokenizer):
    assert plan_batches(make_df(spark, []), tokenizer).collect() == []
