import math
import re
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.repeated_passages import count_min, remove_repeated_passages
from tests.llm.support import (
    collect_row_counts,
    perturb_text,
    make_df,
    edge_case_documents,
    generate_text,
)


def brute_force(rows, window_size):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_id_by_passage = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            min_id_by_passage[passage] = min(
                min_id_by_passage.get(passage, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    expected = Counter()
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if min_id_by_passage[tuple(words[start : start + window_size])] < (
                math.inf if doc_id is None else doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


@pytest.mark.parametrize(
    "window, is_relayed", [(1, False), (4, False), (50, False), (4, True), (50, True)]
)
def test_matches_brute_force(spark, request, window, is_relayed):
    if is_relayed:
        request.getfixturevalue("through_relays")
    passage = generate_text(60, 0)
    rows = [
        (
            n,
            f"{generate_text(n % 7 * 9, n)}\n{passage}\t{generate_text(n % 5 * 20, 500 + n)}",
        )
        for n in range(1, 60)
    ]
    rows += [
        (100 + n, perturb_text(generate_text(300, 99), n % 4, n)) for n in range(20)
    ]
    rows += [(200 + n, generate_text(70, n, vocabulary=2)) for n in range(20)]
    rows += [
        (300, "again " * 200),
        (301, "again " * 50),
        (302, "again " * 49),
        *edge_case_documents(),
    ]
    result = remove_repeated_passages(make_df(spark, rows), window, block_bytes=4000)
    assert collect_row_counts(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force(rows, window)


def test_reports_maximal_spans_and_is_case_sensitive(spark):
    rows = [(1, "a b c d"), (2, "x a b c d y b c d"), (3, "A b c")]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_df(spark, rows), 3).collect()
    }
    assert [tuple(span) for span in results_by_id[2].removed] == [(1, 5), (6, 9)]
    assert [results_by_id[doc_id].kept_text for doc_id in (1, 2, 3)] == [
        "a b c d",
        "x y",
        "A b c",
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).permutation(1 << 22)[:100_000].astype(
        np.uint32
    ) * np.uint32(0x2545F491)
    estimates = count_min(np.append(hashes, hashes[:1000]), np.ones(101_000, np.uint8))
    assert (estimates[:1000] >= 2).all() and (estimates >= 1).all()
    assert (estimates[1000:100_000] > 1).mean() < 0.02
