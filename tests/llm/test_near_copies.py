import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from candlemill.llm import overlaps
from candlemill.llm.arrays import lengths_to_bounds
from candlemill.llm.near_copies import drop_near_duplicates, find_near_duplicates
from candlemill.llm.partenum import compute_signatures
from candlemill.operators import components
from tests.llm.support import (
    collect_row_counts,
    perturb_text,
    make_df,
    edge_case_documents,
    generate_text,
    generate_words,
)


def brute_force(rows, shingle_size, threshold):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and a
            and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, {index}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in adjacency[node]
            }
            - visited
        ):
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        expected[
            doc_id, len(shingle_sets[index]), component_id, len(adjacency[index])
        ] += 1
    return expected


def make_corpus():
    """Build a corpus of near-duplicate clusters, a chain of overlapping texts, and templated, short and low-vocabulary texts."""
    texts = [
        perturb_text(generate_text(40 + 60 * (n % 4), n % 4), n % 7, n)
        for n in range(120)
    ]
    texts += [
        " ".join(generate_words(400, 10)[start : start + 100])
        for start in [*range(0, 100, 4), 150, 160, 200]
    ]
    texts += [
        f"{generate_text(60, 11)} {generate_text(n % 12, 100 + n)}" for n in range(36)
    ]
    texts += [f"{generate_text(60, 12)} {generate_text(5, 200 + n)}" for n in range(4)]
    texts += ["a", "A", "a b", "a  B\n", "b a", "a b c", "É", "é", "a a a", "a a a a"]
    texts += [generate_text(25, n, vocabulary=2) for n in range(40)]
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    "shingle, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_matches_brute_force(spark, shingle, threshold):
    result = find_near_duplicates(
        make_df(spark, make_corpus()), shingle, float(threshold), count_links=True
    )
    assert collect_row_counts(result) == brute_force(
        make_corpus(), shingle, Fraction(threshold)
    )


def test_small_tiles_blocks_and_partitions_preserve_all_links(
    spark, split_everything, through_relays, monkeypatch
):
    monkeypatch.setattr(overlaps, "TILE_FEATURES", 700)
    monkeypatch.setattr(components, "EDGES_PER_PART", 80)
    result = find_near_duplicates(
        make_df(spark, make_corpus()), 3, 0.9, count_links=True, block_bytes=5000
    )
    assert collect_row_counts(result) == brute_force(make_corpus(), 3, Fraction("0.9"))


def test_counts_each_link_once_when_long_chain_is_split(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "TILE_FEATURES", 700)
    monkeypatch.setattr(overlaps, "CHEAP_ROWS", 1)
    words = generate_words(1000, 20)
    revisions = [
        perturb_text(" ".join(words[2 * n : 2 * n + 100]), [0, 0, 1, 3][n % 4], n)
        for n in range(300)
    ]
    rows = [*make_corpus(), *enumerate(revisions + revisions[::9], start=2000)]
    result = find_near_duplicates(make_df(spark, rows), 3, 0.9, count_links=True)
    assert collect_row_counts(result) == brute_force(rows, 3, Fraction("0.9"))


def test_splits_chain_but_not_dense_group(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "TILE_FEATURES", 10)
    chain_signatures = [(node, node + step) for node in range(200) for step in (0, 1)]
    dense_signatures = [
        (node, -excluded_node)
        for node in range(200, 400)
        for excluded_node in (200, 201)
        if node != excluded_node
    ]
    groups = spark.range(400).selectExpr(
        "id DIV 200 AS group", "id AS node", "1L AS n_shared", "true AS is_probe"
    )
    subgroups = overlaps.split_large_groups(
        groups,
        spark.createDataFrame(
            chain_signatures + dense_signatures, "node long, signature long"
        ),
    )
    assert collect_row_counts(
        subgroups.groupBy("group").count(), "group.group", "count"
    ) == Counter({(0, 2): 199, (1, 200): 1})


def test_deduplication_keeps_one_full_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e"),
        (4, "a b c d"),
        (4, "a b c d"),
        (None, "a b c d"),
        (6, "a b c x"),
        (7, ""),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(make_df(spark, rows), shingle=1, threshold=0.8)
    assert deduplicated.columns == make_df(spark, rows).columns
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        [(4,), (6,), (7,), (8,)]
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_df(spark, []), count_links=True).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_sets_at_jaccard_threshold_share_a_prefix_signature(threshold):
    rng = np.random.default_rng(0)
    for union_size in range(1, 400):
        features = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        n_left_only = rng.integers(0, n_differing + 1)
        pair = (
            features[: union_size - n_differing + n_left_only],
            features[n_left_only:],
        )
        sizes = np.array([len(feature_set) for feature_set in pair])
        max_distances = sizes * threshold.denominator // threshold.numerator - sizes
        signatures = compute_signatures(
            np.concatenate(pair), lengths_to_bounds(sizes), max_distances, threshold
        )
        _, inverse, counts = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        set_indices, values = signatures.prefixes(counts[inverse], max_distances)
        assert set(values[set_indices == 0]) & set(values[set_indices == 1])
