"""Near-duplicate detection by an exact Jaccard self-join on word shingles, using PartEnum signatures.

1. Shingles unique to one document cannot be in any intersection, so only their count is kept. Documents with the
   same shared shingles and size collapse into one *node*, which handles exact duplicates and templated texts.
2. Nodes that share a signature are candidate pairs (`partenum`); there are no false negatives.
3. Each node is first compared with a single candidate. This connects most of a large near-duplicate cluster in
   linear time.
4. Where a signature still spans multiple components, all nodes outside the largest are compared with the rest.
   In a large, sparsely connected group, nodes are compared only within signature neighbourhoods (`overlaps`).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.llm.arrays import (
    HASH_BASES,
    TokenizedTexts,
    lengths_to_bounds,
    from_binaries,
    segment_indices,
    hash_spans,
    is_run_start,
    to_binaries,
)
from candlemill.llm.blocks import (
    BLOCK_BYTES,
    BlockPartitioner,
    count_addresses,
    lookup_key_counts,
)
from candlemill.llm.documents import (
    DOC_KEY_TYPE,
    keep_one_where,
    select_keyed_texts,
    with_row_ids,
)
from candlemill.llm.overlaps import (
    count_neighbours,
    split_large_groups,
    find_spanning_edges,
)
from candlemill.llm.partenum import SUBSETS, Signatures, compute_signatures
from candlemill.operators.components import contract_locally, find_connected_components
from candlemill.operators.skew import HotKeys, salted_join
from candlemill.storage.scratch import leaving_only_result, materialise

TYPICAL_WORD_BYTES = 6
# Maximum denominator when converting a threshold to a fraction, so that all comparisons use integer arithmetic.
PRECISION = 10_000

SHARED_SHINGLES_SCHEMA = pa.schema(
    {"key": DOC_KEY_TYPE, "size": pa.int64(), "features": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose sets of `shingle`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are ASCII lower-cased and split on ASCII whitespace; shingles are compared by 64-bit hash. A text with fewer
    than `shingle` words is a single shingle. Returns one row per input row: `doc_id`, `n_shingles` and `component_id`,
    the smallest id in its connected component. `count_links` adds `n_links`, the number of other rows that a row
    matches directly. Unlike the other steps, this is quadratic in the number of distinct, mutually similar texts.

    Null and blank texts never match, and texts are never truncated. Duplicate rows and rows with null or duplicate
    ids are matched like any others; `component_id` is null if all ids in the component are null. Other columns are
    ignored, and empty input gives an empty result.
    """
    components = _find_components(docs, shingle, threshold, count_links, block_bytes)
    return components.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row with the smallest id from each `find_near_duplicates` component, preserving all columns."""
    return keep_one_where(
        docs,
        _find_components(docs, shingle, threshold, False, block_bytes),
        "key = first",
    )


@leaving_only_result
def _find_components(
    docs: DataFrame,
    shingle: int,
    min_similarity: float,
    count_links: bool,
    block_bytes: int,
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, the smallest key in its component (`first`) and optionally `n_links`."""
    threshold = Fraction(min_similarity).limit_denominator(PRECISION)
    if shingle < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    shingled_docs = with_row_ids(
        _find_shared_shingles(docs, shingle, threshold, block_bytes)
    )
    sets = materialise(_assign_node_ids(shingled_docs, threshold))
    signatures = materialise(_generate_signatures(sets, threshold, block_bytes))
    labels = _connect_similar_nodes(signatures, sets, threshold)

    nodes = materialise(_with_component_labels(sets.drop("features"), labels))
    components = nodes.groupBy("component").agg(
        *to_named_columns(first="min(first)", n_nodes="count(*)")
    )
    nodes = salted_join(
        nodes.drop("first"), components, ["component"], spread_by="node"
    )
    # Rows in the same node may not match each other, but any outside row that matches one of them matches them all.
    nodes = nodes.where("n_nodes > 1 OR links_itself")
    output_exprs = {"n_shingles": "size", "first": "coalesce(first, key)"}
    if count_links:
        groups = nodes.where("n_nodes > 1").selectExpr(
            "component AS group", "node", "component", "n_shared", "true AS is_probe"
        )
        nodes = nodes.join(
            count_neighbours(split_large_groups(groups, signatures), sets, threshold),
            "node",
            "left",
        )
        output_exprs["n_links"] = (
            "coalesce(n_partners, 0L) + if(links_itself, copies - 1, 0L)"
        )

    # Give rows that cannot match a unique digest, to avoid skew from null join keys.
    shingled_docs = derive(
        shingled_docs.drop("features"),
        digest="coalesce(digest, CAST(CAST(serial AS string) AS binary))",
    )
    joined = salted_join(
        shingled_docs,
        materialise(nodes),
        ["digest", "size"],
        spread_by="serial",
        how="left",
    )
    return joined.select("key", *to_named_columns(**output_exprs))


def _find_shared_shingles(
    docs: DataFrame, shingle: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's distinct shingle count (`size`) and the shingles that may occur in other rows (`features`).

    `features` is empty if the row shares too few shingles to reach the threshold.
    """
    blocks = BlockPartitioner(
        select_keyed_texts(docs), "octet_length(text)", block_bytes
    )

    def select_shared_shingles(block: pa.Table, key_counts: np.ndarray) -> pa.Table:
        doc_indices, features = _build_shingle_sets(block["text"], shingle)
        is_shared = lookup_key_counts(features, key_counts) > 1
        sizes, n_shared = (
            np.bincount(indices, minlength=len(block))
            for indices in (doc_indices, doc_indices[is_shared])
        )
        can_match = _max_hamming_distances(sizes, n_shared, threshold) >= 0
        shared_features = to_binaries(
            features[is_shared & can_match[doc_indices]].astype("<u8"),
            lengths_to_bounds(n_shared * can_match),
        )
        return pa.table(
            [block["key"].cast(DOC_KEY_TYPE), sizes, shared_features],
            schema=SHARED_SHINGLES_SCHEMA,
        )

    estimated_shingles = blocks.total_bytes / TYPICAL_WORD_BYTES
    counts = blocks.count(
        lambda block: _build_shingle_sets(block["text"], shingle)[1],
        count_addresses,
        estimated_shingles,
    )
    shingled_docs = blocks.map(
        select_shared_shingles, from_arrow_schema(SHARED_SHINGLES_SCHEMA), counts
    )
    return shingled_docs.selectExpr(
        "*", "if(length(features) > 0, unhex(sha2(features, 256)), NULL) AS digest"
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle hash) pairs in ascending order, as two parallel arrays."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle)
    doc_indices, offsets = segment_indices(
        np.where(n_words > 0, n_words - widths + 1, 0)
    )
    hashes = hash_spans(
        words.hashes()[0],
        words.bounds[doc_indices] + offsets,
        widths[doc_indices],
        HASH_BASES[0],
    )
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | hash_indices)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, unique_hashes[pairs & 0xFFFFFFFF]


def _max_hamming_distances(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's maximum Hamming distance to a match, over shared shingles; negative if it cannot match.

    The intersection of a matching pair is at most `n_shared`, so its union is at most `n_shared / threshold`.
    """
    return n_shared * threshold.denominator // threshold.numerator - sizes


def _assign_node_ids(shingled_docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Collapse rows with the same shared shingles and size into nodes, and assign each node an id.

    Nodes with fewer unique shingles get smaller ids, because they tend to be central among their near duplicates.
    """
    grouped = shingled_docs.where("digest IS NOT NULL").groupBy("digest", "size")
    sets = grouped.agg(
        *to_named_columns(
            first="min(key)", copies="count(*)", features="first(features)"
        )
    )
    return derive(sets, n_shared="length(features) DIV 8").select(
        "*",
        *to_named_columns(
            node="shiftleft(least(size - n_shared, 255L), 55) + monotonically_increasing_id()",
            links_itself=f"{threshold.denominator} * n_shared >= {threshold.numerator} * (2 * size - n_shared)",
        ),
    )


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return a (`node`, `signature`) row for each signature that a node must be joined on."""
    # A set has signatures for up to two bands, and a signature takes as much memory as a feature.
    expansion_factor = 1 + 2 * len(SUBSETS) * float(1 / threshold - 1)
    keyed_sets = sets.selectExpr("node AS key", "size", "n_shared", "features")
    blocks = BlockPartitioner(
        keyed_sets, f"ceil({8 * expansion_factor}D * n_shared)", block_bytes
    )

    def compute_block_signatures(block: pa.Table) -> tuple[Signatures, np.ndarray]:
        max_distances = _max_hamming_distances(
            block["size"].to_numpy(), block["n_shared"].to_numpy(), threshold
        )
        return (
            compute_signatures(
                *from_binaries(block["features"], "<u8"), max_distances, threshold
            ),
            max_distances,
        )

    def apply_prefix_filter(block: pa.Table, key_counts: np.ndarray) -> pa.Table:
        signatures, max_distances = compute_block_signatures(block)
        set_indices, values = signatures.prefixes(
            lookup_key_counts(signatures.values, key_counts), max_distances
        )
        return pa.table(
            {"node": block["key"].take(set_indices), "signature": values.view(np.int64)}
        )

    counts = blocks.count(
        lambda block: compute_block_signatures(block)[0].values,
        count_addresses,
        blocks.total_bytes / 8,
    )
    return blocks.map(apply_prefix_filter, "node long, signature long", counts)


def _connect_similar_nodes(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each `node` that is transitively connected to a smaller one to the smallest in its component (`parent`)."""
    hot_keys = HotKeys(signatures, ["signature"])
    feature_counts = sets.select("node", "n_shared")

    leaders = (
        signatures.groupBy("signature")
        .agg(*to_named_columns(leader="min(node)", n_nodes="count(*)"))
        .where("n_nodes > 1")
    )
    node_leaders = (
        hot_keys.join(signatures, leaders, spread_by="node")
        .groupBy("node")
        .agg(*to_named_columns(group="min(leader)"))
    )
    star_groups = (
        node_leaders.where("node != group")
        .selectExpr("group", "explode(array(node, group)) AS node")
        .distinct()
    )
    star_groups = derive(
        star_groups.join(feature_counts, "node"),
        component="node",
        is_probe="node = group",
    )
    labels = _merged(find_spanning_edges(materialise(star_groups), sets, threshold))

    nodes = materialise(_with_component_labels(feature_counts, labels))
    component_sizes = nodes.groupBy("component").agg(
        *to_named_columns(population="count(*)")
    )
    nodes = materialise(
        salted_join(nodes, component_sizes, ["component"], spread_by="node")
    )
    buckets = (
        signatures.join(nodes, "node")
        .groupBy("signature")
        .agg(
            *to_named_columns(
                group="max(struct(population, component)).component",
                is_open="min(component) != max(component)",
            )
        )
    )
    buckets = materialise(buckets.where("is_open").drop("is_open"))
    if buckets.isEmpty():
        return labels
    groups = (
        hot_keys.join(signatures, buckets, spread_by="node")
        .select("group", "node")
        .distinct()
        .join(nodes, "node")
    )
    remaining_edges = find_spanning_edges(
        split_large_groups(derive(groups, is_probe="component != group"), signatures),
        sets,
        threshold,
    )
    return _merged(remaining_edges.union(labels))


def _merged(edges: DataFrame) -> DataFrame:
    return find_connected_components(contract_locally(materialise(edges)))


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return derive(
        nodes.join(labels, "node", "left"), component="coalesce(parent, node)"
    ).drop("parent")
