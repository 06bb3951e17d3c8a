"""Exact Jaccard verification within candidate groups, in bounded-size tiles and without emitting all matching pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.llm.arrays import lengths_to_bounds, from_binaries, segment_indices
from candlemill.operators.skew import salted_join, get_shuffle_partitions
from candlemill.storage.scratch import materialise

# Target number of features on each side of a tile.
TILE_FEATURES = 1 << 19
# Groups with at most this many rows of tiles are too cheap to be worth splitting.
CHEAP_ROWS = 8


def split_large_groups(groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """Materialise `groups`, splitting a large group into neighbourhoods if that sends fewer features to tiles.

    A signature's leader is its smallest node in the group, and a neighbourhood contains the nodes of all signatures
    with the same leader. No match is lost, and a long chain of revisions takes linear work. A matching pair may occur
    in several neighbourhoods; `earlier` lists a node's smaller leaders and is shorter than its list of signatures.
    """
    groups = materialise(groups)
    large_groups = _compute_tile_grids(groups).filter(f"n_rows > {CHEAP_ROWS}")
    if large_groups.isEmpty():
        return derive(groups, earlier="CAST(array() AS array<long>)")
    large_groups = materialise(large_groups)

    members = salted_join(
        groups.select("group", "node"),
        large_groups.select("group"),
        ["group"],
        spread_by="node",
    )
    member_signatures = materialise(members.join(signatures, "node"))
    buckets = member_signatures.groupBy("group", "signature").agg(
        *to_named_columns(leader="min(node)", last="max(node)")
    )
    with_leader = salted_join(
        member_signatures,
        buckets.filter("leader < last"),
        ["group", "signature"],
        spread_by="node",
    )
    leaders = with_leader.groupBy("group", "node").agg(
        *to_named_columns(leaders="sort_array(collect_set(leader))")
    )
    nodes = materialise(groups.join(leaders, ["group", "node"], "left"))

    split_costs = (
        _compute_tile_grids(_regroup_by_leader(nodes))
        .groupBy("group.group")
        .agg(*to_named_columns(narrowed="sum(traffic)"))
    )
    sparse_groups = (
        split_costs.join(large_groups, "group")
        .filter("narrowed < traffic")
        .selectExpr("group", "true AS is_sparse")
    )
    flagged_nodes = salted_join(
        nodes, materialise(sparse_groups), ["group"], spread_by="node", how="left"
    )
    assignments = derive(flagged_nodes, leaders="if(is_sparse, leaders, array(group))")
    return materialise(
        _regroup_by_leader(assignments).select(*groups.columns, "earlier")
    )


def find_spanning_edges(
    groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`node`, `parent`) edges that span the components connected by probe matches within each group.

    `groups` is a materialised table of `group`, `node`, `component`, `is_probe` and `n_shared`. `sets` holds each
    node's `size`, `copies` and `features`, which are the `n_shared` features that may occur in other nodes.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy().copy()
        edges = []
        for probe, matches in _find_similar_targets(tile, threshold):
            probe_component = components[probe]
            other_components = components[matches]
            if len(
                other_components := other_components[
                    other_components != probe_component
                ]
            ):
                edges += [
                    (component, probe_component)
                    for component in np.unique(other_components)
                ]
                components[np.isin(components, other_components)] = probe_component
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
        )

    return _apply_in_tiles(groups, sets, find_tile_edges, "node long, parent long")


def count_neighbours(
    groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each probe `node` from `split_large_groups`, sum the `copies` of the other nodes it matches as `n_partners`.

    Each pair is counted only in the first neighbourhood that contains both nodes.
    """

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        set_indices = segment_indices(pc.list_value_length(tile["earlier"]).to_numpy())[
            0
        ]
        earlier_leaders = pc.list_flatten(tile["earlier"]).to_numpy()
        counts = []
        for probe, matches in _find_similar_targets(tile, threshold):
            if len(probe_leaders := earlier_leaders[set_indices == probe]):
                matches = np.setdiff1d(
                    matches, set_indices[np.isin(earlier_leaders, probe_leaders)]
                )
            counts.append((nodes[probe], copies[matches].sum()))
        return pa.table(
            list(np.array(counts, np.int64).reshape(-1, 2).T), ["node", "n_partners"]
        )

    counts = _apply_in_tiles(
        groups, sets, count_tile_matches, "node long, n_partners long"
    )
    return counts.groupBy("node").agg(*to_named_columns(n_partners="sum(n_partners)"))


def _regroup_by_leader(nodes: DataFrame) -> DataFrame:
    exploded = nodes.selectExpr("*", "posexplode(leaders) AS (turn, leader)")
    return derive(
        exploded, group="struct(group, leader)", earlier="slice(leaders, 1, turn)"
    )


def _compute_tile_grids(groups: DataFrame) -> DataFrame:
    """Compute each group's tile grid (`n_rows` by `n_columns`) and the number of features shuffled to it (`traffic`)."""
    feature_counts = groups.groupBy("group").agg(
        *to_named_columns(probed="sum(if(is_probe, n_shared, 0))", load="sum(n_shared)")
    )
    grids = derive(
        feature_counts,
        n_rows=f"greatest(ceil(probed / {TILE_FEATURES}), 1)",
        n_columns=f"greatest(ceil(load / {TILE_FEATURES}), 1)",
    )
    return derive(
        grids, traffic="double(load) * n_rows + double(probed) * (n_columns - 1)"
    ).drop("probed", "load")


def _apply_in_tiles(
    groups: DataFrame,
    sets: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every tile of every group.

    Probes are hashed to grid rows and members to grid columns, so each (probe, member) pair is in exactly one tile.
    """
    with_grid = salted_join(
        groups.drop("n_shared"),
        _compute_tile_grids(groups).drop("traffic"),
        ["group"],
        spread_by="node",
    )
    with_position = with_grid.select(
        "*",
        *to_named_columns(
            row="pmod(xxhash64(node), n_rows)", column="pmod(hash(node), n_columns)"
        ),
    )
    target_tiles = (
        "transform(sequence(0L, n_rows - 1), other -> struct(other AS row, column))"
    )
    probe_tiles = (
        "transform(sequence(0L, n_columns - 1), other -> struct(row, other AS column))"
    )
    with_features = with_position.join(
        sets.select("node", "size", "copies", "features"), "node"
    )
    tiled = with_features.selectExpr(
        "*",
        f"explode(if(is_probe, array_union({target_tiles}, {probe_tiles}), {target_tiles})) AS tile",
    )
    tiled = tiled.select(
        *groups.drop("n_shared", "is_probe").columns,
        *("tile.*", "size", "copies", "features"),
        *to_named_columns(
            is_probe="is_probe AND tile.row = row", is_target="tile.column = column"
        ),
    )
    tile_keys = ["group", "row", "column"]
    return (
        tiled.repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(func, schema)
    )


def _find_similar_targets(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe in a tile with the indices of the other targets that meet the threshold.

    Near duplicates share almost all of their features, so each set is encoded as a diff from the tile's majority
    features. An inverted index over these small diffs gives a set's Hamming distance to every other set.
    """
    features, bounds = from_binaries(tile["features"], "<u8")
    n_sets = len(tile)
    n_shared = np.diff(bounds)
    sizes = tile["size"].to_numpy()
    set_indices, diffs = _diff_from_majority(features, n_shared)
    n_diffs = np.bincount(set_indices, minlength=n_sets)
    diff_bounds = lengths_to_bounds(n_diffs)
    diffs_by_set = diffs[np.argsort(set_indices, kind="stable")]
    posting_sizes = np.bincount(diffs)
    posting_bounds = lengths_to_bounds(posting_sizes)
    postings = set_indices[np.argsort(diffs)]

    numerator, denominator = threshold.as_integer_ratio()
    is_target = tile["is_target"].to_numpy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        probe_diffs = diffs_by_set[diff_bounds[probe] : diff_bounds[probe + 1]]
        list_indices, offsets = segment_indices(posting_sizes[probe_diffs])
        n_common_diffs = np.bincount(
            postings[posting_bounds[probe_diffs][list_indices] + offsets],
            minlength=n_sets,
        )
        distances = n_diffs[probe] + n_diffs - 2 * n_common_diffs
        overlaps = (n_shared[probe] + n_shared - distances) // 2
        is_match = is_target & (
            denominator * overlaps >= numerator * (sizes[probe] + sizes - overlaps)
        )
        is_match[probe] = False
        yield probe, np.flatnonzero(is_match)


def _diff_from_majority(
    features: np.ndarray, n_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (set indices, feature ids) for the minority features each set has and the majority features it lacks."""
    set_indices = np.repeat(np.arange(len(n_features)), n_features)
    _, feature_ids, counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(n_features)
    majority_mask = is_majority[feature_ids]
    # Over half of this matrix ends up false, so it has fewer than 2 * len(features) cells.
    is_missing = np.ones((len(n_features), is_majority.sum()), bool)
    is_missing[
        set_indices[majority_mask],
        (is_majority.cumsum() - 1)[feature_ids[majority_mask]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(set_indices[~majority_mask], missing_rows), np.append(
        feature_ids[~majority_mask], np.flatnonzero(is_majority)[missing_cols]
    )
