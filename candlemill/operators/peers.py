"""Approximate search for each ticker's most correlated peers, using multi-probe locality-sensitive hashing (LSH).

A pair's correlation uses only their shared days, so candidates are generated per lookback window, on returns
centred within it. Each window has one random projection per bucket (a `cell` in the SQL). A series is indexed in
the bucket with its highest projection and probes its top several. Exact correlations are computed against the
series indexed in the probed buckets. A pair's collision probability depends only on its correlation in the window.

Two gap-free histories that reach the latest date share the most recent window, so they probe only that and the
full year. Any other history probes every window it has data in, so it can match its peers wherever they overlap.

With n tickers there are n**0.5 buckets, of which n**0.3 are probed, so the cost grows as n**1.8. That many probes
are needed for unrelated tickers, whose best peers are chance correlations that do not cluster in one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.operators.correlation import (
    BLOCKS_PER_GROUP,
    LOOKBACK_DAYS,
    MARKET_BLOCK,
    MIN_SHARED_DAYS,
    recent_series,
)
from candlemill.operators.keyed import first_rows
from candlemill.operators.skew import salted_join
from candlemill.operators.tiles import Tile, compare_tiles, to_matrix
from candlemill.schemas import DOUBLE, LONG, STRING, struct
from candlemill.storage.scratch import materialise

DEFAULT_PEER_COUNT = 5

# Ranges in days before the latest date: the full year, then overlapping windows just long enough for MIN_SHARED_DAYS.
LOOKBACK_WINDOWS = [
    (0, LOOKBACK_DAYS + 1),
    *((age, age + 87) for age in range(0, LOOKBACK_DAYS - 58, 29)),
]
# A series with fewer observations in a window is excluded from that window.
MIN_WINDOW_DAYS = 5
# Minimum observations per calendar day for a history to count as gap-free; full business-day coverage is 0.685.
MIN_COVERAGE_RATIO = 0.64
MIN_PROBES = 16

_PEER_SCHEMA = struct(ticker=STRING, peer=STRING, n_days=LONG, correlation=DOUBLE)


def find_approx_peers(
    prices: DataFrame, n_peers: int = DEFAULT_PEER_COUNT, block: int = MARKET_BLOCK
) -> DataFrame:
    """Find up to `n_peers` highly correlated peers per ticker, with exact correlations. Results are deterministic."""
    series = recent_series(prices)
    n_series = series.count()
    group_size = BLOCKS_PER_GROUP * block
    n_buckets = math.isqrt(n_series) + 1
    bucketed = materialise(
        _assign_buckets(
            series, n_buckets, visits=max(math.ceil(n_buckets**0.6), MIN_PROBES)
        )
    )

    # Group each window's buckets into bundles of about `group_size` series. A series is shuffled once per bundle.
    min_bundles = math.isqrt(series.sparkSession.sparkContext.defaultParallelism)
    n_bundles = min(max(math.ceil(n_series / group_size), min_bundles), n_buckets)
    bundle_expr = f"cell DIV {n_buckets} * {n_bundles} + cell % {n_bundles}"
    sides = {
        side: bucketed.selectExpr(
            "*",
            f"explode(array_distinct(transform({side}_cells, cell -> {bundle_expr}))) AS bundle",
        )
        for side in ("left", "right")
    }
    partition_counts = materialise(
        sides["left"]
        .groupBy("bundle")
        .agg(
            *to_named_columns(left_parts=f"greatest(ceil(count(*) / {group_size}), 1)")
        )
        .join(
            sides["right"]
            .groupBy("bundle")
            .agg(*to_named_columns(right_parts=f"ceil(count(*) / {group_size})")),
            "bundle",
        )
    )

    def replicate_side(side: str, other_side: str) -> DataFrame:
        replicated = salted_join(
            sides[side], partition_counts, ["bundle"], spread_by="ticker"
        ).selectExpr(
            "*",
            f"pmod(xxhash64(ticker), {side}_parts) AS {side}_part",
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part",
        )
        bucket_exprs = {
            f"{side}_cells": f"filter({side}_cells, cell -> {bundle_expr} = bundle)",
            f"{other_side}_cells": "array()",
        }
        return derive(
            replicated, meeting="struct(bundle, left_part, right_part)", **bucket_exprs
        )

    combined = replicate_side("left", "right").unionByName(
        replicate_side("right", "left")
    )
    n_partition_pairs = partition_counts.selectExpr(
        "coalesce(sum(left_parts * right_parts), 0)"
    ).first()[0]
    matches = compare_tiles(
        combined,
        [],
        lambda tiles: _find_best_candidates(tiles, n_peers),
        _PEER_SCHEMA,
        block,
        n_partition_pairs,
    )
    # Rows per ticker and partition pair are bounded, so deduplication and ranking can share one shuffle.
    grouped_pairs = matches.repartition("ticker").groupBy("ticker", "peer")
    candidates = grouped_pairs.agg(
        *to_named_columns(n_days="max(n_days)", correlation="max(correlation)")
    )
    return first_rows(
        candidates, ["ticker"], "correlation DESC, peer", n_peers, "place"
    ).drop("place")


def _assign_buckets(series: DataFrame, n_buckets: int, visits: int) -> DataFrame:
    """Add the buckets a series probes (up to `visits` per window) as `left_cells`, and its own as `right_cells`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fixed seeds give every task the same projections, so they do not need to be broadcast.
        projections = [
            _generate_random_projections(seed, n_buckets, end - start)
            for seed, (start, end) in enumerate(LOOKBACK_WINDOWS)
        ]
        for batch in batches:
            for offset in range(0, batch.num_rows, MARKET_BLOCK):
                chunk = batch.slice(offset, MARKET_BLOCK)
                probe_buckets, index_buckets = _find_nearest_buckets(
                    to_matrix(chunk, LOOKBACK_WINDOWS[-1][1]), projections, visits
                )
                yield chunk.append_column("left_cells", probe_buckets).append_column(
                    "right_cells", index_buckets
                )

    return series.mapInArrow(
        hash_batches,
        struct(series.schema, left_cells=ArrayType(LONG), right_cells=ArrayType(LONG)),
    )


def _generate_random_projections(
    seed: int, n_projections: int, n_days: int
) -> np.ndarray:
    """Generate random sign vectors, which unlike Gaussian vectors have equal norms on any subset of days."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (n_days, n_projections))


def _find_nearest_buckets(
    matrix: np.ndarray, projections: list[np.ndarray], visits: int
) -> tuple[pa.Array, pa.Array]:
    """Return the buckets each row probes and those it is indexed in. Bucket IDs are unique across windows."""
    is_present = ~np.isnan(matrix)
    nearest = []
    is_eligible = []
    for window_index, (start, end) in enumerate(LOOKBACK_WINDOWS):
        values = np.nan_to_num(matrix[:, start:end])
        has_day = is_present[:, start:end]
        n_days = has_day.sum(axis=1)
        centred = (
            values - values.sum(axis=1, keepdims=True) / np.maximum(n_days, 1)[:, None]
        ) * has_day
        similarity = centred @ projections[window_index]
        nearest.append(
            np.argsort(-similarity, axis=1, kind="stable")[:, :visits]
            + window_index * similarity.shape[1]
        )
        is_eligible.append((n_days >= MIN_WINDOW_DAYS) & centred.any(axis=1))
    nearest = np.stack(nearest, axis=1)
    is_eligible = np.column_stack(is_eligible)

    history_days = matrix.shape[1] - is_present[:, ::-1].argmax(axis=1)
    recent_days = LOOKBACK_WINDOWS[1][1]
    is_recently_active = (
        np.count_nonzero(np.nan_to_num(matrix[:, :recent_days]), axis=1)
        >= MIN_COVERAGE_RATIO * recent_days
    )
    should_probe = is_eligible.copy()
    should_probe[
        is_recently_active
        & (is_present.sum(axis=1) >= MIN_COVERAGE_RATIO * history_days),
        2:,
    ] = False

    def to_list_array(buckets: np.ndarray, mask: np.ndarray) -> pa.Array:
        offsets = np.append(0, (mask.sum(axis=1) * buckets.shape[2]).cumsum())
        return pa.ListArray.from_arrays(offsets, buckets[mask].ravel())

    return to_list_array(nearest, should_probe), to_list_array(
        nearest[:, :, :1], is_eligible
    )


def _find_best_candidates(
    tiles: Iterator[Tile], n_peers: int
) -> Iterator[dict[str, object]]:
    """Yield the top candidates for each ticker in a partition pair, on both the probe side and the index side."""
    candidates = []
    for tile in tiles:
        if not candidates:
            # Each ticker's highest k-th best score in any tile so far. Lower scores can be pruned.
            thresholds = np.zeros(len(tile.tickers))
        is_candidate = (
            tile.different() & (tile.n_days >= MIN_SHARED_DAYS) & (tile.correlation > 0)
        )
        scores = np.where(is_candidate, tile.correlation, 0.0)
        candidates.append(
            _select_top_k(
                scores, tile.n_days, tile.left, tile.right, thresholds, n_peers
            )
        )
        candidates.append(
            _select_top_k(
                scores.T, tile.n_days.T, tile.right, tile.left, thresholds, n_peers
            )
        )
    if candidates:
        ticker_ids, peer_ids, n_days, scores = map(np.concatenate, zip(*candidates))
        order = np.unique(ticker_ids * len(thresholds) + peer_ids, return_index=True)[1]
        order = order[np.lexsort((-scores[order], ticker_ids[order]))]
        order = order[
            np.arange(len(order))
            - np.searchsorted(ticker_ids[order], ticker_ids[order])
            < n_peers
        ]
        symbols = tile.tickers.take(ticker_ids[order]), tile.tickers.take(
            peer_ids[order]
        )
        yield dict(
            zip(
                _PEER_SCHEMA.names,
                (*symbols, n_days[order].astype(np.int64), scores[order]),
            )
        )


def _select_top_k(
    scores: np.ndarray,
    n_days: np.ndarray,
    ticker_ids: np.ndarray,
    peer_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Select the top `k` positive scores of each row that reaches its threshold, updating `thresholds` in place.

    Ties go to the earlier column.
    """
    rows = np.flatnonzero(scores.max(axis=1) >= thresholds[ticker_ids])
    remaining = scores[rows]
    columns = np.empty((k, len(rows)), np.intp)
    top_scores = np.empty(columns.shape)
    for rank in range(k):
        columns[rank] = remaining.argmax(axis=1)
        top_scores[rank] = remaining[np.arange(len(rows)), columns[rank]]
        remaining[np.arange(len(rows)), columns[rank]] = 0
    thresholds[ticker_ids[rows]] = np.maximum(
        thresholds[ticker_ids[rows]], top_scores[-1]
    )
    rows = np.broadcast_to(rows, columns.shape)[top_scores > 0]
    columns = columns[top_scores > 0]
    return (
        ticker_ids[rows].astype(np.int64),
        peer_ids[columns],
        n_days[rows, columns],
        top_scores[top_scores > 0],
    )
