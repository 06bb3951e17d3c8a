"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and derives common
prefix lengths as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).
Their rounds each add one symbol of context. Here a round may also double it, so 400 symbols take ten rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import lengths_to_bounds, is_run_start

# Every string ends with its own terminator, which sorts before all bytes and equals no other symbol.
TERMINATOR = 0


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a string collection. Row r corresponds to the r-th smallest suffix."""

    # The symbol preceding each row's suffix: a byte value plus one, or the terminator.
    symbols: np.ndarray
    # For each string, the row of the suffix starting at offset 0.
    first_rows: np.ndarray


class MergedTransform(NamedTuple):
    """The result of merging several BWTs. Rows are numbered consecutively across the inputs, in input order."""

    # Row indices, sorted by the first `depth` symbols of their suffixes.
    interleave: np.ndarray
    # Longest common prefix (LCP) length of each sorted row with the previous one, rounded down to a refinement depth.
    common: np.ndarray
    # For each row, the row of its suffix without the first symbol.
    successors: np.ndarray
    first_rows: np.ndarray


def transform(content: np.ndarray, bounds: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the strings delimited by `bounds` in the byte array `content`."""
    symbols = np.insert(content.astype(np.uint16) + 1, bounds[1:], TERMINATOR)
    ranks = _rank_suffixes(_with_distinct_terminators(symbols))
    preceding = np.empty_like(symbols)
    preceding[ranks] = np.roll(symbols, 1)
    return BurrowsWheelerTransform(
        preceding, ranks[bounds[:-1] + np.arange(len(bounds) - 1)]
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedTransform:
    """Interleave the rows of `shards` by the first `depth` symbols of their suffixes, without the original strings.

    Each shard's rows are already sorted and keep their relative order. Each round only refines how the shards
    interleave within the intervals of rows that were still tied after earlier rounds.
    """
    offsets = lengths_to_bounds([len(shard.symbols) for shard in shards])
    successors = np.concatenate(
        [
            np.argsort(shard.symbols, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    first_symbols = np.concatenate([shard.symbols for shard in shards])[successors]
    terminator_rows = np.flatnonzero(first_symbols == TERMINATOR)
    successors[terminator_rows] = terminator_rows
    lcp = np.zeros(len(first_symbols), np.int32)

    def refine(keys: np.ndarray, current_depth: int) -> tuple[np.ndarray, np.ndarray]:
        # Keys are already sorted within each shard, and NumPy's stable sort detects and merges these runs.
        interleave = np.argsort(keys, kind="stable")
        is_interval_start = is_run_start(keys[interleave])
        np.putmask(lcp, ~is_interval_start, current_depth)
        intervals = np.empty_like(keys)
        intervals[interleave] = is_interval_start.cumsum()
        return interleave, intervals

    first_symbols = _with_distinct_terminators(first_symbols)
    current_depth, jump_pointers = 1, successors
    interleave, intervals = refine(first_symbols, current_depth)
    for bit in f"{depth:b}"[1:]:
        current_depth *= 2
        interleave, intervals = refine(
            intervals << 32 | intervals[jump_pointers], current_depth
        )
        jump_pointers = jump_pointers[jump_pointers]
        if bit == "1":
            current_depth += 1
            interleave, intervals = refine(
                first_symbols << 32 | intervals[successors], current_depth
            )
            jump_pointers = successors[jump_pointers]
    first_rows = np.concatenate(
        [shard.first_rows + offset for shard, offset in zip(shards, offsets)]
    )
    return MergedTransform(interleave, lcp, successors, first_rows)


def find_repeated_starts(
    merged: MergedTransform, length: int, num_positions: int
) -> np.ndarray:
    """Flag which of each string's first `num_positions` offsets start a repeated substring of `length` bytes."""
    matches_previous = merged.common >= length
    is_repeated = np.empty_like(matches_previous)
    is_repeated[merged.interleave] = matches_previous | np.roll(matches_previous, -1)
    repeated_starts = np.empty((len(merged.first_rows), num_positions), bool)
    rows = merged.first_rows
    for position in range(num_positions):
        repeated_starts[:, position] = is_repeated[rows]
        rows = merged.successors[rows]
    return repeated_starts


def _with_distinct_terminators(symbols: np.ndarray) -> np.ndarray:
    terminator_positions = np.flatnonzero(symbols == TERMINATOR)
    remapped = symbols.astype(np.int64) + len(terminator_positions)
    remapped[terminator_positions] = np.arange(len(terminator_positions))
    return remapped


def _rank_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Rank the suffixes of one shard by prefix doubling, packing as many ranks as fit into each integer sort key."""
    size, depth = len(ranks), 1
    bits_per_rank = (size + 256).bit_length()
    while True:
        keys = ranks.copy()
        for step in range(1, 63 // bits_per_rank):
            shifted_ranks = ranks[step * depth :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        depth *= 63 // bits_per_rank
        order = np.argsort(keys)
        ranks[order] = is_run_start(keys[order]).cumsum() - 1
        if ranks[order[-1]] == size - 1:
            return ranks
