"""PartEnum signatures, based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

The feature space is split into partitions, and each partition into three parts. A set has one signature for each
pair of parts in a partition: a hash of its features in those parts. Adding or removing a feature changes two
signatures, so sets at Hamming distance d differ in at most 2d signatures. The number of partitions depends on the
size band, and is chosen so that sufficiently similar sets in a band always share a signature.

Such sets therefore also share one of their first 2d + 1 signatures under any global ordering (prefix filtering).
Ordering by ascending frequency keeps empty and boilerplate signatures out of the join.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import (
    lengths_to_bounds,
    segment_indices,
    hash_to_bucket,
    mix64,
)

NUM_PARTS = 3
SUBSETS = np.array(list(combinations(range(NUM_PARTS), 2)))
CHANGED_PER_FEATURE = int((SUBSETS == 0).sum())

# Maximum set size in each band.
BAND_LIMITS = np.array([math.ceil(8 * 1.5**band) for band in range(50)])


class Signatures(NamedTuple):
    """Flattened signature lists for a batch of sets, with one list per (set, band) pair."""

    values: np.ndarray
    list_sizes: np.ndarray
    list_sets: np.ndarray

    def prefixes(
        self, frequencies: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (set indices, signatures) to join on: the rarest in each list, excluding any unique to that list."""
        list_indices, offsets = segment_indices(self.list_sizes)
        order = np.lexsort((self.values, list_indices << 8 | frequencies))
        set_indices = self.list_sets[list_indices]
        keep_mask = (offsets <= CHANGED_PER_FEATURE * max_distances[set_indices]) & (
            frequencies[order] > 1
        )
        return set_indices[keep_mask], self.values[order[keep_mask]]


def compute_signatures(
    features: np.ndarray,
    bounds: np.ndarray,
    max_distances: np.ndarray,
    threshold: Fraction,
) -> Signatures:
    """Compute signatures for the sets of 64-bit `features` delimited by `bounds`.

    `max_distances` holds each set's maximum Hamming distance to a match, which is bounded by the similarity
    `threshold`. A pair is joined in the band of its larger set, so each set gets signatures for every band that could
    contain a match of equal or greater size.
    """
    sizes = np.diff(bounds)
    base_bands = np.searchsorted(BAND_LIMITS, sizes)
    set_indices, band_offsets = segment_indices(
        np.searchsorted(BAND_LIMITS, sizes + max_distances) - base_bands + 1
    )
    bands = base_bands[set_indices] + band_offsets
    numerator, denominator = threshold.as_integer_ratio()
    n_partitions = BAND_LIMITS[bands] * (denominator - numerator) // numerator + 1

    list_indices, offsets = segment_indices(sizes[set_indices])
    list_features = features[bounds[set_indices][list_indices] + offsets]
    part_indices = NUM_PARTS * lengths_to_bounds(n_partitions)[
        list_indices
    ] + hash_to_bucket(list_features, NUM_PARTS * n_partitions[list_indices])
    part_hashes = np.zeros(NUM_PARTS * n_partitions.sum(), np.uint64)
    np.add.at(part_hashes, part_indices, mix64(list_features))

    list_sizes = len(SUBSETS) * n_partitions
    list_indices, offsets = segment_indices(list_sizes)
    salts = mix64((bands[list_indices] << 40 | offsets).astype(np.uint64))
    projections = part_hashes.reshape(-1, NUM_PARTS)[:, SUBSETS].sum(axis=2).ravel()
    return Signatures(mix64(projections + salts), list_sizes, set_indices)
