"""Weighted MinHash signatures by dart throwing (Christiani, "DartMinHash", 2020).

For each element, a hash-seeded Poisson process generates points ("darts") on a weight-rank plane,
averaging one per unit area. A dart hits a weighted set if it lies below its element's weight. Each
dart is hashed to one signature coordinate, which stores the minimum rank of its hits. Two
signatures agree in a coordinate with probability equal to their sets' weighted Jaccard similarity.

Only low-rank darts are generated, so a set of n elements costs about n + k log k hashes for k
coordinates, compared with n * k when using one hash function per coordinate.
"""

import math

import numpy as np

from footfall.llm.words import group_indices, splitmix64

_POISSON_BITS = 12
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_IN_CELL = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << _POISSON_BITS) + 0.5) / (1 << _POISSON_BITS)
)


def _spawn_child_seeds(
    seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive `counts[i]` children from `seeds[i]`; return parent indices, offsets and seeds."""
    parent_idx = group_indices(counts)
    offset = np.arange(len(parent_idx)) - (np.cumsum(counts) - counts)[parent_idx]
    return parent_idx, offset, splitmix64(seeds[parent_idx] + offset.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, num_hashes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, coordinate and rank of each hit below its element's rank limit.

    Each element's regions have widths 1, 2, 4, ... and are split by rank into unit-area cells.
    """
    region_counts = np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    element_idx, level, seeds = _spawn_child_seeds(elements, region_counts)
    width = np.exp2(level)
    limit = rank_limits[element_idx]
    coverage = (weights[element_idx] - (width - 1)) / width

    region, cell_offset, seeds = _spawn_child_seeds(
        seeds, np.ceil(limit * width).astype(np.int64)
    )
    draws = (seeds >> np.uint64(64 - _POISSON_BITS)).view(np.int64)
    cell, _, darts = _spawn_child_seeds(seeds, _DARTS_IN_CELL[draws])
    region = region[cell]
    rank = (
        cell_offset[cell] + (darts >> np.uint64(11)).view(np.int64) * 2.0**-53
    ) / width[region]
    weight_bits, coordinate = splitmix64(darts).view(np.uint32).reshape(-1, 2).T
    hit_idx = np.flatnonzero(
        (rank < limit[region]) & (weight_bits * 2.0**-32 < coverage[region])
    )
    return element_idx[region[hit_idx]], coordinate[hit_idx] % num_hashes, rank[hit_idx]


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, lengths: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of `num_hashes` minimum ranks per set. An empty set's ranks are all infinite.

    The sets are concatenated: set i has `lengths[i]` distinct 64-bit `elements` of positive weight.
    """
    set_idx = group_indices(lengths)
    total_weights = np.bincount(set_idx, weights, len(lengths))
    min_ranks = np.full((len(lengths), num_hashes), np.inf)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    pending = np.arange(len(elements))
    while len(pending):
        sets = set_idx[pending]
        element_idx, coordinate, rank = _generate_darts(
            elements[pending],
            weights[pending],
            expected_hits / total_weights[sets],
            num_hashes,
        )
        np.minimum.at(
            min_ranks.reshape(-1), sets[element_idx] * num_hashes + coordinate, rank
        )
        pending = pending[np.isinf(min_ranks).any(axis=1)[sets]]
        expected_hits *= 2
    return min_ranks
