"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993), with overlapping branches for self-joins.

A node routes points within Hamming distance ``bound + radius`` of its vantage point to the inner child, and points
beyond ``bound`` to the outer child. By the triangle inequality, two points within ``radius`` of each other differ by at
most ``radius`` in distance to the vantage point. They always share a branch, so no cross-branch comparison is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
LEAF_SIZE = 256
VANTAGE_CANDIDATES = 8
SPLIT_SAMPLE_SIZE = 2048
MIN_SPLIT_GAIN = 0.1
MAX_COMPARISONS_PER_BATCH = 2**20


class Split(NamedTuple):
    vantage: np.uint64
    bound: int
    inner: int
    """Node id of the inner child. The outer child is ``inner + 1``."""


class VantageTree:
    """A vantage-point tree built from a sample and stored as flat arrays. Its leaves define overlapping shards."""

    def __init__(self, sample: np.ndarray, radius: int, leaf_size: int):
        nodes = {
            node_id: (len(indices), split)
            for node_id, indices, split in _build_nodes(sample, radius, leaf_size)
        }
        sizes, splits = zip(*(nodes[node_id] for node_id in range(len(nodes))))
        vantages, bounds, inner_ids = zip(*(split or (0, 0, -1) for split in splits))
        self.sample_sizes = np.array(sizes)
        self._vantage = np.array(vantages, np.uint64)
        self._bound = np.array(bounds)
        self._inner = np.array(inner_ids)
        self._radius = radius

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree level by level, yielding the points that reach a leaf and their leaf ids."""
        node_ids = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self._inner[node_ids] < 0
            yield points[is_leaf], node_ids[is_leaf]
            points = points[~is_leaf]
            node_ids = node_ids[~is_leaf]
            margins = (
                np.bitwise_count(points ^ self._vantage[node_ids])
                - self._bound[node_ids]
            )
            is_inner = margins <= self._radius
            is_outer = margins > 0
            inner_ids = self._inner[node_ids]
            points = np.r_[points[is_inner], points[is_outer]]
            node_ids = np.r_[inner_ids[is_inner], inner_ids[is_outer] + 1]


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices (a < b) of all pairs within Hamming distance ``radius``, in bounded batches.

    Leaves overlap, so the output may contain duplicate pairs.
    """
    for _, indices, split in _build_nodes(points, radius, LEAF_SIZE):
        if split is None:
            leaf = points[indices]
            batch_size = max(1, MAX_COMPARISONS_PER_BATCH // max(1, len(indices)))
            for start in range(0, len(leaf), batch_size):
                a, b = np.nonzero(
                    np.bitwise_count(
                        leaf[start : start + batch_size, None] ^ leaf[start:]
                    )
                    <= radius
                )
                yield indices[a[a < b] + start], indices[b[a < b] + start]


def _build_nodes(
    points: np.ndarray, radius: int, leaf_size: int
) -> Iterator[tuple[int, np.ndarray, Split | None]]:
    """Yield each node's id, point indices and split (None for a leaf) in depth-first order."""
    stack, next_id = [(0, np.arange(len(points)))], 1
    while stack:
        node_id, indices = stack.pop()
        split = (
            _find_best_split(points[indices], radius, next_id)
            if len(indices) > leaf_size
            else None
        )
        yield node_id, indices, split
        if split:
            distances = np.bitwise_count(points[indices] ^ split.vantage)
            stack.append((split.inner, indices[distances <= split.bound + radius]))
            stack.append((split.inner + 1, indices[distances > split.bound]))
            next_id += 2


def _find_best_split(points: np.ndarray, radius: int, inner_id: int) -> Split | None:
    """Return the split that minimizes pairwise comparisons, or None if the points are too close to split usefully."""
    vantages = points[:: max(1, len(points) // VANTAGE_CANDIDATES)]
    sample = points[:: max(1, len(points) // SPLIT_SAMPLE_SIZE)]
    counts = [
        np.bincount(row, minlength=FINGERPRINT_BITS + 1 + radius)
        for row in np.bitwise_count(vantages[:, None] ^ sample)
    ]
    distance_cdf = np.cumsum(counts, axis=1) / len(sample)
    costs = (
        distance_cdf[:, radius:] ** 2
        + (1 - distance_cdf[:, : FINGERPRINT_BITS + 1]) ** 2
    )
    best_index, bound = np.unravel_index(costs.argmin(), costs.shape)
    return (
        Split(vantages[best_index], int(bound), inner_id)
        if costs[best_index, bound] <= 1 - MIN_SPLIT_GAIN
        else None
    )
