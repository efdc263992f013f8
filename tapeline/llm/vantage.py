"""A vantage-point tree over 64-bit fingerprints using Hamming distance, vectorised level by level.

Each node has a vantage point and a radius. Points within the radius go to the left child and the rest to the right.
By the triangle inequality, if a query is at distance d from the vantage point, any point within `max_distance` of
the query is between d - max_distance and d + max_distance from it, so subtrees outside that range can be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tapeline.llm.tasks import bounded_slices, lengths_to_offsets, run_indices

# Limit on the number of branches or comparisons held in memory at once.
_WORK_ITEMS = 1 << 18

_LEAF_POINTS = 8
_DISTANCES = 65
_VANTAGE_TRIES = 3


def hamming(fingerprints: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((fingerprints ^ other).view(np.uint64)).astype(np.int16)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: the root is node 1, and node n has children 2n and 2n + 1."""

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build a tree that partitions the points roughly evenly across 2 ** `depth` leaves."""
        vantages = np.zeros(1 << depth, np.int64)
        radii = np.zeros(1 << depth, np.int16)
        rng = np.random.default_rng(0)
        nodes = np.zeros(len(points), np.int64)
        for width in (1 << level for level in range(depth if len(points) else 0)):
            level = slice(width, 2 * width)
            min_imbalance = np.full(width, np.inf)
            for _ in range(_VANTAGE_TRIES):
                order = rng.permutation(len(points))
                candidates = np.zeros(width, np.int64)
                candidates[nodes[order]] = points[order]
                bins = nodes * _DISTANCES + hamming(points, candidates[nodes])
                cum_counts = (
                    np.bincount(bins, minlength=width * _DISTANCES)
                    .reshape(width, _DISTANCES)
                    .cumsum(axis=1)
                )
                imbalance = np.abs(2 * cum_counts - cum_counts[:, -1:])
                better = imbalance.min(axis=1) < min_imbalance
                min_imbalance[better] = imbalance.min(axis=1)[better]
                vantages[level][better], radii[level][better] = (
                    candidates[better],
                    imbalance.argmin(axis=1)[better],
                )
            nodes = 2 * nodes + (
                hamming(points, vantages[level][nodes]) > radii[level][nodes]
            )
        return cls(vantages, radii)

    @property
    def leaves(self) -> int:
        return len(self.radii)

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point is assigned to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                hamming(points, self.vantages[nodes]) > self.radii[nodes]
            )
        return nodes - self.leaves

    def reached_leaves(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, leaf) indices for leaves that may hold a point within `max_distance`."""
        stack = [(np.arange(len(queries)), np.ones(len(queries), np.int64))]
        while stack:
            query_indices, nodes = stack.pop()
            if len(nodes) > _WORK_ITEMS:
                stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
            elif len(nodes) == 0 or nodes[0] >= self.leaves:
                yield query_indices, nodes - self.leaves
            else:
                margin = (
                    hamming(queries[query_indices], self.vantages[nodes])
                    - self.radii[nodes]
                )
                visit_inner = margin <= max_distance
                visit_outer = margin > -max_distance
                children = np.concatenate(
                    [2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1]
                )
                stack.append(
                    (
                        np.concatenate(
                            [query_indices[visit_inner], query_indices[visit_outer]]
                        ),
                        children,
                    )
                )


class VantageIndex:
    """An index for exact radius searches that fits a tree to its points and groups them by leaf."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._tree = VantageTree.fit(
            points, (len(points) // (2 * _LEAF_POINTS)).bit_length()
        )
        leaves = self._tree.home_leaves(points)
        self._by_leaf = np.argsort(leaves, kind="stable")
        self._leaf_points = points[self._by_leaf]
        self._leaf_sizes = np.bincount(leaves, minlength=self._tree.leaves)
        self._leaf_starts = lengths_to_offsets(self._leaf_sizes)

    def pairs(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, point) indices for all pairs that differ in at most `max_distance` bits."""
        for query_indices, leaves in self._tree.reached_leaves(queries, max_distance):
            sizes = self._leaf_sizes[leaves]
            for batch in bounded_slices(sizes, _WORK_ITEMS):
                left = np.repeat(query_indices[batch], sizes[batch])
                right = run_indices(self._leaf_starts[leaves[batch]], sizes[batch])
                is_match = (
                    hamming(queries[left], self._leaf_points[right]) <= max_distance
                )
                yield left[is_match], self._by_leaf[right[is_match]]
