"""A balanced kd-tree for low-dimensional points, stored in flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_LEAF_SIZE = 64


class KdTree:
    """A kd-tree of ``depth`` levels that splits each node at the median of its highest-variance axis.

    The leaves' bounding boxes cover the entire space, so unseen points also map to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._levels = []
        self._low = np.full((1, points.shape[1]), -np.inf)
        self._high = -self._low
        node_points = [points]
        for _ in range(depth):
            axes = np.array(
                [
                    subset.var(axis=0).argmax() if len(subset) else 0
                    for subset in node_points
                ]
            )
            nodes = np.arange(len(node_points))
            medians = [
                np.median(p[:, a]) if len(p) else 0.0 for p, a in zip(node_points, axes)
            ]
            splits = np.clip(medians, self._low[nodes, axes], self._high[nodes, axes])
            self._levels.append((axes, splits))
            self._low, self._high = self._low.repeat(2, axis=0), self._high.repeat(
                2, axis=0
            )
            self._high[2 * nodes, axes] = self._low[2 * nodes + 1, axes] = splits
            node_points = [
                subset[(subset[:, axis] >= split) == is_right]
                for subset, axis, split in zip(node_points, axes, splits)
                for is_right in (False, True)
            ]

    @staticmethod
    def depth_for(num_points: int, leaf_size: int) -> int:
        """Return the depth needed to split ``num_points`` into leaves of at most ``leaf_size``."""
        return (max(num_points - 1, 0) // leaf_size).bit_length()

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, splits in self._levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= splits[nodes]
            )
        return nodes

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from ``point`` to each leaf's bounding box."""
        deltas = np.maximum(0, np.maximum(self._low - point, point - self._high))
        return np.einsum("ij,ij->i", deltas, deltas)


class PointIndex:
    """A kd-tree index for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray):
        depth = KdTree.depth_for(len(points), _LEAF_SIZE)
        self._points = points
        self._tree = KdTree(points, depth)
        leaves = self._tree.leaves_of(points)
        end_offsets = np.cumsum(np.bincount(leaves, minlength=2**depth))
        self._members = np.split(np.argsort(leaves, kind="stable"), end_offsets[:-1])

    def nearest_first(
        self, point: np.ndarray, max_sq_dist: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield point indices by ascending distance from ``point``, in batches of growing size.

        ``max_sq_dist`` returns the squared search radius, which may shrink between batches. A leaf
        is visited only if it is within that radius, and a point is yielded only once no unvisited
        leaf could contain a nearer one.
        """
        lower_bounds = self._tree.leaf_distances(point)
        unvisited = np.argsort(lower_bounds)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        leaves_per_step, batch_size = 1, _LEAF_SIZE
        while len(
            unvisited := unvisited[lower_bounds[unvisited] <= max_sq_dist()]
        ) or len(pending):
            current_leaves, unvisited = (
                unvisited[:leaves_per_step],
                unvisited[leaves_per_step:],
            )
            leaves_per_step *= 4
            candidates = np.concatenate(
                [pending[:0], *[self._members[leaf] for leaf in current_leaves]]
            )
            deltas = self._points[candidates] - point
            pending = np.concatenate([pending, candidates])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            in_radius = np.flatnonzero(distances <= max_sq_dist())
            order = in_radius[np.argsort(distances[in_radius])]
            pending = pending[order]
            distances = distances[order]
            frontier = lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            while num_ready := min(
                batch_size,
                np.searchsorted(distances, min(frontier, max_sq_dist()), "right"),
            ):
                yield pending[:num_ready]
                pending = pending[num_ready:]
                distances = distances[num_ready:]
                batch_size = 2 * batch_size
