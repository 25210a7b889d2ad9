"""Partition a low-dimensional space into cells with equal point counts, and find the cells near a point."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class KDTree(NamedTuple):
    """A complete k-d tree with nodes numbered from 1.

    Node n routes a point to child 2n + 1 if it is at or above the split value, and to child 2n otherwise.
    """

    axes: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KDTree:
        """Build a tree of the given depth, splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(1 << depth, np.intp)
        splits = np.zeros(1 << depth, points.dtype)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.sort(node_points[:, axes[node]])[
                    len(node_points) // 2
                ]
            is_right = node_points[:, axes[node]] >= splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, splits)

    @property
    def depth(self) -> int:
        return len(self.axes).bit_length() - 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] >= self.splits[node]
            )
        return node

    def near(
        self, points: np.ndarray, squared_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for all cells within the radius of each point, including its own."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.intp)
        sq_dists = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axes[node]
            split_offset = points[point_idx, axis] - self.splits[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point_idx)), axis] = split_offset**2
            visit_far = far_sq_dists.sum(axis=1) <= squared_radius
            near_child = 2 * node + (split_offset >= 0)
            point_idx = np.concatenate([point_idx, point_idx[visit_far]])
            node = np.concatenate([near_child, near_child[visit_far] ^ 1])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[visit_far]])
        return point_idx, node
