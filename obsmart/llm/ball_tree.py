"""Exact maximum-inner-product search in a ball tree (Ram and Gray, KDD 2012).

A query's score against any vector in a ball is at most `query . centre + radius * |query|`. Queries
traverse the tree as a batch in best-first order, and each query prunes the nodes whose upper bound is
below its current kth best score.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from obsmart.llm.arrays import positions_in_row, run_offsets

NO_SCORE = np.iinfo(np.int64).min
# Keeps upper bounds valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """A ball tree over integer vectors, ordered so that each node covers a contiguous range.

    Nodes are numbered from 1, and node n has children 2n and 2n + 1.
    """

    ids: np.ndarray
    vectors: np.ndarray
    ranges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
    """Build a ball tree by bisecting each node along the line between two distant vectors, down to `leaf_size`."""
    num_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
    ranges = np.zeros((2 * num_leaves, 2), np.int64)
    centres = np.zeros((2 * num_leaves, vectors.shape[1]))
    radii = np.zeros(2 * num_leaves)
    order, ranges[1] = np.argsort(ids), (0, len(ids))
    for node in range(1, 2 * num_leaves):
        start, end = ranges[node]
        node_vectors = vectors[order[start:end]]
        centres[node] = node_vectors.mean(axis=0)
        distances = np.linalg.norm(node_vectors - centres[node], axis=1)
        radii[node] = (
            distances.max() * (1 + _ROUNDING_TOLERANCE)
            + np.linalg.norm(centres[node]) * _ROUNDING_TOLERANCE
        )
        if node < num_leaves:
            pivot_a = node_vectors[distances.argmax()]
            pivot_b = node_vectors[
                np.linalg.norm(node_vectors - pivot_a, axis=1).argmax()
            ]
            order[start:end] = order[start:end][
                np.argsort(node_vectors @ (pivot_b - pivot_a), kind="stable")
            ]
            middle = (start + end) // 2
            ranges[2 * node], ranges[2 * node + 1] = (start, middle), (middle, end)
    min_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
    return BallTree(
        ids[order], vectors[order].astype(min_dtype), ranges, centres, radii
    )


def search_top_k(
    tree: BallTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top `k` vectors that meet its minimum score, excluding self-matches.

    Returns arrays of query id, vector id and score. Ties are broken in favour of the smaller id.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    # float64 multiplication is fastest, and is exact as long as every partial sum stays below 2^53.
    max_score = query_norms.max() * (np.linalg.norm(tree.centres[1]) + tree.radii[1])
    score_dtype = np.float64 if max_score < 2.0**53 else np.int64
    top_k = _TopKAccumulator(min_scores, k)

    def make_heap_entry(node: int, active_idx: np.ndarray) -> tuple:
        bounds = (
            queries[active_idx] @ tree.centres[node]
            + tree.radii[node] * query_norms[active_idx]
        )
        return -bounds.max(), node, active_idx, bounds

    frontier = [make_heap_entry(1, np.arange(len(queries)))]
    while frontier:
        _, node, active_idx, bounds = heapq.heappop(frontier)
        active_idx = active_idx[bounds >= top_k.floors[active_idx]]
        if not len(active_idx):
            continue
        if 2 * node < len(tree.radii):
            heapq.heappush(frontier, make_heap_entry(2 * node, active_idx))
            heapq.heappush(frontier, make_heap_entry(2 * node + 1, active_idx))
            continue
        leaf = slice(*tree.ranges[node])
        scores = (
            queries[active_idx].astype(score_dtype, copy=False)
            @ tree.vectors[leaf].T.astype(score_dtype)
        ).astype(np.int64)
        is_candidate = (scores >= top_k.floors[active_idx, None]) & (
            query_ids[active_idx, None] != tree.ids[leaf]
        )
        query_idx, vector_idx = np.nonzero(is_candidate)
        top_k.offer(
            active_idx[query_idx],
            tree.ids[leaf][vector_idx],
            scores[query_idx, vector_idx],
        )

    query_idx, rank = np.nonzero(top_k.scores != NO_SCORE)
    return (
        query_ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    )


class _TopKAccumulator:
    """Track each query's current top k vectors and the minimum score a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        ids = np.append(self.ids[updated_idx], ids)
        scores = np.append(self.scores[updated_idx], scores)
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            positions_in_row(np.diff(run_offsets(query_idx[order]))) < k
        ].reshape(-1, k)
        self.ids[updated_idx], self.scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.floors[updated_idx] = np.maximum(
            self.floors[updated_idx], self.scores[updated_idx, -1]
        )
