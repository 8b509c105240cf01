"""Exact inner product search with a geometric near-neighbour access tree (GNAT; Brin, 1995).

Vectors are augmented with one extra dimension so that they all have the same norm ``M``. The
distance from a query ``q`` to a vector with inner product ``s`` is then
``sqrt(|q|^2 + M^2 - 2 s)``, so a score window corresponds to an annulus around the query.

Each node assigns its vectors to the nearest of several split points. Each split point stores the
range of its distances to every sibling's subtree, and a subtree is pruned if, by the triangle
inequality, one of these ranges cannot intersect the annulus. Leaves are scored with exact integer
results, and the outer radius shrinks as matches are found.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1
_NO_SCORE = LOWEST_SCORE - 1
# Integer dot products below this bound are exact in double precision.
_EXACT_IN_DOUBLES = 2.0**52
# Distances have rounding error, so annuli are widened by this fraction of the vector norms.
_PRUNING_MARGIN = 1e-4


class RangeQueries(NamedTuple):
    """A batch of score windows, each a ``query`` index with bounds ``lowest`` and ``highest``."""

    query: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class _Node(NamedTuple):
    """Distances from split ``i`` to child ``j`` range from ``nearest[i, j]`` to ``farthest[i, j]``."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    children: list[_Node | np.ndarray]


class GnatTree:
    """A GNAT index over the rows of an integer matrix. Each leaf is a sorted array of row indices."""

    def __init__(
        self, vectors: np.ndarray, degree: int = 8, leaf_size: int = 512
    ) -> None:
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        squared_norms = np.einsum("ij,ij->i", self.points, self.points)
        self.length = np.sqrt(squared_norms.max(initial=0))
        self._lift = np.sqrt(squared_norms.max(initial=0) - squared_norms)
        self._degree = degree
        self._leaf_size = max(leaf_size, degree)
        self.root = self._build(np.arange(len(vectors)))

    def search(
        self,
        queries: np.ndarray,
        windows: RangeQueries,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, row index and score of the top ``k`` matches in each window.

        ``pair_filter(query_indices, row_indices)`` returns a mask of the eligible pairs. Ties are
        broken by the lower row index.
        """
        search = _BatchSearch(self, queries, windows, k, pair_filter)
        search.visit(self.root, np.flatnonzero(windows.lowest <= windows.highest))
        window_indices, ranks = np.nonzero(search.scores > _NO_SCORE)
        return (
            window_indices,
            search.rows[window_indices, ranks],
            search.scores[window_indices, ranks],
        )

    def _build(self, rows: np.ndarray) -> _Node | np.ndarray:
        if len(rows) <= self._leaf_size:
            return rows
        points = self.points[rows]
        extra_dim = self._lift[rows]
        splits, distances = [], []
        for _ in range(self._degree):
            splits.append(split := np.min(distances, axis=0).argmax() if splits else 0)
            products = points @ points[split] + extra_dim * extra_dim[split]
            distances.append(np.sqrt(np.maximum(2 * (self.length**2 - products), 0)))
        distances = np.array(distances)
        assignments = distances.argmin(axis=0)
        if np.bincount(assignments).max() > len(rows) * 7 // 8:
            # Duplicate and equidistant vectors all go to one child, so rebalance evenly.
            # The distance ranges are valid for any assignment.
            assignments[np.argsort(distances[0])] = (
                np.arange(len(rows)) * self._degree // len(rows)
            )
        child_ids = np.unique(assignments)
        child_distances = [
            distances[child_ids][:, assignments == child_id] for child_id in child_ids
        ]
        return _Node(
            rows[splits][child_ids],
            np.stack([dists.min(axis=1) for dists in child_distances], axis=1),
            np.stack([dists.max(axis=1) for dists in child_distances], axis=1),
            [self._build(rows[assignments == child_id]) for child_id in child_ids],
        )


class _BatchSearch:
    """Traversal state for a batch of windows, with the top-k ``scores`` and ``rows`` so far."""

    def __init__(
        self,
        tree: GnatTree,
        queries: np.ndarray,
        windows: RangeQueries,
        k: int,
        pair_filter: Callable,
    ) -> None:
        self._tree = tree
        self._windows = windows
        self._admits = pair_filter
        self._queries = queries
        self._points = queries.astype(np.float64)
        query_norms = np.linalg.norm(self._points, axis=1)[windows.query]
        self._in_doubles = query_norms.max(initial=0) * tree.length < _EXACT_IN_DOUBLES
        self._squares = query_norms**2 + tree.length**2
        self._slack = _PRUNING_MARGIN * (query_norms + tree.length)
        self.scores = np.full((len(windows.query), k), _NO_SCORE)
        self.rows = np.zeros_like(self.scores)

    def visit(self, node: _Node | np.ndarray, active: np.ndarray) -> None:
        """Search a subtree for the ``active`` windows, each visiting its most promising child first."""
        if not len(active):
            return
        if not isinstance(node, _Node):
            return self._score_leaf(node, active)
        products = (
            self._tree.points[node.splits] @ self._points[self._windows.query[active]].T
        )
        split_distances = self._distance(products, active)
        distances = split_distances[:, None]
        nearest = node.nearest[..., None]
        farthest = node.farthest[..., None]
        lower_bounds = (
            np.maximum(nearest - distances, distances - farthest).max(axis=0)
            - self._slack[active]
        )
        upper_bounds = (distances + farthest).min(axis=0) + self._slack[active]
        inner_radius = self._distance(self._windows.highest[active], active)
        best_child = np.abs(split_distances - inner_radius).argmin(axis=0)
        for is_first_pass in (True, False):
            for child_id, child in enumerate(node.children):
                outer_radius = self._distance(self._needed(active), active)
                intersects = (lower_bounds[child_id] <= outer_radius) & (
                    upper_bounds[child_id] >= inner_radius
                )
                self.visit(
                    child,
                    active[intersects & ((best_child == child_id) == is_first_pass)],
                )

    def _distance(self, scores: np.ndarray, active: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[active] - 2.0 * scores, 0))

    def _needed(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self._windows.lowest[active], self.scores[active, -1])

    def _score_leaf(self, rows: np.ndarray, active: np.ndarray) -> None:
        query_indices, inverse = np.unique(
            self._windows.query[active], return_inverse=True
        )
        if self._in_doubles:
            products = (self._points[query_indices] @ self._tree.points[rows].T).astype(
                np.int64
            )
        else:
            products = self._queries[query_indices] @ self._tree.vectors[rows].T
        scores = np.where(self._admits(query_indices, rows), products, _NO_SCORE)[
            inverse
        ]
        in_range = scores >= self._needed(active)[:, None]
        in_range &= scores <= self._windows.highest[active, None]
        has_match = in_range.any(axis=1)
        if has_match.any():
            scores = np.where(in_range[has_match], scores[has_match], _NO_SCORE)
            self._keep_best(active[has_match], scores, rows)

    def _keep_best(
        self, active: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        positions = np.arange(len(active))
        all_scores = [self.scores[active]]
        all_rows = [self.rows[active]]
        for _ in range(k):
            best = scores.argmax(axis=1)
            all_scores.append(scores[positions, best])
            all_rows.append(rows[best])
            scores[positions, best] = _NO_SCORE
        scores = np.column_stack(all_scores)
        rows = np.column_stack(all_rows)
        order = np.lexsort((rows, ~scores))[:, :k]
        self.scores[active] = np.take_along_axis(scores, order, axis=1)
        self.rows[active] = np.take_along_axis(rows, order, axis=1)
