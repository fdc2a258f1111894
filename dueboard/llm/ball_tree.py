"""Exact top-k inner-product search within a shard, using branch and bound on a ball tree.

See Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (KDD 2012). For a query q, the
score of any point in a ball with centre c and radius r is at most <q, c> + r |q|. Each query visits
the child with the higher bound first and prunes nodes whose bound is below its current kth score.
Queries that follow the same path are batched so that scoring uses matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

_LEAF_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """A ball tree node. Leaves have no ``children``, and only leaves have ``rows``."""

    centre: np.ndarray
    radius: float
    children: tuple
    rows: np.ndarray | None


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> BallNode:
    """Build a ball tree by recursive median splits along the axis between two distant points."""
    rows = np.arange(len(points)) if rows is None else rows
    offsets = points[rows].astype(np.float64)
    centre = offsets.mean(axis=0)
    offsets -= centre
    distances = _norms(offsets)
    # Pad the radius so that rounding error never prunes a point that ties with the kth score.
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= _LEAF_SIZE:
        return BallNode(centre, radius, (), rows)
    pivot_a = offsets[distances.argmax()]
    pivot_b = offsets[_norms(offsets - pivot_a).argmax()]
    halves = np.array_split(rows[np.argsort(offsets @ (pivot_a - pivot_b))], 2)
    return BallNode(
        centre, radius, tuple(build_tree(points, half) for half in halves), None
    )


class TopK:
    """Tracks the top ``k`` points per query, ordered by descending score, then ascending ID.

    Points that have the query's own ID or score below its entry in ``min_scores`` are excluded.
    Empty slots hold ``NO_SCORE``. ``scored`` counts the inner products computed.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0
        self._query_ids = query_ids
        self._queries = queries.astype(np.float64)
        self._lengths = _norms(self._queries)
        self._floors = min_scores.copy()

    def search(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Search ``points`` and merge the best matches into the current top-k results."""
        root = build_tree(points)
        max_abs_score = self._lengths.max() * (
            np.linalg.norm(root.centre) + root.radius
        )
        exact_points = points.astype(np.float64 if max_abs_score < 2**53 else np.int64)
        query_idx = np.arange(len(self._queries))
        self._visit(root, query_idx, self._bounds(root, query_idx), ids, exact_points)

    def _bounds(self, node: BallNode, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._queries[query_idx] @ node.centre
            + node.radius * self._lengths[query_idx]
        )

    def _visit(
        self,
        node: BallNode,
        query_idx: np.ndarray,
        upper_bounds: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
    ) -> None:
        query_idx = query_idx[upper_bounds >= self._floors[query_idx]]
        if not len(query_idx):
            return
        if not node.children:
            self._scan(query_idx, ids[node.rows], points[node.rows])
            return
        left, right = node.children
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_idx[left_first], left_bounds[left_first], ids, points)
        self._visit(right, query_idx, right_bounds, ids, points)
        self._visit(left, query_idx[~left_first], left_bounds[~left_first], ids, points)

    def _scan(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        scores = self._queries[query_idx].astype(points.dtype, copy=False) @ points.T
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self._floors[query_idx, None])
        not_self = ids[columns] != self._query_ids[query_idx[rows]]
        rows, columns = rows[not_self], columns[not_self]

        updated_idx = np.unique(query_idx[rows])
        k = self.scores.shape[1]
        all_query_idx = np.append(np.repeat(updated_idx, k), query_idx[rows])
        all_scores = np.append(
            self.scores[updated_idx], scores[rows, columns].astype(np.int64)
        )
        all_ids = np.append(self.ids[updated_idx], ids[columns])
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_idx = order[
            all_query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            all_scores[top_idx],
            all_ids[top_idx],
        )
        self._floors[updated_idx] = np.maximum(
            self._floors[updated_idx], self.scores[updated_idx, -1]
        )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
