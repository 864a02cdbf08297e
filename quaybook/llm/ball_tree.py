"""Exact maximum inner-product search in one shard, using branch and bound on a ball tree.

For a query ``q``, ``dot(q, centre) + |q| * radius`` is an upper bound on the score of any point in
a ball (Ram and Gray, 2012). Queries traverse the tree in batches, so each step is a matrix product.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
NO_ID = np.iinfo(np.int64).max
# Widen bounds by this fraction of the maximum possible score to allow for floating-point error.
_BOUND_TOLERANCE = 1e-9


class Ball(NamedTuple):
    """A tree node whose points, indexed by ``members``, lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple["Ball", ...]


def build_ball_tree(
    points: np.ndarray, indices: np.ndarray, leaf_points: int = LEAF_SIZE
) -> Ball:
    """Build a balanced tree, splitting each node along the line between two distant points."""
    node_points = points[indices].astype(float)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(indices) <= leaf_points:
        return Ball(centre, radius, indices, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    sorted_indices = indices[
        np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
    ]
    children = tuple(
        build_ball_tree(points, half, leaf_points)
        for half in np.array_split(sorted_indices, 2)
    )
    return Ball(centre, radius, indices, children)


class TopKSearch:
    """Track the top ``k`` points for each query in a batch.

    ``scores`` and ``ids`` have one row per query, sorted by descending score, then ascending ID.
    They are initialized to the query's floor: the kth result from other shards, which a candidate
    must outrank. ``scored`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._norms = np.linalg.norm(queries.astype(float), axis=1)
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.scored = 0

    def run(
        self, points: np.ndarray, ids: np.ndarray, leaf_points: int = LEAF_SIZE
    ) -> None:
        """Search ``points`` and update the top-k results, excluding self-matches by ID."""
        root = build_ball_tree(points, np.arange(len(points)), leaf_points)
        self._visit(root, np.arange(len(self._queries)), points, ids)

    def _visit(
        self, ball: Ball, active: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> None:
        if not ball.halves:
            self._offer(active, points[ball.members], ids[ball.members])
            return
        queries = self._queries[active]
        norms = self._norms[active]
        bounds = [
            queries @ child.centre + norms * child.radius for child in ball.halves
        ]
        # Each query visits the child with the higher bound first, which may let it prune the other.
        left_first = bounds[0] >= bounds[1]
        for child, visit_mask in ((0, left_first), (1, True), (0, ~left_first)):
            unpruned = active[visit_mask & (bounds[child] >= self.scores[active, -1])]
            if len(unpruned):
                self._visit(ball.halves[child], unpruned, points, ids)

    def _offer(self, active: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        scores = self._queries[active] @ points.T
        k = self.ids.shape[1]
        self.scored += scores.size
        kth_score = self.scores[active, -1]
        kth_id = self.ids[active, -1]
        row, point = np.nonzero(scores >= kth_score[:, None])
        query = active[row]
        score = scores[row, point]
        candidate_id = ids[point]
        is_better = ((score > kth_score[row]) | (candidate_id < kth_id[row])) & (
            candidate_id != self._query_ids[query]
        )

        changed = np.unique(query[is_better])
        query = np.concatenate([np.repeat(changed, k), query[is_better]])
        score = np.concatenate([self.scores[changed].ravel(), score[is_better]])
        candidate_id = np.concatenate(
            [self.ids[changed].ravel(), candidate_id[is_better]]
        )
        order = np.lexsort((candidate_id, -score, query))
        top_k = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = score[top_k], candidate_id[top_k]
