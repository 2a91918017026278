"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 256
NO_ID = np.iinfo(np.int64).max
# Relative tolerance added to the pruning bounds, well above any floating-point rounding error.
_PRUNING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node: the bounding ball of a set of rows, with two children unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


def build_tree(points: np.ndarray, row_indices: np.ndarray) -> Ball:
    """Build a ball tree by recursively halving the rows along the axis between two distant points."""
    node_points = points[row_indices].astype(np.float64)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(row_indices) > LEAF_SIZE:
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        sorted_indices = row_indices[
            np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")
        ]
        children = tuple(
            build_tree(points, half) for half in np.array_split(sorted_indices, 2)
        )
    radius = distances.max() + _PRUNING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    return Ball(row_indices, centre, radius, children)


class TopKSearch:
    """Top-k search for a block of queries, ranked by score with ties broken by smaller id.

    `min_scores` are per-query scores that k points in other shards are known to reach. Result slots
    start as `NO_ID` with that score, so a query's last slot is always its pruning threshold across shards.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._query_ids = query_ids
        self._directions = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)

    def run(self, points: np.ndarray, ids: np.ndarray) -> None:
        """Traverse the tree best-first by upper bound, pruning the queries that a node cannot improve."""
        tiebreaker = count()
        heap = []

        def enqueue(ball: Ball, query_indices: np.ndarray) -> None:
            upper_bounds = (
                self._directions[query_indices] @ ball.centre
                + self._norms[query_indices] * ball.radius
            )
            heapq.heappush(
                heap,
                (
                    -upper_bounds.max(),
                    next(tiebreaker),
                    ball,
                    query_indices,
                    upper_bounds,
                ),
            )

        enqueue(
            build_tree(points, np.arange(len(points))), np.arange(len(self._queries))
        )
        while heap:
            _, _, ball, query_indices, upper_bounds = heapq.heappop(heap)
            query_indices = query_indices[
                upper_bounds >= self.scores[query_indices, -1]
            ]
            if len(query_indices) and ball.children:
                for child in ball.children:
                    enqueue(child, query_indices)
            elif len(query_indices):
                self._offer(
                    query_indices,
                    self._products(query_indices, points[ball.rows], ball),
                    ids[ball.rows],
                )

    def _products(
        self, query_indices: np.ndarray, points: np.ndarray, ball: Ball
    ) -> np.ndarray:
        """Compute inner products, preferring float64: it is much faster, and exact for integer sums below 2**53."""
        max_magnitude = self._norms[query_indices].max() * (
            np.linalg.norm(ball.centre) + ball.radius
        )
        if points.dtype.kind == "f" or max_magnitude < 2**52:
            return (
                self._directions[query_indices] @ points.T.astype(np.float64)
            ).astype(points.dtype)
        exact_products = self._queries[query_indices].astype(object) @ points.T.astype(
            object
        )
        return exact_products.clip(-NO_ID, NO_ID).astype(np.int64)

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if self._query_ids is not None:
            is_better &= ids != self._query_ids[query_indices, None]
        row, column = np.nonzero(is_better)
        improved_queries = query_indices[is_better.any(axis=1)]
        k = self.scores.shape[1]
        all_queries = np.concatenate(
            [np.repeat(improved_queries, k), query_indices[row]]
        )
        all_scores = np.concatenate(
            [self.scores[improved_queries].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate([self.ids[improved_queries].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], improved_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[improved_queries], self.ids[improved_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )
