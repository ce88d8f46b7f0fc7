"""Ball tree for batched inner product search over the vectors of one shard.

For a query q, scores within a ball are at most q.centre + |q| * radius (Ram and Gray, 2012).
"""

import heapq
from dataclasses import dataclass

import numpy as np

from spindrift.llm.common.arrays import get_positions_in_runs

NO_ID = np.iinfo(np.int64).max
# Relative padding on each radius, so rounding error never makes an upper bound too low.
_TOLERANCE = 1e-9


class TopKAccumulator:
    """Track the running top-k (score, id) pairs per query, breaking ties by smaller id.

    All slots are initialized to the threshold: the kth best result found in other shards.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.k = k
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self._floor = threshold_scores[:, None], threshold_ids[:, None]

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates, given as three parallel arrays, into the top k."""
        unique_queries = np.unique(query_indices)
        query_indices = np.concatenate([unique_queries.repeat(self.k), query_indices])
        scores = np.concatenate([self.scores[unique_queries].ravel(), scores])
        ids = np.concatenate([self.ids[unique_queries].ravel(), ids])
        order = np.lexsort([ids, -scores, query_indices])
        top_indices = order[
            get_positions_in_runs(query_indices[order]) < self.k
        ].reshape(-1, self.k)
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, scores and ids of entries that rank above the threshold."""
        is_new = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        return np.nonzero(is_new)[0], self.scores[is_new], self.ids[is_new]


@dataclass(frozen=True, eq=False)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["_Ball", ...]


class BallTree:
    """Ball tree that scores integer vectors exactly and all others in double precision."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int = 256):
        self._vectors = vectors
        self._ids = ids
        self._leaf_rows = leaf_size
        self._points = vectors.astype(float)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._ball(np.arange(len(vectors)))
        self.scored_pairs = 0

    def _ball(self, rows: np.ndarray) -> _Ball:
        """Build a subtree by recursive median splits along the axis between two distant points."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * self._longest
        if len(rows) <= self._leaf_rows:
            return _Ball(rows, centre, radius, ())
        offsets = points - points[distances.argmax()]
        order = np.argsort(
            offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()], kind="stable"
        )
        return _Ball(
            rows, centre, radius, tuple(map(self._ball, np.array_split(rows[order], 2)))
        )

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKAccumulator,
        exclude_ids: np.ndarray | None,
    ) -> None:
        """Search best-first, pruning a node for queries whose kth score exceeds its upper bound."""
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        heap: list[tuple] = []

        def enqueue(node: _Ball, active_queries: np.ndarray) -> None:
            bounds = (
                points[active_queries] @ node.centre
                + norms[active_queries] * node.radius
            )
            heapq.heappush(
                heap, (-bounds.max(), node.rows[0], node, active_queries, bounds)
            )

        enqueue(self._root, np.arange(len(queries)))
        # Doubles multiply much faster than integers, and are exact for sums below 2**53.
        fits_double = norms.max() * self._longest < 2.0**52
        left, right = (
            (points, self._points) if fits_double else (queries, self._vectors)
        )
        while heap:
            _, _, node, active_queries, bounds = heapq.heappop(heap)
            active_queries = active_queries[bounds >= top_k.scores[active_queries, -1]]
            if not len(active_queries):
                continue
            for child in node.halves:
                enqueue(child, active_queries)
            if not node.halves:
                scores = (left[active_queries] @ right[node.rows].T).astype(
                    queries.dtype, copy=False
                )
                self._offer_leaf(
                    top_k, active_queries, scores, self._ids[node.rows], exclude_ids
                )

    def _offer_leaf(
        self,
        top_k: TopKAccumulator,
        active_queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        exclude_ids: np.ndarray | None,
    ) -> None:
        self.scored_pairs += scores.size
        rows, columns = np.nonzero(scores >= top_k.scores[active_queries, -1:])
        query_indices = active_queries[rows]
        scores = scores[rows, columns]
        ids = ids[columns]
        is_better = (scores > top_k.scores[query_indices, -1]) | (
            ids < top_k.ids[query_indices, -1]
        )
        if exclude_ids is not None:
            is_better &= ids != exclude_ids[query_indices]
        top_k.offer(query_indices[is_better], scores[is_better], ids[is_better])
