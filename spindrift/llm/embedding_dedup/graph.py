"""Flat proximity graph for one shard of unit vectors, based on Vamana (Subramanya et al., 2019)."""

import numpy as np

from spindrift.llm.common.arrays import get_run_offsets
from spindrift.llm.embedding_dedup.geometry import (
    fit_centroids,
    iter_chunk_slices,
    find_nearest_centroids,
    pair_dot_products,
)

_MEDOIDS = 8
_NEAR_CANDIDATES_PER_EDGE = 3


def robust_prune(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to `degree` neighbours for each point, padding unused slots with -1.

    Each round selects the nearest candidate and prunes all candidates that are alpha times closer
    to it than to the point. The rest lie in other directions, which also yields long-range edges.
    """
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = np.maximum(1 - points @ points.T, 0)
    np.fill_diagonal(distances, 0)
    rows = np.arange(len(points))
    candidates = _select_candidates(distances, degree)
    candidate_dists = np.take_along_axis(distances, candidates, axis=1)
    candidate_dists[candidates == rows[:, None]] = np.inf
    neighbours = np.full((len(points), degree), -1)
    for slot in range(degree):
        best = candidate_dists.argmin(axis=1)
        selected = candidates[rows, best]
        neighbours[:, slot] = np.where(
            candidate_dists[rows, best] < np.inf, selected, -1
        )
        dists_to_selected = distances.take(selected[:, None] * len(points) + candidates)
        np.putmask(
            candidate_dists, alpha**2 * dists_to_selected <= candidate_dists, np.inf
        )
    return neighbours


def _select_candidates(distances: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's nearest neighbours plus a strided shard sample for long-range edges."""
    num_points = len(distances)
    k = min(_NEAR_CANDIDATES_PER_EDGE * degree + 1, num_points)
    candidates = np.empty((num_points, k + degree), np.int64)
    for chunk in iter_chunk_slices(num_points, num_points):
        candidates[chunk, :k] = np.argpartition(distances[chunk], k - 1, axis=1)[:, :k]
    strides = np.arange(1, degree + 1) * num_points // (degree + 1)
    candidates[:, k:] = (np.arange(num_points)[:, None] + strides) % num_points
    return candidates


def find_medoids(points: np.ndarray, max_cosine: float) -> np.ndarray:
    """Find the points nearest to a few cluster centroids, for use as search entry points."""
    return np.unique(
        find_nearest_centroids(fit_centroids(points, _MEDOIDS, max_cosine), points, 1)
    )


class FlatGraph:
    """An undirected graph stored as a bit-packed adjacency matrix."""

    def __init__(
        self,
        points: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        entry_points: np.ndarray,
    ):
        self._points, self._entries = points, entry_points
        self._width = -(-len(points) // 64) * 64
        adjacency = np.zeros((len(points), self._width), bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        self._adjacent = _pack_bits(adjacency)

    def range_search(
        self,
        queries: np.ndarray,
        min_cosine: float,
        steps: int,
        query_nodes: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, point) index pairs with a cosine similarity of at least min_cosine.

        Runs a best-first search for `steps` iterations, expanding the best unexpanded point each
        time. Every in-range point is also expanded, with no step limit, until no new ones are
        found. The search starts at the medoids and, if given, the query's node in query_nodes.
        """
        matches = []
        for chunk in iter_chunk_slices(len(queries), 16 * self._width):
            entry_mask = np.zeros((len(queries[chunk]), self._width), bool)
            entry_mask[:, self._entries] = True
            if query_nodes is not None:
                entry_mask[np.arange(len(entry_mask)), query_nodes[chunk]] = True
            rows, nodes = self._walk(
                queries[chunk], _pack_bits(entry_mask), min_cosine, steps
            )
            matches.append((rows + chunk.start, nodes))
        return tuple(map(np.concatenate, zip(*matches)))

    def _walk(
        self, queries: np.ndarray, frontier: np.ndarray, min_cosine: float, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        all_rows = np.arange(len(queries))
        visited = frontier.copy()
        matches = []
        candidate_scores = np.full(
            (len(queries), len(self._points)), -np.inf, queries.dtype
        )
        while steps > 0 or frontier.any():
            flat_indices = np.flatnonzero(
                np.unpackbits(frontier.view(np.uint8)).view(bool)
            )
            rows, nodes = np.divmod(flat_indices, self._width)
            cosines = pair_dot_products(queries, rows, self._points, nodes)
            in_range = cosines >= min_cosine
            candidate_scores[rows, nodes] = np.where(in_range, -np.inf, cosines)
            rows, nodes = rows[in_range], nodes[in_range]
            matches.append((rows, nodes))

            neighbours = np.zeros_like(visited)
            run_starts = get_run_offsets(rows)[:-1]
            neighbours[rows[run_starts]] = np.bitwise_or.reduceat(
                self._adjacent[nodes], run_starts
            )
            if steps > 0:
                best = candidate_scores.argmax(axis=1)
                candidate_scores[all_rows, best] = -np.inf
                neighbours |= self._adjacent[best]
            frontier, steps = neighbours & ~visited, steps - 1
            visited |= frontier
        return tuple(map(np.concatenate, zip(*matches)))


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, axis=1).view(np.uint64)
