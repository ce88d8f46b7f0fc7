"""Cosine similarity and clustering for matrices of non-zero row vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spindrift.llm.common.vectors import to_matrix

_KMEANS_ITERATIONS = 8
# Large matrix products are computed in chunks of this many elements.
_CHUNK_CELLS = 2_000_000


def iter_chunk_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split rows into chunks that bound the size of intermediate matrices."""
    chunk_size = max(1, _CHUNK_CELLS // max(1, cells_per_row))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squares in range without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise each row to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def to_unit_vectors(
    table: pa.Table | pa.RecordBatch, dim: int, dtype: type = np.float32
) -> np.ndarray:
    """Return the L2-normalised embeddings. Single precision is enough for candidate search."""
    return l2_normalise(to_matrix(table["embedding"], dim, float)).astype(
        dtype, copy=False
    )


def pair_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows."""
    products = np.empty(len(left_rows), left.dtype)
    for chunk in iter_chunk_slices(len(left_rows), 8 * left.shape[1]):
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *pairs)
    return products


def pair_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each given pair of rows, in the input precision."""
    vectors = rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    return pair_dot_products(vectors, left, vectors, right) / (
        norms[left] * norms[right]
    )


def cross_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute pair_cosines for the given rows of two matrices, in double precision."""
    left_unique, left_inverse = np.unique(left_rows, return_inverse=True)
    right_unique, right_inverse = np.unique(right_rows, return_inverse=True)
    vectors = np.concatenate([left[left_unique], right[right_unique]], dtype=float)
    return pair_cosines(vectors, left_inverse, len(left_unique) + right_inverse)


def iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs whose unit vectors reach min_cosine, within rounding error."""
    threshold = min_cosine - (left.shape[1] + 2) * float(np.finfo(left.dtype).eps)
    for chunk in iter_chunk_slices(len(left), len(right)):
        rows, cols = np.divmod(
            np.flatnonzero(left[chunk] @ right.T >= threshold), len(right)
        )
        yield rows + chunk.start, cols


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the k nearest centroids for each unit vector, in arbitrary order."""
    nearest = np.empty((len(points), k), np.int64)
    for chunk in iter_chunk_slices(len(points), len(centroids)):
        nearest[chunk] = np.argpartition(points[chunk] @ centroids.T, -k, axis=1)[
            :, -k:
        ]
    return nearest


def fit_centroids(points: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit up to k centroids with spherical k-means. Expects unit vectors in random order.

    If two centroids have a cosine similarity of at least max_cosine, the later one is dropped.
    Otherwise a large group of near-duplicates would attract many centroids and be split across them.
    """
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = l2_normalise(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        duplicate_masks = [
            np.tril(centroids[chunk] @ centroids.T >= max_cosine, chunk.start - 1).any(
                axis=1
            )
            for chunk in iter_chunk_slices(len(centroids), len(centroids))
        ]
        centroids = centroids[~np.concatenate(duplicate_masks)]
    return centroids
