"""Blockwise distance computations used by the nearest-neighbor search tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DISTANCES_PER_CHUNK = 1 << 22


def iter_chunk_slices(num_points: int, num_cells: int) -> Iterator[slice]:
    """Yield slices of points sized to bound the memory of the point-to-centroid distance matrix."""
    chunk_size = max(1, _DISTANCES_PER_CHUNK // num_cells)
    return (
        slice(start, start + chunk_size) for start in range(0, num_points, chunk_size)
    )


def to_numpy_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances as a (point, target) matrix."""
    return (
        np.square(points).sum(1)[:, None]
        + np.square(targets).sum(1)
        - 2 * points @ targets.T
    )


def boundary_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's distance to the hyperplane between its Voronoi cell and every cell."""
    sq_dists = squared_distances(points, centroids)
    assigned_cells, inverse_idx = np.unique(
        sq_dists.argmin(axis=1), return_inverse=True
    )
    centroid_dists = np.sqrt(
        np.maximum(squared_distances(centroids[assigned_cells], centroids), 1e-30)
    )
    return (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
        2 * centroid_dists[inverse_idx]
    )


def find_nearest_in_block(queries: pa.Table, targets: pa.Table, count: int) -> pa.Table:
    """Return ``(acct, match, distance)`` for the ``count`` nearest targets of each query point."""
    query_idx = target_idx = np.empty(0, np.intp)
    distances = np.empty(0)
    if len(queries) and len(targets):
        query_points = to_numpy_matrix(queries["point"])
        target_points = to_numpy_matrix(targets["point"])
        count = min(count, len(target_points))
        target_idx = (
            squared_distances(query_points, target_points)
            .argpartition(count - 1)[:, :count]
            .ravel()
        )
        query_idx = np.repeat(np.arange(len(query_points)), count)
        distances = np.linalg.norm(
            query_points[query_idx] - target_points[target_idx], axis=1
        )
    pairs = {
        "acct": queries["acct"].take(query_idx),
        "match": targets["acct"].take(target_idx),
    }
    return pa.table(pairs | {"distance": distances})
