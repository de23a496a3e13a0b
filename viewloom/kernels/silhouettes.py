"""Sums of Euclidean distances from points to clusters, estimated from the moments of small Voronoi cells.

A squared distance is the dot product of the augmented points (|x|^2, -2x, 1) and (1, y, |y|^2). The summed
outer products of a cell's augmented points therefore give the exact mean and variance of the squared
distances from any point to that cell, which determine the mean distance up to third-order terms.
"""

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import as_matrix, to_numpy_array, iter_row_slices

# Number of (point, cell) pairs per block, chosen so the working arrays fit in the CPU cache.
_CACHE_BLOCK_PAIRS = 2**14


def unpack_clustered_points(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``point`` and ``cluster`` columns as NumPy arrays."""
    return as_matrix(batch["point"]), to_numpy_array(batch["cluster"])


def cell_moments(
    points: np.ndarray,
    clusters: np.ndarray,
    pivots: np.ndarray,
    pivot_clusters: np.ndarray,
) -> np.ndarray:
    """Assign each point to the nearest pivot in its cluster and return the moments for each pivot.

    If a pivot appears twice in a row, points exactly equal to it are assigned to the second cell.
    """
    moments = np.zeros((len(pivots), (points.shape[1] + 2) ** 2))
    for cluster in np.unique(clusters):
        members = points[clusters == cluster]
        cells = np.flatnonzero(pivot_clusters == cluster)
        has_duplicate = np.append(
            (np.diff(pivots[cells], axis=0) == 0).all(axis=1), False
        )
        for chunk in iter_row_slices(len(members), max(len(cells), moments.shape[1])):
            nearest = _squared_distances(members[chunk], pivots[cells]).argmin(axis=1)
            nearest += has_duplicate[nearest] & (
                members[chunk] == pivots[cells[nearest]]
            ).all(axis=1)
            order = np.argsort(nearest, kind="stable")
            non_empty, starts = np.unique(nearest[order], return_index=True)
            moments[cells[non_empty]] += np.add.reduceat(
                _outer_products(_augment_reference_points(members[chunk][order])),
                starts,
            )
    return moments


def estimate_distance_sums(
    points: np.ndarray, moments: np.ndarray, cell_clusters: np.ndarray
) -> np.ndarray:
    """Estimate each point's total distance to each cluster from the moments and labels of non-empty cells."""
    sizes, width = moments[:, 0], points.shape[1] + 2
    means = moments.reshape(-1, width, width) / sizes[:, None, None]
    centroids = means[:, 0]
    # The covariance matrix is symmetric and 0 for the constant term, so only the remaining upper triangle is needed.
    left, right = np.add(np.triu_indices(width - 1), 1)
    scaled_cov = (
        means[:, left, right] - centroids[:, left] * centroids[:, right]
    ) / np.where(left == right, 4, 2)
    sums = np.zeros((len(points), cell_clusters.max() + 1))
    for chunk in iter_row_slices(len(points), 8 * len(left)):
        augmented = _augment_query_points(points[chunk])
        products = augmented.take(left, axis=1) * augmented.take(right, axis=1)
        for cluster in np.unique(cell_clusters):
            mask = cell_clusters == cluster
            sums[chunk, cluster] = _estimate_cell_distance_sums(
                augmented, products, centroids[mask], scaled_cov[mask], sizes[mask]
            )
    return sums


def exact_distance_sums(
    queries: np.ndarray, points: np.ndarray, clusters: np.ndarray, k: int
) -> np.ndarray:
    """Compute each query point's total distance to the given points in each of ``k`` clusters."""
    chunks = iter_row_slices(len(points), len(queries))
    return sum(
        np.sqrt(_squared_distances(queries, points[chunk])) @ np.eye(k)[clusters[chunk]]
        for chunk in chunks
    )


def compute_silhouettes(
    sums: np.ndarray, clusters: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's nearest other cluster and its silhouette coefficient (0 in a singleton cluster)."""
    is_member = clusters[:, None] == np.arange(len(sizes))
    intra_dist = sums[is_member] / np.maximum(sizes[clusters] - 1, 1)
    other_dists = np.where(
        is_member | (sizes == 0), np.inf, sums / np.maximum(sizes, 1)
    )
    inter_dist = other_dists.min(axis=1)
    silhouettes = (inter_dist - intra_dist) / np.maximum(
        np.maximum(intra_dist, inter_dist), 1e-12
    )
    return other_dists.argmin(axis=1).astype(np.int32), np.where(
        sizes[clusters] > 1, silhouettes, 0.0
    )


def _estimate_cell_distance_sums(
    augmented: np.ndarray,
    products: np.ndarray,
    centroids: np.ndarray,
    scaled_cov: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Estimate each point's total distance to the members of the given cells.

    Given the mean m and variance v of the squared distances, the mean distance is about sqrt(m^3 / (m^2 + v / 4)).
    """
    chunk_size = max(1, _CACHE_BLOCK_PAIRS // len(sizes))
    sums = np.empty(len(augmented))
    cell_variances = centroids[:, -1] - np.square(centroids[:, 1:-1]).sum(axis=1)
    centroids = centroids.T.copy()
    scaled_cov = scaled_cov.T.copy()
    buffers = np.full((4, chunk_size, len(sizes)), 1e-30)
    for start in range(0, len(augmented), chunk_size):
        chunk = slice(start, start + chunk_size)
        mean, divisor, square, eps = buffers[:, : len(sums[chunk])]
        np.maximum(np.matmul(augmented[chunk], centroids, out=mean), eps, out=mean)
        np.multiply(mean, mean, out=square)
        np.matmul(products[chunk], scaled_cov, out=divisor)
        divisor += square
        square /= np.maximum(divisor, square, out=divisor)
        square *= mean
        # By Jensen's inequality, the mean distance is at least the distance to the cell's centroid.
        mean -= cell_variances
        sums[chunk] = np.sqrt(np.maximum(square, mean, out=square), out=square) @ sizes
    return sums


def _augment_reference_points(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(points)), points, np.square(points).sum(axis=1)]
    )


def _augment_query_points(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points).sum(axis=1), -2 * points, np.ones(len(points))]
    )


def _squared_distances(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.maximum(
        _augment_query_points(points) @ _augment_reference_points(references).T, 0
    )


def _outer_products(augmented: np.ndarray) -> np.ndarray:
    return (augmented[:, :, None] * augmented[:, None, :]).reshape(len(augmented), -1)
