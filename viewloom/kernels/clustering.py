"""Per-task kernels for weighted k-means."""

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import to_numpy_array, iter_row_slices

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_ITERATIONS = 100

# Candidates sampled for each new centre during initialization. The one with the lowest cost is chosen.
_N_SEED_CANDIDATES = 4


def unpack_weighted_points(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a batch into a point matrix, weights and random ids. Weights and ids are the last two columns."""
    *coordinates, weights, ids = (to_numpy_array(column) for column in batch.columns)
    return np.column_stack(coordinates), weights.astype(float), ids.view(np.uint64)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ (-2 * centres.T) + (centres**2).sum(axis=1)).argmin(axis=1)


def point_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each point's weight, weighted squared norm and weighted coordinates."""
    return (
        np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points])
        * weights[:, None]
    )


def cluster_moments(
    points: np.ndarray, moments: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Sum the point moments by nearest centre. Results are additive across batches."""
    return (
        nearest_centre(points, centres) == np.arange(len(centres))[:, None]
    ) @ moments


def stacked_moments(
    points: np.ndarray, weights: np.ndarray, centre_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute :func:`cluster_moments` for each set of centres and stack the results vertically."""
    moments = point_moments(points, weights)
    return np.vstack(
        [cluster_moments(points, moments, centres) for centres in centre_sets]
    )


def compute_centroids(moments: np.ndarray) -> np.ndarray:
    return moments[:, 2:] / moments[:, :1]


def compute_inertia(moments: np.ndarray) -> float:
    """Return the sum of squared distances from the points to their cluster centroids."""
    return max(
        float(
            moments[:, 1].sum() - (moments[:, 2:] * compute_centroids(moments)).sum()
        ),
        0.0,
    )


def silhouette_sum(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, moments: np.ndarray
) -> float:
    """Return the weighted sum of silhouette coefficients, using squared Euclidean distance.

    A point's total squared distance to a cluster's members is derived from the cluster's moments.
    """
    sizes = moments[:, 0]
    rows = np.arange(len(points))
    labels = nearest_centre(points, centres)
    totals = (
        np.outer((points**2).sum(axis=1), sizes)
        + moments[:, 1]
        - 2 * points @ moments[:, 2:].T
    )
    within = np.maximum(totals[rows, labels], 0) / np.maximum(sizes[labels] - 1, 1)
    totals[rows, labels] = np.inf
    between = (totals / sizes).min(axis=1)
    scale = np.maximum(within, between)
    is_valid = (sizes[labels] > 1) & (scale > 0)
    return float(weights[is_valid] @ ((between - within)[is_valid] / scale[is_valid]))


def draw_candidates(
    known: np.ndarray,
    n_draws: int,
    stream: int,
    points: np.ndarray,
    weights: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Sample ``n_draws`` points as rows of (priority, *coordinates). Padding rows have priority -1.

    A point's sampling weight is its weight times its squared distance to the nearest ``known`` candidate.
    Its priority is the sampling weight divided by an exponential variate, so the top priorities across
    any number of batches form a weighted sample without replacement.
    """
    sq_dists = np.concatenate(
        [
            _squared_distances(known, chunk).min(axis=0)
            for chunk in _chunk_points(points, known)
        ]
    )
    priorities = weights * sq_dists / -np.log(_hash_to_uniform(ids, stream))
    padding = np.full((n_draws, 1 + points.shape[1]), -1.0)
    return _highest(
        n_draws, np.vstack([np.column_stack([priorities, points]), padding])
    )


def better_draws(n_draws: int, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return _highest(
        n_draws, np.concatenate([some, others]).reshape(2 * n_draws, -1)
    ).ravel()


def chunked_cluster_moments(
    candidates: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute :func:`cluster_moments` in chunks, to scale to hundreds of centres."""
    labels = np.concatenate(
        [
            nearest_centre(chunk, candidates)
            for chunk in _chunk_points(points, candidates)
        ]
    )
    sums = (
        np.bincount(labels, moment, len(candidates))
        for moment in point_moments(points, weights).T
    )
    return np.column_stack(list(sums))


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` initial centres by greedy k-means++. The first is sampled randomly, so restarts differ."""
    centres = []
    sq_dists = np.inf
    sampling_weights = weights
    for _ in range(k):
        priorities = sampling_weights / rng.exponential(
            size=(_N_SEED_CANDIDATES if centres else 1, len(points))
        )
        candidates = points[priorities.argmax(axis=1)]
        candidate_sq_dists = np.minimum(
            sq_dists, _squared_distances(candidates, points)
        )
        best = (candidate_sq_dists @ weights).argmin()
        centres.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
        sampling_weights = weights * candidate_sq_dists[best]
    return np.array(centres)


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on a small point set. Centres are sorted so equivalent solutions match."""
    moments = point_moments(points, weights)
    for _ in range(_MAX_ITERATIONS):
        sums = cluster_moments(points, moments, centres)
        if not sums[:, 0].all() or np.array_equal(compute_centroids(sums), centres):
            break
        centres = compute_centroids(sums)
    return centres[np.lexsort(centres.round(6).T)]


def _highest(n_draws: int, samples: np.ndarray) -> np.ndarray:
    return samples[np.argpartition(-samples[:, 0], n_draws - 1)[:n_draws]]


def _chunk_points(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    return [
        points[row_slice] for row_slice in iter_row_slices(len(points), len(centres))
    ]


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.einsum("ij,ij->i", points, points) + (centres**2).sum(
        axis=1, keepdims=True
    )
    return np.maximum(sq_norm_sums - 2 * centres @ points.T, 0)


def _hash_to_uniform(ids: np.ndarray, stream: int) -> np.ndarray:
    """Hash the ids and stream to deterministic uniform values in the open interval (0, 1)."""
    bits = ids + np.uint64(stream)
    for _ in range(3):
        bits = (bits ^ bits >> np.uint64(31)) * _GOLDEN_GAMMA
    return ((bits >> np.uint64(12)) + 0.5) / 2**52
