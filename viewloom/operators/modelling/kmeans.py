"""K-means for multiple values of k and random initializations, with shared passes over the data.

Spark ML fits one k from one initialization at a time, so 20 initializations for each of six k would scan
the data thousands of times. Here four passes of k-means|| (Bahmani et al., 2012) initialize all runs for
any k: they sample candidates far from the earlier ones, and aggregate every row into the Voronoi cell of
its nearest candidate. Each further pass performs one Lloyd iteration for every run and k, on all rows.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, count

from viewloom.errors import InsufficientDataError
from viewloom.functions.numeric import SCORE_DECIMALS, compared, linear_combination
from viewloom.functions.randomness import DEFAULT_SEED, random_key
from viewloom.kernels.clustering import (
    better_draws,
    chunked_cluster_moments,
    draw_candidates,
    init_kmeans_plus_plus,
    compute_inertia,
    compute_centroids,
    run_lloyd,
    silhouette_sum,
    stacked_moments,
    unpack_weighted_points,
)
from viewloom.operators.distributed.folding import BatchAggregator
from viewloom.operators.distributed.joins import spread
from viewloom.sources.scratch import materialize

log = logging.getLogger(__name__)

RANDOM_STARTS = 20
MAX_ITERATIONS = 300
SILHOUETTE_DISTANCE = "squared_euclidean"

# Number of k-means|| rounds, and the minimum number of candidates sampled per round.
_SEEDING_ROUNDS = 3
_NUM_SAMPLES = 512

# Multiplier for each centre's step towards its cluster mean. Any factor below 2 lowers the inertia.
_OVER_RELAXATION = 1.5

# A fit has converged once moving the centres to the means lowers the inertia by less than this fraction.
_TOLERANCE = 2e-4

# Distributed floating-point sums vary slightly between runs; results are rounded well above that noise.
_SIGNIFICANT_DIGITS = 10


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the per-cluster ``moments`` from assigning each row to its nearest centre."""

    columns: Sequence[str]
    centres: np.ndarray
    moments: np.ndarray
    n_moves: int

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def n_rows(self) -> int:
        return int(self.moments[:, 0].sum())

    @property
    def inertia(self) -> float:
        return _round_significant(compute_inertia(self.moments))

    @property
    def means(self) -> np.ndarray:
        return compute_centroids(self.moments).round(SCORE_DECIMALS)

    @property
    def moved_centres(self) -> np.ndarray:
        """The centres after an over-relaxed update, which overshoots the means to speed up convergence."""
        return self.centres + _OVER_RELAXATION * (self.means - self.centres)

    @property
    def has_converged(self) -> bool:
        """Whether the fit has converged. Initial centres come from cells, so need a row-level update first."""
        gain = self.moments[:, 0] @ (
            (self.means - self.centres.round(SCORE_DECIMALS)) ** 2
        ).sum(axis=1)
        return bool(self.n_moves and gain <= _TOLERANCE * self.inertia)

    def cluster_id(self) -> Column:
        """Return the zero-based index of each row's nearest centre."""
        distances = array(
            *(linear_combination(self.columns, -2 * c, c @ c) for c in self.centres)
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def numbered_by(self, column: str) -> "Clustering":
        """Renumber the clusters in ascending order of their mean of ``column``."""
        order = np.argsort(self.means[:, self.columns.index(column)], kind="stable")
        return replace(self, centres=self.centres[order], moments=self.moments[order])


class KMeans:
    """Clusters rows on zero-mean numeric columns. Random sampling is based on hashes of ``key``."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        columns: Sequence[str],
        seed: int = DEFAULT_SEED,
    ):
        self._columns, self._seed = tuple(columns), seed
        # Deduplicate identical rows, such as those of inactive users, into one weighted point.
        points = rows.groupBy(*(compared(column).alias(column) for column in columns))
        points = points.agg(
            count("*").alias("_weight"), F.min(random_key(key, seed=seed)).alias("_id")
        )
        self._points = materialize(spread(points, "_id"))
        self._passes = BatchAggregator(self._points)

    def fit(
        self,
        ks: Iterable[int],
        starts: int = RANDOM_STARTS,
        max_passes: int = MAX_ITERATIONS,
    ) -> list[Clustering]:
        """Return the lowest-inertia clustering across all runs for each k. No cluster is empty.

        Runs that have not converged after ``max_passes`` are still considered, and a warning is logged.
        """
        ks = sorted(set(ks))
        active, fitted = dict(enumerate(self._seeds(ks, starts))), {}
        for iteration in range(max_passes):
            results = zip(active, self._assign(list(active.values()), iteration))
            valid = {run_id: fit for run_id, fit in results if fit.moments[:, 0].all()}
            fitted |= valid
            active = {
                run_id: fit.moved_centres
                for run_id, fit in valid.items()
                if not fit.has_converged
            }
            if not active:
                break
        else:
            log.warning(
                "%d k-means starts have not converged after %d passes",
                len(active),
                max_passes,
            )
        fits_by_k = [[fit for fit in fitted.values() if fit.k == k] for k in ks]
        if not all(fits_by_k):
            raise InsufficientDataError(
                f"the profiles are too much alike for {ks[-1]} clusters"
            )
        return [min(fits, key=lambda fit: fit.inertia) for fits in fits_by_k]

    def silhouettes(self, clusterings: Sequence[Clustering]) -> list[float]:
        """Compute the mean silhouette of each clustering in a single pass over all rows."""
        models = [
            (clustering.centres, clustering.moments) for clustering in clusterings
        ]
        sums = self._over_points(
            lambda points, weights, _: np.array(
                [silhouette_sum(points, weights, *m) for m in models]
            )
        )
        return [
            _round_significant(value / clustering.n_rows)
            for value, clustering in zip(sums, clusterings)
        ]

    def _seeds(self, ks: Sequence[int], starts: int) -> list[np.ndarray]:
        """Cluster the cells to get initial centres for each k and run, deduplicating identical results."""
        n_points = self._points.count()
        if n_points < ks[-1]:
            raise InsufficientDataError(
                f"{ks[-1]} clusters need as many distinct profiles, but there are only {n_points}"
            )
        cells = self._cells(max(_NUM_SAMPLES, 2 * ks[-1]))
        unique_centres = {}
        for rng in np.random.default_rng(self._seed % 2**64).spawn(starts):
            # A prefix of the k-means++ centres is an equally good initialization for a smaller k.
            initial_centres = init_kmeans_plus_plus(*cells, ks[-1], rng)
            for k in ks:
                centres = run_lloyd(*cells, initial_centres[:k]).round(SCORE_DECIMALS)
                unique_centres[centres.tobytes()] = centres
        return list(unique_centres.values())

    def _cells(self, n_samples: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample candidates and return the centroid and row count of each non-empty Voronoi cell."""
        candidates = np.zeros((1, len(self._columns)))
        for stream in range(_SEEDING_ROUNDS):
            sampler = partial(draw_candidates, candidates, n_samples, stream)
            samples = self._over_points(
                sampler, partial(better_draws, n_samples)
            ).reshape(n_samples, -1)
            candidates = np.unique(
                np.vstack([candidates, samples[samples[:, 0] >= 0, 1:]]), axis=0
            )
        sums = self._over_points(
            lambda points, weights, _: chunked_cluster_moments(
                candidates, points, weights
            )
        )
        moments = sums.reshape(len(candidates), -1)
        moments = moments[moments[:, 0] > 0]
        return compute_centroids(moments).round(SCORE_DECIMALS), moments[:, 0]

    def _assign(
        self, centre_sets: list[np.ndarray], iteration: int
    ) -> list[Clustering]:
        sums = self._over_points(
            lambda points, weights, _: stacked_moments(points, weights, centre_sets)
        )
        offsets = np.cumsum([len(centres) for centres in centre_sets])
        moments = np.split(sums.reshape(offsets[-1], -1), offsets[:-1])
        return [
            Clustering(self._columns, *clustering, iteration)
            for clustering in zip(centre_sets, moments)
        ]

    def _over_points(
        self, map_fn: Callable[..., np.ndarray], combine: Callable = np.add
    ) -> np.ndarray:
        """Apply ``map_fn(points, weights, ids)`` per batch and combine the flat, equal-length results."""
        return self._passes.fold(
            lambda batch: map_fn(*unpack_weighted_points(batch)), combine
        )


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
