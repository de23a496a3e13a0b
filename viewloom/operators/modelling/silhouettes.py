"""Approximate per-row Euclidean silhouettes in two passes, without computing all pairwise distances.

The first pass aggregates rows into a fixed number of small cells per cluster, and computes exact distances
from a few probe rows to all rows. If the cell-based estimates of the probes' silhouettes are within
tolerance, a second pass scores every row against the cells. Otherwise the cells are refined first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    count,
    explode,
    log,
    sqrt,
    when,
)

from viewloom.errors import CheckError, InsufficientDataError
from viewloom.functions.numeric import compared
from viewloom.functions.randomness import DEFAULT_SEED, random_fraction
from viewloom.kernels.silhouettes import (
    cell_moments,
    unpack_clustered_points,
    estimate_distance_sums,
    exact_distance_sums,
    compute_silhouettes,
)
from viewloom.operators.distributed.folding import BatchAggregator
from viewloom.operators.distributed.joins import spread
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.sources.scratch import materialize

# Cells per cluster, tried in order. Spark applies per-group limits of up to 1,000 before the shuffle.
_CELL_COUNTS = (250, 1000)
_PROBES_PER_CLUSTER = 32


@dataclass(frozen=True)
class SilhouetteResult:
    """Scored ``rows`` with ``next_cluster_id`` and ``silhouette``, and the maximum error on the probes."""

    rows: DataFrame
    probed_error: float


@dataclass(frozen=True)
class StoredPoints:
    """Materialized ``rows`` with ``point`` and cluster columns, and ``distinct`` points counted in ``copies``."""

    rows: DataFrame
    distinct: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        cluster_cols: Sequence[str],
        columns: Sequence[str],
    ) -> "StoredPoints":
        point = array(*map(compared, columns)).alias("point")
        points = materialize(spread(df.select(key, *cluster_cols, point), key))
        grouped = points.groupBy(*cluster_cols, "point")
        return cls(
            points,
            materialize(grouped.agg(F.min(key).alias(key), count("*").alias("copies"))),
        )


def euclidean_silhouettes(
    df: DataFrame,
    key: str,
    cluster_col: str,
    columns: Sequence[str],
    tolerance: float = 0.005,
    seed: int = DEFAULT_SEED,
    stored: StoredPoints | None = None,
) -> SilhouetteResult:
    """Estimate each row's silhouette. Assumes a unique ``key`` and a few clusters with zero-based IDs.

    Pass ``stored`` to reuse materialized points across several clusterings of the same rows.
    Raises :class:`CheckError` if a probe's error exceeds ``tolerance`` even at the highest cell count.
    """
    stored = stored or StoredPoints.of(df, key, [cluster_col], columns)
    points = stored.rows.select(key, col(cluster_col).alias("cluster"), "point")
    distinct = stored.distinct.select(
        key, col(cluster_col).alias("cluster"), "point", "copies"
    )
    pivots = _sample_pivots(points, distinct, key, len(columns), seed)
    probes = _sample_probes(points, key, seed)
    if len(set(probes[1])) < 2:
        raise InsufficientDataError("silhouettes need at least two clusters")
    for n_cells in _CELL_COUNTS:
        cells = unpack_clustered_points(
            pivots.filter(col("draw") <= n_cells).orderBy("cluster", "draw").toArrow()
        )
        moments, cell_labels, exact_sums = _compute_cell_statistics(
            BatchAggregator(points), cells, probes[0]
        )
        sizes = np.bincount(cell_labels, moments[:, 0])
        estimated_sums = estimate_distance_sums(probes[0], moments, cell_labels)
        (_, estimated), (_, exact) = (
            compute_silhouettes(sums, probes[1], sizes)
            for sums in (estimated_sums, exact_sums)
        )
        if (error := float(np.abs(estimated - exact).max())) <= tolerance:
            break
    else:
        raise CheckError(
            f"silhouettes are off by up to {error:.4f}, which is more than {tolerance}"
        )
    cell_stats = df.sparkSession.sparkContext.broadcast((moments, cell_labels))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_points, labels = unpack_clustered_points(batch)
            results = compute_silhouettes(
                estimate_distance_sums(batch_points, *cell_stats.value), labels, sizes
            )
            yield pa.record_batch([*batch.columns[:2], *results], schema.names)

    schema = (
        df.select(key, cluster_col)
        .schema.add("next_cluster_id", "integer")
        .add("silhouette", "double")
    )
    return SilhouetteResult(
        materialize(points.mapInArrow(score_batches, schema)), error
    )


def _sample_pivots(
    points: DataFrame, distinct: DataFrame, key: str, n_columns: int, seed: int
) -> DataFrame:
    """Sample points per cluster, ranked by ``draw`` and weighted towards outliers and duplicates.

    A duplicated point is emitted twice so that its duplicates get a dedicated cell.
    """
    coords = [col("point")[i] for i in range(n_columns)]
    centres = points.groupBy("cluster").agg(
        array(*map(compared, map(avg, coords))).alias("centre")
    )
    distance = sqrt(
        sum((coord - col("centre")[i]) ** 2 for i, coord in enumerate(coords))
    )
    order = [
        -log(random_fraction(key, seed=seed)) / (col("copies") * (distance + 0.1)),
        key,
    ]
    with_centres = distinct.join(broadcast(centres), "cluster")
    sampled = top_n_per_group(
        with_centres, ["cluster"], order, _CELL_COUNTS[-1], "draw"
    )
    exploded = explode(array_repeat("point", when(col("copies") > 1, 2).otherwise(1)))
    return materialize(sampled.select("cluster", "draw", exploded.alias("point")))


def _sample_probes(
    points: DataFrame, key: str, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    order = [random_fraction(key, seed=seed + 1), key]
    probes = top_n_per_group(
        points, ["cluster"], order, _PROBES_PER_CLUSTER, "draw"
    ).toArrow()
    return (
        unpack_clustered_points(probes)
        if len(probes)
        else (np.empty((0, 0)), np.empty(0))
    )


def _compute_cell_statistics(
    aggregator: BatchAggregator,
    cells: tuple[np.ndarray, np.ndarray],
    probes: np.ndarray,
) -> tuple:
    """Return the moments and cluster labels of non-empty cells, and the probes' exact distance sums."""
    pivots, cell_labels = cells
    k = cell_labels.max() + 1
    n_moments = len(pivots) * (pivots.shape[1] + 2) ** 2

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        labelled_points = unpack_clustered_points(batch)
        return np.append(
            cell_moments(*labelled_points, pivots, cell_labels),
            exact_distance_sums(probes, *labelled_points, k),
        )

    moments, exact_sums = np.split(
        aggregator.fold(aggregate_batch, size=n_moments), [n_moments]
    )
    moments = moments.reshape(len(pivots), -1)
    return (
        moments[moments[:, 0] > 0],
        cell_labels[moments[:, 0] > 0],
        exact_sums.reshape(-1, k),
    )
