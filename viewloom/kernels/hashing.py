"""Locality-sensitive hashing of sparse unit vectors and exact nearest-neighbour search within a block."""

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, SOURCE, TARGET
from viewloom.functions.numeric import SCORE_DECIMALS, SCORE_SCALE
from viewloom.kernels.arrays import (
    ArrowValues,
    dense_rows,
    explode_lists,
    to_numpy_array,
    lookup_indices,
    iter_row_slices,
)
from viewloom.kernels.kinds import top_k_mask

NEAREST_SCHEMA = f"{SOURCE} string, {TARGET} string, similarity double"
_NEAREST_ARROW_SCHEMA = pa.schema(
    {SOURCE: pa.string(), TARGET: pa.string(), "similarity": pa.float64()}
)

# Each digit encodes the nearest of _DIRECTIONS random directions or their negations; 15 digits fit in a long.
_DIRECTIONS, _DIGITS = 8, 15

# Cells are fitted on the most frequent features only, and split when they exceed this many sampled vectors.
_CELL_FEATURES, _CELL_SAMPLES = 256, 32
_SPLIT_ITERATIONS = 8

# Unit vectors quantized at this scale have integer dot products that are exact in float32, in any summation order.
_QUANTIZATION_SCALE = 2**10

# Target groups per requested neighbour. The group maxima give a lower bound on the k-th largest dot product.
_GROUPS_PER_NEIGHBOUR = 8

# The features used for cell assignment, and the centroid matrix with one row per cell.
Cells = tuple[np.ndarray, np.ndarray]


def compute_lsh_signatures(
    vectors: ArrowValues, table_index: int, seed: int
) -> np.ndarray:
    """Compute cross-polytope hashes (Andoni et al., 2015), packed as the digits of one integer per vector.

    The smaller the angle between two vectors, the more leading digits they are likely to share. Each
    feature's projection weights are seeded by its index, so tasks need no shared vocabulary.
    """
    signatures = np.zeros(len(vectors), np.int64)
    for chunk in iter_row_slices(len(vectors), 4 * _DIRECTIONS * _DIGITS):
        features = explode_lists(vectors[chunk])[1].field(0).unique()
        directions = np.zeros((len(features), _DIGITS * _DIRECTIONS))
        for row, feature in zip(
            directions, to_numpy_array(features).astype(np.uint64).tolist()
        ):
            np.random.default_rng([seed, table_index, feature]).standard_normal(out=row)
        projections = (dense_rows(vectors[chunk], features) @ directions).reshape(
            -1, _DIGITS, _DIRECTIONS
        )
        digits = (
            np.concatenate([projections, -projections], axis=2)
            .round(SCORE_DECIMALS)
            .argmax(axis=2)
        )
        signatures[chunk] = digits @ (2 * _DIRECTIONS) ** np.arange(_DIGITS)
    return signatures


def fit_cells(sample: ArrowValues, seed: int) -> Cells:
    """Fit cell centroids to a sample with bisecting k-means. Sibling cells are adjacent in the result."""
    features, counts = np.unique(
        to_numpy_array(explode_lists(sample)[1].field(0)), return_counts=True
    )
    features = features[np.argsort(-counts, kind="stable")[:_CELL_FEATURES]]
    rng = np.random.default_rng(seed)
    pending = [_quantize(sample, features)]
    centroids = []
    while pending:
        points = pending.pop()
        if len(points) > _CELL_SAMPLES and (
            subclusters := _bisect_cluster(points, rng)
        ):
            pending += subclusters
        else:
            centroids.append(points.sum(axis=0, dtype=float))
    norms = np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
    return features, np.rint(_QUANTIZATION_SCALE * np.array(centroids) / norms).astype(
        np.float32
    )


def nearest_cells(vectors: ArrowValues, cells: Cells) -> np.ndarray:
    features, centroids = cells
    cell_ids = np.zeros(len(vectors), np.int64)
    for chunk in iter_row_slices(len(vectors), max(centroids.shape)):
        cell_ids[chunk] = (_quantize(vectors[chunk], features) @ centroids.T).argmax(
            axis=1
        )
    return cell_ids


def select_probe_blocks(
    vectors: ArrowValues,
    assigned_blocks: np.ndarray,
    cells: Cells,
    cell_ranges: list,
    rounds: range,
) -> np.ndarray:
    """Select the blocks each vector probes in ``rounds``: its assigned block first, then others by nearest cell.

    ``cell_ranges`` holds each block's first and last cell. Ties are broken in cyclic order from the
    assigned block, so duplicate vectors in a skewed cell do not all probe the same blocks.
    """
    (features, centroids), n_blocks = cells, len(cell_ranges)
    centroids = np.concatenate(
        [centroids[first : last + 1] for first, last in cell_ranges]
    )
    starts = np.cumsum([0, *(last + 1 - first for first, last in cell_ranges[:-1])])
    probe_blocks = np.zeros((len(vectors), len(rounds)), np.int64)
    for chunk in iter_row_slices(len(vectors), max(centroids.shape)):
        block_scores = np.maximum.reduceat(
            _quantize(vectors[chunk], features) @ centroids.T, starts, axis=1
        )
        offsets = (np.arange(n_blocks) - assigned_blocks[chunk, None]) % n_blocks
        sort_keys = (
            offsets
            - np.where(offsets == 0, 4 * _QUANTIZATION_SCALE**2, block_scores).astype(
                np.int64
            )
            * n_blocks
        )
        probe_blocks[chunk] = (
            np.sort(sort_keys, axis=1)[:, rounds] + assigned_blocks[chunk, None]
        ) % n_blocks
    return probe_blocks


def nearest_in_block(sources: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Return candidate neighbours for each source with exact dot products, excluding self-matches.

    The candidates include all of the top ``k`` targets that meet the source's cutoff (``bar``), with ties
    broken by smaller id. The float32 pass only prunes targets that are worse by more than its rounding error.
    """
    results = []
    if len(sources) and len(targets):
        targets, k = targets.sort_by(ITEM), min(k, len(targets))
        features = explode_lists(targets["vector"])[1].field(0).unique()
        target_vectors = dense_rows(targets["vector"], features)
        targets_f32 = target_vectors.T.astype(np.float32)
        tolerance = (len(features) + 4) * 2.0**-22
        self_idx = lookup_indices(sources[ITEM], targets[ITEM])
        cutoffs = to_numpy_array(sources["bar"])
        for chunk in iter_row_slices(
            len(sources), max(len(targets) // 4, k * len(features))
        ):
            source_vectors = dense_rows(sources["vector"][chunk], features)
            approx_scores = source_vectors.astype(np.float32) @ targets_f32
            self_rows = np.flatnonzero(self_idx[chunk] >= 0)
            approx_scores[self_rows, self_idx[chunk][self_rows]] = -np.inf
            min_scores = (
                np.maximum(_top_k_lower_bound(approx_scores, k), cutoffs[chunk])
                - tolerance
            )
            is_candidate = approx_scores >= min_scores.astype(np.float32)[:, None]
            if np.count_nonzero(is_candidate) > 2 * k * len(source_vectors):
                quantized_scores = np.floor(
                    source_vectors @ target_vectors.T * SCORE_SCALE + 0.5
                )
                is_candidate &= top_k_mask(
                    np.where(is_candidate, quantized_scores, -np.inf), k
                )
            row, column = np.divmod(np.flatnonzero(is_candidate), len(targets))
            pair_ids = [sources[ITEM][chunk].take(row), targets[ITEM].take(column)]
            products = np.einsum(
                "ij,ij->i", source_vectors[row], target_vectors[column]
            )
            results.append(
                pa.table([*pair_ids, products], schema=_NEAREST_ARROW_SCHEMA)
            )
    return pa.concat_tables([_NEAREST_ARROW_SCHEMA.empty_table(), *results])


def _top_k_lower_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound, usually tight, on the ``k``-th largest value in each row."""
    n_groups = min(_GROUPS_PER_NEIGHBOUR * k, values.shape[1])
    grouped = values[:, : values.shape[1] // n_groups * n_groups].reshape(
        len(values), -1, n_groups
    )
    return np.partition(grouped.max(axis=1), -k, axis=1)[:, -k]


def _quantize(vectors: ArrowValues, features: np.ndarray) -> np.ndarray:
    return np.rint(
        dense_rows(vectors, pa.array(features)) * _QUANTIZATION_SCALE
    ).astype(np.float32)


def _bisect_cluster(points: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Split points into two clusters with 2-means. Return an empty list if they cannot be separated."""
    projections = points @ rng.standard_normal(points.shape[1], np.float32)
    in_upper = projections > projections.mean()
    for _ in range(_SPLIT_ITERATIONS):
        if in_upper.all() or not in_upper.any():
            break
        upper, lower = (
            mask.astype(np.float32) @ points / int(mask.sum())
            for mask in (in_upper, ~in_upper)
        )
        in_upper = points @ (upper - lower) > (upper + lower) @ (upper - lower) / 2
    return (
        [points[in_upper], points[~in_upper]]
        if 0 < in_upper.sum() < len(in_upper)
        else []
    )
