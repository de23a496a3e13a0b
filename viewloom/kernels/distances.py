"""Euclidean distances between watched items and a block of candidate items.

An item's ``point`` is a struct. Numeric fields are coordinates, and string fields are treated as
one-hot encoded categories, so each mismatch adds 2 to the squared distance.
"""

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, USER
from viewloom.kernels.arrays import (
    ArrowValues,
    explode_lists,
    to_numpy_array,
    lookup_indices,
    iter_row_slices,
    to_contiguous_array,
)
from viewloom.kernels.ranking import RANKED_ARROW_SCHEMA, select_top_items

DISTANCES_SCHEMA = f"{USER} string, {ITEM} string, distance double"
_DISTANCES_ARROW_SCHEMA = pa.schema(
    {USER: pa.string(), ITEM: pa.string(), "distance": pa.float64()}
)

FeatureAxis = tuple[np.ndarray, np.ndarray, bool]


def rank_by_knn_distance(users: pa.Table, items: pa.Table, k: int, n: int) -> pa.Table:
    """Return each user's top ``n`` unseen items by mean distance to the ``k`` nearest ``history`` rows.

    The score is the negated distance. Users are batched by the length of their history, which
    turns ragged histories into rectangular arrays.
    """
    results = []
    if len(users) and len(items):
        items = items.sort_by(ITEM)
        user_indices, history = explode_lists(users["history"])
        axes = _build_feature_axes(history.field("point"), items["point"])
        repeat_counts = np.minimum(to_numpy_array(history.field("copies")), k)
        history_indices = np.repeat(np.arange(len(history)), repeat_counts)
        lengths = np.bincount(user_indices[history_indices], minlength=len(users))
        offsets = np.cumsum(lengths) - lengths
        # Seen items outside this block have index -1 and map to the extra last column.
        seen = np.zeros((len(users), len(items) + 1), dtype=bool)
        seen[user_indices, lookup_indices(history.field(ITEM), items[ITEM])] = True
        for length in np.unique(lengths[lengths > 0]):
            same_length_users = np.flatnonzero(lengths == length)
            for row_slice in iter_row_slices(
                len(same_length_users), length * len(items)
            ):
                batch = same_length_users[row_slice]
                rows = history_indices[offsets[batch, None] + np.arange(length)]
                neg_distances = -_k_smallest_distances(axes, rows, k).mean(axis=1)
                scores = np.where(seen[batch, :-1], -np.inf, neg_distances)
                results.append(
                    select_top_items(users[USER].take(batch), items[ITEM], scores, n)
                )
    return pa.Table.from_batches(results, RANKED_ARROW_SCHEMA)


def nearest_distances(history: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` smallest distances from each of a user's candidates to a chunk of their history."""
    if not (len(history) and len(items)):
        return _DISTANCES_ARROW_SCHEMA.empty_table()
    axes = _build_feature_axes(history["point"], items["point"])
    rows = np.repeat(
        np.arange(len(history)), np.minimum(to_numpy_array(history["copies"]), k)
    )
    chunks = [
        _k_smallest_distances(axes, rows[None, row_slice], k)[0]
        for row_slice in iter_row_slices(len(rows), len(items))
    ]
    nearest = np.sort(np.concatenate(chunks), axis=0)[:k]
    tiled_items = items.take(np.tile(np.arange(len(items)), len(nearest)))
    return pa.table(
        [tiled_items[USER], tiled_items[ITEM], nearest.ravel()],
        schema=_DISTANCES_ARROW_SCHEMA,
    )


def _build_feature_axes(
    watched: ArrowValues, candidates: ArrowValues
) -> list[FeatureAxis]:
    """Return (watched values, candidate values, is_categorical) per field, with categories index-encoded."""
    axes = []
    for left, right in zip(
        to_contiguous_array(watched).flatten(),
        to_contiguous_array(candidates).flatten(),
    ):
        if pa.types.is_floating(left.type):
            axes.append((to_numpy_array(left), to_numpy_array(right), False))
        else:
            axes.append(
                (
                    lookup_indices(left, right.unique()),
                    lookup_indices(right, right.unique()),
                    True,
                )
            )
    return axes


def _k_smallest_distances(
    axes: list[FeatureAxis], history_indices: np.ndarray, k: int
) -> np.ndarray:
    """Return up to ``k`` smallest distances per history and candidate, shaped (history, k, candidate)."""
    sq_dists = 0.0
    for watched, candidates, is_categorical in axes:
        diffs = watched[history_indices][:, :, None] - candidates
        sq_dists = sq_dists + (2.0 * (diffs != 0) if is_categorical else diffs * diffs)
    if history_indices.shape[1] > k:
        sq_dists = np.partition(sq_dists, k - 1, axis=1)[:, :k]
    return np.sqrt(sq_dists)
