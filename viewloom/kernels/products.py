"""Partial sums of the item-item Gram matrix for one batch of users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, SOURCE, TARGET
from viewloom.kernels.arrays import (
    CELL_BUDGET,
    dense_rows,
    explode_lists,
    to_numpy_array,
    lookup_indices,
    iter_row_slices,
)

PRODUCTS_SCHEMA = f"{SOURCE} string, {TARGET} string, product double"

CellBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def basket_products(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero partial dot products of item pairs, with the smaller item id as source.

    Each row has a ``basket`` of (item, weight). A positive ``split`` marks the boundary between two
    segments of one history, in which case only pairs that span both segments are counted.
    If entries have ``reach`` and ``need``, a pair is kept only if each ``reach`` is at least the other's ``need``.
    """
    entries = batch["basket"].flatten()
    items = entries.field(ITEM).unique().sort()
    splits = (
        to_numpy_array(batch["split"])
        if "split" in batch.column_names
        else np.zeros(len(batch), dtype=int)
    )
    use_dense = len(items) ** 2 <= CELL_BUDGET and not splits.any()
    upper_bound, min_required = np.zeros((2, len(items)))
    if "reach" in entries.type.names:
        item_idx = lookup_indices(entries.field(ITEM), items)
        upper_bound[item_idx], min_required[item_idx] = to_numpy_array(
            entries.field("reach")
        ), to_numpy_array(entries.field("need"))
    for flat_idx, sums in (
        _dense_sums(batch, items) if use_dense else _sparse_sums(batch, items, splits)
    ):
        source, target = np.divmod(flat_idx, len(items))
        is_candidate = (upper_bound[source] >= min_required[target]) & (
            upper_bound[target] >= min_required[source]
        )
        pair_ids = {
            SOURCE: items.take(source[is_candidate]),
            TARGET: items.take(target[is_candidate]),
        }
        yield pa.record_batch({**pair_ids, "product": sums[is_candidate]})


def _dense_sums(batch: pa.RecordBatch, items: pa.Array) -> CellBatches:
    gram = np.zeros((len(items), len(items)))
    for chunk in iter_row_slices(len(batch), len(items)):
        weights = dense_rows(batch["basket"][chunk], items)
        gram += weights.T @ weights
    flat_idx = np.flatnonzero(np.triu(gram, 1))
    yield flat_idx, gram.ravel()[flat_idx]


def _sparse_sums(
    batch: pa.RecordBatch, items: pa.Array, splits: np.ndarray
) -> CellBatches:
    rows, entries = explode_lists(batch["basket"])
    item_idx = lookup_indices(entries.field(ITEM), items).astype(np.int64)
    weights = to_numpy_array(entries.field("weight"))
    entry_idx = np.arange(len(entries))
    starts = np.searchsorted(rows, rows)
    ends = np.searchsorted(rows, rows, side="right")
    # Pair each entry with a contiguous range of later entries that extends to the end of its basket.
    pair_starts = np.where(splits[rows] > 0, starts + splits[rows], entry_idx + 1)
    n_pairs = np.where(entry_idx < pair_starts, ends - pair_starts, 0)
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(n_pairs) // CELL_BUDGET)) + 1
    for chunk in np.split(entry_idx, chunk_bounds):
        counts = n_pairs[chunk]
        left = np.repeat(chunk, counts)
        right = np.repeat(
            pair_starts[chunk] - np.cumsum(counts) + counts, counts
        ) + np.arange(len(left))
        a, b = item_idx[left], item_idx[right]
        flat_idx, inverse = np.unique(
            np.minimum(a, b) * len(items) + np.maximum(a, b), return_inverse=True
        )
        if len(flat_idx):
            yield flat_idx, np.bincount(inverse, weights[left] * weights[right])
