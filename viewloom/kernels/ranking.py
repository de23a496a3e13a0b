"""Top-N ranking of a block of items for a batch of users."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, METHOD, SOURCE, USER
from viewloom.functions.numeric import SCORE_SCALE
from viewloom.kernels.arrays import (
    ArrowValues,
    as_matrix,
    dense_rows,
    explode_lists,
    to_numpy_array,
    lookup_indices,
    iter_row_slices,
    to_contiguous_array,
)

RANKED_SCHEMA = f"{USER} string, rec_rank int, {ITEM} string, score double"
RANKED_ARROW_SCHEMA = pa.schema(
    {
        USER: pa.string(),
        "rec_rank": pa.int32(),
        ITEM: pa.string(),
        "score": pa.float64(),
    }
)

# Column holding the minimum score an item needs to enter a user's top N; null means no cutoff.
SCORE_CUTOFF = "_bar"

# Number of items with similar norms that are scored or pruned together.
_ITEMS_PER_BUCKET = 512

# Rounding error can make a computed dot product exceed the product of the computed norms.
_NORM_MARGIN = 1 + 1e-12


def select_top_items(
    users: ArrowValues, items: ArrowValues, scores: np.ndarray, n: int
) -> pa.RecordBatch:
    """Select the ``n`` highest finite scores per row. ``items`` is sorted, so ties go to the smaller id."""
    sort_keys = np.floor(scores * SCORE_SCALE + 0.5)
    rows = np.arange(len(scores))
    top_idx = np.empty((len(scores), min(n, len(items))), dtype=np.int64)
    for rank in range(top_idx.shape[1]):
        best = sort_keys.argmax(axis=1)
        top_idx[:, rank] = np.where(np.isfinite(sort_keys[rows, best]), best, -1)
        sort_keys[rows, best] = -np.inf
    row, rank = np.nonzero(top_idx >= 0)
    column = top_idx[row, rank]
    arrays = [
        to_contiguous_array(users).take(row),
        rank + 1,
        to_contiguous_array(items).take(column),
        scores[row, column],
    ]
    return pa.record_batch(arrays, schema=RANKED_ARROW_SCHEMA)


def rank_baskets(
    baskets: pa.RecordBatch,
    items: pa.Array,
    similarities: Mapping[str, np.ndarray],
    bias: np.ndarray,
    n: int,
) -> Iterator[pa.RecordBatch]:
    """Rank unseen items by multiplying baskets of (item, weight) by each method's similarity matrix."""
    for chunk in iter_row_slices(len(baskets), len(items)):
        batch = baskets[chunk]
        weights = dense_rows(batch["basket"], items)
        for method, similarity in similarities.items():
            scores = np.where(weights > 0, -np.inf, weights @ similarity + bias)
            top_items = select_top_items(batch[USER], items, scores, n)
            yield top_items.append_column(METHOD, pa.repeat(method, len(top_items)))


def rank_by_dot_product(users: pa.Table, items: pa.Table, n: int) -> pa.Table:
    """Rank items by the dot product of user and item ``vector`` (dense or sparse), excluding ``seen`` items."""
    results = []
    if len(users) and len(items):
        items, to_dense = items.sort_by(ITEM), as_matrix
        if pa.types.is_struct(items["vector"].type.value_type):
            to_dense = partial(
                dense_rows,
                vocabulary=explode_lists(items["vector"])[1].field(0).unique(),
            )
        item_vectors = to_dense(items["vector"]).T
        for chunk in iter_row_slices(len(users), len(items)):
            batch = users[chunk]
            scores = to_dense(batch["vector"]) @ item_vectors
            row, seen = explode_lists(batch["seen"])
            scores[row, lookup_indices(seen, items[ITEM])] = -np.inf
            results.append(select_top_items(batch[USER], items[ITEM], scores, n))
    return pa.Table.from_batches(results, RANKED_ARROW_SCHEMA)


def rank_with_norm_pruning(users: pa.Table, items: pa.Table, n: int) -> pa.Table:
    """Rank many dense vectors like :func:`rank_by_dot_product`, but unrounded and subject to :data:`SCORE_CUTOFF`.

    Items are bucketed by descending norm. A user's scan stops at the first bucket whose score upper bound
    is too low to enter their top ``n``.
    """
    if not (len(users) and len(items) and n):
        return RANKED_ARROW_SCHEMA.empty_table()
    items = items.sort_by(ITEM)
    user_vectors = as_matrix(users["vector"])
    item_vectors = as_matrix(items["vector"])
    user_norms = np.linalg.norm(user_vectors, axis=1) * _NORM_MARGIN
    item_norms = np.linalg.norm(item_vectors, axis=1)
    buckets = np.argsort(np.argsort(-item_norms, kind="stable")) // _ITEMS_PER_BUCKET
    seen_users, seen_items = explode_lists(users["seen"])
    seen_items = lookup_indices(seen_items, items[ITEM])
    seen_buckets = np.where(seen_items < 0, -1, buckets[seen_items])
    top_scores = np.full((len(users), n), -np.inf)
    top_idx = np.full((len(users), n), -1)
    cutoffs = (
        to_numpy_array(users[SCORE_CUTOFF].fill_null(-np.inf))
        if SCORE_CUTOFF in users.column_names
        else top_scores[:, -1].copy()
    )
    active = np.arange(len(users))
    for bucket in range(buckets.max() + 1):
        columns = np.flatnonzero(buckets == bucket)
        min_scores = np.maximum(cutoffs[active], top_scores[active, -1])
        active = active[user_norms[active] * item_norms[columns].max() >= min_scores]
        if not len(active):
            break
        excluded = np.flatnonzero(seen_buckets == bucket)
        bucket_vectors = item_vectors[columns].T
        excluded = excluded[np.isin(seen_users[excluded], active, kind="table")]
        row = np.searchsorted(active, seen_users[excluded])
        column = np.searchsorted(columns, seen_items[excluded])
        for chunk in iter_row_slices(len(active), 4 * _ITEMS_PER_BUCKET):
            products = user_vectors[active[chunk]] @ bucket_vectors
            seen_slice = slice(*np.searchsorted(row, [chunk.start, chunk.stop]))
            products[row[seen_slice] - chunk.start, column[seen_slice]] = -np.inf
            _admit(products, active[chunk], columns, cutoffs, top_scores, top_idx)
    row, rank = np.nonzero(top_idx >= 0)
    arrays = [
        users[USER].take(row),
        rank + 1,
        items[ITEM].take(top_idx[row, rank]),
        top_scores[row, rank],
    ]
    return pa.table(arrays, schema=RANKED_ARROW_SCHEMA)


def _admit(
    products: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    cutoffs: np.ndarray,
    top_scores: np.ndarray,
    top_idx: np.ndarray,
) -> None:
    """Insert each row's largest qualifying products into its sorted ``top_scores`` and ``top_idx``, in place."""
    while len(rows):
        best = np.arange(len(rows)), products.argmax(axis=1)
        score = products[best]
        item_idx = columns[best[1]]
        nth_score = top_scores[rows, -1]
        products[best] = -np.inf
        qualifies = (score >= cutoffs[rows]) & (
            (score > nth_score)
            | ((score == nth_score) & (item_idx < top_idx[rows, -1]))
        )
        products = products[qualifies]
        rows = rows[qualifies]
        score = score[qualifies, None]
        item_idx = item_idx[qualifies, None]
        old_scores = top_scores[rows]
        old_idx = top_idx[rows]
        ranks_higher = (old_scores > score) | (
            (old_scores == score) & (old_idx < item_idx)
        )
        for out, old, new in (
            (top_scores, old_scores, score),
            (top_idx, old_idx, item_idx),
        ):
            out[rows] = np.where(
                ranks_higher,
                old,
                np.hstack([new, np.where(ranks_higher, new, old)[:, :-1]]),
            )


def greatest_products(cases: pa.Table, items: pa.Table) -> pa.Table:
    """Replace each case's ``vector`` with ``similarity``, its maximum dot product with any item vector."""
    features = explode_lists(items["vector"])[1].field(0).unique()
    item_vectors = dense_rows(items["vector"], features).T
    max_products = np.empty(len(cases))
    for chunk in iter_row_slices(len(cases), max(item_vectors.shape)):
        products = dense_rows(cases["vector"][chunk], features) @ item_vectors
        max_products[chunk] = products.max(axis=1, initial=-np.inf)
    return cases.select([USER, SOURCE]).append_column(
        "similarity", pa.array(max_products)
    )
