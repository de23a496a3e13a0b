"""Tiled scoring: multiply the histories of a band of users by the similarities of a block of items."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, METHOD, TARGET, USER
from viewloom.kernels.arrays import (
    CELL_BUDGET,
    explode_lists,
    to_numpy_array,
    lookup_indices,
    iter_row_slices,
)
from viewloom.kernels.ranking import RANKED_ARROW_SCHEMA, select_top_items

TILE_SCHEMA = f"{USER} string, {ITEM} string, score double, {METHOD} string"
_TILE_ARROW_SCHEMA = RANKED_ARROW_SCHEMA.remove(1).append(pa.field(METHOD, pa.string()))

# A sparse matrix in COO format: (rows, columns, values), sorted by row.
CooMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def rank_tile(
    sources: pa.Table,
    targets: pa.Table,
    method_weights: Mapping[str, Sequence[float]],
    n: int,
) -> pa.Table:
    """Return each user's top ``n`` unseen targets per method, where a method weights the similarity components.

    Each source item has its users in the band (``holders``), its ``links`` into the block and its
    ``factors``. Each target has ``factors`` and a ``bias``. Component scores are computed once for all methods.
    Users with a positive ``share`` have only that fraction of their history in this tile, so they get a
    partial score for every target, to be summed downstream. Seen targets score negative infinity.
    """
    if not (len(sources) and len(targets)):
        return _TILE_ARROW_SCHEMA.empty_table()
    targets = targets.sort_by(ITEM)
    items = targets[ITEM]
    bias = to_numpy_array(targets["bias"])
    source_idx, interactions = explode_lists(sources["holders"])
    encoded_users = interactions.field(USER).dictionary_encode()
    users = encoded_users.dictionary
    order = np.argsort(to_numpy_array(encoded_users.indices))
    user_idx, source_idx = (
        to_numpy_array(encoded_users.indices)[order],
        source_idx[order],
    )
    weight = to_numpy_array(interactions.field("weight"))[order]
    share = np.bincount(user_idx, to_numpy_array(interactions.field("share"))[order])
    seen = lookup_indices(sources[ITEM], items)[source_idx]
    scorers = [
        _build_scorer(sources, targets, component)
        for component in range(len(next(iter(method_weights.values()))))
    ]

    results = []
    for chunk in iter_row_slices(len(users), len(items)):
        entry_slice = slice(*np.searchsorted(user_idx, [chunk.start, chunk.stop]))
        row, seen_idx, is_partial = (
            user_idx[entry_slice] - chunk.start,
            seen[entry_slice],
            share[chunk] > 0,
        )
        base_scores = np.outer(np.where(is_partial, share[chunk], 1.0), bias)
        base_scores[row[seen_idx >= 0], seen_idx[seen_idx >= 0]] = -np.inf
        products = [
            scorer(
                (row, source_idx[entry_slice], weight[entry_slice]), len(base_scores)
            )
            for scorer in scorers
        ]
        for method, coefs in method_weights.items():
            scores = sum(
                (coef * product for coef, product in zip(coefs, products) if coef),
                base_scores,
            )
            top_items = select_top_items(
                users[chunk].filter(~is_partial), items, scores[~is_partial], n
            )
            partial_rows, item_idx = np.nonzero(
                np.broadcast_to(is_partial[:, None], scores.shape)
            )
            partial_columns = [
                users[chunk].take(partial_rows),
                items.take(item_idx),
                scores[partial_rows, item_idx],
            ]
            for columns in (
                top_items.drop_columns("rec_rank").columns,
                partial_columns,
            ):
                results.append(
                    pa.table(
                        [*columns, pa.repeat(method, len(columns[0]))],
                        schema=_TILE_ARROW_SCHEMA,
                    )
                )
    return pa.concat_tables(results)


def sparse_matmul(
    left: CooMatrix, right: CooMatrix, shape: tuple[int, int]
) -> np.ndarray:
    """Multiply two sparse matrices into a dense result, processing terms in chunks to bound memory use."""
    (rows, inner, values), (right_rows, columns, right_values) = left, right
    starts = np.searchsorted(right_rows, inner)
    n_terms = np.searchsorted(right_rows, inner, side="right") - starts
    product = np.zeros(shape[0] * shape[1])
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(n_terms) // CELL_BUDGET)) + 1
    for chunk in np.split(np.arange(len(rows)), chunk_bounds):
        counts = n_terms[chunk]
        right_idx = np.repeat(
            starts[chunk] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        flat_idx = (
            np.repeat(rows[chunk].astype(np.int64) * shape[1], counts)
            + columns[right_idx]
        )
        product += np.bincount(
            flat_idx,
            np.repeat(values[chunk], counts) * right_values[right_idx],
            len(product),
        )
    return product.reshape(shape)


def _build_scorer(
    sources: pa.Table, targets: pa.Table, component: int
) -> Callable[[CooMatrix, int], np.ndarray]:
    """Build a function that maps ``(histories, n_users)`` to scores for one similarity component."""

    def extract_entries(
        lists: pa.ChunkedArray, key_field: str, value_field: str
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        rows, entries = explode_lists(lists)
        mask = to_numpy_array(entries.field("part")) == component
        return (
            rows[mask],
            entries.field(key_field).filter(mask),
            to_numpy_array(entries.field(value_field))[mask],
        )

    source, target, similarity = extract_entries(sources["links"], TARGET, "similarity")
    links = _known(source, lookup_indices(target, targets[ITEM]), similarity)
    target, feature, value = extract_entries(
        targets["factors"], "feature_name", "feature_value"
    )
    features = feature.unique()
    target_factors = np.zeros((len(features), len(targets)))
    target_factors[lookup_indices(feature, features), target] = value
    source, feature, value = extract_entries(
        sources["factors"], "feature_name", "feature_value"
    )
    source_factors = _known(source, lookup_indices(feature, features), value)

    def score_histories(histories: CooMatrix, n_users: int) -> np.ndarray:
        user_factors = sparse_matmul(
            histories, source_factors, (n_users, len(features))
        )
        return (
            sparse_matmul(histories, links, (n_users, len(targets)))
            + user_factors @ target_factors
        )

    return score_histories


def _known(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> CooMatrix:
    is_matched = columns >= 0
    return rows[is_matched], columns[is_matched], values[is_matched]
