"""Item-item similarity based on the interaction weights of shared users."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewloom.columns import ITEM, SOURCE, TARGET
from viewloom.functions.numeric import SCORE_SCALE
from viewloom.kernels.arrays import (
    dense,
    dense_rows,
    explode_lists,
    to_numpy_array,
    iter_row_slices,
    to_contiguous_array,
)

PAIRS_SCHEMA = f"{SOURCE} string, {TARGET} string, product double, similarity double"
_PAIRS_ARROW_SCHEMA = pa.schema(
    {
        SOURCE: pa.string(),
        TARGET: pa.string(),
        "product": pa.float64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class CosineSimilarity:
    """Cosine similarity of two items' weight vectors, mean-centred over ``n_users`` if given."""

    n_users: int | None = None

    def terms(self, product, source, target):
        """Return the numerator and squared denominator, for either Spark columns or NumPy arrays.

        Both are derived from the dot product and each item's sum (``total``) and sum of squares (``squares``).
        """
        if self.n_users is None:
            return product, source["squares"] * target["squares"]
        n = float(self.n_users)
        scaled_variances = [
            n * item["squares"] - item["total"] * item["total"]
            for item in (source, target)
        ]
        return (
            n * product - source["total"] * target["total"],
            scaled_variances[0] * scaled_variances[1],
        )


def find_similar_pairs(
    sources: pa.Table,
    targets: pa.Table,
    measure: CosineSimilarity,
    k: int | None = None,
    threshold: float = -np.inf,
    other_products: np.ndarray | None = None,
) -> pa.Table:
    """Return each source's ``k`` most similar targets that share a user with it and meet the threshold.

    Both tables hold an item and its ``summary``. Ties are broken by smaller target id. Only factored users
    contribute, unless ``other_products`` supplies the source-by-target dot products of the remaining users.
    """
    results = []
    if len(sources) and len(targets):
        order = to_numpy_array(pc.sort_indices(targets[ITEM]))
        targets = targets.take(order)
        target_stats = to_contiguous_array(targets["summary"])
        users = explode_lists(target_stats.field("factored"))[1].field(0).unique()
        weights = dense_rows(target_stats.field("factored"), users).T
        for chunk in iter_row_slices(len(sources), len(targets)):
            source_stats = to_contiguous_array(sources["summary"][chunk])
            products = dense_rows(source_stats.field("factored"), users) @ weights
            if other_products is not None:
                products += other_products[chunk, order]
            numerator, denominator_sq = measure.terms(
                products,
                _figures(source_stats, (-1, 1)),
                _figures(target_stats, (1, -1)),
            )
            similarity = numerator / np.sqrt(
                np.where(denominator_sq > 0, denominator_sq, np.inf)
            )
            rounded_similarity = np.floor(similarity * SCORE_SCALE + 0.5) / SCORE_SCALE
            is_match = (products > 0) & (rounded_similarity >= threshold)
            if k is not None and k < len(targets):
                is_match &= top_k_mask(
                    np.where(is_match, rounded_similarity, -np.inf), k
                )
            row, column = np.nonzero(is_match)
            pair_ids = [sources[ITEM][chunk].take(row), targets[ITEM].take(column)]
            results.append(
                pa.table(
                    [*pair_ids, products[is_match], similarity[is_match]],
                    schema=_PAIRS_ARROW_SCHEMA,
                )
            )
    return pa.concat_tables([_PAIRS_ARROW_SCHEMA.empty_table(), *results])


def find_similar_pairs_in_tile(
    batches: Iterable[pa.RecordBatch], size: int, measure: CosineSimilarity, **kwargs
) -> pa.Table:
    """Run :func:`find_similar_pairs` on two blocks of at most ``size`` items, streamed as record batches.

    Each row holds either the two blocks (``sources`` and ``targets``, in slot order), one user's
    ``basket`` and ``other_basket``, or the ``product`` for two slots, pre-aggregated over other users.
    """
    products = np.zeros((size, size))
    for batch in batches:
        blocks, users, partials = (
            batch.filter(batch[name].is_valid())
            for name in ("sources", "basket", "product")
        )
        products[
            to_numpy_array(partials["slot"]), to_numpy_array(partials["other_slot"])
        ] += to_numpy_array(partials["product"])
        for chunk in iter_row_slices(len(users), size):
            source_weights, target_weights = (
                _to_dense_by_slot(users[name][chunk], size)
                for name in ("basket", "other_basket")
            )
            products += source_weights.T @ target_weights
        if len(blocks):
            block_tables = [
                pa.Table.from_struct_array(blocks[name].flatten())
                for name in ("sources", "targets")
            ]
    return find_similar_pairs(
        *block_tables,
        measure,
        other_products=products[: len(block_tables[0])],
        **kwargs,
    )


def _to_dense_by_slot(baskets: pa.Array, size: int) -> np.ndarray:
    row, entries = explode_lists(baskets)
    return dense(
        row,
        to_numpy_array(entries.field("slot")),
        entries.field("weight"),
        (len(baskets), size),
    )


def _figures(
    summaries: pa.StructArray, shape: tuple[int, int]
) -> dict[str, np.ndarray]:
    return {
        name: to_numpy_array(summaries.field(name)).reshape(shape)
        for name in ("total", "squares")
    }


def top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest values in each row, breaking ties by lowest column index."""
    kth_largest = np.partition(values, -k, axis=1)[:, -k, None]
    above = values > kth_largest
    tied = values == kth_largest
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
