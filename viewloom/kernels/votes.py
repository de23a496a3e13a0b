"""Item-based k-NN ranking: each watched item adds a similarity-weighted vote for its neighbours."""

import numpy as np
import pyarrow as pa

from viewloom.columns import ITEM, SOURCE, USER
from viewloom.functions.numeric import SCORE_SCALE
from viewloom.kernels.arrays import (
    explode_lists,
    to_numpy_array,
    lookup_indices,
    to_contiguous_array,
)
from viewloom.kernels.ranking import RANKED_ARROW_SCHEMA, RANKED_SCHEMA

VOTE_RANKED_SCHEMA = f"{RANKED_SCHEMA}, n_votes long, because_id string"
_VOTE_RANKED_ARROW_SCHEMA = pa.schema(
    [*RANKED_ARROW_SCHEMA, ("n_votes", pa.int64()), ("because_id", pa.string())]
)

# Votes aggregated per chunk. This is a soft limit because one user's votes are never split across chunks.
VOTES_AT_ONCE = 2**21


def rank_by_votes(interactions: pa.Table, neighbours: pa.Table, n: int) -> pa.Table:
    """Return each user's top ``n`` unseen items, scored from their watched items' ``targets`` and ``similarities``."""
    if not (len(interactions) and len(neighbours)):
        return _VOTE_RANKED_ARROW_SCHEMA.empty_table()
    interactions = interactions.sort_by([(USER, "ascending"), (ITEM, "ascending")])
    link_rows, targets = explode_lists(neighbours["targets"])
    similarity = to_numpy_array(
        to_contiguous_array(neighbours["similarities"]).flatten()
    )
    users = interactions[USER].unique()
    items = (
        pa.concat_arrays([to_contiguous_array(interactions[ITEM]), targets])
        .unique()
        .sort(null_placement="at_start")
    )
    user_idx = lookup_indices(interactions[USER], users)
    watched_idx = lookup_indices(interactions[ITEM], items)
    target_idx = lookup_indices(targets, items)
    neighbour_rows = lookup_indices(interactions[ITEM], neighbours[SOURCE])

    def rank_chunk(chunk: np.ndarray) -> pa.Table:
        # Encode each (user, item) pair as an integer key. A vote is one link in a watched item's neighbour list.
        user_offset = user_idx[chunk].astype(np.int64) * len(items)
        source_idx = watched_idx[chunk]
        row, link_idx = _join_indices(neighbour_rows[chunk], link_rows)
        pair_keys = user_offset[row] + target_idx[link_idx]
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        row = row[order]
        link_idx = link_idx[order]
        starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
        score = np.add.reduceat(similarity[link_idx], starts)
        n_votes = np.diff(starts, append=len(link_idx))
        vote_weights = _quantize_scores(similarity[link_idx])
        is_strongest = vote_weights == np.repeat(
            np.maximum.reduceat(vote_weights, starts), n_votes
        )
        top_contributor = np.minimum.reduceat(
            np.where(is_strongest, source_idx[row], len(items)), starts
        )

        user, item = np.divmod(pair_keys[starts], len(items))
        unseen = np.flatnonzero(
            lookup_indices(
                pa.array(pair_keys[starts]), pa.array(user_offset + source_idx)
            )
            < 0
        )
        ranked = unseen[np.lexsort((-_quantize_scores(score[unseen]), user[unseen]))]
        rank = np.arange(len(ranked)) - np.searchsorted(user[ranked], user[ranked]) + 1
        top_idx = ranked[rank <= n]
        arrays = [
            users.take(user[top_idx]),
            rank[rank <= n],
            items.take(item[top_idx]),
            score[top_idx],
            n_votes[top_idx],
        ]
        return pa.table(
            [*arrays, items.take(top_contributor[top_idx])],
            schema=_VOTE_RANKED_ARROW_SCHEMA,
        )

    chunk_ids = (
        np.searchsorted(user_idx, user_idx)
        * np.bincount(link_rows, minlength=1).max()
        // VOTES_AT_ONCE
    )
    return pa.concat_tables(
        map(
            rank_chunk,
            np.split(
                np.arange(len(interactions)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ),
        )
    )


def _join_indices(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of an inner join on two key arrays. ``right_keys`` must be sorted."""
    starts = np.searchsorted(right_keys, left_keys)
    ends = np.searchsorted(right_keys, left_keys, "right")
    left_idx = np.repeat(np.arange(len(left_keys)), ends - starts)
    return (
        left_idx,
        np.arange(len(left_idx)) + (ends - np.cumsum(ends - starts))[left_idx],
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_SCALE + 0.5)
