"""Running top-k candidates per score window for a band of anchors."""

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import (
    ArrowValues,
    explode_lists,
    to_numpy_array,
    iter_row_slices,
)
from viewloom.llm.kernels.batches import expand_group_indices

CANDIDATE_SCHEMA = "anchor_id long, window int, found_id long, score long"

INT64_MAX = np.iinfo(np.int64).max

# Integers up to this limit are exact as doubles, for which matrix multiplication is much faster.
_EXACT_DOUBLE_LIMIT = 2.0**52


def to_padded_matrix(rows: ArrowValues, fill_value: int = 0) -> np.ndarray:
    """Convert a column of integer lists to a matrix, padding shorter lists with ``fill_value``."""
    row_idx, values = explode_lists(rows)
    lengths = np.bincount(row_idx, minlength=len(rows))
    matrix = np.full((len(rows), lengths.max(initial=0)), fill_value)
    matrix[expand_group_indices(lengths)] = to_numpy_array(values)
    return matrix


class WindowedTopK:
    """Tracks the ``k`` highest scores per anchor and score window. Ties go to the smaller id.

    Each anchor has a ``vec_id``, ``label`` and ``vector``, plus the window bounds ``lows`` and ``highs``.
    With ``own_label``, eligible candidates share the anchor's label; otherwise they have any other
    label. An anchor never matches itself.
    """

    def __init__(self, anchors: pa.StructArray, k: int, own_label: bool):
        self._ids = to_numpy_array(anchors.field("vec_id"))
        self._labels = to_numpy_array(anchors.field("label"))
        self._vectors = to_padded_matrix(anchors.field("vector"))
        self._own_label = own_label
        self.lengths = np.linalg.norm(self._vectors, axis=1)
        self.n_verified = 0
        lows = to_padded_matrix(anchors.field("lows"), INT64_MAX)
        self._highs = to_padded_matrix(anchors.field("highs"))
        # Empty slots hold the window's lower bound, so the last slot is always the admission threshold.
        self._scores = np.where(lows <= self._highs, lows, INT64_MAX)[
            :, :, None
        ].repeat(k, axis=2)
        self._found = np.full_like(self._scores, INT64_MAX)
        self._is_vacant = np.ones(self._scores.shape, bool)

    def __len__(self) -> int:
        return len(self._ids)

    def products(self, anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the exact inner products between the selected anchors and ``vectors``."""
        n_dims = min(vectors.shape[1], self._vectors.shape[1])
        upper_bound = self.lengths[anchors].max(initial=0) * np.linalg.norm(
            vectors, axis=1
        ).max(initial=0)
        dtype = float if upper_bound < _EXACT_DOUBLE_LIMIT else np.int64
        queries = self._vectors[anchors, :n_dims].astype(dtype)
        candidates = vectors[:, :n_dims].astype(dtype)
        return (queries @ candidates.T).astype(np.int64)

    def want_labels(
        self, anchors: np.ndarray, min_labels: np.ndarray, max_labels: np.ndarray
    ) -> np.ndarray:
        """Return, for each anchor and label range, whether the range contains an eligible label."""
        label = self._labels[anchors, None]
        if self._own_label:
            return (min_labels <= label) & (label <= max_labels)
        return (min_labels != label) | (max_labels != label)

    def have_room(
        self, anchors: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> np.ndarray:
        """Return, for each anchor, whether a score within the bounds could still enter a top-k list."""
        meets_threshold = max_scores[:, None] >= self._scores[anchors, :, -1]
        return (meets_threshold & (min_scores[:, None] <= self._highs[anchors])).any(
            axis=1
        )

    def offer(
        self,
        anchors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score the candidates against the anchors and insert those that outrank a list's k-th entry."""
        for chunk in iter_row_slices(
            len(anchors) if len(ids) else 0, len(ids) * self._highs.shape[1]
        ):
            chunk_anchors = anchors[chunk]
            scores = self.products(chunk_anchors, vectors)
            self.n_verified += scores.size
            may_qualify = scores >= self._scores[chunk_anchors, :, -1].min(
                axis=1, keepdims=True
            )
            row, column = np.nonzero(
                may_qualify & self.want_labels(chunk_anchors, labels, labels)
            )
            anchor = chunk_anchors[row]
            score = scores[row, column, None]
            candidate_id = ids[column, None]
            kth_score = self._scores[anchor, :, -1]
            kth_id = self._found[anchor, :, -1]
            outranks_kth = (score > kth_score) | (
                (score == kth_score) & (candidate_id <= kth_id)
            )
            is_eligible = (score <= self._highs[anchor]) & (
                candidate_id != self._ids[anchor, None]
            )
            pair, window = np.nonzero(outranks_kth & is_eligible)
            if len(pair):
                self._admit(
                    anchor[pair] * self._highs.shape[1] + window,
                    score[pair, 0],
                    candidate_id[pair, 0],
                )

    def listed(self) -> pa.RecordBatch:
        anchor, window, _ = occupied = np.nonzero(~self._is_vacant)
        columns = [
            self._ids[anchor],
            window.astype(np.int32),
            self._found[occupied],
            self._scores[occupied],
        ]
        return pa.record_batch(columns, ["anchor_id", "window", "found_id", "score"])

    def _admit(self, list_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self._scores.shape[2]
        affected_lists = np.unique(list_idx)
        stored = [
            array.reshape(-1, k)
            for array in (self._scores, self._found, self._is_vacant)
        ]
        incoming = scores, ids, np.zeros(len(ids), bool)
        scores, ids, is_empty = merged = [
            np.append(old[affected_lists], new) for old, new in zip(stored, incoming)
        ]
        list_idx = np.append(affected_lists.repeat(k), list_idx)
        order = np.lexsort((is_empty, ids, -scores, list_idx))
        top_k_idx = order[
            np.searchsorted(list_idx[order], affected_lists)[:, None] + np.arange(k)
        ]
        for array, values in zip(stored, merged):
            array[affected_lists] = values[top_k_idx]
