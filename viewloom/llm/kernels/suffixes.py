"""Suffix arrays and longest previous factors (LPF) over segments, a few anchors at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.kernels.batches import (
    flatten_to_bytes,
    expand_group_indices,
    sizes_to_offsets,
    find_run_boundaries,
)

_SORT_BATCH_SIZE = 2**13


def first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows with no earlier occurrence, given segments sorted by anchor.

    Each run has ``doc_id``, ``start``, ``stop`` and ``recurs`` (whether its windows occur again later).
    """
    for bucket in _rebatch_by_anchor(batches, length):
        segments = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_to_bytes(segments["text"])
        segment_idx, positions = expand_group_indices(np.diff(offsets) - length + 1)
        suffix_array, lcp = build_suffix_array(
            sliding_window_view(data, length)[offsets[segment_idx] + positions]
        )
        # Matches shorter than a window are not duplicates, and ignoring them keeps the searches short.
        lpf, source = longest_previous_factors(
            suffix_array, np.where(lcp == length, lcp, 0)
        )
        is_duplicate = lpf == length
        recurs = to_numpy_array(segments["recurs"])[segment_idx]
        recurs[source[is_duplicate]] = True

        boundaries = find_run_boundaries(4 * segment_idx + 2 * is_duplicate + recurs)
        is_first_occurrence = ~is_duplicate[boundaries[:-1]]
        run_starts = boundaries[:-1][is_first_occurrence]
        run_lengths = np.diff(boundaries)[is_first_occurrence]
        start = (
            to_numpy_array(segments["start"])[segment_idx[run_starts]]
            + positions[run_starts]
        )
        yield pa.record_batch(
            {
                "doc_id": to_numpy_array(segments["doc_id"])[segment_idx[run_starts]],
                "start": start.astype(np.int32),
                "stop": (start + run_lengths).astype(np.int32),
                "recurs": recurs[run_starts],
            }
        )


def build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, given as rows of their leading bytes.

    Returns the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    count, depth = suffixes.shape
    keys = pa.Array.from_buffers(
        pa.binary(depth), count, [None, pa.py_buffer(suffixes)]
    )
    suffix_array = to_numpy_array(pc.array_sort_indices(keys)).astype(np.int32)
    sorted_suffixes = suffixes[suffix_array]
    is_mismatch = np.ones((count, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[1:, :depth])
    return suffix_array, is_mismatch.argmax(axis=1).astype(np.int32)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position, the length of the longest earlier match and its start, if any.

    The longest match is with the nearest earlier position on either side in the suffix array.
    """
    left_lcp, left_source = _previous_smaller_with_lcp(suffix_array, lcp)
    next_lcp = np.roll(lcp, -1)
    right_lcp, right_source = (
        array[::-1]
        for array in _previous_smaller_with_lcp(suffix_array[::-1], next_lcp[::-1])
    )
    lpf = np.empty_like(lcp)
    source = np.empty_like(suffix_array)
    lpf[suffix_array] = np.maximum(left_lcp, right_lcp)
    source[suffix_array] = np.where(left_lcp >= right_lcp, left_source, right_source)
    return lpf, source


def _previous_smaller_with_lcp(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the previous smaller position in the suffix array, and that position.

    Sparse tables of range minima let all suffixes skip 2**k larger positions at once, for decreasing
    k. No match spans an adjacent pair with an LCP of zero, which bounds k.
    """
    longest_run = np.diff(np.flatnonzero(np.append(lcp, 0) == 0)).max()
    sparse_tables = [(1, suffix_array, lcp)]
    while 2 * sparse_tables[-1][0] < longest_run:
        span, *minima = sparse_tables[-1]
        next_level = (
            np.minimum(table, np.append(np.zeros(span, np.int32), table[:-span]))
            for table in minima
        )
        sparse_tables.append((2 * span, *next_level))
    active_idx = np.flatnonzero(lcp)
    neighbour = active_idx - 1
    position = suffix_array[active_idx]
    running_lcp = lcp[active_idx]
    for span, min_position, min_lcp in reversed(sparse_tables):
        skip_idx = np.flatnonzero(min_position[neighbour] > position)
        running_lcp[skip_idx] = np.minimum(
            running_lcp[skip_idx], min_lcp[neighbour[skip_idx]]
        )
        neighbour[skip_idx] = np.maximum(neighbour[skip_idx] - span, 0)
    match_length = np.zeros_like(lcp)
    source = np.zeros_like(suffix_array)
    match_length[active_idx], source[active_idx] = running_lcp, suffix_array[neighbour]
    return match_length, source


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Regroup segments into small tables, keeping all rows with the same anchor together."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        window_offsets = sizes_to_offsets(
            to_numpy_array(pc.binary_length(table["text"])) - length + 1
        )
        anchor_starts = find_run_boundaries(to_numpy_array(table["anchor"]))[:-1]
        split_points = anchor_starts[
            find_run_boundaries(window_offsets[anchor_starts] // _SORT_BATCH_SIZE)[:-1]
        ]
        for begin, end in pairwise(split_points):
            yield table.slice(begin, end - begin)
        pending = table.slice(split_points[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
