"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window is a substring of a fixed number of bytes. Its anchor (minimizer) is the minimum hash of
its shorter n-grams, so it depends only on the window's content. A segment is a run of consecutive
windows with the same anchor. Segment boundaries depend only on the text itself, so a retried task
produces the same rows regardless of how its input is batched.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from viewloom.llm.kernels.batches import expand_group_indices, sizes_to_offsets

# (document id, start offset, whether the bytes are known to recur later, bytes)
Passage = tuple[int, int, bool, bytes]

_GROUP_BYTES = 2**16
_MAX_SEGMENT_WINDOWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    passages: Iterable[Passage], length: int, anchor_length: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of segments with ``anchor``, ``doc_id`` and the ``start`` of the first window.

    With ``with_text``, rows also have ``recurs`` and ``text``. Otherwise they have ``stop``, the
    exclusive end of the window starts, and ``n_anchors``, the anchor's occurrence count in the segment.
    """
    ngrams_per_window = length - anchor_length + 1
    for group in _group_passages(passages, length):
        doc_ids, starts, recurs, texts = zip(*group)
        data, offsets = b"".join(texts), sizes_to_offsets([len(text) for text in texts])
        hashes = (
            _sliding_reduce(
                np.frombuffer(data, np.uint8).astype(np.uint64),
                anchor_length,
                _combine_hashes,
            )
            * _HASH_MULTIPLIER
        )
        anchors = _sliding_reduce(hashes, ngrams_per_window, np.minimum)
        passage_idx, first, stop = _find_anchor_runs(
            anchors, offsets[:-1], offsets[1:] - length + 1
        )
        shift = (np.array(starts) - offsets[:-1])[passage_idx]
        columns = {
            "anchor": anchors[first].view(np.int64),
            "doc_id": np.array(doc_ids, np.int64)[passage_idx],
            "start": (first + shift).astype(np.int32),
        }
        if with_text:
            bounds = zip(first.tolist(), (stop + length - 1).tolist())
            columns["recurs"] = np.array(recurs)[passage_idx]
            columns["text"] = pa.array(
                [data[begin:end] for begin, end in bounds], pa.binary()
            )
        else:
            leading_anchors = np.flatnonzero(hashes[: len(anchors)] == anchors)
            n_before_last_window = np.searchsorted(
                leading_anchors, stop - 1
            ) - np.searchsorted(leading_anchors, first)
            last_window_matches = (
                sliding_window_view(hashes, ngrams_per_window)[stop - 1]
                == anchors[first, None]
            )
            columns["stop"] = (stop + shift).astype(np.int32)
            columns["n_anchors"] = n_before_last_window + last_window_matches.sum(
                axis=1
            )
        yield pa.record_batch(columns)


def _group_passages(
    passages: Iterable[Passage], length: int
) -> Iterator[list[Passage]]:
    """Yield groups that fit in the CPU cache, splitting long passages into overlapping chunks."""
    group, group_bytes = [], 0
    for doc_id, start, recurs, text in passages:
        for offset in range(0, len(text) - length + 1, _GROUP_BYTES):
            chunk = text[offset : offset + _GROUP_BYTES + length - 1]
            group.append((doc_id, start + offset, recurs, chunk))
            group_bytes += len(chunk)
            if group_bytes >= _GROUP_BYTES:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


def _find_anchor_runs(
    anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage index, first window and end of each run of equal anchors, splitting long runs."""
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_idx = np.searchsorted(starts, boundaries[:-1], side="right") - 1
    within_passage = boundaries[:-1] < ends[passage_idx]
    run_idx, chunk_idx = expand_group_indices(
        within_passage * -(-np.diff(boundaries) // _MAX_SEGMENT_WINDOWS)
    )
    first = boundaries[run_idx] + chunk_idx * _MAX_SEGMENT_WINDOWS
    return (
        passage_idx[run_idx],
        first,
        np.minimum(first + _MAX_SEGMENT_WINDOWS, boundaries[run_idx + 1]),
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
