"""Helpers for processing Arrow text batches as flat byte and word arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewloom.kernels.arrays import ArrowValues, to_numpy_array, to_contiguous_array

CHUNK_BYTES = 2**20

# Translation table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and zeroes the rest.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``column`` holds at most ``chunk_bytes`` bytes plus one value."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            to_numpy_array(pc.binary_length(batch[column]).fill_null(0))
        )[:-1]
        for start, end in pairwise(find_run_boundaries(byte_offsets // chunk_bytes)):
            yield batch.slice(start, end - start)
            # Python workers are reused across tasks, and Arrow would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def flatten_to_bytes(texts: ArrowValues) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def tokenize_words(texts: ArrowValues) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words of all texts and the per-text offsets."""
    data, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    in_word = data > 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    first = np.flatnonzero(in_word & ~continues_word[:-1])
    last = np.flatnonzero(in_word & ~continues_word[1:])
    return unflatten_bytes(
        data[in_word], sizes_to_offsets(last - first + 1)
    ), np.searchsorted(first, offsets)
