"""Helpers for processing Arrow batches and converting their columns to NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a kernel's working array: 8 MB of doubles.
CELL_BUDGET = 2**20

ArrowValues = pa.Array | pa.ChunkedArray


def to_contiguous_array(values: ArrowValues) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_numpy_array(values: ArrowValues) -> np.ndarray:
    return to_contiguous_array(values).to_numpy(zero_copy_only=False)


def as_matrix(vectors: ArrowValues) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        to_numpy_array(to_contiguous_array(vectors).flatten())
        .astype(float)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lookup_indices(values: ArrowValues, vocabulary: ArrowValues) -> np.ndarray:
    """Return the vocabulary index of each value, or -1 if it is absent. Null matches null."""
    return to_numpy_array(
        pc.index_in(values, value_set=to_contiguous_array(vocabulary)).fill_null(-1)
    )


def explode_lists(lists: ArrowValues) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the parent row indices and the elements."""
    lists = to_contiguous_array(lists)
    lengths = to_numpy_array(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def dense(
    rows: np.ndarray, columns: np.ndarray, values: ArrowValues, shape: tuple
) -> np.ndarray:
    """Build a dense matrix from sparse (COO) entries, skipping those whose row or column is -1."""
    matrix = np.zeros(shape)
    is_valid = (rows >= 0) & (columns >= 0)
    matrix[rows[is_valid], columns[is_valid]] = to_numpy_array(values)[is_valid]
    return matrix


def dense_rows(lists: ArrowValues, vocabulary: ArrowValues) -> np.ndarray:
    """Build a dense matrix with one row per list of (key, value) and one column per vocabulary entry."""
    rows, entries = explode_lists(lists)
    keys, values, *_ = entries.flatten()
    return dense(
        rows, lookup_indices(keys, vocabulary), values, (len(lists), len(vocabulary))
    )


def iter_row_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to keep a working array within ``CELL_BUDGET``."""
    chunk_size = max(1, CELL_BUDGET // max(1, cells_per_row))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
