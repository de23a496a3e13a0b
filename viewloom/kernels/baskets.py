"""Group interactions that are sorted by user into one basket per user."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewloom.columns import USER
from viewloom.kernels.arrays import to_numpy_array, to_contiguous_array

_CELLS_PER_BATCH = 2**18


def group_into_baskets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect each user's remaining columns into a ``basket`` list. No user spans two output batches."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _CELLS_PER_BATCH:
            table = pa.Table.from_batches(buffer)
            baskets = _to_basket_batch(table)
            # Keep the last user's rows buffered, since they may continue in the next batch.
            n_buffered = len(baskets["basket"][-1])
            buffer = table[-n_buffered:].to_batches()
            yield baskets[:-1]
    if n_buffered:
        yield _to_basket_batch(pa.Table.from_batches(buffer))


def _to_basket_batch(interactions: pa.Table) -> pa.RecordBatch:
    runs = pc.run_end_encode(to_contiguous_array(interactions[USER]))
    entries = to_contiguous_array(interactions.drop_columns(USER).to_struct_array())
    offsets = np.append(0, to_numpy_array(runs.run_ends))
    return pa.record_batch(
        {USER: runs.values, "basket": pa.ListArray.from_arrays(offsets, entries)}
    )
