"""Reduce a materialized DataFrame to a fixed-size array over repeated passes."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewloom.limits import MAX_FETCHED_PARTS

# Maximum number of values collected per pass across all partial results (64 MB).
_MAX_COLLECTED_VALUES = 2**23


class BatchAggregator:
    def __init__(self, stored: DataFrame):
        """``stored`` must contain at least one row."""
        self._stored = stored
        self._n_tasks = stored.rdd.getNumPartitions()

    def fold(
        self,
        map_batch: Callable[[pa.RecordBatch], np.ndarray],
        combine: Callable = np.add,
        size: int = 1,
    ) -> np.ndarray:
        """Map each batch to an array of ``size`` values with ``map_batch`` and reduce them to one flat array.

        Each task pre-aggregates its own arrays. With many tasks, a second stage merges the partial results.
        """

        def merge(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for first in arrays:
                yield pa.record_batch(
                    {"figures": [reduce(combine, arrays, first).tobytes()]}
                )

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                np.frombuffer(packed)
                for batch in batches
                for packed in batch["figures"].to_pylist()
            )

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return merge(map_batch(batch).ravel() for batch in batches)

        partials = self._stored.mapInArrow(aggregate_partition, "figures binary")
        limit = max(
            1, min(MAX_FETCHED_PARTS.of(partials), _MAX_COLLECTED_VALUES // size)
        )
        if self._n_tasks > limit:
            partials = partials.repartition(limit).mapInArrow(
                lambda batches: merge(unpack(batches)), partials.schema
            )
        return reduce(combine, unpack(partials.toArrow().to_batches()))
