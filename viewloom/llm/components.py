"""Distributed connected components for corpus-scale graphs."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import lookup

# Number of Arrow edge batches that a task contracts in memory at a time.
_BATCHES_PER_CHUNK = 64


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``pairs`` holds the edges as two columns of long ids. Roots have no output row of their own.

    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al.,
    Connected Components in MapReduce and Beyond). Each step aggregates a minimum per node and joins
    it back, so no task collects all neighbours of a high-degree node. Between steps, each task
    contracts its local edges into stars, which reduces the edge count of dense components.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = checkpoint_and_clean_shuffle(edges.filter(col("node") > col("root")))
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffle(
            _contract_partitions(
                _small_star(
                    checkpoint_and_clean_shuffle(
                        _contract_partitions(_large_star(edges))
                    )
                )
            )
        )
    return edges.distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _min_neighbours(edges, "node"), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    by_endpoint = edges.select(
        explode(array("node", "root")).alias("end"), "root"
    ).groupBy("end")
    return (
        by_endpoint.agg((F.min("root") < F.max("root")).alias("is_torn"))
        .filter("is_torn")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_contract_edge_batches, "node long, root long")


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [to_numpy_array(edges["node"]), to_numpy_array(edges["root"])],
            return_inverse=True,
        )
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = ids[root] < ids
        yield pa.record_batch({"node": ids[is_leaf], "root": ids[root[is_leaf]]})
