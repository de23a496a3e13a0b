"""Group near-duplicates by comparing SimHash fingerprints at the anchors (codewords) of a covering code.

Each distinct fingerprint is indexed under its nearest anchor and probes every anchor within the covering
radius plus the maximum distance, so any two close fingerprints are compared at the nearest anchor of
either. An anchor indexes at most 64 fingerprints, which bounds the work per anchor for any corpus.

Probes are shuffled as one row per shard of anchors and expanded in the task that processes the shard.
At a distance of 2, that is five rows for a fingerprint's 680 probes, regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
)

from viewloom.errors import ParameterError
from viewloom.functions.randomness import random_bucket
from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.components import connected_components
from viewloom.llm.documents import DOC, TEXT, select_texts, exclude_documents
from viewloom.llm.kernels import covering
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import lookup, spread
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize

_PAIR_SCHEMA = "node long, visitor long"

# Small shards are batched for comparison into cells of about this many fingerprints.
_CELL_ROWS = 2**15

# A shard with at most this many unmasked bits is bounded in size and needs no further splitting.
_MIN_FREE_BITS = 16

# A fingerprint probes about 33 anchors at distance 1, 680 at 2 and 10,600 at 3.
_MAX_HAMMING_DISTANCE = 3


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` as a signed long.

    Text is split on ASCII whitespace, with A to Z lower-cased. Each shingle of ``shingle_words``
    words is joined by spaces and hashed with XXH64, seed 42. A text with fewer words is a single
    shingle, and a text with no words, such as a null text, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ParameterError("shingle_words must be positive")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = chunk[TEXT].cast(pa.large_binary()).to_pylist()
            fingerprints = np.array(
                [covering.fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.record_batch(
                {DOC: chunk[DOC], "fingerprint": fingerprints.view(np.int64)}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_partition, f"{DOC} long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents whose fingerprints are within a Hamming distance of ``max_distance``.

    Returns each document's ``fingerprint`` (see :func:`compute_fingerprints`) and ``component_id``, the
    smallest ``doc_id`` in its connected component. Texts with no words are clustered like any others.
    Fingerprints are deduplicated before comparison, so exact duplicates cost no more than one document.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ParameterError(
            f"max_distance must lie between 0 and {_MAX_HAMMING_DISTANCE}"
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min(DOC).alias("node"))
    )
    roots = connected_components(find_near_duplicate_pairs(nodes, max_distance))
    component = coalesce("root", "node").alias("component_id")
    groups = nodes.join(roots, "node", "left").select("fingerprint", component)
    return lookup(fingerprints, groups, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter(col(DOC) != col("component_id")))


def find_near_duplicate_pairs(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Given rows of ``node`` and a unique ``fingerprint``, return close pairs as ``node`` and ``visitor``."""
    probe_radius = covering.COVERING_RADIUS + max_distance
    pair_dfs = []
    initial_routing = dict.fromkeys(["route", "mask", "shard"], lit(0).cast("long"))
    pending, routes = distinct_df.select("node", "fingerprint").withColumns(
        initial_routing
    ), {0: covering.Route()}
    # Large near-duplicate clusters skew a few shards, which are then split on additional bits.
    while pending is not None:
        child_routes = [
            (parent, child)
            for parent, route in routes.items()
            for child in route.refined(probe_radius)
        ]
        n_cells = pending.count() // _CELL_ROWS + 1
        unskewed, pending = route_to_shards(pending, child_routes), None
        if (
            min(route.mask.bit_count() for _, route in child_routes)
            < 64 - _MIN_FREE_BITS
        ):
            unskewed, pending = split_hot_groups(unskewed, ["route", "shard"])
        pair_dfs.append(
            _compare_within_cells(
                unskewed, [route for _, route in child_routes], n_cells, max_distance
            )
        )
        if pending is not None:
            pending = checkpoint_and_clean_shuffle(pending)
            routes = {
                index: child_routes[index][1]
                for (index,) in pending.select("route").distinct().collect()
            }
    return reduce(DataFrame.union, pair_dfs)


def route_to_shards(
    df: DataFrame, child_routes: Sequence[tuple[int, covering.Route]]
) -> DataFrame:
    """Replicate each row to the shards it probes or is indexed in, for each child of its current route."""
    mapping = [
        (parent, index, _to_signed_int64(route.mask))
        for index, (parent, route) in enumerate(child_routes)
    ]
    mapping = create_small_df(
        df.sparkSession, mapping, "route long, next_route long, next_mask long"
    )
    shards = array(
        *(
            bits.bitwiseAND(col("next_mask"))
            for bits in (col("fingerprint"), _nearest_codeword())
        )
    )
    routed = df.join(broadcast(mapping), "route")
    routed = routed.withColumn("next_shard", explode(array_distinct(shards)))
    routed = routed.filter(col("next_shard").bitwiseAND(col("mask")) == col("shard"))
    return routed.select(
        "node", "fingerprint", "next_route", "next_mask", "next_shard"
    ).toDF(*df.columns)


def _compare_within_cells(
    df: DataFrame, routes: list[covering.Route], n_cells: int, max_distance: int
) -> DataFrame:
    def find_pairs(cell: pa.Table) -> pa.Table:
        route = routes[cell["route"][0].as_py()]
        nodes = to_numpy_array(cell["node"])
        fingerprints, shards = (
            to_numpy_array(cell[name]).view(np.uint64)
            for name in ("fingerprint", "shard")
        )
        anchors = covering.home_anchors(fingerprints)
        flips = route.flips(covering.COVERING_RADIUS + max_distance)
        probe_rows, indexed_rows = (
            np.flatnonzero(bits & route.mask == shards)
            for bits in (fingerprints, anchors)
        )
        pairs = [np.empty((2, 0), np.int64)]
        for probe_idx, match_idx in covering.probe_anchors(
            fingerprints[probe_rows], flips, anchors[indexed_rows]
        ):
            candidates = np.array([indexed_rows[match_idx], probe_rows[probe_idx]])
            is_close = (
                np.bitwise_count(
                    fingerprints[candidates[0]] ^ fingerprints[candidates[1]]
                )
                <= max_distance
            )
            pairs.append(
                nodes[
                    candidates[
                        :, is_close & (nodes[candidates[0]] < nodes[candidates[1]])
                    ]
                ]
            )
        return pa.table(list(np.hstack(pairs)), ["node", "visitor"])

    cells = df.drop("mask").withColumn("cell", random_bucket(lit(n_cells), "shard"))
    return (
        spread(cells, "route", "cell")
        .groupBy("route", "cell")
        .applyInArrow(find_pairs, _PAIR_SCHEMA)
    )


def _nearest_codeword() -> Column:
    fingerprint = col("fingerprint")
    parities = (
        bit_count(fingerprint.bitwiseAND(_to_signed_int64(mask))) % 2
        for mask in covering.PARITY_CHECKS
    )
    syndrome = sum(parity * 2**i for i, parity in enumerate(parities))
    return fingerprint.bitwiseXOR(
        call_function("shiftleft", lit(1).cast("long"), syndrome).bitwiseAND(-2)
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
