"""Exact deduplication that avoids skew by keeping very frequent texts out of the shuffle."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lower, sha2, unhex

from viewloom.errors import ParameterError
from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.documents import (
    DOC,
    TEXT,
    ascii_lower,
    select_texts,
    exclude_documents,
)
from viewloom.sources.scratch import materialize

DIGEST = "text_sha256"


def find_exact_duplicates(docs: DataFrame, n_counters: int = 8192) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing and mark each group's largest ``doc_id`` as kept.

    Up to ``n_counters`` frequent digests are broadcast with their ``keep_id``, which resolves their
    duplicates without a shuffle. Only the remaining rows are shuffled, and none of their groups exceeds
    ``1 / n_counters`` of all rows. Set ``n_counters`` to at least the number of shuffle partitions.

    Returns one row per document with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null and empty texts form one group.
    """
    if n_counters < 1:
        raise ParameterError("n_counters must be positive")
    digest = unhex(sha2(ascii_lower(TEXT), 256))
    digests = materialize(select_texts(docs).select(DOC, digest.alias(DIGEST)))
    heavy_hitters = broadcast(find_frequent_digests(digests, n_counters))
    digest_window = Window.partitionBy(DIGEST)
    infrequent_df = digests.join(heavy_hitters, DIGEST, "anti").withColumns(
        {
            "keep_id": F.max(DOC).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return infrequent_df.unionByName(digests.join(heavy_hitters, DIGEST)).select(
        DOC,
        "keep_id",
        "group_size",
        (col(DOC) == col("keep_id")).alias("kept"),
        lower(F.hex(DIGEST)).alias(DIGEST),
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = 8192) -> DataFrame:
    """Return the documents marked as kept by :func:`find_exact_duplicates`, preserving all columns."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, n_counters).filter(~col("kept"))
    )


def find_frequent_digests(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for duplicate digests in over ``1 / (n_counters + 1)`` of rows.

    Misra-Gries summaries are merged by summing them and keeping the largest counters, which retains
    every such digest. The summaries undercount, so a second pass counts the candidates exactly.
    """
    summarize = partial(misra_gries, n_counters=n_counters)
    summaries = digests.select(DIGEST).mapInArrow(
        summarize, f"{DIGEST} binary, weight long"
    )
    merged_df = summaries.groupBy(DIGEST).agg(F.sum("weight").alias("weight"))
    candidates = merged_df.orderBy(desc("weight"), DIGEST).limit(n_counters)
    exact_counts = (
        digests.join(broadcast(candidates), DIGEST, "semi")
        .groupBy(DIGEST)
        .agg(F.max(DOC).alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (n_counters + 1))
        )
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize N rows as up to ``n_counters`` digests, each undercounted by at most ``N / (n_counters + 1)``."""
    counters = []
    for batch in batches:
        weighted_batch = batch.append_column(
            "weight", pa.array(np.ones(len(batch), np.int64))
        )
        combined = pa.Table.from_batches([weighted_batch, *counters])
        aggregated = combined.group_by(DIGEST, use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = to_numpy_array(aggregated["weight_sum"])
        if len(weights) > n_counters:
            weights = weights - np.partition(weights, -n_counters - 1)[-n_counters - 1]
        counters = (
            pa.table([aggregated[DIGEST], weights], schema=weighted_batch.schema)
            .filter(weights > 0)
            .to_batches()
        )
    yield from counters
