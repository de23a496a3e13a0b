"""Fine-tune and evaluate the secret tagger on a table of labelled texts.

A labelled table contains documents with a ``spans`` column, listing each secret's ``start`` and ``end``
in code points. A null or empty list means the text has no secrets. Spans that are null, have a null start
or end, or are empty are ignored. Other edge cases are handled as described in :mod:`viewloom.llm`.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    try_divide,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import total
from viewloom.functions.randomness import random_key, random_bucket
from viewloom.llm.documents import DOC, TEXT, deduplicate_by_doc_id
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.kernels.crf import TAGS, ChainModel
from viewloom.llm.secret_examples import Example
from viewloom.llm.secret_scan import find_secrets, tagged_chains
from viewloom.operators.distributed.folding import BatchAggregator
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import require_columns

_MINIBATCH_BYTES = 2**14

# Weight updates are rounded to multiples of this step so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20


def fine_tune_secret_tagger(
    tagger: ChainModel, labelled: DataFrame, passes: int = 4, shard_bytes: int = 2**22
) -> ChainModel:
    """Fine-tune a tagger on the full texts of a labelled table. An empty table leaves it unchanged.

    Texts are hash-partitioned by id into shards of about ``shard_bytes``. In each pass, tasks train the
    current model on their shards, and each weight is updated by the mean delta of the shards that use
    it (iterative parameter mixing; McDonald, Hall and Mann, 2010). No text is collected to the driver,
    and the model is independent of partitioning and task retries.
    """
    if min(passes, shard_bytes) < 1:
        raise ParameterError("passes and shard_bytes must be positive")
    examples = _normalize_labelled_examples(labelled).filter(col(TEXT) != "")
    n_shards = math.ceil(
        examples.agg(total(octet_length(TEXT))).first()[0] / shard_bytes
    )
    if not n_shards:
        return tagger
    ordered_examples = sort_array(
        collect_list(struct(random_key(DOC).alias("draw"), TEXT, "spans"))
    )
    shards = examples.groupBy(random_bucket(lit(n_shards), DOC)).agg(
        ordered_examples.alias("examples")
    )
    aggregator = BatchAggregator(materialize(shards.select("examples")))
    size = 2 * tagger.weights.size
    for _ in range(passes):
        sums = aggregator.fold(
            partial(_aggregate_weight_updates, tagger), size=size
        ).reshape(-1, len(TAGS) + 1)
        transition_deltas, weight_deltas = np.split(
            sums[:, 1:] / np.maximum(sums[:, :1], 1), [len(TAGS)]
        )
        tagger = ChainModel(
            tagger.weights + weight_deltas.astype(np.float32),
            tagger.transitions + transition_deltas,
        )
    return tagger


def evaluate_secret_tagger(tagger: ChainModel, labelled: DataFrame) -> DataFrame:
    """Scan the labelled texts with the patterns and the tagger, and return one row of metrics.

    ``recall`` is the fraction of the ``n_secrets`` fully covered by a detected span, since a partly
    redacted key still leaks. ``precision`` is the fraction of the ``n_found`` spans that overlap a
    secret. A metric is null when its denominator is zero.
    """
    examples = _normalize_labelled_examples(labelled)
    joined = find_secrets(examples, tagger).join(
        examples.select(DOC, col("spans").alias("secrets")), DOC
    )

    def is_fully_covered(secret: Column) -> Column:
        return exists(
            "spans",
            lambda span: (span.start <= secret.start) & (secret.end <= span.end),
        )

    def overlaps_secret(span: Column) -> Column:
        return exists(
            "secrets",
            lambda secret: (span.start < secret.end) & (secret.start < span.end),
        )

    counts = joined.agg(
        count("*").alias("n_documents"),
        total(F.size("secrets")).alias("n_secrets"),
        total(F.size(F.filter("secrets", is_fully_covered))).alias("n_caught"),
        total(F.size("spans")).alias("n_found"),
        total(F.size(F.filter("spans", overlaps_secret))).alias("n_right"),
    )
    recall = try_divide("n_caught", "n_secrets")
    precision = try_divide("n_right", "n_found")
    return counts.withColumns({"recall": recall, "precision": precision})


def _normalize_labelled_examples(labelled: DataFrame) -> DataFrame:
    require_columns(labelled, [DOC, TEXT, "spans"], "of labelled secrets")

    def cast_bounds(span: Column) -> Column:
        return struct(
            *(span[field].cast("long").alias(field) for field in ("start", "end"))
        )

    spans = F.filter(
        transform("spans", cast_bounds), lambda span: span.start < span.end
    )
    return deduplicate_by_doc_id(labelled).select(
        col(DOC).cast("long"),
        coalesce(col(TEXT).cast("string"), lit("")).alias(TEXT),
        sort_array(array_distinct(coalesce(spans, array()))).alias("spans"),
    )


def _aggregate_weight_updates(tagger: ChainModel, shards: pa.RecordBatch) -> np.ndarray:
    """For each transition and weight row, count the shards that update it and sum their deltas."""
    sums = np.zeros((len(TAGS) + len(tagger.weights), 1 + len(TAGS)))
    for shard in shards["examples"]:
        minibatches = iter_chunks(
            [pa.RecordBatch.from_struct_array(shard.values)], _MINIBATCH_BYTES
        )
        tagged_batches = (
            tagged_chains(list(map(_row_to_example, batch.to_pylist())))
            for batch in minibatches
        )
        trained = tagger.taught(
            examples for examples in tagged_batches if len(examples.tags)
        )
        delta = np.vstack(
            [trained.transitions - tagger.transitions, trained.weights - tagger.weights]
        )
        delta = np.round(delta / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        sums += np.column_stack([delta.any(axis=1), delta])
    return sums


def _row_to_example(row: dict) -> Example:
    return row[TEXT], [(span["start"], span["end"]) for span in row["spans"]]
