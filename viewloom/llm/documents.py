"""Shared preprocessing and postprocessing for document operators."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    max_by,
    md5,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from viewloom.functions.randomness import random_fraction
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.runtime import (
    broadcast_if_small,
    set_default_arrow_batch_size,
    checkpoint_and_clean_shuffle,
)
from viewloom.sources.tables import require_columns

DOC = "doc_id"
TEXT = "text"

# DataFrames known to have unique ids, so operators that share an input run the check only once.
_DEDUPLICATED_DFS: WeakSet[DataFrame] = WeakSet()


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and dropping null ids.

    Uniqueness is checked first, so texts are only shuffled if there are duplicate ids.
    """
    require_columns(docs, [DOC, TEXT], "documents")
    set_default_arrow_batch_size(docs.sparkSession)
    valid_df = docs.filter(col(DOC).isNotNull())
    if (
        docs in _DEDUPLICATED_DFS
        or valid_df.groupBy(DOC).count().filter(col("count") > 1).isEmpty()
    ):
        _DEDUPLICATED_DFS.add(docs)
        return valid_df
    row = struct("*")
    packed_df = valid_df.select(
        DOC, row.alias("row"), struct(TEXT, md5(to_json(row))).alias("order")
    )
    return (
        packed_df.groupBy(DOC).agg(max_by("row", "order").alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col(TEXT).cast("string"), lit(""))
    return deduplicate_by_doc_id(docs).select(
        col(DOC).cast("long").alias(DOC), text.alias(TEXT)
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter documents by a text predicate, preserving all columns. Scans once without shuffling text.

    ``predicate`` takes an array of non-null texts and returns a boolean mask.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.filter(predicate(chunk[TEXT].fill_null("")))

    # Rename the other columns by position, since their names may contain dots or be duplicated.
    temp_names = (
        TEXT if name == TEXT else f"_{index}" for index, name in enumerate(docs.columns)
    )
    renamed_df = (
        deduplicate_by_doc_id(docs)
        .toDF(*temp_names)
        .withColumn(TEXT, col(TEXT).cast("string"))
    )
    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(*docs.columns)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected_df``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    ids = checkpoint_and_clean_shuffle(
        rejected_df.select(col(DOC).alias("rejected_id"))
    )
    ids = broadcast_if_small(ids, ids.count())
    return docs.join(ids, docs[DOC] == ids["rejected_id"], "anti")


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest id hashes, prefiltering so that no task sorts every row."""
    n_rows = df.count()
    hash_fraction = random_fraction(DOC)
    if n_rows <= limit:
        return df
    return (
        df.filter(hash_fraction <= (2 * limit + 50) / n_rows)
        .orderBy(hash_fraction, DOC)
        .limit(limit)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version or locale."""
    # Fast path: lower is equivalent on ASCII text and avoids translate's decoding and per-character lookup.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
