"""Detect benchmark contamination in a corpus to keep test data out of the training set."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    octet_length,
    size,
    sort_array,
)

from viewloom.errors import ParameterError
from viewloom.kernels.arrays import to_numpy_array
from viewloom.limits import Limit
from viewloom.llm.documents import (
    DOC,
    TEXT,
    select_texts,
    filter_by_text,
    exclude_documents,
)
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.kernels.wu_manber import BenchmarkIndex
from viewloom.llm.runtime import get_model_memory_budget, share
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import require_columns

# Maximum bytes of benchmark items to index and broadcast at once. Larger benchmarks need multiple passes.
MAX_INDEX_BYTES = Limit("spark.viewloom.maxBenchmarkBytes", 2**22)
_INDEX_BYTES_CEILING = 2**27

# Building or unpacking an index takes about 13 bytes per byte of prose, and 45 if all words are one letter.
_MEMORY_PER_BYTE = 48


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find n-grams of ``window`` words that each document shares with the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item
    shorter than ``window`` is matched as a single n-gram. Null and empty texts have no words and never
    match. The corpus is never shuffled: it is scanned once per index-sized shard of the benchmark.

    Returns one row per document with ``n_words``, ``hit_words`` (ascending positions of matched words)
    and ``item_ids`` (distinct matching ids, sorted as strings). Items with a duplicate or null
    ``item_id`` are still matched, but null ids are omitted from ``item_ids``.
    """
    texts, (*other_shards, last_shard) = select_texts(docs), _split_benchmark(benchmark)
    hits = [_materialize_hits(texts, shard, window) for shard in other_shards]
    overlap_df = _scan(texts, _index(last_shard, window))
    if hits:
        combined_df = reduce(DataFrame.union, hits, overlap_df)
        overlap_df = combined_df.groupBy(DOC, "n_words").agg(
            _collect_array_union("hit_words"), _collect_array_union("item_ids")
        )
    return overlap_df.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that have a match in :func:`benchmark_overlap`, preserving all columns.

    If the benchmark fits in one index, this takes one scan and no shuffle, however many rows are dropped.
    """
    *other_shards, last_shard = _split_benchmark(benchmark)
    hits = [
        _materialize_hits(select_texts(docs), shard, window) for shard in other_shards
    ]
    if hits:
        docs = exclude_documents(docs, reduce(DataFrame.union, hits))
    index = _index(last_shard, window)
    return filter_by_text(
        docs,
        lambda texts: to_numpy_array(
            index.value.scan(texts)["hit_words"].value_lengths()
        )
        == 0,
    )


def estimate_index_budget(spark_conf: Mapping[str, str]) -> int:
    """Estimate how many bytes of benchmark items fit in memory per scan, clamped to between 4 and 128 MB."""
    return min(
        max(
            get_model_memory_budget(spark_conf) // _MEMORY_PER_BYTE,
            MAX_INDEX_BYTES.default,
        ),
        _INDEX_BYTES_CEILING,
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Split the benchmark into shards that exceed the index size limit by at most one item."""
    require_columns(benchmark, ["item_id", TEXT], "benchmark")
    items = benchmark.select(col("item_id").cast("string"), col(TEXT).cast("string"))
    items = items.filter(col(TEXT) != "").withColumn(
        "size", octet_length(concat_ws("", *items.columns))
    )
    index_budget = estimate_index_budget(
        dict(items.sparkSession.sparkContext.getConf().getAll())
    )
    max_bytes = replace(MAX_INDEX_BYTES, default=index_budget).of(items)
    if (items.agg(F.sum("size")).first()[0] or 0) <= max_bytes:
        return [items]
    numbered_items = add_global_row_numbers(
        items, ["item_id", TEXT], "position", running={"end": "size"}
    )
    offsets = range(0, numbered_items.totals["end"], max_bytes)
    shards = [
        numbered_items.rows.filter(col("end").between(offset + 1, offset + max_bytes))
        for offset in offsets
    ]
    return [shard for shard in shards if not shard.isEmpty()]


def _index(items: DataFrame, window: int) -> Broadcast:
    if window < 1:
        raise ParameterError("window must be positive")
    arrow_table = items.toArrow()
    return share(
        items.sparkSession,
        BenchmarkIndex(arrow_table["item_id"], arrow_table[TEXT], window),
    )


def _scan(texts: DataFrame, index: Broadcast) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch({DOC: chunk[DOC], **index.value.scan(chunk[TEXT])})

    return texts.mapInArrow(
        scan_batches,
        f"{DOC} long, n_words long, hit_words array<int>, item_ids array<string>",
    )


def _materialize_hits(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Eagerly materialize the matching documents so that only one index is in memory at a time."""
    index = _index(items, window)
    hits = materialize(_scan(texts, index).filter(size("hit_words") > 0))
    index.destroy()
    return hits


def _collect_array_union(column: str) -> Column:
    return sort_array(array_distinct(flatten(collect_list(column)))).alias(column)
