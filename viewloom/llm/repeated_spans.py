"""Remove long repeated byte strings using suffix arrays and longest previous factors.

Building one suffix array over the corpus would shuffle many times the corpus size. However, two suffixes
only need comparing if their first ``min_length`` bytes (their window) are equal. Suffixes are therefore
bucketed by an anchor, a hash that is always the same for equal windows and usually the same for
adjacent windows, so adjacent windows can be shuffled together as one text segment:

1. Count anchors without shuffling their text. An anchor that occurs once has no repeated window.
2. Extract the remaining segments and deduplicate them, keeping the first occurrence.
3. Split oversized buckets using progressively longer anchors, up to the full window.
4. Build a suffix array per bucket. Its longest previous factors identify windows with an earlier
   occurrence, and their sources identify windows with a later one.

Hashes are used only for bucketing. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from viewloom.errors import ParameterError
from viewloom.limits import Limit
from viewloom.llm.documents import DOC, TEXT, select_texts
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.kernels.stretches import Passage, split_into_segments
from viewloom.llm.kernels.suffixes import first_occurrences
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.operators.distributed.joins import among, anti_join, spread

# Maximum number of suffixes a task sorts per anchor. Larger buckets are split using longer anchors.
MAX_BUCKET_SUFFIXES = Limit("spark.viewloom.maxBucketSuffixes", 2**16)

_RANGES_TYPE = "array<struct<start: int, stop: int>>"
_POSITION_SCHEMA = f"anchor long, {DOC} long, start int"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, recurs boolean, {TEXT} binary"


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or a lower offset in the same text, even if the
    two overlap. If ``keep_first`` is false, the first occurrence is removed too. Substrings are matched on
    the original input and never cross documents, so nothing is removed from shorter, empty or null texts.

    Returns one row per document with ``n_bytes``, the size of its UTF-8 text; the removed ``spans``, as
    maximal ``[start, stop)`` byte ranges; and the ``kept`` bytes. A span may split a multi-byte character.
    """
    if min_length < 1:
        raise ParameterError("min_length must be positive")
    texts = select_texts(docs).withColumn(TEXT, col(TEXT).cast("binary"))
    anchor_lengths = sorted(
        {-(-min_length // 4), min_length - min_length // 8, min_length}
    )
    remaining_window_spans = transform(
        _gaps("ranges", F.length(TEXT) - min_length + 1),
        lambda windows: windows.withField("stop", windows["stop"] + min_length - 1),
    )

    unique_windows = _find_unique_windows(texts, min_length, anchor_lengths[0])
    candidates = texts.join(unique_windows, DOC, "left").withColumn(
        "ranges", remaining_window_spans
    )
    buckets = spread(
        _build_bounded_buckets(candidates, min_length, anchor_lengths), "anchor"
    )
    first_windows = buckets.sortWithinPartitions("anchor").mapInArrow(
        partial(first_occurrences, length=min_length),
        f"{DOC} long, start int, stop int, recurs boolean",
    )
    if not keep_first:
        first_windows = first_windows.filter(~col("recurs"))
    ranges = unique_windows.union(
        first_windows.select(DOC, array(struct("start", "stop")))
    )
    kept_windows = checkpoint_and_clean_shuffle(
        ranges.groupBy(DOC).agg(
            _merge_ranges(flatten(collect_list("ranges"))).alias("ranges")
        )
    )

    kept_ranges = _gaps(remaining_window_spans, F.length(TEXT))
    return (
        texts.join(kept_windows, DOC, "left")
        .select(
            DOC,
            TEXT,
            kept_ranges.alias("ranges"),
            F.length(TEXT).cast("long").alias("n_bytes"),
        )
        .withColumn("spans", _gaps("ranges", col("n_bytes").cast("int")))
        .mapInArrow(
            _concat_text_ranges,
            f"{DOC} long, n_bytes long, spans {_RANGES_TYPE}, kept binary",
        )
    )


def _find_unique_windows(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each document's ``ranges`` of window start offsets whose anchor occurs only once."""
    anchors = texts.mapInArrow(
        lambda batches: split_into_segments(
            _passages_from_texts(batches), length, anchor_length, with_text=False
        ),
        f"{_POSITION_SCHEMA}, stop int, n_anchors long",
    )
    position_aggs = [F.max(column).alias(column) for column in (DOC, "start", "stop")]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n"), *position_aggs)
        .filter(col("n") == 1)
    )
    ranges = _merge_ranges(collect_list(struct("start", "stop")))
    return checkpoint_and_clean_shuffle(
        unique_anchors.repartition(DOC).groupBy(DOC).agg(ranges.alias("ranges"))
    )


def _build_bounded_buckets(
    candidates: DataFrame, length: int, anchor_lengths: list[int]
) -> DataFrame:
    """Return the deduplicated segments of the candidate ranges, splitting oversized buckets by longer anchors."""
    results = []
    pending = candidates
    read_passages = _passages_from_candidate_ranges
    for anchor_length in anchor_lengths:
        segments = checkpoint_and_clean_shuffle(
            _deduplicate_segments(pending, read_passages, length, anchor_length)
        )
        sizes = segments.groupBy("anchor").agg(F.sum("n_windows").alias("n_windows"))
        hot_anchors = checkpoint_and_clean_shuffle(
            sizes.filter(col("n_windows") > MAX_BUCKET_SUFFIXES.of(candidates))
        )
        if anchor_length == length or hot_anchors.isEmpty():
            results.append(segments)
            break
        results.append(anti_join(segments, hot_anchors, "anchor"))
        pending = among(segments, hot_anchors, "anchor")
        read_passages = _passages_from_segments
    return reduce(DataFrame.unionByName, results)


def _deduplicate_segments(
    rows: DataFrame, read_passages, length: int, anchor_length: int
) -> DataFrame:
    """Split the rows' passages into segments and deduplicate by content, keeping the first occurrence."""
    segments = rows.mapInArrow(
        lambda batches: split_into_segments(
            read_passages(batches), length, anchor_length, with_text=True
        ),
        _SEGMENT_SCHEMA,
    )
    is_repeated = (count("*") > 1) | bool_or("recurs")
    first_position = F.min(struct(DOC, "start"))
    deduplicated = segments.groupBy("anchor", TEXT).agg(
        first_position.alias("first"), is_repeated.alias("recurs")
    )
    n_windows = (F.length(TEXT) - length + 1).alias("n_windows")
    return deduplicated.select("anchor", "first.*", "recurs", TEXT, n_windows)


def _gaps(ranges: Column | str, end: Column) -> Column:
    """Return the complement of the ascending ``ranges`` within ``[0, end)``. Null is treated as empty."""

    def find_gaps(covered: Column) -> Column:
        starts = array_prepend(covered["stop"], 0)
        stops = array_append(covered["start"], end)
        return F.filter(
            arrays_zip(starts, stops).cast(_RANGES_TYPE),
            lambda gap: gap["start"] < gap["stop"],
        )

    # Bind the ranges to a lambda argument so they are evaluated once, however often they are referenced.
    return transform(array(coalesce(ranges, array().cast(_RANGES_TYPE))), find_gaps)[0]


def _merge_ranges(ranges: Column) -> Column:
    """Sort disjoint ranges in ascending order and merge adjacent ones."""
    end = lit(2**31 - 1)
    return _gaps(_gaps(sort_array(ranges), end), end)


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        yield from zip(*(chunk[column].to_pylist() for column in columns))


def _passages_from_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[Passage]:
    return ((doc_id, 0, False, text) for doc_id, text in _iter_rows(batches, DOC, TEXT))


def _passages_from_candidate_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Passage]:
    for doc_id, text, ranges in _iter_rows(batches, DOC, TEXT, "ranges"):
        for span in ranges:
            yield doc_id, span["start"], False, text[span["start"] : span["stop"]]


def _passages_from_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Passage]:
    return _iter_rows(batches, DOC, "start", "recurs", TEXT)


def _concat_text_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = _iter_rows([chunk], TEXT, "ranges")
        kept_bytes = [
            b"".join(text[span["start"] : span["stop"]] for span in ranges)
            for text, ranges in rows
        ]
        yield chunk.select([DOC, "n_bytes", "spans"]).append_column(
            "kept", pa.array(kept_bytes, pa.binary())
        )
