"""Read and write a corpus as binary token id files with patched frame of reference (PFOR) compression.

A token folder contains ``shards/*.pfor``, whose format is described in :mod:`viewloom.llm.kernels.pfor`,
and a Parquet ``manifest`` that lists them in document order. Unlisted shards are ignored. Shards are
content-addressed and committed by rename, so a failed, retried or duplicate task never leaves an
incorrect or partial file under a name in the manifest.
"""

import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from xxhash import xxh3_64_hexdigest

from viewloom.errors import InputError, ParameterError, StorageError
from viewloom.kernels.arrays import CELL_BUDGET, to_numpy_array
from viewloom.llm.documents import DOC, select_texts
from viewloom.llm.kernels.batches import iter_chunks, lists, find_run_boundaries
from viewloom.llm.kernels.encoder import Encoder
from viewloom.llm.kernels.pfor import ShardReader, encode_shard
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    ENCODING_BYTES,
    END_ID,
    broadcast_encoder,
)
from viewloom.operators.distributed.joins import spread
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.filesystem import Location
from viewloom.sources.output import JobOutput

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, n_bytes long"
)

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


def write_token_files(
    docs: DataFrame,
    output: JobOutput,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int = END_ID,
    percentile: float = 90.0,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Write each document's token ids, terminated by ``end_id``, in ``doc_id`` order.

    Each block is bit-packed at the width that fits ``percentile`` percent of its ids; the rest are stored
    as exceptions. A shard ends on a document boundary, soon after reaching ``shard_tokens`` ids. An empty
    or null text produces only the end id, and an empty table produces no shards.

    Returns the manifest, with one row per ``file``: ``first_doc_id``, ``last_doc_id``, ``n_tokens``,
    ``n_bytes``, a 1-based ``shard_no`` and ``start``, the number of ids in all preceding shards.
    """
    if not 0 < percentile <= 100 or shard_tokens < 1:
        raise ParameterError(
            "percentile must lie in (0, 100] and shard_tokens be positive"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    shards_uri = to_arrow_uri((output.folder / "shards").uri)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sizes, ids in _iter_shard_contents(
            batches, encoder.value, end_id, shard_tokens
        ):
            content = encode_shard(doc_ids, sizes, ids, percentile)
            name = f"{doc_ids[0]:019d}-{xxh3_64_hexdigest(content)}.pfor"
            _write_atomically(shards_uri, name, content)
            doc_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            yield pa.record_batch(
                {
                    "file": [name],
                    **doc_range,
                    "n_tokens": [len(ids)],
                    "n_bytes": [len(content)],
                }
            )

    sorted_docs = select_texts(docs).repartitionByRange(DOC).sortWithinPartitions(DOC)
    shards = checkpoint_and_clean_shuffle(
        sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA)
    )
    numbered = add_global_row_numbers(
        shards, ["first_doc_id"], "shard_no", running={"end": "n_tokens"}
    ).rows
    manifest = numbered.withColumn("start", col("end") - col("n_tokens")).drop("end")
    return output.parquet("manifest", manifest)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a token folder, failing if any shard has a checksum mismatch.

    Returns one row per document: ``start``, its token offset in the corpus, ``n_tokens``, ``ids_crc32``
    over its ids as little-endian 32-bit integers, and ``ids`` if ``with_ids`` is set.
    """
    root = Location(spark, folder)
    shards_uri = to_arrow_uri((root / "shards").uri)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _decode_documents(
                    _fetch(shards_uri, entry["file"]), entry["start"], with_ids
                )

    if not (root / "manifest").exists():
        raise InputError(f"{folder} holds no manifest of token files")
    manifest = spark.read.parquet((root / "manifest").pattern).select("file", "start")
    schema = f"{DOC} long, start long, n_tokens long, ids_crc32 long"
    return spread(manifest, "file").mapInArrow(
        read_shards, f"{schema}, ids array<int>" if with_ids else schema
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent, failing fast on unsupported schemes."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise StorageError(
            f"token shards cannot be kept at {uri}; use one of {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


def _iter_shard_contents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document sizes and token ids of each shard."""
    parts, n_tokens = [], 0
    for chunk in iter_chunks(batches, min(ENCODING_BYTES, shard_tokens)):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        parts.append((to_numpy_array(chunk[DOC]).copy(), np.diff(offsets), ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            content, parts, n_tokens = (
                [np.concatenate(column) for column in zip(*parts)],
                [],
                0,
            )
            yield content
    if parts:
        yield [np.concatenate(column) for column in zip(*parts)]


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = posixpath.join(path, f".{uuid4().hex}.draft")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, posixpath.join(path, name))


def _fetch(folder: str, name: str) -> ShardReader:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(posixpath.join(path, name)) as file:
        content = file.read()
    if xxh3_64_hexdigest(content) not in name:
        raise ValueError(f"token shard {name} is damaged")
    return ShardReader(content)


def _decode_documents(
    shard: ShardReader, start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for doc_start, doc_end in pairwise(
        find_run_boundaries(shard.offsets[:-1] // CELL_BUDGET)
    ):
        offsets = shard.offsets[doc_start : doc_end + 1]
        ids, local_offsets = shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
        columns = {
            DOC: shard.doc_ids[doc_start:doc_end],
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[begin:end]) for begin, end in pairwise(local_offsets)
            ],
        }
        if with_ids:
            columns["ids"] = lists(local_offsets, ids.astype(np.int32))
        yield pa.record_batch(columns)
