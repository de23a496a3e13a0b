"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from viewloom.errors import InputError
from viewloom.llm.documents import DOC, select_texts
from viewloom.llm.kernels.batches import (
    unflatten_bytes,
    iter_chunks,
    expand_group_indices,
)
from viewloom.llm.kernels.encoder import Encoder
from viewloom.llm.runtime import share

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Larger than other chunk sizes because every chunk is compared against the encoder's entire cache.
ENCODING_BYTES = 2**22


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer from the submitting machine, given a path or a file name in ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if not path.is_file():
        raise InputError(
            f"no tokenizer at {path}; give its full path or set TOKENIZER_DIR"
        )
    return share(spark, Encoder(path.read_text(encoding="utf-8")))


def tokenize_to_sequences(
    docs: DataFrame, max_length: int, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Tokenize each document, append the end id, and split into sequences of ``max_length`` plus a remainder.

    Returns one row per sequence: ``doc_id``, ``token_start`` within the document, ``n_tokens``, and
    ``packed_ids`` as little-endian 16-bit integers, or 32-bit if needed. An empty or null text has one id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODING_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"], END_ID)
            ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
            doc_indices, seq_indices = expand_group_indices(
                -(-np.diff(offsets) // max_length)
            )
            seq_offsets = np.append(
                offsets[doc_indices] + seq_indices * max_length, len(ids)
            )
            packed = unflatten_bytes(
                ids.view(np.uint8), seq_offsets * ids.itemsize
            ).cast(pa.binary())
            columns = [
                chunk[DOC].take(doc_indices),
                seq_indices * max_length,
                np.diff(seq_offsets),
                packed,
            ]
            yield pa.record_batch(
                columns, [DOC, "token_start", "n_tokens", "packed_ids"]
            )

    schema = f"{DOC} long, token_start long, n_tokens long, packed_ids binary"
    return select_texts(docs).mapInArrow(encode_partition, schema)
