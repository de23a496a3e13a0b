"""Test labelled training data for custom secret formats. All credentials and log lines are synthetic."""

import random
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text
from viewloom.limits import MAX_FETCHED_PARTS
from viewloom.llm.kernels.crf import BEGIN, INSIDE, OUTSIDE
from viewloom.llm.secret_scan import tagged_chains

LABELLED_SCHEMA = "doc_id long, text string, spans array<struct<start: int, end: int>>"


def generate_labelled_document(doc_id: int) -> tuple:
    """Generate a document in which numeric door codes are labelled as secrets and random trace ids are not."""
    rng = random.Random(doc_id)
    trace_id = "".join(rng.choices(ascii_letters + digits, k=28))
    code = "".join(rng.choices(digits, k=8))
    prefix = f"é {generate_text(doc_id, doc_id % 20)} trace={trace_id}\n{'door code' if doc_id % 3 else 'order'} "
    return (
        doc_id,
        f"{prefix}{code} today",
        [(len(prefix), len(prefix) + len(code))] if doc_id % 3 else [],
    )


def table(spark, rows):
    return spark.createDataFrame(list(rows), LABELLED_SCHEMA)


def test_long_text_is_chunked_without_splitting_secrets():
    sequences = tagged_chains([("a " * 1600, [(2 * 511, 2 * 513)])])
    assert sequences.offsets.tolist() == [0, 1024, 1536, 1600]
    assert sequences.tags[510:514].tolist() == [OUTSIDE, BEGIN, INSIDE, OUTSIDE]
