"""Tests for the helpers shared by all document operators."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)
from viewloom.llm.documents import ascii_lower, select_texts, filter_by_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_lowercases_only_ascii_letters(spark):
    texts = with_edge_case_texts(
        {1: "".join(map(chr, range(128))), 2: "TITLE \N{KELVIN SIGN} ΣI"}
    )
    lowercased_df = documents(spark, texts).withColumn("text", ascii_lower("text"))
    expected = {
        doc_id: text and text.encode().lower().decode()
        for doc_id, text in texts.items()
    }
    assert collect_by_id(lowercased_df, "text") == expected


def test_filter_by_text_preserves_schema_and_values(spark):
    texts = with_edge_case_texts({1: generate_text(1, 1_000_000), 2: "x"})
    docs = documents(spark, texts).selectExpr(
        "doc_id AS _1",
        "*",
        "decimal(doc_id) / 7 AS `a.b`",
        "timestamp_micros(doc_id) AS crawled",
        "map('words', array(named_struct('first', left(text, 3)))) AS notes",
        "NULL AS nothing",
    )
    filtered_df = filter_by_text(
        docs, lambda batch: np.array([len(text) != 1 for text in batch.to_pylist()])
    )
    assert filtered_df.dtypes == docs.dtypes
    row_hash = "md5(to_json(struct(*))) AS row"
    expected = docs.filter("NOT text <=> 'x'").selectExpr(
        row_hash, "unix_micros(crawled) AS micros"
    )
    assert_same_rows(
        filtered_df.selectExpr(row_hash, "unix_micros(crawled) AS micros"),
        expected.toArrow(),
    )


@pytest.mark.parametrize(("chosen", "expected"), [(None, "4m"), ("100m", "100m")])
def test_respects_user_configured_batch_size(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_KEY, chosen)
    select_texts(session.sql("SELECT 1 AS doc_id, 'x' AS text"))
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == expected
