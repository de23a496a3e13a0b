"""Tests that lines duplicated across documents are kept only in the first document."""

import pytest

from tests.llm.corpora import collect_by_id, documents
from viewloom.llm.line_dedup import dedup_lines, drop_duplicate_lines
from viewloom.sources.literals import create_small_df


def test_deduplicates_lines_by_normalized_key(spark):
    texts = {
        1: "Shared footer\nnine char\nshared footer\nééééééééé",
        2: "own line of two\n \tSHARED FOOTER\r\nnine char\n\nown line of two\nééééééééé\n",
        3: "shared footer\nshared footer",
        4: "\u00a0shared footer\nÉÉÉÉÉÉÉÉÉÉ",
        5: "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ",
        6: None,
        7: "",
    }
    assert collect_by_id(
        dedup_lines(documents(spark, texts)), "n_lines", "n_dropped", "text"
    ) == {
        1: (4, 0, texts[1]),
        2: (7, 1, "own line of two\nnine char\n\nown line of two\nééééééééé\n"),
        3: (2, 2, ""),
        4: (2, 0, texts[4]),
        5: (2, 1, "éééééééééé"),
        6: (1, 0, ""),
        7: (1, 0, ""),
    }


def test_min_documents_counts_distinct_documents(spark):
    texts = {1: "in two documents\nin three documents", 3: "in three documents"}
    texts[2] = "in two documents\nin two documents\nin three documents"
    assert collect_by_id(
        dedup_lines(documents(spark, texts), min_documents=3), "n_dropped"
    ) == {1: 0, 2: 1, 3: 1}


def test_preserves_line_order_in_long_text(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    texts = {1: "\n".join(lines[::2]), 2: "\n".join(lines)}
    assert collect_by_id(dedup_lines(documents(spark, texts)), "text") == {
        1: texts[1],
        2: "\n".join(lines[1::2]),
    }


def test_recomputes_n_chars_for_modified_documents(spark):
    rows = [(1, "shared footer", 99), (2, "é\nshared footer", 15), (3, None, None)]
    deduped_df = drop_duplicate_lines(
        create_small_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    assert sorted(deduped_df.collect()) == [rows[0], (2, "é", 1), rows[2]]


@pytest.mark.parametrize(("kind", "value"), [("array<int>", [7]), ("string", "many")])
def test_preserves_non_numeric_n_chars_column(spark, kind, value):
    rows = [(1, "shared footer", value), (2, "x\nshared footer", value)]
    deduped_df = drop_duplicate_lines(
        create_small_df(spark, rows, f"doc_id long, text string, n_chars {kind}")
    )
    assert sorted(deduped_df.collect()) == [rows[0], (2, "x", value)]
