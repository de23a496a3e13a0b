"""Tests for the corpus jobs and the pipeline on clean, dirty and empty tables."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    reference_token_ids,
    generate_text,
    read_texts,
    with_edge_case_texts,
)
from tests.llm.test_toxicity import LABELS, TEXTS, generate_toxicity_text
from viewloom.cli import run_job

CONFLICTING_COLUMNS = [
    "row",
    "order",
    "count",
    "lines",
    "dropped",
    "n_dropped",
    "score",
    "toxic",
    "rejected_id",
    "a.b",
]
SHARED_PASSAGE = generate_text(77, 14, vocabulary=10**6)


def write_corpus(
    data_dir: Path, rows: list[tuple], extra_columns: list[str] = ()
) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    extra_arrays = {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.nulls(len(rows), pa.int64()),
            **extra_arrays,
        },
        "labels": dict(zip(["doc_id", "toxic"], zip(*LABELS))),
        "benchmark": {"item_id": [1], "text": [SHARED_PASSAGE]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    rows = list(
        with_edge_case_texts(
            {i: TEXTS[i % 25] for i in range(30)} | {40: SHARED_PASSAGE}
        ).items()
    )
    dirty_rows = [
        *rows,
        *rows[:5],
        (None, SHARED_PASSAGE),
        (None, None),
        (3, "a smaller text"),
        (4, None),
    ]
    return {
        "tidy": write_corpus(tmp_path_factory.mktemp("tidy"), rows),
        "untidy": write_corpus(
            tmp_path_factory.mktemp("untidy"), dirty_rows[::-1], CONFLICTING_COLUMNS
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 3000) for doc_id in range(1000, 1004)}
    dirty_texts = {
        1001: f"{clean_texts[1001]}\na footer on two pages",
        1002: f"{clean_texts[1002]}\nA footer on two pages",
        2000: generate_toxicity_text(2000, toxic=True),
        2001: f"{clean_texts[1000]} postscript",
        2002: f"{generate_text(5000, 50)} {SHARED_PASSAGE.upper()}",
    }
    data_dir = write_corpus(tmp_path, list((TEXTS | clean_texts | dirty_texts).items()))
    output_dir = tmp_path / "out"
    run_job(
        spark,
        "run",
        data_dir,
        str(output_dir),
        jobs={"run": corpus_pipeline.run_and_index},
    )
    expected = (
        {doc_id: TEXTS[doc_id] for doc_id, toxic in LABELS if not toxic}
        | clean_texts
        | {1001: dirty_texts[1001]}
    )
    assert read_texts(output_dir) == expected

    batches = pq.read_table(output_dir / "batches").to_pylist()
    tokens_by_doc = defaultdict(list)
    columns = ("doc_ids", "token_starts", "lengths", "input_ids")
    for doc_id, _, length, ids in sorted(
        slot for batch in batches for slot in zip(*map(batch.get, columns))
    ):
        tokens_by_doc[doc_id] += ids[:length]
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) for doc_id, text in expected.items()
    }
