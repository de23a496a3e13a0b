"""Helpers for building small test corpora. All texts in this test package are synthetic."""

import os
import random
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from viewloom.sources.literals import create_small_df

TextsById = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two words",
    "ÉCOLE École école İstanbul STRASSE straße",
    "don't   they'll\u00a0 \u2003 x\u3000\n\n  it's 12.5% ...!! 'S",
    "before <|endoftext|> after",
    "日本語のテキスト 🙂🙂 \x00 nul \x1c\x85 end ",
    "ab" * 400,
]


def documents(spark: SparkSession, texts: TextsById) -> DataFrame:
    return create_small_df(
        spark, texts.items(), "doc_id long, text string"
    ).repartition(3)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return dict(zip(*table.to_pydict().values()))


def write_documents(data_dir: Path, texts: TextsById) -> str:
    table = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def with_edge_case_texts(texts: TextsById) -> dict[int, str | None]:
    return {**texts, **{-1 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)}}


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    by_id = {
        row[0]: tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
