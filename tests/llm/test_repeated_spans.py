"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TextsById,
    collect_by_id,
    documents,
    generate_text,
    read_texts,
    with_edge_case_texts,
)
from viewloom.llm import repeated_spans
from viewloom.llm.kernels.suffixes import longest_previous_factors, build_suffix_array
from viewloom.llm.repeated_spans import MAX_BUCKET_SUFFIXES, remove_repeated_spans


def reference_remove_repeats(texts: TextsById, length: int, keep_first: bool) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    occurrences_by_window = defaultdict(list)
    for doc_id, data in encoded.items():
        for start in range(len(data) - length + 1):
            occurrences_by_window[data[start : start + length]].append((doc_id, start))
    masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            masks[doc_id][start : start + length] = b"x" * length
    return {
        doc_id: (
            len(data),
            [match.span() for match in re.finditer(b"x+", masks[doc_id])],
            bytes(byte for byte, removed in zip(data, masks[doc_id]) if not removed),
        )
        for doc_id, data in encoded.items()
    }


def run_remove_repeats(spark, texts: TextsById, length: int, keep_first: bool) -> dict:
    return collect_by_id(
        remove_repeated_spans(documents(spark, texts), length, keep_first),
        "n_bytes",
        "spans",
        "kept",
    )


@settings(deadline=None, max_examples=200)
@given(st.text("ab", min_size=1, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    padded = np.frombuffer(text.encode() + bytes(len(text) - 1), np.uint8)
    factors, sources = longest_previous_factors(
        *build_suffix_array(sliding_window_view(padded, len(text)).copy())
    )
    for i in range(len(text)):
        match_lengths = [
            len(os.path.commonprefix([text[i:], text[j:]])) for j in range(i)
        ]
        assert factors[i] == max(match_lengths, default=0)
        assert not factors[i] or match_lengths[sources[i]] == factors[i]


def test_first_occurrence_is_retained_only_with_keep_first(spark):
    texts = {5: "..abcde--", 3: "abcde", 8: "abcd", 9: "e"}
    common_expected = {8: (4, [], b"abcd"), 9: (1, [], b"e"), 5: (9, [(2, 7)], b"..--")}
    assert run_remove_repeats(spark, texts, 5, keep_first=True) == common_expected | {
        3: (5, [], b"abcde")
    }
    assert run_remove_repeats(spark, texts, 5, keep_first=False) == common_expected | {
        3: (5, [(0, 5)], b"")
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_spans_match_brute_force(spark, small_dir, keep_first):
    long_text = generate_text(1, 30_000)
    edge_cases = [
        long_text,
        long_text[65_400:65_600],
        long_text[90_000:90_199],
        "z" * 200,
        "y" * 201,
    ]
    texts = with_edge_case_texts(read_texts(small_dir)) | dict(
        enumerate(edge_cases, 10**10)
    )
    assert run_remove_repeats(
        spark, texts, 200, keep_first
    ) == reference_remove_repeats(texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_split_without_losing_matches(
    spark, configure, monkeypatch, keep_first
):
    rng = random.Random(3)
    noise = ["".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(400)]
    texts = {i: f"{noise[i]} a much shared footer {noise[i + 200]}" for i in range(200)}
    texts |= {500 + i: "=" * (20 + i) for i in range(5)} | {
        600 + i: texts[0] for i in range(100)
    }
    configure(
        {
            MAX_BUCKET_SUFFIXES.key: 60,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )
    captured_dfs = []
    monkeypatch.setattr(
        repeated_spans,
        "spread",
        lambda df, key: captured_dfs.append(df) or df.repartition(4, key),
    )
    assert run_remove_repeats(spark, texts, 16, keep_first) == reference_remove_repeats(
        texts, 16, keep_first
    )
    assert (
        captured_dfs[0]
        .groupBy("anchor")
        .agg(F.sum("n_windows").alias("n"))
        .filter("n > 60")
        .isEmpty()
    )
