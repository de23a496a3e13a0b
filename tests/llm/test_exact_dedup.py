"""Tests that exact deduplication gives the same result on the frequent- and rare-digest code paths."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, documents
from viewloom.llm.exact_dedup import (
    DIGEST,
    find_exact_duplicates,
    find_frequent_digests,
    misra_gries,
)
from viewloom.sources.literals import create_small_df


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("aaaabbcdefgh"), min_size=1), min_size=1),
    st.integers(1, 5),
)
def test_misra_gries_respects_size_and_error_bounds(chunks, n_counters):
    summary = misra_gries(
        (pa.record_batch({DIGEST: chunk}) for chunk in chunks), n_counters
    )
    weights = {
        row[DIGEST]: row["weight"] for batch in summary for row in batch.to_pylist()
    }
    counts = Counter(value for chunk in chunks for value in chunk)
    assert len(weights) <= n_counters
    assert all(
        0 <= n - weights.get(key, 0) <= counts.total() / (n_counters + 1)
        for key, n in counts.items()
    )


def test_only_frequent_digests_are_broadcast(spark):
    rows = [(i, b"hot" if i % 3 == 0 else b"%d" % (i // 3)) for i in range(300)]
    digests = create_small_df(spark, rows, f"doc_id long, {DIGEST} binary").repartition(
        7
    )
    assert find_frequent_digests(digests, n_counters=4).collect() == [
        (b"hot", 297, 100)
    ]


@pytest.mark.parametrize("n_counters", [1, 3, 8192])
def test_keeps_largest_id_per_duplicate_group(spark, n_counters):
    texts = {
        1: "Same",
        2: "sAME",
        3: "same",
        4: "same ",
        5: "É",
        6: "é",
        7: None,
        8: "",
        0: "SAME",
    }
    duplicates_df = find_exact_duplicates(documents(spark, texts), n_counters)
    assert collect_by_id(duplicates_df, "keep_id", "group_size", "kept") == {
        0: (3, 4, False),
        1: (3, 4, False),
        2: (3, 4, False),
        3: (3, 4, True),
        4: (4, 1, True),
        5: (5, 1, True),
        6: (6, 1, True),
        7: (8, 2, False),
        8: (8, 2, True),
    }
    assert collect_by_id(duplicates_df, DIGEST)[0] == sha256(b"same").hexdigest()
