"""Tests that length buckets are optimal and batches contain each token once within the token budget."""

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    generate_text,
    with_edge_case_texts,
)
from tests.plans import capture_job_plans, find_plan_lines, get_physical_plan
from viewloom.llm.packing import (
    build_padded_batches,
    compute_optimal_buckets,
    pack_batches,
    plan_batches,
    unpack_sequences,
)
from viewloom.llm.runtime import MAX_BROADCAST_VALUES
from viewloom.sources.literals import create_small_df

TEXTS = with_edge_case_texts(
    {i: generate_text(i, i % 37) for i in range(150)} | {999: generate_text(0, 3000)}
)
OPTIONS = {"max_length": 64, "n_buckets": 4, "token_budget": 256}


def count_padded_tokens(histogram: dict[int, int], bounds) -> int:
    return sum(
        count * min(b for b in bounds if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    buckets = compute_optimal_buckets(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets - 1, len(histogram)))
    min_tokens = min(
        count_padded_tokens(histogram, [*bounds, max(histogram)])
        for bounds in candidates
    )
    assert (
        count_padded_tokens(histogram, buckets)
        == min_tokens
        == sum(length * n for length, n in buckets.items())
    )
    assert len(buckets) <= n_buckets and list(buckets) == sorted(buckets)


def test_batches_are_full_and_contain_each_token_once(spark):
    packed = pack_batches(documents(spark, TEXTS), pad_id=-1, **OPTIONS)
    rows = sorted(unpack_sequences(packed).collect())
    batches = {row.batch_id: row for row in packed.collect()}
    assert sorted(batches) == list(range(len(batches)))
    assert Counter(row.padded_length for row in rows) == compute_optimal_buckets(
        Counter(r.n_tokens for r in rows), 4
    )

    tokens_by_doc = defaultdict(list)
    for row in rows:
        batch = batches[row.batch_id]
        ids = batch.input_ids[row.slot]
        assert (batch.doc_ids[row.slot], batch.lengths[row.slot]) == (
            row.doc_id,
            row.n_tokens,
        )
        assert ids == row.ids + [-1] * (row.padded_length - row.n_tokens)
        assert row.token_start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += ids[: row.n_tokens]
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) for doc_id, text in TEXTS.items()
    }

    shapes = [
        (len(batch.input_ids), *set(map(len, batch.input_ids)))
        for batch in batches.values()
    ]
    assert all(n_rows * length <= 256 for n_rows, length in shapes)
    assert (
        max(
            Counter(
                length for n_rows, length in shapes if n_rows < 256 // length
            ).values()
        )
        == 1
    )


def test_batches_are_deterministic_across_partitionings_and_runs(spark, configure):
    batches = pack_batches(documents(spark, TEXTS).coalesce(1), **OPTIONS)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            MAX_BROADCAST_VALUES.key: 40,
        }
    )
    assert_same_rows(pack_batches(documents(spark, TEXTS), **OPTIONS), batches)


def test_long_text_is_tokenized_once_shuffled_once_and_not_truncated(spark):
    text, packed = generate_text(1, 300_000), []
    plans = capture_job_plans(
        lambda: packed.append(pack_batches(documents(spark, {1: text}))) or packed[0]
    )
    assert (
        len(find_plan_lines(plans, "MapInArrow encode"))
        == len(find_plan_lines(get_physical_plan(packed[0]), "Exchange"))
        == 1
    )
    sequences = sorted(unpack_sequences(packed[0]).collect())
    assert [
        token for sequence in sequences for token in sequence.ids
    ] == reference_token_ids(text)


def test_padded_batches_handle_mixed_id_widths_and_empty_plan(spark):
    rows = [(1, 0, 2, bytes([5, 0, 6, 1])), (2, 0, 1, bytes([7, 0, 1, 0]))]
    sequences = create_small_df(
        spark, rows, "doc_id long, token_start long, n_tokens long, packed_ids binary"
    )
    plan = plan_batches(sequences, n_buckets=1, token_budget=4)
    (batch,) = build_padded_batches(plan).collect()
    assert dict(zip(batch.doc_ids, batch.input_ids)) == {1: [5, 262], 2: [65_543, 0]}
    assert build_padded_batches(plan.limit(0)).collect() == []
