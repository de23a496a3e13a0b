"""Tests for neighbour-based recommendations and the ranking metrics used to evaluate them."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.made_up import item, read_csv, view, write_tables
from tests.plans import capture_job_plans, get_max_row_count
from tests.test_task_sizes import get_max_shuffle_partitions
from viewloom import limits
from viewloom.cli import run_job
from viewloom.errors import InputError, ParameterError
from viewloom.kernels import votes
from viewloom.operators.evaluating.ranking import (
    compute_ranking_metrics,
    overlap_with_method,
)
from viewloom.operators.recommending import explained
from viewloom.plans.recommendations.explained import (
    neighbor_search_backtest,
    rec_because_you_watched,
)
from viewloom.sources.literals import create_small_df


def reference_ranking_metrics(
    items: list[str], relevant: set[str], k: int
) -> list[float]:
    hit_ranks = [
        rank for rank, item_id in enumerate(items[:k], start=1) if item_id in relevant
    ]
    ideal_ranks = range(1, min(k, len(relevant)) + 1)
    dcg, ideal_dcg = (
        sum(1 / math.log2(rank + 1) for rank in ranks)
        for ranks in (hit_ranks, ideal_ranks)
    )
    precisions = [len(relevant & set(items[:rank])) / rank for rank in hit_ranks]
    metrics = [
        bool(hit_ranks),
        len(hit_ranks) / k,
        len(hit_ranks) / len(relevant),
        1 / min(hit_ranks, default=math.inf),
    ]
    return [*metrics, sum(precisions) / len(ideal_ranks), dcg / ideal_dcg]


def test_ranking_metrics_match_reference(spark):
    rng = random.Random(8)
    items = list("abcdefghijkl")
    likes = {f"u{i}": set(rng.sample(items, rng.randint(1, 7))) for i in range(40)}
    rec_lists = defaultdict(list)
    for method, i in ((method, i) for method in "xy" for i in range(5, 50)):
        rec_lists[method, f"u{i}"] = rng.sample(items, rng.randrange(7))
    rows = [
        (*key, item_id, rank)
        for key, ids in rec_lists.items()
        for rank, item_id in enumerate(ids, start=1)
    ]
    schema = "method_name string, adventurer_id string, content_id string, rec_rank int"
    recs = create_small_df(spark, rows, schema)
    pairs = [(user, item_id) for user, ids in likes.items() for item_id in ids]
    metrics_df = compute_ranking_metrics(
        recs,
        create_small_df(spark, pairs, "adventurer_id string, content_id string"),
        4,
    )
    expected = {}
    for method in "xy":
        user_metrics = np.array(
            [
                reference_ranking_metrics(rec_lists[method, user], ids, 4)
                for user, ids in likes.items()
            ]
        )
        n_served = sum(bool(rec_lists[method, user]) for user in likes)
        ndcg_std = user_metrics[:, -1].std(ddof=1)
        expected[method] = pytest.approx(
            (40, n_served, *user_metrics.mean(axis=0), ndcg_std / math.sqrt(40))
        )
    assert {row[0]: row[1:] for row in metrics_df.collect()} == expected

    x, y = ({row[1:3] for row in rows if row[0] == method} for method in "xy")
    assert dict(overlap_with_method(recs, "x").collect()) == pytest.approx(
        {"x": 1, "y": len(x & y) / len(x)}
    )


def test_recommendations_from_stored_neighbours_include_explanations(spark, tmp_path):
    watched = [("ann", "a"), ("ann", "b"), ("ann", "b"), ("bob", "c"), ("cy", "a")]
    (tmp_path / "data").mkdir()
    data_dir = write_tables(
        tmp_path / "data",
        content_views=[view(i, *pair) for i, pair in enumerate(watched)],
        content_metadata=[item(name) for name in "abcde"],
    )
    edges = [
        ("a", "b", 0.9),
        ("a", "c", 0.25),
        ("b", "c", 0.5),
        ("b", "c", 0.1),
        ("a", "d", 0.25),
    ]
    edges += [
        ("b", "d", 0.25),
        ("b", "e", 0.5),
        ("c", "a", 0.125),
        ("c", "b", math.nan),
        ("c", None, 1.0),
    ]
    table = pa.table(
        list(map(list, zip(*edges))), ["content_id", "neighbor_id", "similarity"]
    )
    pq.write_table(table, tmp_path / "links.parquet")
    (tmp_path / "users.csv").write_text("adventurer_id\nann\nbob\n")
    files = {
        "neighbours_path": f"{tmp_path}/links.parquet",
        "users_file": f"{tmp_path}/users.csv",
    }
    recs = run_job(
        spark,
        "rec_because_you_watched",
        data_dir,
        f"{tmp_path}/out",
        list_length=2,
        **files,
    )
    assert sorted(recs.collect()) == [
        ("ann", 1, "c", 0.75, 2, "b"),
        ("ann", 2, "d", 0.5, 2, "a"),
        ("bob", 1, "a", 0.125, 1, "c"),
    ]
    written_rows = sorted(
        tuple(row.values()) for row in read_csv(tmp_path / "out/recommendations")
    )
    assert written_rows == [("ann", "c", "d"), ("bob", "a", "")]

    for path in (f"{tmp_path}/missing", f"{data_dir}/content_views.parquet"):
        with pytest.raises(InputError):
            rec_because_you_watched(spark, data_dir, neighbours_path=path)
    with pytest.raises(ParameterError):
        rec_because_you_watched(spark, data_dir, search="guess")


def build_histories_and_neighbours(spark):
    """Build 200 five-item histories, one 40-item history, and ten neighbours for each of 60 items, with ties."""
    rng = random.Random(3)
    items = [f"i{i}" for i in range(60)]
    pairs = [
        (f"u{i}", item_id)
        for i in range(201)
        for item_id in rng.sample(items, 5 if i else 40)
    ]
    edges = [
        (source, target, rng.randint(-1, 8) / 8)
        for source in items
        for target in rng.sample(items, 10)
    ]
    return (
        create_small_df(
            spark,
            [*pairs, ("u1", "unlisted")],
            "adventurer_id string, content_id string",
        ),
        create_small_df(
            spark, edges, "source_id string, target_id string, similarity double"
        ),
    )


def test_votes_are_not_shuffled(spark):
    recs = explained.recommend_with_explanations(
        *build_histories_and_neighbours(spark), 3
    )
    assert len(recs.collect()) == 201 * 3
    assert get_max_row_count(recs, "Exchange") <= 200 * 5 + 40 + 1


def test_bucketed_voting_matches_shuffle_voting_with_skewed_user(
    spark, configure, monkeypatch
):
    histories, neighbours = build_histories_and_neighbours(spark)
    monkeypatch.setattr(explained, "_BAND_VOTES", 2000)
    configure({limits.MAX_GROUP_ROWS.key: 20})
    bucketed_recs = explained.recommend_with_explanations(histories, neighbours, 3)
    configure({limits.MAX_FOLLOWED_LINKS.key: 9})
    assert_same_rows(
        bucketed_recs, explained.recommend_with_explanations(histories, neighbours, 3)
    )


def test_vote_ranking_is_independent_of_batch_size(monkeypatch):
    rng = random.Random(5)
    items = [f"i{i}" for i in range(30)]
    pairs = [
        (f"u{i}", item_id)
        for i in range(50)
        for item_id in rng.sample(items, 1 + i % 9)
    ]
    histories = pa.table(
        list(map(list, zip(*pairs, ("v", "unlisted")))), ["adventurer_id", "content_id"]
    )
    targets = [rng.sample(items, 6) for _ in items]
    similarities = [[rng.randint(1, 4) / 4 for _ in range(6)] for _ in items]
    neighbours = pa.table(
        {"source_id": items, "targets": targets, "similarities": similarities}
    )
    expected = votes.rank_by_votes(histories, neighbours, 3)
    for batch_size in (1, 100):
        monkeypatch.setattr(votes, "VOTES_AT_ONCE", batch_size)
        assert votes.rank_by_votes(histories, neighbours, 3).equals(expected)


@pytest.mark.parametrize(
    ("search", "key"), [("minhash", "source_id"), ("content", "content_id")]
)
def test_search_and_voting_partitions_scale_with_workload(
    spark, awkward_dir, configure, monkeypatch, search, key
):
    configure({"spark.sql.shuffle.partitions": 2})
    results = [rec_because_you_watched(spark, awkward_dir, search=search)]
    configure({limits.MAX_TASK_ROWS.key: 100})
    monkeypatch.setattr(explained, "_BAND_VOTES", 500)
    plans = capture_job_plans(
        lambda: results.append(
            rec_because_you_watched(spark, awkward_dir, search=search)
        )
        or results[1]
    )
    assert (
        get_max_shuffle_partitions(plans, key) > 2
        and get_max_shuffle_partitions(plans, "band") > 2
    )
    assert_same_rows(*results)


def test_minhash_recommendation_quality_is_close_to_exact_search(spark, medium_dir):
    content, exact, minhash = sorted(
        neighbor_search_backtest(spark, medium_dir).collect()
    )
    assert content.n_users == exact.n_users == minhash.n_users > 500
    assert exact.overlap == 1 and minhash.overlap >= 0.9 > content.overlap
    assert (
        abs(minhash.ndcg - exact.ndcg) < exact.ndcg_error
        and 0 < content.ndcg < exact.ndcg
    )
