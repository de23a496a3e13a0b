"""Test similarities and recommendations against dense matrix reference implementations."""

import numpy as np
import pytest

from tests.plans import get_max_row_count
from viewloom import limits
from viewloom.operators.preparing.publishers import most_subscribed_filter
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_features import compute_tfidf
from viewloom.operators.recommending.scoring import Recommender
from viewloom.operators.recommending.trending import TrendingLists
from viewloom.operators.recommending.unseen import get_first_unseen_items, number_items
from viewloom.sources.literals import create_small_df

N_USERS, N_ITEMS = 50, 45


def name(index):
    return f"{index:04d}"


def generate_random_weights(n_shared_accounts):
    """Generate a sparse user-item matrix in which shared accounts have watched most items."""
    rng = np.random.default_rng(5)
    density = np.where(np.arange(N_USERS) < n_shared_accounts, 0.8, 0.04)[:, None]
    weights = (rng.random((N_USERS, N_ITEMS)) < density).astype(float)
    weights[np.arange(N_USERS), np.arange(N_USERS) % N_ITEMS] = 1
    return weights


def to_interactions(spark, weights):
    rows = [(name(u), name(i), weights[u, i]) for u, i in zip(*np.nonzero(weights))]
    interactions_df = create_small_df(
        spark, rows, "adventurer_id string, content_id string, weight double"
    )
    return InteractionMatrix(interactions_df, "weight")


def cosines(weights):
    normalized = weights / np.linalg.norm(weights, axis=0)
    return normalized.T @ normalized


def best(scores, candidate_mask, n):
    return sorted(
        np.flatnonzero(candidate_mask), key=lambda i: (-round(scores[i], 9), i)
    )[:n]


@pytest.mark.parametrize("n_factored", [0, 1, 64])
def test_neighbours_are_exact_for_any_factored_user_limit(spark, configure, n_factored):
    configure(
        {limits.MAX_BASKET_ITEMS.key: 8, limits.MAX_FACTORED_USERS.key: n_factored}
    )
    weights = generate_random_weights(3)
    similarity = cosines(weights) - np.eye(N_ITEMS)
    coview_counts = weights.T @ weights
    expected = [
        (name(a), rank, name(b), coview_counts[a, b])
        for a in range(N_ITEMS)
        for rank, b in enumerate(best(similarity[a], similarity[a] > 1e-9, 3), start=1)
    ]
    neighbours_df = CoViewSimilarity(to_interactions(spark, weights)).nearest(3)
    assert (
        sorted(
            neighbours_df.select(
                "source_id", "neighbor_rank", "target_id", "product"
            ).collect()
        )
        == expected
    )


def test_full_catalogue_history_does_not_cause_pair_explosion(spark):
    """Expanding this single history into item pairs would require 1.25 billion products."""
    interactions_df = spark.range(50_000).selectExpr(
        "'u' AS adventurer_id", "lpad(id, 5, '0') AS content_id"
    )
    neighbours_df = CoViewSimilarity(InteractionMatrix(interactions_df)).nearest(2)
    counts = dict(neighbours_df.groupBy("target_id").count().collect())
    assert counts == {"00000": 49_999, "00001": 49_999, "00002": 2}


@pytest.mark.parametrize("n_shared_accounts", [0, 3])
def test_recommendations_match_dense_matrix_product(
    spark, either_route, n_shared_accounts
):
    weights = generate_random_weights(n_shared_accounts)
    weights *= np.random.default_rng(6).integers(1, 5, weights.shape) / 4
    scores = weights @ cosines(weights)
    expected = [
        (name(u), rank, name(i), pytest.approx(scores[u, i]))
        for u in range(N_USERS)
        for rank, i in enumerate(best(scores[u], weights[u] == 0, 12), start=1)
    ]
    matrix = to_interactions(spark, weights)
    recs_df = Recommender(matrix).recommend(
        matrix.cells, [(1.0, CoViewSimilarity(matrix).cosines())], 12
    )
    assert sorted(map(tuple, recs_df.collect())) == expected


def test_hot_item_in_large_catalogue_does_not_cause_row_explosion(spark):
    n_users, n_items = 3000, 2200
    rng = np.random.default_rng(8)
    weights = (
        (rng.random((n_users, n_items)) < 0.002)
        * rng.integers(1, 5, (n_users, n_items))
        / 4
    )
    weights[:, 0] = weights[np.arange(n_users), np.arange(n_users) % n_items] = 1
    scores = np.where(weights > 0, -np.inf, weights @ cosines(weights))
    top_items = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :2]
    matrix = to_interactions(spark, weights)
    recs_df = Recommender(matrix).recommend(
        matrix.cells, [(1.0, CoViewSimilarity(matrix).cosines())], 2
    )
    rows = sorted(recs_df.collect())
    assert [row.content_id for row in rows] == [
        name(item) for item in top_items.ravel()
    ]
    assert [row.score for row in rows] == pytest.approx(
        np.take_along_axis(scores, top_items, 1).ravel()
    )
    assert get_max_row_count(recs_df) < n_users * n_items / 40


def test_tasks_emit_only_top_pairs_for_dissimilar_shared_accounts(spark):
    rng = np.random.default_rng(9)
    weights = (
        rng.random((400, 1200)) < np.array([0.6] * 8 + [0.005] * 392)[:, None]
    ).astype(float)
    weights[8 + np.arange(1200) % 392, np.arange(1200)] = 1
    similarity = cosines(weights) - np.eye(1200)
    neighbours_df = CoViewSimilarity(to_interactions(spark, weights)).nearest(3)
    rows = sorted(
        neighbours_df.collect(), key=lambda row: (row.source_id, row.neighbor_rank)
    )
    top_items = np.argsort(-similarity.round(9), axis=1, kind="stable")[:, :3]
    assert [row.target_id for row in rows] == [name(item) for item in top_items.ravel()]
    assert get_max_row_count(neighbours_df, "CoGroup") <= 1200 * (3 + 1) * 2


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_pruning_keeps_all_pairs_meeting_threshold(spark, either_route, threshold):
    weights = generate_random_weights(3)
    weights[:, 0], weights[:, 2] = 1, weights[:, 1]
    weights[:, 3:] *= (
        np.random.default_rng(6).integers(2, 5, (N_USERS, N_ITEMS - 3)) / 4
    )
    expected_pairs = np.argwhere(np.triu(cosines(weights).round(9), 1) >= threshold)
    pairs_df = CoViewSimilarity(to_interactions(spark, weights)).at_least(threshold)
    assert sorted(row[:2] for row in pairs_df.collect()) == [
        (name(a), name(b)) for a, b in expected_pairs
    ]


def test_tfidf_applies_large_stop_word_list_before_building_bigrams(spark):
    texts = [("a", "The King's, the ÉTÉ", "w7 туман"), ("b", None, None)]
    items_df = create_small_df(
        spark, texts, "content_id string, title string, description string"
    )
    stop_words_df = spark.range(20_000).selectExpr(
        "if(id = 0, 'the', 'w' || id) AS word"
    )
    terms = {
        row.term
        for row in compute_tfidf(items_df, stop_words_df, min_items=1).collect()
    }
    assert terms == {"king", "été", "туман", "king été", "été туман"}


def test_similarity_to_closest_watched_item_matches_dense_maximum(spark, either_route):
    weights = generate_random_weights(3)
    similarity = cosines(weights)
    matrix = to_interactions(spark, weights)
    expected = {
        (name(u), name(i)): similarity[i, weights[u] > 0].max()
        for u, i in zip(*np.nonzero(weights == 0))
    }
    result_df = (
        CoViewSimilarity(matrix)
        .cosines()
        .to_closest(to_interactions(spark, 1 - weights).cells, matrix.cells)
    )
    actual = {(user, item): value for user, item, value in result_df.collect()}
    assert dict.fromkeys(expected, 0) | actual == pytest.approx(expected)


def test_top_publisher_is_ranked_by_distinct_subscribers(spark):
    rows = [(publisher, "loyal") for publisher in "abcd" for _ in range(3)] + [
        ("e", "u"),
        ("e", "v"),
    ]
    subscriptions_df = create_small_df(
        spark, rows, "publisher_id string, adventurer_id string"
    )
    assert (
        subscriptions_df.filter(most_subscribed_filter(subscriptions_df))
        .first()
        .publisher_id
        == "e"
    )


def test_first_unseen_skips_seen_items_and_stops_at_end_of_catalogue(spark):
    histories = {"new": "", "gaps": "acd", "nearly done": "abde", "done": "abcde"}
    users_df = create_small_df(spark, zip(histories), "adventurer_id string")
    pairs = [(user, item) for user, items in histories.items() for item in items]
    seen_df = create_small_df(spark, pairs, "adventurer_id string, content_id string")
    items_df = number_items(create_small_df(spark, zip("edcba"), "content_id string"))
    assert sorted(get_first_unseen_items(users_df, seen_df, items_df, 2).collect()) == [
        ("gaps", 1, "b"),
        ("gaps", 2, "e"),
        ("nearly done", 1, "c"),
        ("new", 1, "a"),
        ("new", 2, "b"),
    ]


@pytest.mark.parametrize(("n_latest", "leader"), [(98, "new"), (97, "older")])
def test_trending_widens_sparse_window_and_falls_back_by_candidate_pool(
    spark, n_latest, leader
):
    view_rows = [("new", 1000)] * n_latest + [("second", 941), ("lonely", 990)]
    view_rows += [("older", 940)] * 200 + [("ancient", 880)] * 300
    item_languages = [
        ("new", "AA"),
        ("second", "AA"),
        ("older", "AA"),
        ("lonely", "BB"),
    ]
    user_languages = [("a", "AA"), ("b", "BB"), ("c", None)]
    users_df = create_small_df(
        spark, user_languages, "adventurer_id string, primary_language string"
    )
    views_df = create_small_df(spark, view_rows, "content_id string, day_number long")
    catalogue_df = create_small_df(
        spark, item_languages, "content_id string, language_code string"
    )
    top_recs_df = (
        TrendingLists(views_df, catalogue_df, 2)
        .recommend(users_df, users_df)
        .filter("rec_rank = 1")
    )
    assert sorted(
        top_recs_df.select("adventurer_id", "content_id", "basis").collect()
    ) == [
        ("a", leader, "language"),
        ("b", "ancient", "overall"),
        ("c", leader, "recent"),
    ]
