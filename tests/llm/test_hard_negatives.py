"""Tests that mined triplets match brute force and that cover trees prune most points in clustered data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from viewloom.errors import ParameterError
from viewloom.llm import hard_negatives as mining
from viewloom.llm.hard_negatives import (
    MAX_ANCHOR_COMPONENTS,
    MAX_TREE_COPIES,
    mine_hard_negatives,
)
from viewloom.llm.kernels.cover_tree import BASE, CoverTree
from viewloom.llm.kernels.shortlists import WindowedTopK
from viewloom.sources.literals import create_small_df


def embeddings(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)


def reference_triplets(rows, is_anchor) -> list[tuple]:
    points = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e7 for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, points):
        label, vector = points[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other))
            for vec_id, (_, other) in points.items()
        }
        ranked = sorted(
            points.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [vec_id for vec_id in ranked if points[vec_id][0] != label]
        for positive in [vec_id for vec_id in ranked if points[vec_id][0] == label][:5]:
            pos_score = scores[positive]
            hard_negatives = [
                neg
                for neg in negatives
                if 50 * pos_score <= 100 * scores[neg] <= 95 * pos_score
            ][:3]
            triplets += [
                (anchor, positive, rank, neg, pos_score, scores[neg])
                for rank, neg in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


def generate_clustered_points(
    n_points: int, n_clusters: int, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    cluster_ids = rng.integers(n_clusters, size=n_points)
    centroids = rng.normal(size=(n_clusters, n_dims)) * rng.uniform(
        0.3, 1, (n_clusters, 1)
    )
    return centroids[cluster_ids] + rng.normal(0, 0.02, (n_points, n_dims)), cluster_ids


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {
            MAX_ANCHOR_COMPONENTS.key: 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 150,
        },
    ],
)
def test_triplets_match_brute_force(spark, configure, limits):
    configure(limits)
    vectors, cluster_ids = generate_clustered_points(900, 12, 5)
    rows = [
        (i, vectors[i].tolist(), int(cluster_ids[i] + (i % 9 == 0)) % 4)
        for i in range(len(vectors))
    ]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(450)]
    edge_cases = [
        [],
        [0.0] * 5,
        [1.0],
        [0.5] * 9,
        [-0.001],
        None,
        [math.nan],
        [math.inf, 0.0],
        [None, 1.0],
        [1e30],
    ]
    rows += [(2000 + 5 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 5, 1),
        (3000, [1.0] * 5, None),
        (3005, [1.0] * 5, 77),
        (-5, [1.0] * 5, -1),
    ]
    rows += [
        (4000, [1.0, 0.0], 50),
        (4005, [-1.0, 0.0], 50),
        (2**63 - 1, [0.7] * 5, -1),
    ]
    embeddings_df = embeddings(spark, [*rows, *rows[:30], (5, [9.0], -9)])
    embeddings_df = embeddings_df.withColumns(
        {name: lit("x") for name in ("vector", "score", "rank", "band", "count")}
    )
    triplets_df = mine_hard_negatives(embeddings_df, col("vec_id") % 5 == 0)
    assert sorted(map(tuple, triplets_df.collect())) == reference_triplets(
        rows, lambda vec_id: vec_id % 5 == 0
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (i, [2.0**21 * (1 - 0.2 * (i % 2)) + i / 256, i / 256], i % 2)
        for i in range(80)
    ]
    actual = sorted(
        map(tuple, mine_hard_negatives(embeddings(spark, rows), lit(True)).collect())
    )
    assert actual == reference_triplets(rows, lambda _: True) and actual[0][-1] > 2**53


def test_trees_replicate_only_to_required_bands_within_copy_limit(
    spark, configure, monkeypatch
):
    configure({MAX_ANCHOR_COMPONENTS.key: 600, MAX_TREE_COPIES.key: 3})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    waves = {True: [], False: []}
    original_search_wave = mining._search_wave

    def spy_search_wave(trees, bands, n_needed, k, own_label):
        waves[own_label].append(
            [n_trees / trees.count() for n_trees in n_needed.values()]
        )
        return original_search_wave(trees, bands, n_needed, k, own_label)

    monkeypatch.setattr(mining, "_search_wave", spy_search_wave)
    rows = [
        (i, vector.tolist(), i % 60)
        for i, vector in enumerate(generate_clustered_points(480, 6, 4)[0])
    ]
    triplets_df = mine_hard_negatives(embeddings(spark, rows), col("vec_id") < 240)
    assert sorted(map(tuple, triplets_df.collect())) == reference_triplets(
        rows, lambda vec_id: vec_id < 240
    )
    (positives_wave,) = waves[True]
    assert len(positives_wave) >= 4 and sum(positives_wave) < 1.3
    assert len(waves[False]) >= 3 and max(map(sum, waves[False])) <= 3


def test_cover_tree_prunes_most_points_in_clustered_data():
    vectors, _ = generate_clustered_points(8000, 100, 16)
    vectors = np.floor(256 * vectors).astype(int)
    ids = np.arange(8000)
    tree = CoverTree.from_bytes(CoverTree.build(ids, ids % 2, vectors).to_bytes())
    upper_bounds = (vectors[:50] ** 2).sum(axis=1) // 3
    columns = {"vec_id": ids[:50], "label": ids[:50] % 2, "vector": list(vectors[:50])}
    anchors = pa.record_batch(
        columns | {"lows": [[0]] * 50, "highs": list(upper_bounds[:, None])}
    )
    tree.search(top_k := WindowedTopK(anchors.to_struct_array(), 3, own_label=False))
    scores = vectors[:50] @ vectors.T
    candidate_mask = (scores <= upper_bounds[:, None]) & (ids % 2 != ids[:50, None] % 2)
    assert (
        top_k.listed()["score"].to_pylist()
        == (-np.sort(-scores * candidate_mask))[:, :3].ravel().tolist()
    )
    assert top_k.n_verified < 0.1 * scores.size

    parent = np.arange(len(tree.radii)).repeat(np.diff(tree.first_child))
    levels = np.ceil(np.log(tree.radii) / np.log(BASE))
    assert (levels[1:] < levels[parent]).all() and sorted(tree.ids) == list(ids)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)], [(0, None, None)]]
)
def test_too_few_rows_return_no_triplets(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows), lit(True)).collect() == []


def test_rejects_invalid_window_pct(spark):
    with pytest.raises(ParameterError):
        mine_hard_negatives(embeddings(spark, []), lit(True), window_pct=(95, 50))
