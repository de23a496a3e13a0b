"""Check the executor-side NumPy kernels against naive reference implementations."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from viewloom.kernels import baskets as gathering
from viewloom.kernels import clustering, products
from viewloom.kernels.ranking import select_top_items

BASKETS = st.lists(
    st.dictionaries(st.sampled_from("abcdefgh"), st.integers(1, 5), min_size=1),
    min_size=1,
    max_size=6,
)


def compute_product_sums(baskets, splits):
    rows = [
        {
            "basket": [
                {"content_id": k, "weight": float(w)} for k, w in basket.items()
            ],
            "split": split,
        }
        for basket, split in zip(baskets, splits)
    ]
    sums = Counter()
    for batch in products.basket_products(pa.RecordBatch.from_pylist(rows)):
        for source, target, value in zip(*batch.to_pydict().values()):
            sums[source, target] += value
    return sums


@settings(deadline=None, database=None)
@given(BASKETS, st.data())
def test_basket_products_match_brute_force(baskets, data):
    splits = [data.draw(st.integers(0, len(basket) - 1)) for basket in baskets]
    expected = Counter()
    for basket, split in zip(baskets, splits):
        items = list(basket)
        for a, b in (
            product(items[:split], items[split:]) if split else combinations(items, 2)
        ):
            expected[min(a, b), max(a, b)] += basket[a] * basket[b]
    assert compute_product_sums(baskets, splits) == expected


def test_basket_products_are_independent_of_chunk_size(monkeypatch):
    baskets = [dict.fromkeys("abcdefg"[:size], size) for size in range(1, 8)]
    expected = compute_product_sums(baskets, [0] * 7)
    monkeypatch.setattr(products, "CELL_BUDGET", 4)
    assert compute_product_sums(baskets, [0] * 7) == expected


@pytest.mark.parametrize("cells_per_batch", [1, 4, 100])
def test_baskets_are_not_split_at_batch_boundaries(monkeypatch, cells_per_batch):
    monkeypatch.setattr(gathering, "_CELLS_PER_BATCH", cells_per_batch)
    cells = pa.table({"adventurer_id": list("abbbbbbbcdd"), "weight": range(11)})
    rows = [
        row
        for batch in gathering.group_into_baskets(cells.to_batches(3))
        for row in batch.to_pylist()
    ]
    actual = [
        (row["adventurer_id"], [entry["weight"] for entry in row["basket"]])
        for row in rows
    ]
    assert actual == [("a", [0]), ("b", list(range(1, 8))), ("c", [8]), ("d", [9, 10])]


def test_select_top_items_breaks_near_ties_by_id_and_skips_excluded_items():
    scores = np.array([[0.3, 0.1 + 0.2, -1.0], [-np.inf, -np.inf, -2.0]])
    top_items = select_top_items(
        pa.array(["u", "v"]), pa.array(["a", "b", "c"]), scores, 2
    ).to_pydict()
    actual = list(
        zip(top_items["adventurer_id"], top_items["rec_rank"], top_items["content_id"])
    )
    assert actual == [("u", 1, "a"), ("u", 2, "b"), ("v", 1, "c")]


def test_silhouette_from_moments_matches_pairwise_computation():
    rng = np.random.default_rng(3)
    distinct = np.vstack([rng.normal(size=(40, 3)), [[50, 50, 50]]])
    weights = np.append(rng.integers(1, 4, size=40), 1)
    centroids = distinct[[0, 1, 40]]
    moments = clustering.cluster_moments(
        distinct, clustering.point_moments(distinct, weights), centroids
    )

    points = np.repeat(distinct, weights, axis=0)
    labels = clustering.nearest_centre(points, centroids)
    expected = 0.0
    for point, label in zip(points[:-1], labels):
        distances = ((points - point) ** 2).sum(axis=1)
        a = distances[labels == label].sum() / ((labels == label).sum() - 1)
        b = min(
            distances[labels == other].mean() for other in range(3) if other != label
        )
        expected += (b - a) / max(a, b)
    assert clustering.silhouette_sum(
        distinct, weights, centroids, moments
    ) == pytest.approx(expected)


@pytest.mark.parametrize("n_points", [5, 900])
def test_candidate_sampling_is_independent_of_batching(n_points):
    rng = np.random.default_rng(3)
    ids = rng.integers(2**63, size=n_points, dtype="u8")
    columns = rng.normal(size=(n_points, 2)), np.ones(n_points), ids
    unbatched, head, tail = (
        clustering.draw_candidates(
            np.zeros((1, 2)), 16, 0, *(column[batch] for column in columns)
        )
        for batch in (slice(None), slice(3), slice(3, None))
    )
    merged = clustering.better_draws(16, head.ravel(), tail.ravel()).reshape(16, -1)
    assert np.array(sorted(merged.tolist())) == pytest.approx(
        np.array(sorted(unbatched.tolist()))
    )
    assert (unbatched[:, 0] >= 0).sum() == min(n_points, 16)


def test_candidates_are_sampled_by_weight_times_squared_distance():
    points = np.array([[0.0], [1.0], [-1.0], [2.0]])
    weights = np.array([9.0, 1.0, 3.0, 1.0])
    trials = np.random.default_rng(4).integers(2**63, size=(4000, 4), dtype="u8")
    samples = [
        clustering.draw_candidates(np.zeros((1, 1)), 1, 0, points, weights, ids)[0, 1]
        for ids in trials
    ]
    assert (points == samples).mean(axis=1) == pytest.approx(
        [0, 1 / 8, 3 / 8, 4 / 8], abs=0.03
    )
