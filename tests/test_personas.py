"""Check persona clustering and PCA against in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import (
    LAST_DAY,
    generate_edge_case_tables,
    date,
    event,
    read_csv,
    write_tables,
)
from viewloom import limits
from viewloom.errors import InsufficientDataError
from viewloom.operators.distributed.folding import BatchAggregator
from viewloom.operators.evaluating.agreement import agreement
from viewloom.operators.modelling.kmeans import KMeans
from viewloom.operators.modelling.personas import PERSONA_SUMMARY_FEATURES
from viewloom.operators.modelling.profiles import (
    BEHAVIOUR_FEATURES,
    BEHAVIOUR_AND_AGE_FEATURES,
)
from viewloom.plans.personas import jobs
from viewloom.sources.literals import create_small_df


def index_by_user(table):
    return table.to_pandas().set_index("adventurer_id").sort_index()


def load_standardized_profiles(data_dir, columns=BEHAVIOUR_FEATURES):
    profiles = index_by_user(defined_rows(data_dir, "user_profiles"))[list(columns)]
    return ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()


def means(points, labels):
    return pd.DataFrame(points).groupby(np.asarray(labels)).mean().to_numpy()


def squared_distances(points, centroids):
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def inertia(points, labels):
    return ((points - means(points, labels)[labels]) ** 2).sum()


def reference_best_inertia(points, k):
    rng, inertias = np.random.default_rng(k), []
    for _ in range(20):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_dists = squared_distances(points, centroids).min(axis=1).clip(0)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(40):
            centroids = means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_converged(points, assignments):
    """Assert that no cluster is empty and at least 95% of points are assigned to the nearest centroid."""
    labels = assignments.cluster_id.to_numpy()
    assert set(labels) == set(range(assignments.n_clusters.max()))
    assert (
        squared_distances(points, means(points, labels)).argmin(axis=1) == labels
    ).mean() >= 0.95


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_k_sweep_inertia_is_within_tolerance_of_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = load_standardized_profiles(data_dir)
    sweep = jobs.persona_k_sweep(spark, data_dir).toPandas()
    assert list(sweep.k) == [3, 4, 5, 6, 7, 8]
    assert set(sweep.n_users) == {len(points)}
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()]
    for row in sweep.itertuples():
        assert row.inertia <= 1.05 * reference_best_inertia(points, row.k)


@pytest.fixture(scope="module")
def many_points(spark):
    """Return 12,000 distinct points and a KMeans over them. Three outliers form their own cluster."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12_000, 3)) + rng.integers(2, size=(12_000, 3)) * [
        6,
        4,
        0,
    ]
    points[:3] += 150
    df = create_small_df(
        spark,
        zip(range(len(points)), *points.T),
        "id long, a double, b double, c double",
    )
    return points, KMeans(df, "id", ["a", "b", "c"])


def test_kmeans_uses_all_points_regardless_of_aggregation_strategy(
    many_points, configure
):
    points, kmeans = many_points
    (baseline,) = kmeans.fit([5])
    assert baseline.has_converged and baseline.n_rows == len(points)
    assert baseline.inertia <= 1.05 * reference_best_inertia(points, 5)
    assert min(baseline.moments[:, 0]) == 3
    configure({limits.MAX_FETCHED_PARTS.key: 2})
    assert kmeans.fit([5])[0].centres == pytest.approx(baseline.centres)


@pytest.mark.parametrize("k", [2, 40])
def test_kmeans_initialization_takes_four_passes_regardless_of_k(
    many_points, monkeypatch, k
):
    original_fold, passes = BatchAggregator.fold, []
    monkeypatch.setattr(
        BatchAggregator, "fold", lambda *args: passes.append(1) or original_fold(*args)
    )
    (clustering,) = many_points[1].fit([k], starts=3, max_passes=1)
    assert (len(passes), clustering.k, clustering.n_rows) == (4 + 1, k, 12_000)


def test_kmeans_logs_non_convergence_at_max_passes(many_points, caplog):
    (clustering,) = many_points[1].fit([3], max_passes=1)
    assert not clustering.has_converged
    assert "have not converged" in caplog.text


def test_transitions_compare_profiles_across_two_periods(spark, tmp_path):
    tables = generate_edge_case_tables()
    event_tables = ("content_views", "subscriptions", "cancellations")

    def build_period(offset: int, day: int) -> dict:
        return {
            name: [row | date(day) for row in tables[name][offset::3]]
            for name in event_tables
        }

    periods = [build_period(0, LAST_DAY - 240), build_period(1, LAST_DAY - 239)]
    periods[0]["subscriptions"].append(event("0001", day=LAST_DAY - 479))
    periods[1]["cancellations"].append(event("0001", day=LAST_DAY))
    all_events = {
        name: periods[0][name]
        + periods[1][name]
        + build_period(2, LAST_DAY - 480)[name]
        for name in event_tables
    }
    result = jobs.persona_transitions(
        spark, write_tables(tmp_path / "all", **tables | all_events), str(tmp_path)
    )
    transitions = index_by_user(result.toArrow())

    period_dirs = [
        write_tables(tmp_path / str(i), **tables | period)
        for i, period in enumerate(periods)
    ]
    profiles = pd.concat(
        [index_by_user(defined_rows(path, "user_profiles")) for path in period_dirs]
    )[[*BEHAVIOUR_FEATURES]]
    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()
    labels = np.concatenate([transitions.earlier_cluster, transitions.later_cluster])
    assert_converged(points, pd.DataFrame({"cluster_id": labels, "n_clusters": 7}))
    assert inertia(points, labels) <= 1.05 * reference_best_inertia(points, 7)
    assert profiles.num_views.groupby(labels).mean().is_monotonic_increasing
    transition_counts = transitions.groupby(
        ["earlier_cluster", "later_cluster"]
    ).transform("size")
    shares = transition_counts / transitions.groupby("earlier_cluster").transform(
        "size"
    )
    assert list(transitions.transition_share) == pytest.approx(list(shares))
    assert sum(
        int(row["n_users"]) for row in read_csv(tmp_path / "transitions")
    ) == len(transitions)
    assert sum(int(row["n_users"]) for row in read_csv(tmp_path / "personas")) == len(
        profiles
    )


def test_discovery_assigns_all_users_deterministically_and_writes_tables(
    spark, medium_dir, tmp_path, configure
):
    result = jobs.persona_discovery(spark, medium_dir, str(tmp_path)).toArrow()
    points = load_standardized_profiles(medium_dir)
    assignments = index_by_user(result)
    assert_converged(points, assignments)
    (best,) = [
        row
        for row in read_csv(tmp_path / "reports/k_sweep")
        if row["is_best"] == "true"
    ]
    assert float(best["inertia"]) == pytest.approx(
        inertia(points, assignments.cluster_id)
    )
    k, n = int(best["k"]), len(points)
    expected_counts = {
        "cluster_summary": 11 * k,
        "persona_means": k,
        "profiles": n,
        "persona_map": n,
    }
    assert {
        name: len(read_csv(tmp_path / name)) for name in expected_counts
    } == expected_counts
    assert (
        sum(int(row["n_users"]) for row in read_csv(tmp_path / "reports/cluster_sizes"))
        == n
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(jobs.persona_discovery(spark, medium_dir), result)


def test_k_sweep_raises_with_too_few_distinct_profiles(spark, tmp_path):
    users = [{"adventurer_id": str(i), "age": i} for i in range(20)]
    subscriptions = [event(str(i)) for i in range(7) for _ in range(i)]
    data_dir = write_tables(
        tmp_path, adventurer_metadata=users, subscriptions=subscriptions
    )
    with pytest.raises(InsufficientDataError, match="only 7"):
        jobs.persona_k_sweep(spark, data_dir)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_pca_matches_numpy_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = load_standardized_profiles(data_dir)
    actual = index_by_user(jobs.profile_pca(spark, data_dir).toArrow())
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    for name, sigma, component in zip(("pc1", "pc2"), singular_values, components):
        component = component * np.sign(component[np.abs(component).argmax()])
        assert list(actual[name]) == pytest.approx(points @ component, abs=1e-8)
        assert actual[f"{name}_variance_share"].max() == pytest.approx(
            sigma**2 / (singular_values**2).sum()
        )


def test_embedding_reconstructs_profiles_and_clusters_explain_variance(
    spark, small_dir, tmp_path
):
    assignments = index_by_user(
        jobs.persona_embedding_clusters(spark, small_dir, str(tmp_path)).toArrow()
    )
    points = load_standardized_profiles(small_dir, BEHAVIOUR_AND_AGE_FEATURES)
    embedding = np.vstack(assignments.embedding)
    assert embedding.shape == (len(points), 8)
    mse = ((points - embedding @ np.linalg.lstsq(embedding, points)[0]) ** 2).mean()
    (report,) = read_csv(tmp_path / "reports/reconstruction")
    assert mse == pytest.approx(float(report["mean_squared_error"]))
    assert mse <= 0.1
    assert_converged(embedding, assignments)
    assert inertia(points, assignments.cluster_id) <= 0.75 * points.size
    assert 0 < float(read_csv(tmp_path / "reports/agreement")[0]["nmi"]) <= 1
    assert {"persona_cluster", "embedding_cluster"} <= read_csv(tmp_path / "profiles")[
        0
    ].keys()


def test_cards_summarize_written_profiles_and_include_names(spark, small_dir, tmp_path):
    names = {0: ("Lurkers", "Signed up, then watched little")}
    cards = jobs.persona_cards(spark, small_dir, str(tmp_path), names=names).toPandas()
    cards = cards.set_index("cluster_id").sort_index()
    groups = pd.read_parquet(tmp_path / "profiles").groupby("cluster_id")
    assert list(cards.index) == list(range(7))
    assert cards.avg_views.is_monotonic_increasing
    assert list(cards.n_users) == list(groups.size())
    assert cards.n_users.sum() == len(defined_rows(small_dir, "user_profiles"))
    for feature, column in PERSONA_SUMMARY_FEATURES.items():
        mean = groups[column].mean().to_numpy()
        assert list(cards[f"avg_{feature}"]) == pytest.approx(mean)
        assert list(cards[f"scaled_{feature}"]) == pytest.approx(
            (mean - mean.min()) / np.ptp(mean)
        )
    written = {
        row["cluster_id"]: (row["name"], row["description"])
        for row in read_csv(tmp_path / "cards")
    }
    assert (written["0"], written["6"]) == (names[0], ("", ""))


def test_feature_summary_matches_persona_card_clusters(spark, awkward_dir, tmp_path):
    jobs.persona_cards(spark, awkward_dir, str(tmp_path))
    groups = pd.read_parquet(tmp_path / "profiles").groupby("cluster_id")
    summary = jobs.persona_feature_summary(spark, awkward_dir).collect()
    assert len(summary) == 7 * len(BEHAVIOUR_AND_AGE_FEATURES)
    for row in summary:
        values = groups.get_group(row.cluster_id)[row.feature_name]
        expected = (len(values), values.mean(), values.median())
        assert (row.n_users, row.mean_value, row.median_value) == pytest.approx(
            expected
        )


def test_personas_are_ranked_by_mean_churn_probability(spark, awkward_dir, tmp_path):
    result = jobs.persona_churn_risk(spark, awkward_dir, str(tmp_path)).toPandas()
    profile_ids = index_by_user(defined_rows(awkward_dir, "user_profiles")).index
    assert result.notna().all(axis=None)
    assert result.adventurer_id.isin(profile_ids).all()
    assert result.groupby("adventurer_id").cluster_id.nunique().max() == 1
    risk = result.groupby("cluster_id").churn_probability.transform("mean")
    assert list(result.persona_risk) == pytest.approx(list(risk))
    assert list(result.risk_rank) == list(risk.rank(method="dense", ascending=False))
    summary = read_csv(tmp_path / "reports/personas")
    assert sum(int(row["n_users"]) for row in summary) == len(profile_ids)
    assert sum(int(row["n_active_pairs"]) for row in summary) == len(result)


@pytest.mark.parametrize(
    ("a", "b", "ari", "nmi"),
    [
        ("xxyy", "ppqq", 1, 1),
        ("xxx", "ppp", 1, 1),
        ("xxyy", "pqpq", -0.5, 0),
        ("xxyz", "ppqq", 4 / 7, 0.8),
    ],
)
def test_agreement_computes_ari_and_nmi(spark, a, b, ari, nmi):
    labels = create_small_df(
        spark, [*zip(a, b), ("x", None)], "first string, second string"
    )
    assert agreement(labels, "first", "second").first()[3:] == pytest.approx((ari, nmi))
