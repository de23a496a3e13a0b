"""Test the genre matrix, autoencoder and Euclidean silhouettes against reference implementations."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, when

from tests.comparison import defined_rows
from tests.made_up import item, read_csv, view, write_tables
from tests.plans import capture_job_plans, find_plan_lines, get_physical_plan
from viewloom.cli import run_job
from viewloom.errors import CheckError, InsufficientDataError
from viewloom.functions.reshaping import pivot_categories
from viewloom.kernels.autoencoder import Network
from viewloom.limits import MAX_FETCHED_PARTS
from viewloom.operators.modelling.autoencoder import Autoencoder
from viewloom.operators.modelling.personas import PersonaSweep
from viewloom.operators.modelling.profiles import (
    BEHAVIOUR_FEATURES,
    BEHAVIOUR_AND_AGE_FEATURES,
    GENRES,
)
from viewloom.operators.modelling.silhouettes import euclidean_silhouettes
from viewloom.plans.personas.jobs import (
    persona_silhouettes,
    profile_autoencoder,
    user_genre_matrix,
)


def load_standardized_profiles(data_dir: str, user_ids, columns) -> np.ndarray:
    profiles = (
        defined_rows(data_dir, "user_profiles").to_pandas().set_index("adventurer_id")
    )
    values = profiles.loc[user_ids, list(columns)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def reference_silhouettes(
    labels: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's exact silhouette and its mean distance to every other cluster."""
    members = labels[:, None] == np.arange(labels.max() + 1)
    distance_sums = np.array(
        [np.linalg.norm(points - point, axis=1) @ members for point in points]
    )
    n_others = members @ members.sum(axis=0) - 1
    intra_dist = distance_sums[members] / np.maximum(n_others, 1)
    inter_dist = np.where(members, np.inf, distance_sums / members.sum(axis=0))
    return (n_others > 0) * (inter_dist.min(axis=1) - intra_dist) / np.maximum(
        inter_dist.min(axis=1), intra_dist
    ), inter_dist


def assert_close_silhouettes(actual: pd.DataFrame, points: np.ndarray) -> None:
    expected, inter_dist = reference_silhouettes(actual.cluster_id.to_numpy(), points)
    assert (
        np.abs(actual.silhouette - expected).max() < 0.005
        and abs(actual.silhouette.mean() - expected.mean()) < 0.001
    )
    assert (
        inter_dist[np.arange(len(actual)), actual.next_cluster_id]
        <= 1.005 * inter_dist.min(axis=1)
    ).all()


def test_genre_matrix_matches_reference_counts(spark, tmp_path):
    rng = random.Random(6)
    genres = {f"i{i}": rng.choice([*GENRES[:-1], "lore", None]) for i in range(30)}
    favourites = {f"u{i}": rng.choice([*GENRES[:3], None]) for i in range(40)}
    pairs = [(f"u{rng.randrange(5, 45)}", f"i{rng.randrange(33)}") for _ in range(400)]
    views = [(*pair, rng.choice([0, 30])) for pair in pairs]
    expected = []
    for user, favourite in favourites.items():
        counts = Counter(
            genres.get(item_id)
            for viewer, item_id, seconds in set(views)
            if viewer == user and seconds
        )
        genre_counts = [counts[genre] for genre in GENRES]
        top_genre = (
            GENRES[genre_counts.index(max(genre_counts))] if any(genre_counts) else None
        )
        matches_favourite = top_genre and favourite and top_genre == favourite
        expected.append(
            (
                user,
                *genre_counts,
                counts.total() - sum(genre_counts),
                top_genre,
                matches_favourite,
            )
        )
    data_dir = write_tables(
        tmp_path,
        content_metadata=[
            item(item_id, genre_id=genre) for item_id, genre in genres.items()
        ],
        adventurer_metadata=[
            {"adventurer_id": user_id, "favorite_genre": genre}
            for user_id, genre in favourites.items()
        ],
        content_views=[view(i, *row) for i, row in enumerate(views)],
    )
    assert sorted(user_genre_matrix(spark, data_dir).collect()) == sorted(expected)


def test_pivot_uses_single_aggregation(spark):
    df = spark.range(9).selectExpr("id % 2 AS key", "string(id % 3) AS code")
    pivoted_df = pivot_categories(
        df, ["key"], "code", {"0": "zero", "7": "seven"}, "rest", count("key")
    )
    assert len(find_plan_lines(get_physical_plan(pivoted_df), "Exchange")) == 1
    assert sorted(pivoted_df.collect()) == [(0, 2, 0, 3), (1, 1, 0, 3)]


def test_backpropagation_matches_numerical_gradient():
    inputs = np.random.default_rng(0).normal(size=(9, 3))
    network = Network.initial((3, 5, 2, 5, 3), seed=1)
    steps = 1e-7 * np.eye(len(network.parameters))
    perturbed = (Network(network.widths, network.parameters + step) for step in steps)
    expected = [
        (other.squared_errors(inputs) - network.squared_errors(inputs)).mean() / 1e-7
        for other in perturbed
    ]
    assert network.gradient(inputs) == pytest.approx(expected, abs=1e-5)


def test_autoencoder_reconstructs_profiles_and_writes_weights(
    spark, medium_dir, tmp_path
):
    result = run_job(spark, "profile_autoencoder", medium_dir, str(tmp_path)).toPandas()
    features = activations = load_standardized_profiles(
        medium_dir, result.adventurer_id, BEHAVIOUR_AND_AGE_FEATURES
    )
    embedding = np.stack(result.embedding)
    reconstruction = np.stack(result.reconstruction)
    layers = pq.read_table(tmp_path / "weights").sort_by("layer").to_pylist()
    assert [len(layer["biases"]) for layer in layers] == [32, 16, 8, 16, 32, 11]
    for layer in layers:
        activations = (activations @ layer["weights"] + layer["biases"]).clip(
            0 if layer["layer"] < 6 else -np.inf
        )
        assert layer["layer"] != 3 or np.allclose(activations, embedding, atol=1e-6)
    assert np.allclose(activations, reconstruction, atol=1e-6)
    assert np.allclose(
        result.squared_error,
        np.square(reconstruction - features).mean(axis=1),
        atol=1e-6,
    )
    residuals = embedding - features @ np.linalg.lstsq(features, embedding)[0]
    assert residuals.var(axis=0).sum() > 0.002 * embedding.var(axis=0).sum()

    assert (result.side == "validation").sum() == len(
        result
    ) / 10 and result.squared_error.mean() < 0.02
    epochs, (errors,) = read_csv(tmp_path / "reports/passes"), read_csv(
        tmp_path / "reports/errors"
    )
    last_epoch = max(epochs, key=lambda row: int(row["pass_no"]))
    for split, error in result.groupby("side").squared_error.mean().items():
        assert float(last_epoch[f"{split}_error"]) == pytest.approx(error, rel=1e-3)
    pca_error = np.linalg.eigvalsh(np.corrcoef(features.T))[:3].sum() / 11
    assert list(map(float, errors.values())) == pytest.approx(
        [result.squared_error.mean(), pca_error]
    )
    assert len(epochs) == 50


def test_training_is_independent_of_partitioning_and_validation_rows(spark, configure):
    df = spark.range(600).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y"
    )
    is_validation = col("id") % 10 == 0
    first = Autoencoder.fit(df, "id", ["x", "y"], is_validation, passes=2)
    configure({MAX_FETCHED_PARTS.key: 2, "spark.sql.shuffle.partitions": 3})
    modified_df = df.withColumn(
        "x", when(is_validation, 5.0).otherwise(col("x"))
    ).repartition(5)
    second = Autoencoder.fit(modified_df, "id", ["x", "y"], is_validation, passes=2)
    assert (first.network.parameters == second.network.parameters).all()
    assert (
        first.errors[1][0] < first.errors[0][0]
        and first.errors[1][1] < second.errors[1][1]
    )


def test_persona_silhouettes_are_close_to_pairwise_reference(
    spark, medium_dir, tmp_path
):
    result = run_job(spark, "persona_silhouettes", medium_dir, str(tmp_path)).toPandas()
    assert_close_silhouettes(
        result,
        load_standardized_profiles(
            medium_dir, result.adventurer_id, BEHAVIOUR_FEATURES
        ),
    )
    assert set(result.mean_silhouette.round(6)) == {round(result.silhouette.mean(), 6)}
    negative_shares = {
        int(row["cluster_id"]): float(row["negative_share"])
        for row in read_csv(tmp_path / "reports")
    }
    assert negative_shares == pytest.approx(
        (result.silhouette < 0).groupby(result.cluster_id).mean().to_dict()
    )


def test_autoencoder_clustering_selects_k_by_euclidean_silhouette(
    spark, small_dir, tmp_path
):
    result = run_job(
        spark, "persona_autoencoder_clusters", small_dir, str(tmp_path), passes=5
    ).toPandas()
    points = np.stack(result.embedding)
    labels = result.cluster_id.to_numpy()
    best = max(
        read_csv(tmp_path / "reports/k_sweep"), key=lambda row: float(row["silhouette"])
    )
    assert set(result.n_clusters) == {int(best["k"])} == {len(set(labels))}
    assert best["distance_kind"] == "euclidean"
    assert float(best["silhouette"]) == pytest.approx(
        reference_silhouettes(labels, points)[0].mean(), abs=1e-3
    )
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    saved_labels = {
        row["adventurer_id"]: int(row["embedding_cluster"])
        for row in read_csv(tmp_path / "profiles")
    }
    assert saved_labels == dict(zip(result.adventurer_id, labels))
    assert len(saved_labels) == len(defined_rows(small_dir, "user_profiles"))
    assert len(read_csv(tmp_path / "reports/agreement")) == 1


def test_silhouettes_handle_wide_clusters_duplicates_outliers_and_singleton(spark):
    points = np.random.default_rng(2).standard_t(3, size=(6000, 10))
    points[:2000], points[-1] = 0.5, 300
    pdf = pd.DataFrame(points, columns=BEHAVIOUR_FEATURES).assign(
        id=range(6000), cluster_id=(points[:, 0] > 0) * 1
    )
    pdf.loc[5999, "cluster_id"] = 2
    df = spark.createDataFrame(pdf)
    result = euclidean_silhouettes(df, "id", "cluster_id", BEHAVIOUR_FEATURES)
    assert_close_silhouettes(result.rows.orderBy("id").toPandas(), points)
    with pytest.raises(CheckError):
        euclidean_silhouettes(
            df, "id", "cluster_id", BEHAVIOUR_FEATURES, tolerance=1e-12
        )


def test_sweep_deduplicates_points_once_for_all_silhouettes(spark):
    df = spark.range(300).selectExpr(
        "string(id) adventurer_id", "hash(id) / 2e9 x", "hash(id, 1) / 2e9 y"
    )
    sweeps = []
    plans = capture_job_plans(
        lambda: sweeps.append(PersonaSweep.run(df, ["x", "y"], [2, 3], 1, True)) or df
    )
    assert len(find_plan_lines(plans, "Exchange", "point#")) == 1
    for clustering, silhouette in zip(sweeps[0].clusterings, sweeps[0].silhouettes):
        pdf = df.withColumn("cluster_id", clustering.cluster_id()).toPandas()
        expected, _ = reference_silhouettes(
            pdf.cluster_id.to_numpy(), pdf[["x", "y"]].to_numpy()
        )
        assert silhouette == pytest.approx(expected.mean(), abs=1e-6)


def test_squared_errors_does_not_hold_all_activations_in_memory():
    network = Network.initial((11, 32, 16, 8, 16, 32, 11), seed=1)
    inputs = np.random.default_rng(1).normal(size=(20_001, 11))
    tracemalloc.start()
    errors = network.squared_errors(inputs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * inputs.nbytes
    assert np.allclose(
        errors, np.square(network.apply(inputs)[1] - inputs).mean(axis=1)
    )


def test_empty_input_returns_no_rows_or_raises(spark, empty_dir):
    assert profile_autoencoder(spark, empty_dir).collect() == []
    with pytest.raises(InsufficientDataError):
        persona_silhouettes(spark, empty_dir)
