"""Tests that churn features have no data leakage and that the models are predictive."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, defined_rows, pairwise_auc
from tests.made_up import generate_edge_case_tables, event, read_csv, view, write_tables
from viewloom.errors import InsufficientDataError
from viewloom.operators.modelling.churn_features import FEATURES
from viewloom.plans.churn import jobs

SUBSCRIPTION_KEY = ["adventurer_id", "publisher_id"]


def write_tables_with_events_on(day, folder):
    """Write the edge-case tables, adding a subscription, cancellation and view per user on the given day."""
    tables = generate_edge_case_tables()
    for i, row in enumerate(tables["adventurer_metadata"]):
        user = row["adventurer_id"]
        tables["subscriptions"].append(event(user, "p2", day))
        tables["cancellations"].append(event(user, "p1", day))
        tables["content_views"].append(view(10**6 + i, user, "i2", day=day))
    return write_tables(folder, **tables)


def fit_reference_logistic(train_pdf, scoring_pdf):
    """Fit logistic regression by Newton's method; return the coefficients and probabilities for `scoring_pdf`."""
    mean = train_pdf[list(FEATURES)].mean()
    std = train_pdf[list(FEATURES)].std(ddof=0)

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), (pdf[list(FEATURES)] - mean) / std])

    x = build_design_matrix(train_pdf)
    y = train_pdf.churn.to_numpy()
    weights = len(y) / (2 * np.bincount(y))[y]
    penalty = np.diag([0] + [1] * len(FEATURES))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    return beta, 1 / (1 + np.exp(-build_design_matrix(scoring_pdf) @ beta))


def test_cutoff_and_horizon_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        subscriptions=[event("a", day=100), event("a", day=130), event("b", day=140)],
        cancellations=[event("a", day=110), event("a", day=155), event("b", day=156)],
        content_views=[
            view(1, "a", "x", 10, 129),
            view(2, "a", "x", 20, 130),
            view(3, "a", "y", 50, 147),
        ],
    )
    features_df = jobs.churn_features(
        spark, data_dir, str(tmp_path / "out"), cutoff=150, horizon=5
    )
    assert sorted(features_df.collect()) == [
        ("a", "p", 20, 2, 10.0, 2, 70, 35.0, 3, 25, 1 / 3, 10.0, 1),
        ("b", "p", 10, 1, 0.0, 0, 0, 0.0, 10, 25, 1 / 3, 10.0, 0),
    ]
    assert read_csv(tmp_path / "out/reports/labels") == [
        {"n_active_pairs": "2", "churn_rate": "0.5"}
    ]


def test_features_ignore_events_after_cutoff(spark, awkward_dir, tmp_path):
    features = jobs.churn_features(
        spark, write_tables_with_events_on(jobs.TRAINING_DAY + 1, tmp_path)
    ).drop("churn")
    assert_same_rows(
        features, defined_rows(awkward_dir, "churn_features").drop_columns("churn")
    )


def test_predictions_ignore_events_after_scoring_day(
    spark, awkward_dir, tmp_path, configure
):
    expected = jobs.churn_prediction(spark, awkward_dir).toArrow()
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(
        jobs.churn_prediction(
            spark, write_tables_with_events_on(jobs.SCORING_DAY + 1, tmp_path)
        ),
        expected,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_logistic_model_matches_newton_reference(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    features = (
        defined_rows(data_dir, "churn_features")
        .to_pandas()
        .sort_values(SUBSCRIPTION_KEY)
    )
    beta, p = fit_reference_logistic(features, features)
    scored = (
        jobs.churn_logistic_scores(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(SUBSCRIPTION_KEY)
    )
    assert list(scored.churn_probability) == pytest.approx(p, rel=1e-3)
    coefficients = {
        row["term"]: float(row["coefficient"]) for row in read_csv(tmp_path / "reports")
    }
    assert coefficients == pytest.approx(
        dict(zip(["intercept", *FEATURES], beta)), abs=1e-3
    )


@pytest.mark.parametrize(
    "job", [jobs.churn_logistic_scores, jobs.churn_model_comparison]
)
def test_rejects_single_class_training_data(spark, tmp_path, job):
    with pytest.raises(InsufficientDataError, match="both classes"):
        job(spark, write_tables(tmp_path, subscriptions=[event("a"), event("b")]))


def test_labels_must_be_known_by_scoring_day(spark, small_dir):
    with pytest.raises(ValueError, match="known by the scoring day"):
        jobs.churn_prediction(spark, small_dir, training_day=jobs.SCORING_DAY - 23)


def test_both_models_beat_baseline_on_holdout_set(spark, medium_dir):
    metrics = {
        row.model_name: row
        for row in jobs.churn_model_comparison(spark, medium_dir).collect()
    }
    class_counts = np.bincount(defined_rows(medium_dir, "churn_features")["churn"])
    holdout_counts = np.round(class_counts / 5)
    n = holdout_counts.sum()
    p = holdout_counts[1] / holdout_counts.sum()
    assert metrics["always_churn"][1:] == pytest.approx(
        (class_counts.sum() - n, n, p, 2 * p / (1 + p), 0.5)
    )
    assert min(metrics["logistic"].roc_auc, metrics["forest"].roc_auc) >= 0.58


def test_threshold_sweep_fits_on_train_split_and_scores_validation_split(
    spark, awkward_dir
):
    splits = jobs.churn_stratified_split(spark, awkward_dir).toPandas()
    features = defined_rows(awkward_dir, "churn_features").to_pandas().merge(splits)
    validation_pdf = features[features.side == "validation"]
    _, p = fit_reference_logistic(features[features.side == "train"], validation_pdf)
    sweep = jobs.churn_threshold_sweep(spark, awkward_dir).collect()
    assert len(sweep) == 9
    for row in sweep:
        flagged_labels = validation_pdf.churn[p >= row.tenths / 10]
        assert (row.tp, row.fp) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
        )


def test_walk_forward_scores_each_month_with_previous_month_model(spark, awkward_dir):
    cutoffs = [jobs.SCORING_DAY - 48, jobs.SCORING_DAY - 24, jobs.SCORING_DAY]
    monthly_features = [
        jobs.churn_features(spark, awkward_dir, cutoff=day).toPandas()
        for day in cutoffs
    ]
    actual = sorted(jobs.churn_walk_forward(spark, awkward_dir).collect())
    assert [row.cutoff_day for row in actual] == cutoffs[1:]
    for row, train_pdf, test_pdf in zip(actual, monthly_features, monthly_features[1:]):
        _, p = fit_reference_logistic(train_pdf, test_pdf)
        expected = (
            len(test_pdf),
            ((p > 0.5) == test_pdf.churn).mean(),
            pairwise_auc(test_pdf.churn, p),
        )
        assert (row.n_active_pairs, row.accuracy, row.roc_auc) == pytest.approx(
            expected
        )


def test_tuning_scores_every_row_out_of_fold_at_every_depth(
    spark, medium_dir, tmp_path
):
    scored = jobs.churn_forest_tuning(
        spark, medium_dir, str(tmp_path), depths=[2, 9]
    ).toPandas()
    assert len(scored) == 2 * len(defined_rows(medium_dir, "churn_features"))
    assert scored.groupby(SUBSCRIPTION_KEY).fold_no.nunique().max() == 1
    fold_sizes = (
        scored[scored.max_depth == 2].groupby(["churn", "fold_no"]).size().unstack()
    )
    assert (
        list(fold_sizes.columns) == [1, 2, 3]
        and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )
    folds = scored.groupby(["max_depth", "fold_no"])[["churn", "churn_probability"]]
    mean_auc = (
        folds.apply(lambda fold: pairwise_auc(fold.churn, fold.churn_probability))
        .groupby(level=0)
        .mean()
    )
    assert list(scored.cv_roc_auc) == pytest.approx(list(mean_auc[scored.max_depth]))
    # A deep forest would score far higher if the validation fold leaked into training.
    assert mean_auc.between(0.6, 0.8).all()
    assert list(scored.is_best) == list(scored.max_depth == mean_auc.idxmax())
    assert len(read_csv(tmp_path / "reports/roc_auc")) == 6


def test_tuning_requires_both_classes_in_every_fold(spark, tmp_path):
    cancellations = [event(user, day=jobs.TRAINING_DAY + 1) for user in "ab"]
    data_dir = write_tables(
        tmp_path,
        subscriptions=[event(user) for user in "abcdef"],
        cancellations=cancellations,
    )
    with pytest.raises(InsufficientDataError, match="3 folds"):
        jobs.churn_forest_tuning(spark, data_dir)


def test_feature_importances_are_ranked_and_sum_to_one(spark, medium_dir):
    importances = (
        jobs.churn_feature_importance(spark, medium_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert sorted(importances.feature_name) == sorted(FEATURES)
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.importance.is_monotonic_decreasing
    assert "avg_sub_length_user" in list(importances.feature_name[:4])


def test_predicts_next_month_cancellations(spark, medium_dir, tmp_path):
    scored = jobs.churn_prediction(spark, medium_dir, str(tmp_path)).toPandas()
    periods = defined_rows(medium_dir, "subscription_spells").to_pandas()
    is_active = (periods.start_day <= jobs.SCORING_DAY) & ~(
        periods.end_day <= jobs.SCORING_DAY
    )
    active = periods[is_active].drop_duplicates(SUBSCRIPTION_KEY)
    outcomes = scored.merge(active, on=SUBSCRIPTION_KEY)
    assert len(outcomes) == len(scored) == len(active)
    assert (
        pairwise_auc(
            outcomes.end_day <= jobs.SCORING_DAY + 24, outcomes.churn_probability
        )
        >= 0.62
    )
    assert list(scored.predicted_churn) == list(scored.churn_probability > 0.5)

    churners = read_csv(tmp_path / "predicted_churners")
    assert (list(churners[0]), len(churners)) == (
        SUBSCRIPTION_KEY,
        scored.predicted_churn.sum(),
    )
    assert len(read_csv(tmp_path / "scored_pairs")) == len(scored)
    assert len(read_csv(tmp_path / "reports/top_features")) == 5
    validation_report = read_csv(tmp_path / "reports/validation")
    assert {row["model_name"] for row in validation_report} == {
        "always_churn",
        "forest",
    }
