"""Tests for drift, calibration and per-group ROC AUC against reference computations."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import pairwise_auc
from viewloom.cli import run_job
from viewloom.errors import InsufficientDataError
from viewloom.operators.evaluating.curves import roc_auc_by
from viewloom.operators.modelling.calibration import CALIBRATED, Calibration
from viewloom.operators.modelling.drift import Baseline, compute_psi
from viewloom.plans.churn.jobs import TRAINING_DAY, churn_stored_model_alerts
from viewloom.sources.literals import create_small_df

SCORED_SCHEMA = "churn_probability double, churn int"


def reference_isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute isotonic regression as the max over starts of the min over ends of the interval mean."""

    def min_interval_mean(start: int, i: int) -> float:
        return (sums[start:].cumsum() / counts[start:].cumsum())[i - start :].min()

    return [
        max(min_interval_mean(start, i) for start in range(i + 1))
        for i in range(len(sums))
    ]


def test_drift_matches_hand_computed_values(spark, either_route):
    schema = "day int, spread double, lumpy double, absent double"
    baseline_rows = [(0, float(i), 0.0 if i < 6 else 5.0, None) for i in range(8)]
    baseline = Baseline.fit(
        create_small_df(spark, baseline_rows, schema),
        ["spread", "lumpy", "absent"],
        n_bins=4,
    )
    assert baseline.edges == {"spread": [1, 3, 5], "lumpy": [0], "absent": []}
    assert baseline.counts == {
        "spread": [0, 2, 2, 2, 2],
        "lumpy": [0, 6, 2],
        "absent": [8, 0],
    }

    new_rows = [(1, 9.0, value, math.nan) for value in (-1.0, 0.0, 0.0, None)]
    psi_df = compute_psi(
        baseline.histograms(
            create_small_df(spark, baseline_rows + new_rows, schema), ["day"]
        ),
        ["day"],
    )
    assert {row[:2]: row[4:] for row in psi_df.collect()} == {
        **{(0, name): (0, 0, "stable") for name in baseline.edges},
        (1, "absent"): (0, 0, "stable"),
        (1, "spread"): (
            0.75,
            pytest.approx(3 / 8 * math.log(2) + 3 / 4 * math.log(4)),
            "major",
        ),
        (1, "lumpy"): (
            0.25,
            pytest.approx(3 / 16 * math.log(4) + 1 / 8 * math.log(2)),
            "major",
        ),
    }


def test_calibration_matches_isotonic_regression(spark):
    rng = np.random.default_rng(4)
    bins = rng.integers(25, size=3000)
    labels = (rng.random(3000) < (bins / 25) ** 2).astype(int)
    calibration = Calibration.fit(
        create_small_df(
            spark, zip((bins / 25).tolist(), labels.tolist()), SCORED_SCHEMA
        )
    )
    grid_df = create_small_df(
        spark, [(step / 25, 0) for step in range(26)], SCORED_SCHEMA
    )
    expected = reference_isotonic_fit(np.bincount(bins, labels), np.bincount(bins))
    actual = [
        row[CALIBRATED] for row in sorted(calibration.transform(grid_df).collect())
    ]
    assert actual == pytest.approx([*expected, expected[-1]])
    with pytest.raises(InsufficientDataError):
        Calibration.fit(grid_df.limit(0))


def test_grouped_roc_auc_matches_pairwise_auc(spark, either_route):
    rng = np.random.default_rng(5)
    samples = pd.DataFrame(
        {"trial": rng.integers(4, size=900), "label": rng.integers(2, size=900)}
    )
    samples["score"] = (rng.random(900) + samples.label * samples.trial / 5).round(1)
    expected = {
        trial: pairwise_auc(group.label, group.score)
        for trial, group in samples.groupby("trial")
    }
    samples.loc[samples.trial == 1, "label"] = 0
    actual = dict(roc_auc_by(spark.createDataFrame(samples), ["trial"]).collect())
    assert actual == pytest.approx(expected | {1: None})
