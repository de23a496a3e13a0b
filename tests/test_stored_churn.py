"""Test that a saved churn random forest scores later days the same as the fitted model, in any session."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, pairwise_auc
from tests.conftest import JVM_OPTIONS
from tests.made_up import read_csv
from viewloom.cli import run_job
from viewloom.errors import InputError, ParameterError
from viewloom.operators.modelling import stored_churn
from viewloom.operators.modelling.churn_features import FEATURES
from viewloom.operators.modelling.stored_churn import StoredForest, with_alerts
from viewloom.plans.churn.jobs import (
    TRAINING_DAY,
    churn_features,
    churn_stored_model_alerts,
)
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df

DAYS = [2456448, 2456472, 2456496]
SUBSCRIPTION_KEY = ["adventurer_id", "publisher_id"]


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory) -> Path:
    run_job(
        spark,
        "churn_stored_model_alerts",
        medium_dir,
        str(output_dir := tmp_path_factory.mktemp("trained")),
    )
    return output_dir


def test_saved_forest_has_expected_hyperparameters(spark, trained):
    saved_model = StoredForest.load(Location(spark, trained / "model"))
    forest = saved_model.forest.model
    assert (len(forest.trees), forest.getMaxDepth(), forest.getSeed()) == (100, 10, 42)
    assert (forest.getMinInstancesPerNode(), forest.getMinWeightFractionPerNode()) == (
        1,
        0,
    )
    assert forest.getMinInfoGain() == 0 and saved_model.training_day == TRAINING_DAY


@pytest.mark.parametrize("day", DAYS[:2])
def test_scores_are_partitioned_by_day_and_predict_monthly_churn(
    spark, medium_dir, trained, day
):
    scores = pq.read_table(trained / f"scores/score_day={day}").to_pandas()
    features = churn_features(spark, medium_dir, cutoff=day).toPandas()
    joined = scores.merge(features)
    assert len(joined) == len(scores) == len(features)
    assert pairwise_auc(joined.churn, joined.churn_probability) >= 0.62
    alerts = {
        tuple(map(row.get, SUBSCRIPTION_KEY))
        for row in read_csv(trained / f"alerts/score_day={day}")
    }
    assert (
        alerts
        == set(
            scores[scores.is_new_alert][SUBSCRIPTION_KEY].itertuples(
                index=False, name=None
            )
        )
        != set()
    )


def test_new_session_reproduces_probabilities_without_retraining(
    medium_dir, trained, tmp_path
):
    command = [
        sys.executable,
        "-m",
        "viewloom",
        "churn_stored_model_alerts",
        medium_dir,
        tmp_path,
    ]
    command += [
        "--model-path",
        trained / "model",
        "--score-days",
        json.dumps(DAYS[-1:]),
    ]
    settings = [
        "master=local[4]",
        "sql.shuffle.partitions=3",
        f"driver.extraJavaOptions={JVM_OPTIONS}",
    ]
    command += [f"--conf=spark.{setting}" for setting in settings]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    partitions = (
        output_dir / f"scores/score_day={DAYS[-1]}"
        for output_dir in (tmp_path, trained)
    )
    assert_same_rows(
        *(
            pq.read_table(path, columns=[*SUBSCRIPTION_KEY, "churn_probability"])
            for path in partitions
        )
    )
    assert not (tmp_path / "model").exists()


def test_invalid_models_and_score_days_are_rejected(
    spark, medium_dir, trained, monkeypatch
):
    with pytest.raises(InputError, match="no finished churn model"):
        churn_stored_model_alerts(spark, medium_dir, model_path=str(trained / "scores"))
    with pytest.raises(ParameterError, match=str(DAYS[0])):
        churn_stored_model_alerts(
            spark, medium_dir, model_path=f"{trained}/model", score_days=[DAYS[0] - 1]
        )
    monkeypatch.setattr(stored_churn, "FEATURES", FEATURES[::-1])
    with pytest.raises(InputError, match="expects the features"):
        churn_stored_model_alerts(spark, medium_dir, model_path=str(trained / "model"))


def test_alert_is_new_unless_active_on_previous_score_day(spark):
    scores = {"rising": {1: 0.5, 2: 0.6, 3: 0.7}, "returning": {1: 0.9, 3: 0.8}}
    rows = [
        (day, user, "p", score)
        for user, scores_by_day in scores.items()
        for day, score in scores_by_day.items()
    ]
    schema = "cutoff_day long, adventurer_id string, publisher_id string, churn_probability double"
    actual = with_alerts(create_small_df(spark, rows, schema), [3, 1, 2]).collect()
    assert {row[3]: row[4:] for row in actual} == {
        0.5: (None, False),
        0.6: (0.5, True),
        0.7: (0.6, False),
        0.9: (None, True),
        0.8: (None, True),
    }
