"""Test that sort and aggregation task counts scale with event log size without affecting results."""

import re

import pytest

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import event, write_tables
from tests.plans import capture_job_plans
from viewloom import limits
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.skew import even_lookup
from viewloom.plans.churn.jobs import TRAINING_DAY, churn_features
from viewloom.plans.exploration.jobs import viewing_investigation
from viewloom.plans.quality.jobs import clean_views
from viewloom.plans.recommendations.neighbours import rec_every_publisher
from viewloom.plans.splits.jobs import split_per_user


@pytest.fixture
def small_tasks(configure) -> None:
    configure(
        {
            limits.MAX_TASK_ROWS.key: 40,
            limits.MAX_GROUP_ROWS.key: 20,
            "spark.sql.shuffle.partitions": 2,
        }
    )


def get_max_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the largest partition count among shuffles on exactly these keys."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return max(
        map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)),
        default=0,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_even_lookup_handles_hot_unmatched_and_null_keys(spark, small_tasks, how):
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 100 END AS key"
    skewed_df = spark.range(500).selectExpr("id", key_expr)
    lookup_df = spark.range(90).selectExpr("id % 80 key", "id value")
    joined_df = even_lookup(skewed_df, lookup_df, "key", how)
    assert joined_df.columns == ["id", "key", "value"]
    assert_same_rows(joined_df, lookup(skewed_df, lookup_df, "key", how))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (clean_views, [["content_id"], ["adventurer_id", "content_id"]]),
        (split_per_user, [["adventurer_id"]]),
        (churn_features, [["adventurer_id"], ["adventurer_id", "publisher_id"]]),
        (rec_every_publisher, [["adventurer_id"]]),
        (viewing_investigation, [["content_id"]]),
    ],
)
def test_shuffle_partitions_scale_with_row_count(
    spark, awkward_dir, small_tasks, job, shuffles
):
    results = []
    plans = capture_job_plans(
        lambda: results.append(job(spark, awkward_dir)) or results[0]
    )
    assert all(get_max_shuffle_partitions(plans, *keys) > 2 for keys in shuffles)
    assert_same_rows(results[0], defined_rows(awkward_dir, job.__name__))


def test_churn_features_override_session_partition_count_for_all_user_shuffles(
    spark, awkward_dir, configure
):
    configure({limits.MAX_TASK_ROWS.key: 20, "spark.sql.shuffle.partitions": 2})
    plans = capture_job_plans(lambda: churn_features(spark, awkward_dir))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(adventurer_id#.*, (\d+)\)", plans
    )
    assert min(map(int, partition_counts)) > 2


def test_churn_features_are_correct_for_skewed_subscription_key(
    spark, tmp_path, small_tasks
):
    subscriptions = [event("busy", day=TRAINING_DAY - 10 * (i % 4)) for i in range(80)]
    cancellations = [
        event("busy", day=TRAINING_DAY - 25 + 10 * (i % 4)) for i in range(80)
    ]
    data_dir = write_tables(
        tmp_path,
        subscriptions=[*subscriptions, event("calm")],
        cancellations=cancellations,
    )
    assert_same_rows(
        churn_features(spark, data_dir), defined_rows(data_dir, "churn_features")
    )
