"""Check that expensive jobs avoid redundant scans and shuffles of the view log."""

import random

import pytest

from tests.plans import capture_job_plans, find_plan_lines
from viewloom.operators.preparing import splits
from viewloom.plans.churn.jobs import churn_walk_forward
from viewloom.plans.quality.jobs import data_quality_audit
from viewloom.sources.literals import create_small_df


@pytest.fixture(autouse=True)
def whole_paths(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


def test_audit_scans_views_twice_and_shuffles_only_digests(spark, awkward_dir):
    plan = capture_job_plans(lambda: data_quality_audit(spark, awkward_dir))
    shuffles = find_plan_lines(plan, "Exchange hashpartitioning")
    assert len(find_plan_lines(plan, "FileScan", "content_views")) == 2
    assert len(shuffles) == 5
    assert not any(
        "description" in line or "seconds_viewed" in line for line in shuffles
    )


def test_churn_scans_each_event_table_once_for_all_cutoffs(spark, awkward_dir):
    plan = capture_job_plans(lambda: churn_walk_forward(spark, awkward_dir, n_months=1))
    for table in ("content_views", "subscriptions", "cancellations"):
        assert len(find_plan_lines(plan, "FileScan", f"{table}.parquet")) == 1


@pytest.mark.parametrize("train_pct", [0, 37, 80, 100])
def test_split_cutoff_is_computed_without_global_sort(spark, train_pct):
    ids = sorted(
        {-(2**63), 2**63 - 1, *random.Random(1).sample(range(-200_000, 200_000), 500)}
    )
    views = create_small_df(spark, zip(ids + ids[::3]), "view_id long")
    results = []
    plan = capture_job_plans(
        lambda: results.append(
            views.filter(splits.late_arrival_filter(views, train_pct))
        )
        or results[0]
    )
    assert {row.view_id for row in results[0].collect()} == set(
        ids[len(ids) * train_pct // 100 :]
    )
    assert not find_plan_lines(plan, "rangepartitioning", "view_id")
