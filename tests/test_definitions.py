"""Tests that every job with an exact result matches its SQL definition and has scalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, defined_rows
from tests.plans import get_physical_plan
from tests.settings import TIGHT_LIMITS, session_settings
from viewloom.plans.definitions import has_definition
from viewloom.registry import get_all_jobs

JOBS = get_all_jobs()
JOBS_WITH_DEFINITIONS = sorted(filter(has_definition, JOBS))

# Together, these jobs cover every operator that switches execution strategy at a size threshold.
SIZE_SENSITIVE_JOBS = [
    "approx_similar_items",
    "category_frequencies",
    "churn_features",
    "compare_methods",
    "eval_similarity_credit",
    "heldout_item_scores",
    "item_neighbors",
    "item_similarity_blend",
    "rank_heldout_items",
    "rec_demographic_knn",
    "rec_every_publisher",
    "rec_hybrid_text",
    "rec_item_knn",
    "rec_new_releases",
    "rec_popular_unseen",
    "rec_rating_knn",
    "rec_regional_knn",
    "rec_segment_routed",
    "split_per_user",
    "subscription_usage",
    "user_profiles",
    "viewing_history_report",
    "watch_by_calendar",
]


class ConcurrentJobRunner:
    """Run jobs concurrently, since tiny tables leave Spark mostly idle, and record their write and result plans."""

    def __init__(self, spark, data_dir: str, names: list[str]):
        self.data_dir, self.plans = data_dir, []
        original_write = DataFrameWriter.parquet

        def record_and_write(writer, *args, **kwargs):
            self.plans.append(get_physical_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        def run_and_collect(name: str):
            result = JOBS[name](spark, data_dir)
            self.plans.append(get_physical_plan(result))
            return result.toArrow()

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            self._results = {name: pool.submit(run_and_collect, name) for name in names}

    def check(self, name: str) -> None:
        assert_same_rows(
            self._results[name].result(), defined_rows(self.data_dir, name)
        )


def find_unscalable_operators(plans: list[str]) -> list[str]:
    """Return the plan lines with a cross join or an unpartitioned window (no partition spec after the functions)."""
    pattern = r"CartesianProduct|BroadcastNestedLoopJoin|Window \[[^\]]*\](?:$|, \[[^\]]* NULLS )"
    return [
        line for plan in plans for line in plan.splitlines() if re.search(pattern, line)
    ]


def get_selected_jobs(request) -> list[str]:
    """Return the job names needed by the selected tests that use this fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return sorted(
        {item.callspec.params["name"] for item in tests if "name" in item.fixturenames}
    )


@pytest.fixture(scope="module")
def supplied(spark, small_dir, request):
    return ConcurrentJobRunner(spark, small_dir, get_selected_jobs(request))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, request):
    return ConcurrentJobRunner(spark, awkward_dir, get_selected_jobs(request))


@pytest.fixture(scope="module")
def as_if_large(spark, awkward_dir, request):
    with session_settings(spark, TIGHT_LIMITS):
        return ConcurrentJobRunner(spark, awkward_dir, get_selected_jobs(request))


@pytest.fixture(scope="module")
def empty(spark, empty_dir, request):
    return ConcurrentJobRunner(spark, empty_dir, get_selected_jobs(request))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_sample_tables(supplied, name):
    supplied.check(name)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_edge_case_tables(awkward, name):
    awkward.check(name)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_matches_sql_with_large_data_strategies(as_if_large, name):
    as_if_large.check(name)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_DEFINITIONS if name != "rec_item_knn"]
)
def test_matches_sql_on_empty_tables(empty, name):
    """rec_item_knn is excluded because it rejects an empty catalogue, which its own tests cover."""
    empty.check(name)


def test_plans_have_no_cross_joins_or_unpartitioned_windows(supplied, as_if_large):
    assert not find_unscalable_operators(supplied.plans + as_if_large.plans)


def test_detects_cross_joins_and_unpartitioned_windows(spark):
    ids_df = spark.range(9)
    windows = [
        ids_df.selectExpr(f"sum(id) OVER ({spec})") for spec in ("", "ORDER BY id")
    ]
    assert (
        len(
            find_unscalable_operators(
                [get_physical_plan(df) for df in [ids_df.crossJoin(ids_df), *windows]]
            )
        )
        == 3
    )
