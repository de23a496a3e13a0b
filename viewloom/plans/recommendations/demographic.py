"""Demographic kNN recommenders for subscribers of the publisher with the most distinct viewed items.

If ``users_file`` is set, only the subscribers in that CSV get recommendations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewloom.columns import ITEM, USER
from viewloom.concurrency import run_concurrently
from viewloom.functions.numeric import compared
from viewloom.operators.distributed.joins import among
from viewloom.operators.distributed.ordering import with_group_row_numbers
from viewloom.operators.preparing.publishers import most_viewed_items_filter
from viewloom.operators.preparing.splits import late_arrival_filter
from viewloom.operators.preparing.subscriptions import get_active_pairs
from viewloom.operators.preparing.views import deduplicate_views
from viewloom.operators.recommending.history_knn import (
    ViewingHistory,
    build_item_points,
)
from viewloom.operators.recommending.item_features import compute_item_demographics
from viewloom.operators.recommending.lists import to_wide
from viewloom.plans.common.inputs import get_subscription_events, filter_to_listed_users
from viewloom.plans.common.outputs import export_lists
from viewloom.registry import job
from viewloom.sources.list_files import write_ragged_lists
from viewloom.sources.output import JobOutput
from viewloom.sources.schemas import RAW_TABLES
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Regional model settings: one-hot encoded features, the watch ratio above which a view counts as history,
# the minimum number of such views before a user's other views are ignored, and k for the mean kNN distance.
REGIONAL_CATEGORIES = ("common_region", "genre_id")
REGIONAL_THRESHOLD = 0.2
REGIONAL_MIN_VIEWS = 3
REGIONAL_NEIGHBOURS = 9


@job
def rec_demographic_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    watch_threshold: float = 0.5,
    neighbours: int = 2,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend unseen items in the user's language, similar to those watched above the threshold.

    Items are compared by genre and by the mean age and gender ratio of their viewers.
    """
    tables = Tables(spark, data_dir).require(*RAW_TABLES)
    item_vectors, history = run_concurrently(
        spark,
        lambda: _points(tables, ["genre_id"]),
        lambda: ViewingHistory(
            _get_subscriber_views(tables, users_file), tables.catalogue, watch_threshold
        ),
    )
    recs = history.recommend(
        tables.users, item_vectors, item_vectors, neighbours, list_length
    )
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def rec_regional_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    watch_threshold: float = REGIONAL_THRESHOLD,
    neighbours: int = REGIONAL_NEIGHBOURS,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend items by genre and by their viewers' age, gender and most common region.

    Users with too few views above the threshold are matched on all their views. Items with no views
    are excluded because they have no viewer demographics to compare.
    """
    tables = Tables(spark, data_dir).require(*RAW_TABLES)
    item_vectors, history = run_concurrently(
        spark,
        lambda: _points(tables, REGIONAL_CATEGORIES),
        lambda: _build_regional_history(
            _get_subscriber_views(tables, users_file), tables, watch_threshold
        ),
    )
    candidates = item_vectors.filter(col("n_views") > 0)
    recs = history.recommend(
        tables.users, candidates, item_vectors, neighbours, list_length
    )
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def rank_heldout_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    watch_threshold: float = REGIONAL_THRESHOLD,
    neighbours: int = REGIONAL_NEIGHBOURS,
) -> DataFrame:
    """Rank each user's held-out items (the last 20% of the view log) with the regional model.

    The rankings are written as ragged CSV, for ``eval_ranked_lists`` to score.
    """
    tables = Tables(spark, data_dir).require(*RAW_TABLES)
    item_vectors, is_test, views = run_concurrently(
        spark,
        lambda: _points(tables, REGIONAL_CATEGORIES),
        lambda: late_arrival_filter(tables.views),
        lambda: materialize(
            deduplicate_views(
                _get_subscriber_views(tables), USER, ITEM, "seconds_viewed"
            )
        ),
    )
    history = _build_regional_history(views.filter(~is_test), tables, watch_threshold)
    test_pairs = views.filter(is_test).select(USER, ITEM).distinct()
    distances = materialize(history.distances(test_pairs, item_vectors, neighbours))
    ranked_pairs = with_group_row_numbers(
        distances, [USER], {"rec_rank": [compared("distance"), ITEM]}
    )
    rankings = ranked_pairs.select(USER, col("rec_rank").cast("int"), ITEM, "distance")
    if output_dir:
        write_ragged_lists(JobOutput(spark, output_dir), "rankings", rankings)
    return rankings


def _get_subscriber_views(tables: Tables, users_file: str = "") -> DataFrame:
    subscribers = get_active_pairs(
        get_subscription_events(tables).filter(most_viewed_items_filter(tables.views))
    )
    return among(
        tables.views,
        materialize(filter_to_listed_users(subscribers.select(USER), users_file)),
        USER,
    )


def _build_regional_history(
    views: DataFrame, tables: Tables, threshold: float
) -> ViewingHistory:
    return ViewingHistory(views, tables.catalogue, threshold, REGIONAL_MIN_VIEWS)


def _points(tables: Tables, categories: Sequence[str]) -> DataFrame:
    demographics = compute_item_demographics(
        tables.views, tables.users, with_region="common_region" in categories
    )
    return materialize(build_item_points(demographics, tables.catalogue, categories))
