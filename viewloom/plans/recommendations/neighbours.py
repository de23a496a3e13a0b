"""Item-based k-nearest-neighbour (KNN) recommendation jobs using views or ratings.

If ``users_file`` is given, recommendations are generated only for the users in that CSV.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from viewloom.columns import ITEM, PUBLISHER, USER
from viewloom.errors import InsufficientDataError
from viewloom.functions.numeric import total
from viewloom.operators.distributed.joins import among
from viewloom.operators.distributed.ordering import top
from viewloom.operators.evaluating import list_profiles
from viewloom.operators.preparing.subscriptions import PAIR_KEY, get_subscription_status
from viewloom.operators.preparing.views import clean, summarize_cleaning, first_ratings
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_knn import (
    RATING_NEIGHBOURS,
    VIEW_NEIGHBOURS,
    recommend_item_knn,
    recommend_per_publisher,
    recommend_per_rating,
)
from viewloom.operators.recommending.lists import full_lists
from viewloom.plans.common.audience import MODEL_TABLES, Audience
from viewloom.plans.common.inputs import get_subscription_events, read_optional_users
from viewloom.plans.common.outputs import tag_with_method, export_lists
from viewloom.registry import job
from viewloom.sources.list_files import read_lists
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables


@job
def rec_item_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 10,
    neighbours: int = VIEW_NEIGHBOURS,
    users_file: str = "",
) -> DataFrame:
    """Generate item-KNN recommendations for each subscriber of the top publisher.

    Uses only that publisher's cleaned views. Users with too few unseen items for a full list are excluded.
    """
    tables = Tables(spark, data_dir).require(*MODEL_TABLES, "adventurer_metadata")
    audience = Audience(tables)
    clean_views = audience.at_publisher(clean(audience.views, tables.catalogue))
    matrix = InteractionMatrix(materialize(clean_views.select(USER, ITEM)))
    if matrix.items.isEmpty():
        raise InsufficientDataError(
            "no item is left after cleaning the top publisher's views"
        )
    users = read_optional_users(spark, users_file)
    recs = recommend_item_knn(
        matrix, list_length, neighbours, full_lists_only=True, users=users
    )
    if output_dir:
        output = JobOutput(spark, output_dir)
        recs = materialize(recs)
        output.report("cleaning", summarize_cleaning(tables.views, tables.catalogue))
        path = output.csv("recommendations", full_lists(recs, list_length))
        lists = tag_with_method(read_lists(spark, path, list_length), "item_knn")
        _write_list_reports(output, lists, matrix.cells, tables)
    return recs


@job
def rec_item_knn_train_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    neighbours: int = VIEW_NEIGHBOURS,
    users_file: str = "",
) -> DataFrame:
    """Generate item-KNN recommendations from 80% of each subscriber's views, holding out the rest for testing."""
    holdout = Audience(Tables(spark, data_dir)).holdout
    if output_dir:
        split_sizes = holdout.pairs.agg(
            total("n_train").alias("n_train"), total("n_test").alias("n_test")
        )
        JobOutput(spark, output_dir).report("split", split_sizes)
    recs = recommend_item_knn(
        holdout.train,
        list_length,
        neighbours,
        users=read_optional_users(spark, users_file),
    )
    return export_lists(recs, output_dir, full_lists, list_length)


@job
def rec_every_publisher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    neighbours: int = VIEW_NEIGHBOURS,
) -> DataFrame:
    """Generate home page recommendations for every active subscription using per-publisher item KNN.

    The output is partitioned by publisher.
    """
    tables = Tables(spark, data_dir)
    clean_views = materialize(
        clean(tables.views, tables.catalogue).select(PUBLISHER, USER, ITEM)
    )
    subs = (
        get_subscription_status(get_subscription_events(tables))
        .dropna(subset="last_sub_day")
        .select(*PAIR_KEY, "is_active")
    )
    subs = materialize(subs)
    subscriber_views = among(clean_views, subs, *PAIR_KEY)
    active_subs = subs.filter("is_active")
    recs = recommend_per_publisher(
        subscriber_views, active_subs, clean_views, list_length, neighbours
    )
    if output_dir:
        return JobOutput(spark, output_dir).parquet(
            "recommendations", recs, partition_by=[PUBLISHER]
        )
    return recs


@job
def rec_rating_knn(
    spark: SparkSession, data_dir: str, *, neighbours: int = RATING_NEIGHBOURS
) -> DataFrame:
    """Recommend each rated item's nearest neighbours that the user has not rated ("because you rated this")."""
    return recommend_per_rating(
        materialize(first_ratings(Tables(spark, data_dir).views)), neighbours
    )


def _write_list_reports(
    output: JobOutput, lists: DataFrame, weights: DataFrame, tables: Tables
) -> None:
    user_item_counts = (
        among(weights, lists, USER).groupBy(USER).agg(count("*").alias("n_items"))
    )
    output.report(
        "most_active_users",
        top(user_item_counts, [-col("n_items"), USER], 10, "user_rank"),
    )
    output.report("coverage", list_profiles.variety(lists, tables.catalogue))
    output.report(
        "mix", list_profiles.compare_mix_to_catalogue(lists, tables.catalogue)
    )
    output.report("audience", list_profiles.summarize_audience(lists, tables.users))
