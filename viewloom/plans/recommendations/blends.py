"""Collaborative, content-based and popularity recommenders for the top publisher's audience.

If ``users_file`` (a CSV with the user column) is set, only those users get recommendations. The
models are still trained on the whole audience.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, explode, lit

from viewloom.columns import ITEM, METHOD, USER, get_slot_columns
from viewloom.concurrency import run_concurrently
from viewloom.functions.engagement import activity_segment
from viewloom.functions.numeric import percent
from viewloom.operators.evaluating.validation import validate_scope
from viewloom.operators.recommending.hybrid import (
    COLLABORATIVE_WEIGHT,
    CONTENT_WEIGHT,
    EngagementModel,
)
from viewloom.operators.recommending.lists import full_lists, to_wide
from viewloom.plans.common.audience import MODEL_TABLES, Audience, load_model_tables
from viewloom.plans.common.inputs import read_optional_users
from viewloom.plans.common.outputs import enforce_checks, export_lists
from viewloom.registry import job
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Weight of popularity in the score for users with a long viewing history.
HOT_USER_POPULARITY_WEIGHT = 0.2


@job
def rec_weighted_cf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend unseen items by collaborative filtering, weighting each view by how much was watched."""
    model = Audience(load_model_tables(spark, data_dir)).model
    recs = model.recommend(
        model.blend(collaborative=1.0),
        list_length,
        read_optional_users(spark, users_file),
    )
    return export_lists(recs, output_dir, full_lists, list_length)


@job
def rec_content_based(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend unseen items that match a user's history in duration, genre and language."""
    model = Audience(load_model_tables(spark, data_dir)).model
    recs = model.recommend(
        model.blend(content=1.0), list_length, read_optional_users(spark, users_file)
    )
    return export_lists(recs, output_dir, full_lists, list_length)


@job
def rec_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collaborative_weight: float = COLLABORATIVE_WEIGHT,
    content_weight: float = CONTENT_WEIGHT,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend unseen items by a weighted blend of collaborative and content-based scores.

    Content features help surface rarely watched items. Genre or language is skipped if the catalogue
    lacks that column.
    """
    model = Audience(load_model_tables(spark, data_dir)).model
    blend = model.blend(collaborative_weight, content_weight)
    recs = model.recommend(blend, list_length, read_optional_users(spark, users_file))
    return export_lists(recs, output_dir, full_lists, list_length)


@job
def rec_hybrid_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Run the hybrid recommender with TF-IDF terms added to the item features.

    Equivalent to ``rec_hybrid`` if the catalogue lacks a title or description column.
    """
    tables = load_model_tables(spark, data_dir)
    model = EngagementModel(
        Audience(tables).views, tables.catalogue, tables.read("stop_words")
    )
    recs = model.recommend(
        model.hybrid(), list_length, read_optional_users(spark, users_file)
    )
    return export_lists(recs, output_dir, full_lists, list_length)


@job
def rec_popular_unseen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 3,
    users_file: str = "",
) -> DataFrame:
    """Recommend the most popular items that each audience user has not engaged with."""
    audience = Audience(load_model_tables(spark, data_dir))
    recs = audience.model.popular_unseen(
        read_optional_users(spark, users_file) or audience.users, list_length
    )
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def rec_trending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Recommend trending items in each audience user's language, including items already seen.

    Requires no user history. Falls back to broader sets of views when a language has too few.
    """
    tables = Tables(spark, data_dir).require(*MODEL_TABLES, "adventurer_metadata")
    audience = Audience(tables)
    trending = audience.trending(list_length)
    enforce_checks(validate_scope(trending.items, trending.viewed_items), output_dir)
    recs = trending.recommend(
        read_optional_users(spark, users_file) or audience.users, tables.users
    )
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def rec_segment_routed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Route each audience user to a recommender based on their activity segment.

    Cold users get trending items, warm users the hybrid model, and hot users collaborative filtering
    with a small popularity weight.
    """
    tables = Tables(spark, data_dir).require(*MODEL_TABLES, "adventurer_metadata")
    audience = Audience(tables)
    model, trending = run_concurrently(
        spark, lambda: audience.model, lambda: audience.trending(list_length)
    )
    user_activity = (read_optional_users(spark, users_file) or audience.users).join(
        model.activity, USER, "left"
    )
    segments = materialize(
        user_activity.select(USER, activity_segment(col("n_items")).alias("segment"))
    )

    def get_segment_users(segment: str) -> DataFrame:
        return segments.filter(col("segment") == segment)

    def tag_segment(
        segment: str, recs: DataFrame, score_column: str = "score"
    ) -> DataFrame:
        segment_expr = lit(segment).alias("segment")
        score_expr = col(score_column).cast("double").alias("score")
        return recs.select(USER, "rec_rank", segment_expr, ITEM, score_expr)

    cold = trending.recommend(get_segment_users("cold"), tables.users)
    warm = model.recommend(model.hybrid(), list_length, get_segment_users("warm"))
    hot = model.recommend_with_popularity(
        list_length, HOT_USER_POPULARITY_WEIGHT, get_segment_users("hot")
    )
    recs = (
        tag_segment("cold", cold, "n_views")
        .union(tag_segment("warm", warm))
        .union(tag_segment("hot", hot))
    )
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def compare_methods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_length: int = 2,
    users_file: str = "",
) -> DataFrame:
    """Compare three recommenders' lists for the users in ``users_file``, or in rec_lists by default.

    The models are trained on the whole audience. ``success_pct`` is the percentage of recommendation
    slots that each method filled.
    """
    tables = Tables(spark, data_dir).require(*MODEL_TABLES, "adventurer_metadata")
    target_users = read_optional_users(spark, users_file) or tables.rec_lists
    lists = materialize(
        build_comparison_lists(tables, Audience(tables), target_users, list_length)
    )
    n_filled = sum(count(slot) for slot in get_slot_columns(list_length))
    fill_rates = lists.groupBy(METHOD).agg(
        percent(n_filled, count("*") * list_length).alias("success_pct")
    )
    if output_dir:
        output = JobOutput(spark, output_dir)
        output.csv("recommendations", lists, partition_by=[METHOD])
        output.report("success", fill_rates)
    return lists.join(broadcast(fill_rates), METHOD)


def build_comparison_lists(
    tables: Tables, audience: Audience, users: DataFrame, length: int
) -> DataFrame:
    """Return one wide-format row per user for each of the three methods, including empty lists."""
    model, trending = run_concurrently(
        tables.spark, lambda: audience.model, lambda: audience.trending(length)
    )
    target_users = users.select(USER).distinct()
    blends = {"collaborative": model.blend(collaborative=1.0), "hybrid": model.hybrid()}
    trending_recs = trending.recommend(target_users, tables.users).withColumn(
        METHOD, lit("trending")
    )
    placeholders = target_users.withColumn(METHOD, explode(lit([*blends, "trending"])))
    recs = (
        model.recommend_each(blends, length, target_users)
        .unionByName(trending_recs, allowMissingColumns=True)
        .unionByName(placeholders, allowMissingColumns=True)
    )
    return to_wide(recs, length, by=[METHOD, USER])
