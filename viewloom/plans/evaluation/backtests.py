"""Backtest the built-in recommenders by training on earlier views and evaluating on later ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, explode, lit

from viewloom.columns import ITEM, METHOD, USER
from viewloom.concurrency import run_concurrently
from viewloom.functions.engagement import activity_segment
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.evaluating.backtest import score_methods
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.views import get_liked_items
from viewloom.operators.recommending.hybrid import EngagementModel
from viewloom.operators.recommending.trending import TrendingLists
from viewloom.plans.common.audience import Audience
from viewloom.registry import job
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

_LIST_LENGTH = 2


@job
def hybrid_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha_pcts: Sequence[int] = (50, 55, 60, 65, 70)
) -> DataFrame:
    """Tune the hybrid model's collaborative weight on validation precision and report test precision.

    The model is trained on the earliest 60% of all views. The test set is not used for selection.
    """
    tables = Tables(spark, data_dir)
    audience, split_col = run_concurrently(
        spark, lambda: Audience(tables), lambda: splits.time_split_column(tables.views)
    )
    views = materialize(
        audience.views.select(USER, ITEM, "seconds_viewed", split_col.alias("side"))
    )
    is_train = col("side") == splits.TRAIN
    model, liked = run_concurrently(
        spark,
        lambda: EngagementModel(views.filter(is_train), tables.catalogue),
        lambda: materialize(
            get_liked_items(views.filter(~is_train), tables.catalogue, per=["side"])
        ),
    )
    blends = {str(pct): model.blend(pct / 100, (100 - pct) / 100) for pct in alpha_pcts}
    recs = model.recommend_each(blends, _LIST_LENGTH, liked.select(USER).distinct())
    metrics = score_methods(recs, liked, "side").withColumn(
        "alpha_pct", col(METHOD).cast("int")
    )

    trials = [
        (pct, split_name)
        for pct in alpha_pcts
        for split_name in (splits.VALIDATION, splits.TEST)
    ]
    grid = create_small_df(spark, trials, "alpha_pct int, side string")
    results = grid.join(metrics, grid.columns, "left").fillna(0)
    results = materialize(
        results.withColumnsRenamed(
            {"n_served": "n_users", "precision": "precision_at_2"}
        )
    )
    validation_results = results.filter(col("side") == splits.VALIDATION)
    best_alpha = (
        validation_results.orderBy(desc("precision_at_2"), "alpha_pct")
        .select("alpha_pct")
        .limit(1)
    )
    is_chosen = (col("alpha_pct") == best_alpha.scalar()).alias("is_chosen")
    return results.select(
        *grid.columns, "n_users", "n_recs", "hits", "precision_at_2", is_chosen
    )


@job
def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four recommenders on each user's latest views, for cold, warm and hot users.

    Every user with a liked item in the test set counts towards each method's metrics, even if the
    method produced no recommendations for them.
    """
    tables = Tables(spark, data_dir)
    views = materialize(Audience(tables).views_split_by_time())
    is_train = col(splits.TIME_SIDE) == splits.TRAIN
    train = views.filter(is_train)
    liked = lookup(
        get_liked_items(views.filter(~is_train), tables.catalogue),
        train.groupBy(USER).count(),
        USER,
    )
    segmented = liked.select(
        USER, ITEM, activity_segment(col("count")).alias("segment")
    )
    liked, model, trending = run_concurrently(
        spark,
        lambda: materialize(segmented),
        lambda: EngagementModel(train, tables.catalogue),
        lambda: TrendingLists(train, tables.catalogue, _LIST_LENGTH),
    )

    users = liked.select(USER).distinct()
    blends = {
        "collaborative": model.blend(collaborative=1.0),
        "content": model.blend(content=1.0),
        "hybrid": model.hybrid(),
    }
    trending_recs = trending.recommend(users, tables.users).withColumn(
        METHOD, lit("trending")
    )
    recs = model.recommend_each(blends, _LIST_LENGTH, users).unionByName(
        trending_recs, allowMissingColumns=True
    )
    count_aggs = count_distinct(USER).alias("n_users"), count("*").alias("n_likes")
    grid = (
        liked.groupBy("segment")
        .agg(*count_aggs)
        .withColumn(METHOD, explode(lit([*blends, "trending"])))
    )
    return (
        grid.join(score_methods(recs, liked, "segment"), [METHOD, "segment"], "left")
        .fillna(0)
        .select(
            METHOD,
            "segment",
            "n_users",
            "n_recs",
            "hits",
            "unique_items",
            col("precision").alias("precision_at_2"),
            (col("hits") / col("n_likes")).alias("recall_at_2"),
        )
    )
