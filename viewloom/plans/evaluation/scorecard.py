"""Scorecard that evaluates recommendation files on accuracy, soft precision and diversity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewloom.columns import METHOD
from viewloom.concurrency import run_concurrently
from viewloom.operators.evaluating import list_accuracy, list_profiles
from viewloom.plans.common.audience import MODEL_TABLES, Audience
from viewloom.plans.common.inputs import (
    ListFiles,
    filter_to_listed_users,
    load_evaluation_lists,
)
from viewloom.plans.evaluation.accuracy import (
    MIN_SIMILARITY,
    rename_metrics_at_k,
    get_likes_in_scope,
    compute_soft_precision,
)
from viewloom.plans.recommendations.blends import build_comparison_lists
from viewloom.registry import job
from viewloom.sources.list_files import read_method_folders
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

_LIST_LENGTH = 2


@job
def rec_files_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Rank methods from their CSV files, reporting precision, recall, soft precision and coverage.

    Without ``list_files``, the files are first generated by the three ``compare_methods`` recommenders.
    There is no holdout set, so methods that recommend only unseen items have no exact hits. Ranking
    uses soft precision, which gives credit for similar items. Methods with a missing file are skipped.
    """
    tables = Tables(spark, data_dir).require(*MODEL_TABLES)
    output = JobOutput(spark, output_dir)
    audience = Audience(tables)
    if list_files:
        rec_lists = load_evaluation_lists(tables, list_files, users_file)
    else:
        comparison_lists = build_comparison_lists(
            tables, audience, tables.rec_lists, _LIST_LENGTH
        )
        path = output.csv("recommendations", comparison_lists, partition_by=[METHOD])
        rec_lists = materialize(
            filter_to_listed_users(
                read_method_folders(spark, path, _LIST_LENGTH), users_file
            )
        )
    scope = materialize(audience.scope)
    accuracy, soft_precision = run_concurrently(
        spark,
        lambda: list_accuracy.macro_precision_recall(
            rec_lists, get_likes_in_scope(tables, rec_lists, scope), scope
        ),
        lambda: compute_soft_precision(tables, audience, rec_lists, MIN_SIMILARITY),
    )
    scorecard = (
        rec_lists.groupBy(METHOD)
        .agg(count("*").alias("n_lists"))
        .join(rename_metrics_at_k(accuracy, rec_lists), METHOD)
        .join(soft_precision.select(METHOD, "similar_precision", "method_rank"), METHOD)
        .join(
            list_profiles.variety(rec_lists, scope).select(
                METHOD, "unique_items", "coverage_pct"
            ),
            METHOD,
        )
    )
    scorecard = scorecard.select(*scorecard.drop("method_rank").columns, "method_rank")
    if output_dir:
        scorecard = materialize(scorecard)
        output.csv("scorecard", scorecard.orderBy("method_rank"))
        output.report("overlap", list_profiles.overlap(rec_lists))
    return scorecard
