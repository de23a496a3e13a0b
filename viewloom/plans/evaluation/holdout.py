"""Evaluate item-based KNN models as classifiers on held-out views and ratings."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.operators.evaluating.curves import ALL_TENTHS, INNER_TENTHS, ScoredCases
from viewloom.operators.evaluating.heldout import ItemHoldout, build_rating_cases
from viewloom.plans.common.audience import Audience
from viewloom.plans.common.outputs import evaluate_cases
from viewloom.plans.splits.jobs import split_ratings_random
from viewloom.registry import job
from viewloom.sources.tables import Tables


@job
def heldout_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber's held-out items (label 1) and unseen items (label 0) with item KNN."""
    return _load_holdout(spark, data_dir).all_cases()


@job
def negative_samples(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample four unseen items per held-out item for each subscriber, without replacement."""
    return _load_holdout(spark, data_dir).negatives(seed)


@job
def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves and their AUCs for held-out item scores."""
    return ScoredCases(_load_holdout(spark, data_dir).counted_cases()).curves()


@job
def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds on held-out item scores in steps of 0.1 and flag the best by F1."""
    return ScoredCases(_load_holdout(spark, data_dir).counted_cases()).sweep(ALL_TENTHS)


@job
def eval_item_knn_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate item KNN on held-out items with four sampled negatives per positive."""
    return evaluate_cases(
        _load_holdout(spark, data_dir).sampled_cases(seed), INNER_TENTHS, output_dir
    )


@job
def eval_rating_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate how well one rated item's nearest neighbours predict a user's other high ratings.

    Ratings are split 80/20 at random. For each user with a test rating of 4 or more, one training item
    is sampled. Its ten nearest neighbours, minus the item itself, are scored by similarity.
    """
    cases = build_rating_cases(split_ratings_random(spark, data_dir, seed=seed), seed)
    return evaluate_cases(cases, ALL_TENTHS, output_dir)


def _load_holdout(spark: SparkSession, data_dir: str) -> ItemHoldout:
    return Audience(Tables(spark, data_dir)).holdout
