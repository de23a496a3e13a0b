"""Evaluate recommendation lists against users' liked items.

Lists are read from the rec_lists table, or from ``list_files``, a mapping from method to wide-format
CSV path. If ``users_file`` is set, only the users in that CSV are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from viewloom.columns import ITEM, METHOD, USER
from viewloom.functions.engagement import LIKED_WATCH_RATIO, activity_segment
from viewloom.functions.numeric import holds
from viewloom.operators.distributed.joins import among, lookup
from viewloom.operators.evaluating import list_accuracy
from viewloom.operators.evaluating.list_profiles import variety
from viewloom.operators.evaluating.significance import run_paired_tests
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.views import get_liked_items, with_watch_pct
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.lists import parse_ragged_lines, slots_of
from viewloom.plans.common.audience import Audience
from viewloom.plans.common.inputs import ListFiles, load_evaluation_lists
from viewloom.registry import job
from viewloom.sources.list_files import read_ragged_lines, report_missing_methods
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Minimum similarity to a liked item for a miss to earn partial credit.
MIN_SIMILARITY = 0.3


@job
def eval_macro_precision_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    methods: Sequence[str] = (),
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Rank methods by macro-averaged precision, with recall and lift over a random baseline.

    ``methods`` restricts the run to the named methods. Methods with no lists are reported and skipped.
    """
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    if methods:
        lists = lists.filter(col(METHOD).isin(*methods))
        report_missing_methods(lists, methods)
    scope = materialize(Audience(tables).scope)
    ranking = rename_metrics_at_k(
        list_accuracy.rank_by_lift(
            _compute_mean_precision_recall(tables, lists, scope)
        ),
        lists,
    )
    if output_dir:
        output = JobOutput(spark, output_dir)
        coverage = materialize(variety(lists, scope))
        output.csv("ranking", ranking.orderBy("method_rank"))
        output.report("coverage", coverage)
        output.report(
            "skipped_methods",
            coverage.join(ranking, METHOD, "anti").select(METHOD, "n_recs"),
        )
    return ranking


@job
def eval_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compute each method's mean precision and recall for cold, warm and hot users.

    Users are segmented by view count, to show which segments each method is suited to.
    """
    tables = Tables(spark, data_dir)
    lists = lookup(
        load_evaluation_lists(tables, list_files, users_file),
        tables.views.groupBy(USER).count(),
        USER,
    )
    lists = materialize(
        lists.withColumn("segment", activity_segment(col("count"))).drop("count")
    )
    return rename_metrics_at_k(
        _compute_mean_precision_recall(
            tables, lists, materialize(Audience(tables).scope), "segment"
        ),
        lists,
    )


@job
def eval_method_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Test each pair of methods for a statistically significant difference in precision.

    Only users evaluated under both methods are included, each once with the mean over their lists.
    """
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    user_metrics = _compute_mean_precision_recall(
        tables, lists, materialize(Audience(tables).scope), USER
    )
    return run_paired_tests(user_metrics, "precision")


@job
def eval_micro_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compute each method's micro-averaged precision, counting empty slots as misses."""
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    liked = materialize(get_liked_items(Audience(tables).views, tables.catalogue))
    if output_dir:
        JobOutput(spark, output_dir).csv(
            "details", list_accuracy.count_hits_per_list(lists, liked)
        )
    return rename_metrics_at_k(list_accuracy.micro_precision(lists, liked), lists)


@job
def eval_temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Evaluate each method against only the liked items in the latest 20% of each user's views."""
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    test_views = materialize(
        Audience(tables)
        .views_split_by_time()
        .filter(col(splits.TIME_SIDE) == splits.TEST)
    )
    # Every viewer appears in the test set, including those with a single view.
    liked = get_liked_items(test_views, tables.catalogue)
    viewers = test_views.select(USER).distinct()
    return rename_metrics_at_k(
        list_accuracy.pooled_precision_recall(lists, liked, viewers), lists
    )


@job
def eval_similarity_credit(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = MIN_SIMILARITY,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Rank methods by soft precision, giving partial credit to items co-viewed with a liked item.

    Exact precision penalizes methods that only recommend unseen items.
    """
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    return compute_soft_precision(tables, Audience(tables), lists, min_similarity)


@job
def eval_like_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (30, 40, 50, 60, 70),
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Measure how sensitive the metrics are to the watch percentage threshold that defines a like."""
    tables = Tables(spark, data_dir)
    lists = load_evaluation_lists(tables, list_files, users_file)
    watch_ratios = get_likes_in_scope(
        tables, lists, Audience(tables).scope, min(percents) / 100
    )
    return list_accuracy.sweep_like_thresholds(lists, watch_ratios, percents)


@job
def eval_ranked_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rankings_path: str = "",
) -> DataFrame:
    """Select the cutoff depth for variable-length ranked lists by F1 on the last 20% of the view log.

    Lists are read from the ranking_lines table, or from the ragged CSV files at ``rankings_path``.
    """
    tables = Tables(spark, data_dir)
    lines = (
        read_ragged_lines(spark, rankings_path)
        if rankings_path
        else tables.read("ranking_lines")
    )
    test_views = with_watch_pct(
        tables.views.filter(splits.late_arrival_filter(tables.views)), tables.catalogue
    )
    is_positive = holds(min_by("watch_pct", "view_id") >= LIKED_WATCH_RATIO).alias(
        "is_positive"
    )
    labels = materialize(test_views.groupBy(USER, ITEM).agg(is_positive))
    sweep = list_accuracy.sweep_list_depth(parse_ragged_lines(lines), labels)
    sweep = sweep.select(
        "tenths", "tp", "fp", "fn", "tn", "f1", "roc_auc", "pr_auc", "is_best"
    )
    if output_dir:
        sweep = materialize(sweep)
        points = list_accuracy.single_point_curves(sweep.filter("is_best"))
        JobOutput(spark, output_dir).csv("curve_points", points)
    return sweep


def get_likes_in_scope(
    tables: Tables,
    lists: DataFrame,
    scope: DataFrame,
    threshold: float = LIKED_WATCH_RATIO,
) -> DataFrame:
    """Return the liked items of the users in ``lists``, restricted to the items in ``scope``."""
    user_views = among(tables.views, lists.select(USER).distinct(), USER)
    return materialize(
        among(get_liked_items(user_views, tables.catalogue, threshold), scope, ITEM)
    )


def compute_soft_precision(
    tables: Tables, audience: Audience, lists: DataFrame, min_similarity: float
) -> DataFrame:
    """Rank methods by precision with credit for similar items, using audience likes and view counts."""
    interactions = with_watch_pct(audience.views, tables.catalogue).groupBy(USER, ITEM)
    interactions = materialize(
        interactions.agg(
            count("*").alias("n_views"), F.max("watch_pct").alias("best_pct")
        )
    )
    liked = interactions.filter(col("best_pct") >= LIKED_WATCH_RATIO).select(USER, ITEM)
    similarity = CoViewSimilarity(InteractionMatrix(interactions, "n_views")).cosines()
    return list_accuracy.soft_precision(lists, liked, similarity, min_similarity)


def rename_metrics_at_k(metrics: DataFrame, lists: DataFrame) -> DataFrame:
    """Suffix the precision and recall columns with the list length, e.g. ``precision_at_2``."""
    k = len(slots_of(lists))
    return metrics.withColumnsRenamed(
        {name: f"{name}_at_{k}" for name in ("precision", "recall")}
    )


def _compute_mean_precision_recall(
    tables: Tables, lists: DataFrame, scope: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute mean precision and recall per method and group, dropping groups with no evaluated lists."""
    liked = get_likes_in_scope(tables, lists, scope)
    return list_accuracy.macro_precision_recall(
        lists, liked, scope, [METHOD, *group_cols]
    ).filter("n_evaluated > 0")
