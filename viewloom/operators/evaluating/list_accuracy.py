"""Accuracy metrics for recommendation lists, evaluated against users' liked items.

``lists`` is in wide format: ``method_name``, the user and slots ``rec1`` to ``recN``. Each row counts as a list,
including duplicates. ``likes`` holds distinct user-item pairs. All methods are evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from viewloom.columns import ITEM, METHOD, USER
from viewloom.functions.numeric import compared, safe_divide, total, integer_divide
from viewloom.operators.distributed.joins import (
    replicate_rows,
    lookup,
    with_scalar_columns,
)
from viewloom.operators.distributed.ordering import with_global_rank
from viewloom.operators.evaluating.curves import (
    INNER_TENTHS,
    confusion_struct,
    with_best_f1,
)
from viewloom.operators.recommending.lists import slots_of, to_long
from viewloom.operators.recommending.similarity import ItemSimilarity

# Expected precision of random recommendations, used as the baseline for lift.
BASELINE_PRECISION = 0.02


def explode_labelled_slots(lists: DataFrame, likes: DataFrame) -> DataFrame:
    """Explode lists into one row per slot, including null slots.

    Each row keeps the list's non-slot columns and adds the ``items`` array, ``slot_no``, the slot's item,
    an ``is_liked`` flag, any extra columns of ``likes``, and the user's ``n_likes``.
    """
    slot_cols = slots_of(lists)
    item_arrays = lists.withColumn("items", array(*slot_cols)).drop(*slot_cols)
    like_counts = likes.groupBy(USER).agg(count("*").alias("n_likes"))
    with_counts = lookup(item_arrays, like_counts, USER).fillna({"n_likes": 0})
    exploded = with_counts.select("*", posexplode("items").alias("slot_no", ITEM))
    labelled = lookup(exploded, likes.withColumn("is_liked", lit(True)), [USER, ITEM])
    return labelled.fillna({"is_liked": False}).withColumn(
        "slot_no", col("slot_no") + 1
    )


def macro_precision_recall(
    lists: DataFrame, likes: DataFrame, scope: DataFrame, by: Sequence[str] = (METHOD,)
) -> DataFrame:
    """Compute macro-averaged ``precision`` and ``recall`` over non-empty lists whose user has likes.

    Both are null if no list qualifies. ``scope_violations`` counts the slots, across all lists, that
    contain an item outside ``scope``.
    """
    slots = lookup(
        explode_labelled_slots(lists, likes),
        scope.select(ITEM, lit(1).alias("in_scope")),
        ITEM,
    )
    n_filled = sum(
        col("items")[i].isNotNull().cast("int") for i in range(len(slots_of(lists)))
    )
    is_hit = col("is_liked") & (array_position("items", col(ITEM)) == col("slot_no"))
    n_evaluated = _count_lists(_has_likes() & (n_filled > 0))
    is_violation = col(ITEM).isNotNull() & col("in_scope").isNull()
    return slots.groupBy(*by).agg(
        n_evaluated.alias("n_evaluated"),
        safe_divide(total(1 / n_filled, is_hit), n_evaluated).alias("precision"),
        safe_divide(total(1 / col("n_likes"), is_hit), n_evaluated).alias("recall"),
        count_if(is_violation).alias("scope_violations"),
    )


def rank_by_lift(metrics: DataFrame) -> DataFrame:
    """Add each method's ``lift_pct`` over the random baseline and its ``method_rank`` by precision."""
    precision = col("precision")
    lift = when(
        precision > 0, (precision - BASELINE_PRECISION) * 100 / BASELINE_PRECISION
    )
    return with_global_rank(
        metrics.withColumn("lift_pct", lift),
        [-compared(precision), METHOD],
        "method_rank",
    )


def micro_precision(lists: DataFrame, likes: DataFrame) -> DataFrame:
    """Compute precision as ``hits`` divided by all slots, including empty ones, for lists whose user has likes."""
    metrics = explode_labelled_slots(lists, likes).groupBy(METHOD)
    metrics = metrics.agg(
        _count_lists(_has_likes()).alias("n_evaluated"), _count_hits().alias("hits")
    )
    n_slots = col("n_evaluated") * len(slots_of(lists))
    return metrics.withColumn("precision", safe_divide("hits", n_slots, default=0))


def count_hits_per_list(lists: DataFrame, likes: DataFrame) -> DataFrame:
    """Return every list whose user has likes, with ``n_likes`` and its number of ``hits``."""
    labelled = explode_labelled_slots(lists, likes).filter(_has_likes())
    n_copies = _count_lists(lit(True))
    per_list = labelled.groupBy(METHOD, USER, "items", "n_likes")
    per_list = per_list.agg(
        n_copies.alias("copies"), integer_divide(_count_hits(), n_copies).alias("hits")
    )
    slot_cols = [col("items")[i].alias(name) for i, name in enumerate(slots_of(lists))]
    return replicate_rows(per_list, col("copies"), "copy_no").select(
        METHOD, USER, "n_likes", "hits", *slot_cols
    )


def pooled_precision_recall(
    lists: DataFrame, likes: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute pooled precision (hits / slots) and recall (hits / likes) over the lists shown to ``users``."""
    included_users = users.select(USER, lit(True).alias("counts"))
    slots = lookup(explode_labelled_slots(lists, likes), included_users, USER)
    is_included = col("counts")
    metrics = slots.groupBy(METHOD).agg(
        count_if(is_included).alias("n_slots"),
        _count_lists(is_included, col("n_likes")).alias("n_possible"),
        count_if(is_included & col("is_liked")).alias("hits"),
    )
    return metrics.withColumns(
        {
            "precision": safe_divide("hits", "n_slots", default=0),
            "recall": safe_divide("hits", "n_possible", default=0),
        }
    )


def soft_precision(
    lists: DataFrame,
    likes: DataFrame,
    similarity: ItemSimilarity,
    min_similarity: float,
) -> DataFrame:
    """Compute precision, crediting each miss with its max similarity to a liked item if >= ``min_similarity``."""
    misses = (
        to_long(lists).select(USER, ITEM).distinct().join(likes, [USER, ITEM], "anti")
    )
    closest = similarity.to_closest(misses, likes).withColumnRenamed(
        "similarity", "credit"
    )
    partial_credits = closest.filter(compared("credit") >= min_similarity)

    n_evaluated = _count_lists(_has_likes())
    n_slots = n_evaluated * len(slots_of(lists))
    soft_hits = _count_hits() + total("credit")
    slots = lookup(explode_labelled_slots(lists, likes), partial_credits, [USER, ITEM])
    metrics = slots.groupBy(METHOD).agg(
        n_evaluated.alias("n_evaluated"),
        safe_divide(_count_hits(), n_slots, default=0).alias("exact_precision"),
        safe_divide(soft_hits, n_slots, default=0).alias("similar_precision"),
    )
    return with_global_rank(
        metrics, [-compared("similar_precision"), METHOD], "method_rank"
    )


def sweep_like_thresholds(
    lists: DataFrame, watch_ratios: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Count likes and hits per method and threshold, given each user-item pair's maximum ``watch_pct``."""

    def meets_threshold(threshold: int) -> Column:
        return col("watch_pct") >= threshold / 100

    like_counts = [
        count_if(meets_threshold(threshold)).alias(f"likes_{threshold}")
        for threshold in threshold_pcts
    ]
    slots = lookup(
        explode_labelled_slots(lists, watch_ratios),
        watch_ratios.groupBy(USER).agg(*like_counts),
        USER,
    )
    n_lists = _count_lists(lit(True))

    def build_metrics(threshold: int) -> Column:
        n_likes = col(f"likes_{threshold}")
        return struct(
            lit(threshold).alias("threshold_pct"),
            n_lists.alias("n_lists"),
            _count_lists(n_likes > 0).alias("lists_with_likes"),
            (_count_lists(n_likes > 0, n_likes) / n_lists).alias("avg_likes"),
            count_if(meets_threshold(threshold)).alias("hits"),
        )

    per_method = slots.groupBy(METHOD).agg(
        array(*map(build_metrics, threshold_pcts)).alias("figures")
    )
    return per_method.select(METHOD, inline("figures"))


def sweep_list_depth(ranked_items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute confusion counts, F1 and AUCs at rank cutoffs of 10% to 90% of each variable-length list.

    A case pairs a list with one of its user's ``outcomes``, which label items with ``is_positive``.
    Only cases whose item appears in the list are joined; the rest are counted per user.
    """
    is_positive = col("is_positive")
    list_counts = ranked_items.filter(col("rec_rank") == 1).groupBy(USER).count()
    class_totals = lookup(outcomes, list_counts, USER, "inner").agg(
        total("count", is_positive).alias("positives"),
        total("count", ~is_positive).alias("negatives"),
    )
    count_exprs, matrices = [], []
    for step in INNER_TENTHS:
        is_predicted = col("rec_rank") <= integer_divide(col("list_length") * step, 10)
        count_exprs.append(count_if(is_predicted & is_positive).alias(f"tp{step}"))
        count_exprs.append(count_if(is_predicted & ~is_positive).alias(f"fp{step}"))
        matrices.append(
            confusion_struct(
                step, *map(col, (f"tp{step}", f"fp{step}", *class_totals.columns))
            )
        )
    predicted_counts = lookup(ranked_items, outcomes, [USER, ITEM], "inner").agg(
        *count_exprs
    )
    sweep = with_scalar_columns(predicted_counts, class_totals).select(
        inline(array(*matrices))
    )
    return with_best_f1(sweep, len(INNER_TENTHS)).withColumns(_single_point_areas())


def single_point_curves(confusion_counts: DataFrame) -> DataFrame:
    """Return the vertices of the ROC and precision-recall curves for a binary prediction."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    vertices = [(tp * 0, fp * 0), (tp, fp), (tp + fn, fp + tn)]
    points = [
        struct(
            safe_divide(vertex_tp, tp + fn).alias("tpr"),
            safe_divide(vertex_fp, fp + tn).alias("fpr"),
            safe_divide(vertex_tp, vertex_tp + vertex_fp, default=1).alias("ppv"),
        )
        for vertex_tp, vertex_fp in vertices
    ]
    return confusion_counts.select("tenths", inline(array_distinct(array(*points))))


def _single_point_areas() -> dict[str, Column]:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    recall = safe_divide(tp, tp + fn)
    specificity = safe_divide(tn, fp + tn)
    precision = safe_divide(tp, tp + fp, default=1)
    base_rate = safe_divide(tp + fn, tp + fp + fn + tn)
    pr_auc = (recall * (1 + precision) + (1 - recall) * (precision + base_rate)) / 2
    return {"roc_auc": (recall + specificity) / 2, "pr_auc": when(fp + tn > 0, pr_auc)}


def _has_likes() -> Column:
    return col("n_likes") > 0


def _count_hits() -> Column:
    return count_if("is_liked")


def _count_lists(condition: Column, weight: Column | int = 1) -> Column:
    """Aggregate labelled slots, summing ``weight`` once per list that satisfies ``condition``."""
    return total(lit(weight), condition & (col("slot_no") == 1))
