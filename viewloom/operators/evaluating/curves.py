"""Exact ROC, precision-recall and F1 metrics for labelled, scored cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from viewloom.functions.numeric import compared, safe_divide, total
from viewloom.operators.distributed.joins import with_scalar_columns
from viewloom.operators.distributed.ordering import add_global_row_numbers, top
from viewloom.sources.scratch import materialize

# Thresholds in tenths, with and without the trivial endpoints.
ALL_TENTHS = range(0, 11)
INNER_TENTHS = range(1, 10)


class ScoredCases:
    """Per-score class counts for cases with a binary ``label``, a ``score`` and an optional ``copies`` weight."""

    def __init__(self, cases: DataFrame):
        weight = col("copies") if "copies" in cases.columns else lit(1)
        is_positive = col("label") == 1
        self._counts = materialize(
            cases.groupBy(compared("score").alias("threshold")).agg(
                total(weight, is_positive).alias("positives"),
                total(weight, ~is_positive).alias("negatives"),
            )
        )

    def curves(self) -> DataFrame:
        """Return ROC and PR curve points per distinct score, with both AUCs; empty unless both classes occur."""
        points = self._points()
        return with_scalar_columns(points, _aggregate_auc(points)).drop(
            "roc_step", "pr_step"
        )

    def areas(self) -> DataFrame:
        """Return one row with ``roc_auc`` and ``pr_auc``, which are null unless both classes occur."""
        return _aggregate_auc(self._points())

    def sweep(self, tenths: Sequence[int]) -> DataFrame:
        """Compute confusion counts, accuracy and F1 per threshold, predicting 1 when score >= threshold."""
        matrices = []
        for step in tenths:
            is_predicted = col("threshold") >= step / 10
            predicted = total("positives", is_predicted), total(
                "negatives", is_predicted
            )
            matrices.append(
                confusion_struct(
                    step, *predicted, total("positives"), total("negatives")
                )
            )
        confusion_counts = self._counts.agg(array(*matrices).alias("cells")).select(
            inline("cells")
        )
        return with_best_f1(
            confusion_counts.withColumn("accuracy", accuracy()), len(tenths)
        )

    def summary(self, tenths: Sequence[int]) -> DataFrame:
        """Return one row with the class counts, both AUCs, and the best F1 with its threshold."""
        n_positive = col("tp") + col("fn")
        n_negative = col("fp") + col("tn")
        has_both_classes = (n_positive > 0) & (n_negative > 0)
        return with_scalar_columns(
            self.sweep(tenths).filter("is_best"), self.areas()
        ).select(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            "roc_auc",
            "pr_auc",
            when(has_both_classes, col("f1")).alias("best_f1"),
            when(has_both_classes, col("tenths")).alias("best_tenths"),
        )

    def _points(self) -> DataFrame:
        """Compute the curve points, each with the trapezoid areas between it and the previous point."""
        running = {"tp": "positives", "fp": "negatives"}
        ordered = add_global_row_numbers(
            self._counts, [-col("threshold")], "point_no", running
        )
        n_positive, n_negative = (lit(ordered.totals[name]) for name in running)
        tp, fp = col("tp"), col("fp")
        prev_tp = tp - col("positives")
        prev_fp = fp - col("negatives")
        ppv = tp / (tp + fp)
        prev_ppv = safe_divide(prev_tp, prev_tp + prev_fp, default=1)
        return ordered.rows.filter((n_positive > 0) & (n_negative > 0)).select(
            "point_no",
            "threshold",
            tp,
            fp,
            safe_divide(tp, n_positive).alias("tpr"),
            safe_divide(fp, n_negative).alias("fpr"),
            ppv.alias("ppv"),
            (
                safe_divide("negatives", n_negative)
                * safe_divide(tp + prev_tp, n_positive)
                / 2
            ).alias("roc_step"),
            (safe_divide("positives", n_positive) * (ppv + prev_ppv) / 2).alias(
                "pr_step"
            ),
        )


def roc_auc_by(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` per group with a single distributed sort; null unless both classes occur."""
    is_positive = col("label") == 1
    counts = cases.groupBy(*by, compared("score").alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    rows = add_global_row_numbers(
        materialize(counts), [*by, "threshold"], "point_no", {"through": "negatives"}
    ).rows
    # The running total includes earlier groups. Subtracting that offset is exact only with decimal arithmetic.
    positives = col("positives").cast("decimal(18, 0)")
    neg_below = col("through") - col("negatives")
    twice_u_stat = F.sum(positives * (neg_below + col("through"))) - F.sum(
        positives
    ) * (2 * F.min(neg_below))
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return rows.groupBy(*by).agg(
        safe_divide(twice_u_stat.cast("double"), 2 * n_pairs).alias("roc_auc")
    )


def confusion_struct(
    tenths: int, tp: Column, fp: Column, positives: Column, negatives: Column
) -> Column:
    """Build a struct of a threshold and its four confusion matrix counts."""
    counts = {"tp": tp, "fp": fp, "fn": positives - tp, "tn": negatives - fp}
    return struct(
        lit(tenths).alias("tenths"), *(n.alias(name) for name, n in counts.items())
    )


def accuracy() -> Column:
    """Compute accuracy from the ``tp``, ``fp``, ``fn`` and ``tn`` columns; null if there are no cases."""
    return expr("try_divide(tp + tn, tp + fp + fn + tn)")


def f1() -> Column:
    """Compute F1 from the ``tp``, ``fp`` and ``fn`` columns; 0 if there are no true positives."""
    return safe_divide(expr("2 * tp"), expr("2 * tp + fp + fn"), default=0)


def with_best_f1(sweep: DataFrame, n_thresholds: int) -> DataFrame:
    """Add ``f1`` to confusion counts, and flag the lowest threshold with the highest F1 as ``is_best``."""
    ranked = top(
        sweep.withColumn("f1", f1()), [-col("f1"), "tenths"], n_thresholds, "place"
    )
    return ranked.withColumn("is_best", col("place") == 1).drop("place")


def _aggregate_auc(points: DataFrame) -> DataFrame:
    return points.agg(
        F.sum("roc_step").alias("roc_auc"), F.sum("pr_step").alias("pr_auc")
    )
