"""Paired significance tests between recommendation methods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from viewloom.columns import METHOD, USER
from viewloom.functions.numeric import compared, holds

# Critical value for a two-sided test at the 5% level, and minimum sample size for the normal approximation.
CRITICAL_Z = 1.96
MIN_USERS = 30


def run_paired_tests(user_metrics: DataFrame, metric: str) -> DataFrame:
    """Run a paired z-test for each pair of methods, using the users who have ``metric`` for both.

    ``user_metrics`` has one row per method and user, so each user's collected array is bounded by the
    number of methods. No multiple-comparison correction is applied.
    """
    results = collect_list(struct(METHOD, metric)).alias("results")
    pairs = user_metrics.groupBy(USER).agg(results).withColumn("a", explode("results"))
    pairs = pairs.withColumn("b", explode("results"))
    a, b = col("a"), col("b")
    difference = a[metric] - b[metric]
    pair_stats = (
        pairs.filter(a[METHOD] < b[METHOD])
        .groupBy(a[METHOD].alias("method_a"), b[METHOD].alias("method_b"))
        .agg(
            count("*").alias("n_users"),
            count_if(compared(difference) > 0).alias("wins_a"),
            count_if(compared(difference) < 0).alias("wins_b"),
            _snap_to_zero(avg(difference)).alias("mean_diff"),
            _snap_to_zero(stddev_samp(difference) / sqrt(count("*"))).alias(
                "std_error"
            ),
        )
    )
    exceeds_margin = compared(F.abs("mean_diff")) > compared(
        CRITICAL_Z * col("std_error")
    )
    return pair_stats.withColumn(
        "is_significant", holds((col("n_users") >= MIN_USERS) & exceeds_margin)
    )


def _snap_to_zero(value: Column) -> Column:
    return when(compared(value) == 0, 0.0).otherwise(value)
