"""Survival analysis of subscription durations, treating active subscriptions as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    product,
    when,
)

from viewloom.columns import DAY, PUBLISHER
from viewloom.functions.numeric import compared
from viewloom.operators.preparing.subscriptions import build_spells


def retention_curves(events: DataFrame) -> DataFrame:
    """Compute each publisher's Kaplan-Meier curve and median survival time, ``median_days``.

    Active spells are censored on the last day of the log. Spells are pre-aggregated by duration,
    so the number of calendar days bounds the size of each publisher's window partition.
    """
    last_day = events.agg(F.max(DAY)).scalar()
    duration = coalesce("length_days", last_day - col("start_day"))
    counts = (
        build_spells(events)
        .withColumn("duration_days", duration)
        .groupBy(PUBLISHER, "duration_days")
        .agg(
            count("end_day").alias("n_ended"),
            count_if(isnull("end_day")).alias("n_censored"),
        )
    )
    window = Window.partitionBy(PUBLISHER)
    n_at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        window.orderBy(desc("duration_days"))
    )
    conditional_survival = (col("n_at_risk") - col("n_ended")) / col("n_at_risk")
    median = F.min(when(compared("survival") <= 0.5, col("duration_days"))).over(window)
    return (
        counts.select(
            PUBLISHER,
            "duration_days",
            n_at_risk.alias("n_at_risk"),
            "n_ended",
            "n_censored",
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(window.orderBy("duration_days")),
        )
        .withColumn("median_days", median)
    )
