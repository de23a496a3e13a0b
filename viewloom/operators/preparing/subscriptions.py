"""Subscription state, derived from the unlinked subscription and cancellation logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewloom.columns import DAY, PUBLISHER, USER
from viewloom.functions.calendar import DAYS_PER_MONTH, day_number
from viewloom.functions.numeric import holds, total
from viewloom.operators.distributed.joins import in_tasks
from viewloom.operators.distributed.skew import split_hot_groups

PAIR_KEY = [USER, PUBLISHER]


def build_subscription_events(
    subscriptions: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Union both logs into events with user, publisher, ``day_number`` and ``is_cancel`` columns."""

    def to_events(log: DataFrame, is_cancel: bool) -> DataFrame:
        return log.select(
            *PAIR_KEY, day_number().alias(DAY), lit(is_cancel).alias("is_cancel")
        )

    return to_events(subscriptions, False).unionByName(to_events(cancellations, True))


def subscription_day() -> Column:
    """Return the event day for subscriptions, and null otherwise."""
    return when(~col("is_cancel"), col(DAY))


def cancellation_day() -> Column:
    """Return the event day for cancellations, and null otherwise."""
    return when(col("is_cancel"), col(DAY))


def get_subscription_status(events: DataFrame) -> DataFrame:
    """Return the latest event days and ``is_active`` for each user-publisher pair.

    A subscription takes precedence over a cancellation on the same day.
    """
    latest = events.groupBy(*PAIR_KEY).agg(
        F.max(subscription_day()).alias("last_sub_day"),
        F.max(cancellation_day()).alias("last_cancel_day"),
    )
    last_event_day = greatest("last_sub_day", "last_cancel_day")
    return latest.withColumns(
        {
            "last_event_day": last_event_day,
            "is_active": holds(col("last_sub_day") == last_event_day),
        }
    )


def get_active_pairs(events: DataFrame) -> DataFrame:
    """Return the user-publisher pairs with an active subscription as of their latest event."""
    return get_subscription_status(events).filter("is_active").select(*PAIR_KEY)


def build_spells(events: DataFrame) -> DataFrame:
    """Build a spell (interval) per subscription day, with the first cancellation on or after it as ``end_day``.

    Events are first aggregated to one row per pair and day, so the number of days bounds each window
    partition. Skewed pairs are deduplicated beforehand to keep the aggregation tasks bounded in size.
    """
    non_skewed, skewed = split_hot_groups(events, PAIR_KEY)
    reduced_events = (
        non_skewed if skewed is None else non_skewed.union(skewed.distinct())
    )
    daily_events = (
        in_tasks(reduced_events, events.count(), *PAIR_KEY)
        .groupBy(*PAIR_KEY, DAY)
        .agg(
            F.max(subscription_day()).alias("start_day"),
            F.max(cancellation_day()).alias("cancel_day"),
        )
    )
    latest_first = Window.partitionBy(*PAIR_KEY).orderBy(desc(DAY))
    end_day = F.min("cancel_day").over(
        latest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_events.select(*PAIR_KEY, "start_day", end_day.alias("end_day"))
        .filter(col("start_day").isNotNull())
        .withColumn("length_days", col("end_day") - col("start_day"))
    )


def merge_overlapping_spells(events: DataFrame) -> DataFrame:
    """Merge each pair's spells that share an end day, producing disjoint subscription intervals."""
    return (
        build_spells(events)
        .groupBy(*PAIR_KEY, "end_day")
        .agg(F.min("start_day").alias("start_day"))
    )


def get_subscription_gaps(events: DataFrame) -> DataFrame:
    """Return each ended interval with ``gap_days`` until the user resubscribes; null if they never do."""
    next_start = lead("start_day").over(
        Window.partitionBy(*PAIR_KEY).orderBy("start_day")
    )
    return (
        merge_overlapping_spells(events)
        .withColumn("gap_days", next_start - col("end_day"))
        .dropna(subset="end_day")
    )


def compute_monthly_churn(events: DataFrame) -> DataFrame:
    """Count active and churned users per publisher at each month start followed by a full month of data.

    Intervals are pre-aggregated by the month starts they span, and only the counts are exploded into months.
    """

    def ceil_to_month_start(day: Column) -> Column:
        return ceil(day / DAYS_PER_MONTH) * DAYS_PER_MONTH

    last_cutoff = events.agg(F.max(DAY) - DAYS_PER_MONTH).scalar()
    interval_counts = (
        merge_overlapping_spells(events)
        .groupBy(
            PUBLISHER,
            ceil_to_month_start(col("start_day")).alias("first_cutoff"),
            (ceil_to_month_start(col("end_day")) - DAYS_PER_MONTH).alias(
                "churn_cutoff"
            ),
        )
        .agg(count("*").alias("n_users"))
    )
    cutoffs = sequence("first_cutoff", "last_cutoff", lit(DAYS_PER_MONTH))
    return (
        interval_counts.withColumn("last_cutoff", least("churn_cutoff", last_cutoff))
        .filter(col("first_cutoff") <= col("last_cutoff"))
        .withColumn("cutoff_day", explode(cutoffs))
        .groupBy(PUBLISHER, "cutoff_day")
        .agg(
            total("n_users").alias("n_active"),
            total("n_users", col("cutoff_day") == col("churn_cutoff")).alias(
                "n_churned"
            ),
        )
        .withColumn("churn_rate", col("n_churned") / col("n_active"))
    )
