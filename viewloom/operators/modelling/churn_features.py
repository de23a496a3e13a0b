"""Point-in-time features and labels for subscriptions that are active at a cutoff.

A subscription history has one row per ``cutoff_day``, user and publisher with a subscription on or before
that day. It holds ``num_subscriptions``, the count (``n_ended``) and total duration (``ended_days``) of ended
subscriptions, the current subscription's ``start_day`` and ``end_day``, and an ``is_active`` flag. Events
and views are each scanned once, regardless of the number of cutoffs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    percentile,
    size,
    struct,
    transform,
    when,
)

from viewloom.columns import DAY, PUBLISHER, USER
from viewloom.functions.calendar import day_number
from viewloom.functions.numeric import holds, safe_divide, total
from viewloom.operators.distributed.joins import in_tasks
from viewloom.operators.distributed.quantiles import exact_quantiles
from viewloom.operators.distributed.skew import even_lookup, split_hot_groups
from viewloom.operators.preparing.subscriptions import (
    PAIR_KEY,
    cancellation_day,
    build_spells,
    subscription_day,
)
from viewloom.sources.scratch import materialize

CUTOFF = "cutoff_day"
LABEL = "churn"
FEATURES = (
    "days_subbed",
    "num_subscriptions",
    "avg_sub_length_user",
    "num_content_viewed",
    "total_seconds_viewed",
    "median_seconds_viewed",
    "days_since_last_view",
    "age",
    "pub_churn_rate",
    "pub_avg_sub_length",
)

# Imputed values for a missing age and for the mean duration at a publisher with no ended subscriptions.
DEFAULT_AGE = 25
DEFAULT_PUBLISHER_SPELL_DAYS = 30

_PERIOD_KEY = [USER, CUTOFF, "start_day"]


def build_spell_history(events: DataFrame, cutoffs: Iterable[int]) -> DataFrame:
    """Build the subscription history as of each cutoff. Only ``end_day``, needed for the label, looks ahead."""
    cutoffs = sorted(set(cutoffs))
    has_ended = holds(col("end_day") <= col(CUTOFF))
    return (
        build_spells(events.filter(col("is_cancel") | (col(DAY) <= cutoffs[-1])))
        .withColumn(CUTOFF, explode(lit(cutoffs).cast("array<long>")))
        .filter(col("start_day") <= col(CUTOFF))
        .groupBy(*PAIR_KEY, CUTOFF)
        .agg(
            count("*").alias("num_subscriptions"),
            count_if(has_ended).alias("n_ended"),
            total("length_days", has_ended).alias("ended_days"),
            F.max("start_day").alias("start_day"),
            max_by("end_day", "start_day").alias("end_day"),
        )
        .withColumn("is_active", ~has_ended)
    )


def build_all_pairs_history(events: DataFrame, cutoff: int) -> DataFrame:
    """Build the legacy history, which pairs each subscription with every cancellation regardless of date.

    Counts and sums over this Cartesian product are derived from the aggregates of each side, so the
    product itself is never materialized.
    """
    start = when(col(DAY) <= cutoff, subscription_day())
    cancel = cancellation_day()
    n_starts = count(start)
    n_cancels = count(cancel)
    end_day = F.min(when(cancel > cutoff, cancel))
    days_to_cancels = n_starts * total(cancel - cutoff).cast("double")
    days_from_starts = n_cancels * total(cutoff - start).cast("double")
    history = events.groupBy(*PAIR_KEY).agg(
        (n_starts * greatest(n_cancels, lit(1))).alias("num_subscriptions"),
        (n_starts * n_cancels).alias("n_ended"),
        (days_from_starts + days_to_cancels).alias("ended_days"),
        F.max(start).alias("start_day"),
        end_day.alias("end_day"),
        ((n_cancels == 0) | end_day.isNotNull()).alias("is_active"),
    )
    return history.filter(col("start_day").isNotNull()).withColumn(
        CUTOFF, lit(cutoff).cast("long")
    )


def labels(history: DataFrame, horizon: int) -> DataFrame:
    """Label the active pairs, setting ``churn`` to 1 if they end within ``horizon`` days after the cutoff."""
    return history.filter("is_active").select(*PAIR_KEY, _churn_label(horizon))


def build_labelled_features(
    history: DataFrame, views: DataFrame, users: DataFrame, horizon: int
) -> DataFrame:
    """Build the ten :data:`FEATURES` and the label for the pairs that are active on each ``cutoff_day``."""
    history, cutoff = materialize(history), col(CUTOFF)

    def mean_length(default: int) -> Column:
        return safe_divide(F.sum("ended_days"), F.sum("n_ended"), default)

    # A period runs from the start of an active subscription to the cutoff, so the date range bounds the array size.
    start_days = collect_set(when(col("is_active"), col("start_day")))
    periods = transform(
        "starts", lambda start: struct(CUTOFF, start.alias("start_day"), "mean_length")
    )
    n_rows = history.count()
    n_user_rows = n_rows + users.count()
    history_by_user, ages = (
        in_tasks(df, n_user_rows, USER) for df in (history, users.select(USER, "age"))
    )
    user_features = materialize(
        history_by_user.groupBy(USER, CUTOFF)
        .agg(mean_length(0).alias("mean_length"), start_days.alias("starts"))
        .filter(size("starts") > 0)
        .groupBy(USER)
        .agg(flatten(collect_list(periods)).alias("periods"))
        .join(ages, USER, "left")
    )
    publisher_stats = struct(
        safe_divide(F.sum("n_ended"), F.sum("num_subscriptions")).alias(
            "pub_churn_rate"
        ),
        mean_length(DEFAULT_PUBLISHER_SPELL_DAYS).alias("pub_avg_sub_length"),
    )
    publisher_features = materialize(
        history.groupBy(PUBLISHER, CUTOFF)
        .agg(publisher_stats.alias("figures"))
        .groupBy(PUBLISHER)
        .agg(map_from_entries(collect_list(struct(CUTOFF, "figures"))).alias("figures"))
    )
    active = even_lookup(history.filter("is_active"), publisher_features, PUBLISHER)
    active = active.withColumn("figures", col("figures")[cutoff]).select(
        *history.columns, "figures.*"
    )
    join_inputs = (
        active,
        user_features.select(USER, "age", inline("periods")),
        _aggregate_views_by_period(user_features, views),
    )
    active, period_features, view_features = (
        in_tasks(df, n_rows, *_PERIOD_KEY) for df in join_inputs
    )
    joined = active.join(period_features, _PERIOD_KEY, "left").join(
        view_features, _PERIOD_KEY, "left"
    )
    view_defaults = dict.fromkeys(
        ["num_content_viewed", "total_seconds_viewed", "median_seconds_viewed"], 0
    )
    return (
        joined.fillna({"age": DEFAULT_AGE, **view_defaults})
        .withColumnRenamed("mean_length", "avg_sub_length_user")
        .withColumn("days_subbed", cutoff - col("start_day"))
        .withColumn(
            "days_since_last_view", cutoff - coalesce("last_view_day", "start_day")
        )
        .select(CUTOFF, *PAIR_KEY, *FEATURES, _churn_label(horizon))
    )


def _churn_label(horizon: int) -> Column:
    return holds(col("end_day") <= col(CUTOFF) + horizon).cast("int").alias(LABEL)


def _aggregate_views_by_period(users: DataFrame, views: DataFrame) -> DataFrame:
    """Aggregate views across all publishers for each of a user's ``periods``.

    Each view looks up the user's periods to avoid a range join. Views with the same periods and
    duration are pre-aggregated before being exploded per period. For hot users that still have too
    many rows for one aggregation buffer, the median is computed with a distributed sort.
    """
    dated_views = views.select(USER, "seconds_viewed", day_number().alias(DAY))
    bounds = transform(
        "periods", lambda period: period.dropFields("mean_length")
    ).alias("periods")
    matching_periods = F.filter(
        "periods", lambda period: col(DAY).between(period["start_day"], period[CUTOFF])
    )
    joined = even_lookup(
        dated_views, users.select(USER, bounds), USER, "inner"
    ).withColumn("periods", matching_periods)
    group_cols = [USER, "periods", "seconds_viewed"]
    view_counts = materialize(
        in_tasks(joined.filter(size("periods") > 0), views.count(), *group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("copies"), F.max(DAY).alias(DAY))
    )
    aggregations = [
        F.sum("copies").alias("num_content_viewed"),
        F.sum(col("seconds_viewed") * col("copies")).alias("total_seconds_viewed"),
        F.max(DAY).alias("last_view_day"),
    ]
    regular, hot = split_hot_groups(view_counts, [USER])
    regular = in_tasks(regular, view_counts.count(), USER).select(
        "*", inline("periods")
    )
    median = percentile("seconds_viewed", 0.5, col("copies")).alias(
        "median_seconds_viewed"
    )
    view_features = regular.groupBy(*_PERIOD_KEY).agg(*aggregations, median)
    if hot is None:
        return view_features
    hot = hot.select("*", inline("periods"))
    medians = exact_quantiles(
        hot, _PERIOD_KEY, "seconds_viewed", {"median_seconds_viewed": 0.5}, "copies"
    )
    return view_features.union(
        hot.groupBy(*_PERIOD_KEY).agg(*aggregations).join(medians, _PERIOD_KEY, "left")
    )
