"""Per-user behavioural profiles and their summary statistics by group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from viewloom.columns import PUBLISHER, USER
from viewloom.functions.numeric import percent
from viewloom.functions.reshaping import pivot_categories, unpivot_columns
from viewloom.operators.distributed.quantiles import (
    exact_quantiles,
    summarize_distribution,
)
from viewloom.operators.modelling.scaling import scale_to_unit_range
from viewloom.operators.preparing.views import engaged_pairs
from viewloom.sources.scratch import materialize

PROFILE_COLUMNS = (
    "age",
    "total_watch_time",
    "avg_watch_time",
    "num_views",
    "avg_completion_rate",
    "median_completion_rate",
    "unique_content",
    "num_subscriptions",
    "num_publishers",
    "num_churns",
    "genre_diversity",
    "lang_diversity",
)

# Features used to cluster personas. Age is only used to describe the resulting clusters.
BEHAVIOUR_FEATURES = (
    "total_watch_time",
    "avg_watch_time",
    "num_views",
    "unique_content",
    "avg_completion_rate",
    "num_subscriptions",
    "num_publishers",
    "num_churns",
    "genre_diversity",
    "lang_diversity",
)
BEHAVIOUR_AND_AGE_FEATURES = (*BEHAVIOUR_FEATURES, "age")

# The catalogue's genre codes.
GENRES = ("BARD", "CUBS", "DUEL", "GRIM", "JEST", "LORE", "SAGA", "STEW", "TREK")


def build_profiles(
    users: DataFrame,
    views: DataFrame,
    catalogue: DataFrame,
    events: DataFrame,
    with_median: bool = True,
) -> DataFrame:
    """Build :data:`PROFILE_COLUMNS` per user from clean views and subscription events; nulls become 0.

    The median completion rate is optional because it requires extra passes over the data.
    """

    def count_distinct(column: str) -> Column:
        # Genres and languages have low cardinality, and collect_set avoids two count-distinct shuffles.
        return size(collect_set(column)).cast("long")

    pairs = engaged_pairs(views, catalogue, "genre_id", "language_code")
    pairs = materialize(pairs) if with_median else pairs
    view_stats = pairs.groupBy(USER).agg(
        F.sum("seconds_viewed").alias("total_watch_time"),
        avg("seconds_viewed").alias("avg_watch_time"),
        count("*").alias("num_views"),
        avg("watch_pct").alias("avg_completion_rate"),
        count("*").alias("unique_content"),
        count_distinct("genre_id").alias("genre_diversity"),
        count_distinct("language_code").alias("lang_diversity"),
    )
    per_publisher = events.groupBy(USER, PUBLISHER).agg(
        count_if(~col("is_cancel")).alias("n_subs"),
        count_if("is_cancel").alias("n_cancels"),
    )
    subscription_stats = per_publisher.groupBy(USER).agg(
        F.sum("n_subs").alias("num_subscriptions"),
        count_if(col("n_subs") > 0).alias("num_publishers"),
        F.sum("n_cancels").alias("num_churns"),
    )
    profiles = (
        users.select(USER, "age")
        .join(view_stats, USER, "left")
        .join(subscription_stats, USER, "left")
    )
    if with_median:
        medians = exact_quantiles(
            pairs, [USER], "watch_pct", {"median_completion_rate": 0.5}
        )
        profiles = profiles.join(medians, USER, "left")
    return profiles.select(
        USER, *(c for c in PROFILE_COLUMNS if c in profiles.columns)
    ).fillna(0)


def build_genre_matrix(
    users: DataFrame, views: DataFrame, catalogue: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Count engaged items per user as ``n_<genre>`` and ``n_other``; add ``top_genre`` and ``matches_favorite``.

    The top genre has the highest count, with ties broken by the smallest code. It is null if all counts are 0.
    """
    columns = {code: f"n_{code.lower()}" for code in sorted(genres)}
    pairs = engaged_pairs(views, catalogue, "genre_id")
    counts = pivot_categories(
        pairs, [USER], "genre_id", columns, "n_other", count(USER)
    )
    matrix = users.select(USER, "favorite_genre").join(counts, USER, "left").fillna(0)
    max_count = greatest(lit(1), *columns.values())
    top_genre = coalesce(
        *(when(col(name) == max_count, code) for code, name in columns.items())
    )
    matches = (top_genre == col("favorite_genre")).alias("matches_favorite")
    return matrix.select(*counts.columns, top_genre.alias("top_genre"), matches)


def summarize_groups(
    profiles: DataFrame,
    group_col: str,
    features: Sequence[str] = BEHAVIOUR_AND_AGE_FEATURES,
) -> DataFrame:
    """Compute size, share, mean, median and scaled mean per group and feature. Assumes few groups."""
    values = unpivot_columns(
        {name: col(name).cast("double") for name in features}, "feature_name", "value"
    )
    group_keys = [group_col, "feature_name"]
    summary = summarize_distribution(
        profiles.select(group_col, values), group_keys, "value", {"median_value": 0.5}
    )
    window = Window.partitionBy("feature_name")
    mean = col("mean")
    return summary.select(
        *group_keys,
        col("n_rows").alias("n_users"),
        percent("n_rows", F.sum("n_rows").over(window)).alias("share_pct"),
        mean.alias("mean_value"),
        "median_value",
        scale_to_unit_range(
            mean, F.min(mean).over(window), F.max(mean).over(window)
        ).alias("scaled_mean"),
    )


def group_means(
    profiles: DataFrame, group_col: str, means: Mapping[str, str]
) -> DataFrame:
    """Compute each group's ``n_users``, ``share_pct`` and the means specified as ``{name: column}``."""
    aggregates = [avg(column).alias(name) for name, column in means.items()]
    groups = materialize(
        profiles.groupBy(group_col).agg(count("*").alias("n_users"), *aggregates)
    )
    share = percent("n_users", groups.agg(F.sum("n_users")).scalar())
    return groups.select(group_col, "n_users", share.alias("share_pct"), *means)
