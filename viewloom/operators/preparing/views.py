"""Cleaning and enriching the view log."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from viewloom.columns import DAY, ITEM, PUBLISHER, USER
from viewloom.functions.calendar import with_day_number
from viewloom.functions.engagement import LIKED_WATCH_RATIO, is_engaged, watch_pct
from viewloom.functions.numeric import total
from viewloom.operators.distributed.joins import in_tasks, lookup
from viewloom.operators.distributed.ordering import top
from viewloom.operators.distributed.skew import even_lookup


def with_watch_pct(
    views: DataFrame,
    catalogue: DataFrame,
    *item_columns: str,
    join: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Add ``minutes``, ``watch_pct`` and the given catalogue columns; null for unknown items.

    If the views are cheap to rescan, pass :func:`even_lookup` as ``join`` to minimize memory use.
    """
    items = catalogue.select(ITEM, "minutes", *item_columns)
    return join(views, items, ITEM).withColumn("watch_pct", watch_pct())


def deduplicate_views(views: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``view_id`` and the given columns, dropping duplicate deliveries of the same view."""
    return views.select("view_id", *columns).distinct()


def longest_view_agg(*columns: str) -> Column:
    """Build an aggregate that returns the longest view as a struct (nulls last, ties broken by smallest id)."""
    seconds = col("seconds_viewed")
    sort_keys = [
        seconds.isNull().alias("_untimed"),
        (-seconds.cast("long")).alias("_shortness"),
    ]
    return F.min(struct(*sort_keys, "view_id", seconds, *columns)).dropFields(
        "_untimed", "_shortness"
    )


def clean(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep the longest view per user-item pair, dropping pairs with no engaged view."""
    # A pair's longest view is engaged if any of its views is, so filter out bounces before the shuffle.
    engaged = with_watch_pct(
        with_day_number(views), catalogue, join=even_lookup
    ).filter(is_engaged())
    longest_view = longest_view_agg(PUBLISHER, "rating", DAY, "watch_pct").alias("view")
    by_pair = in_tasks(engaged, views.count(), USER, ITEM).groupBy(USER, ITEM)
    deduplicated = by_pair.agg(longest_view).select(USER, ITEM, "view.*")
    return deduplicated.select(
        USER, ITEM, "view_id", PUBLISHER, "seconds_viewed", "rating", DAY, "watch_pct"
    )


def engaged_pairs(
    views: DataFrame, catalogue: DataFrame, *item_columns: str
) -> DataFrame:
    """Return the same user-item pairs as :func:`clean`, aggregating only ``seconds_viewed`` and ``watch_pct``.

    No specific view has to be selected, so a plain hash aggregate is enough.
    """
    engaged = with_watch_pct(views, catalogue, *item_columns).filter(is_engaged())
    return engaged.groupBy(USER, ITEM, *item_columns).agg(
        F.max("seconds_viewed").alias("seconds_viewed"),
        F.max("watch_pct").alias("watch_pct"),
    )


def compute_watch_weights(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the sparse user-item matrix, using each engaged pair's maximum ``watch_pct`` as its ``weight``."""
    pairs = engaged_pairs(views, catalogue).filter(col("watch_pct").isNotNull())
    return pairs.select(USER, ITEM, col("watch_pct").alias("weight"))


def summarize_cleaning(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return a one-row summary of how many views :func:`clean` removes as duplicates and as bounces."""
    by_pair = with_watch_pct(views, catalogue).groupBy(USER, ITEM)
    pair_stats = by_pair.agg(
        count("*").alias("n_views"), F.max(is_engaged()).alias("is_kept")
    )
    return pair_stats.agg(
        total("n_views").alias("views_read"),
        total(col("n_views") - 1).alias("duplicates_removed"),
        count_if(~col("is_kept")).alias("low_engagement_removed"),
        count_if("is_kept").alias("views_kept"),
    )


def get_liked_items(
    views: DataFrame,
    catalogue: DataFrame,
    threshold: float = LIKED_WATCH_RATIO,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the maximum ``watch_pct`` by user, item and ``per`` columns, where it is at least ``threshold``."""
    liked = with_watch_pct(views, catalogue).filter(col("watch_pct") >= threshold)
    return liked.groupBy(USER, ITEM, *per).agg(F.max("watch_pct").alias("watch_pct"))


def first_ratings(views: DataFrame) -> DataFrame:
    """Return the first ``rating`` that each user gave each item."""
    rated = views.filter(col("rating").isNotNull())
    return rated.groupBy(USER, ITEM).agg(min_by("rating", "view_id").alias("rating"))


def views_per_item(views: DataFrame) -> DataFrame:
    return views.groupBy(ITEM).agg(count("*").alias("n_views"))


def get_most_viewed_items(views: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items by view row count, with ``n_views`` and ``item_rank``."""
    return top(views_per_item(views), [-col("n_views"), ITEM], n, "item_rank")
