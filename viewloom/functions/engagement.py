"""Engagement metrics derived from the ``seconds_viewed`` and ``minutes`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

from viewloom.functions.numeric import holds

# A view counts as engaged (not a bounce) if it meets either threshold.
ENGAGED_WATCH_RATIO = 0.05
ENGAGED_SECONDS = 30

# Minimum watch ratio that counts as an implicit like.
LIKED_WATCH_RATIO = 0.5

# Maximum view counts for the cold and warm segments; hot users have more.
COLD_VIEWS = 3
WARM_VIEWS = 10


def item_seconds() -> Column:
    """Return the item duration in seconds."""
    return col("minutes").cast("long") * 60


def watched_seconds() -> Column:
    """Clip ``seconds_viewed`` to [0, item duration]; null if it is null or ``minutes`` is not positive."""
    clipped = least(greatest("seconds_viewed", lit(0)), item_seconds())
    return when(_has_valid_watch_time(), clipped)


def watch_pct() -> Column:
    """Return the fraction of the item that was watched, from 0 to 1."""
    return watched_seconds() / item_seconds()


def watch_ratio() -> Column:
    """Return an uncapped :func:`watch_pct`, so views longer than the item can be detected."""
    return when(
        _has_valid_watch_time(), greatest("seconds_viewed", lit(0)) / item_seconds()
    )


def is_engaged() -> Column:
    """Return whether a view meets an engagement threshold; never null. Requires a ``watch_pct`` column."""
    meets_min_seconds = col("seconds_viewed") >= ENGAGED_SECONDS
    return holds((col("watch_pct") >= ENGAGED_WATCH_RATIO) | meets_min_seconds)


def activity_segment(n_views: Column) -> Column:
    """Classify a view count as 'cold', 'warm' or 'hot'. A null count is 'cold'."""
    return (
        when(n_views > WARM_VIEWS, "hot")
        .when(n_views > COLD_VIEWS, "warm")
        .otherwise("cold")
    )


def _has_valid_watch_time() -> Column:
    return col("seconds_viewed").isNotNull() & (col("minutes") > 0)
