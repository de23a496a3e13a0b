"""Publisher reach metrics, and filters that select the publisher a job runs for."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    percentile_approx,
    xxhash64,
)

from viewloom.columns import ITEM, PUBLISHER, USER
from viewloom.operators.distributed.ordering import add_global_row_numbers

_NUM_CANDIDATES = 3

# HyperLogLog sketches with 2**13 registers are nearly exact for small sets and within about 1% for large ones.
_SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000


def most_subscribed_filter(subscriptions: DataFrame) -> Column:
    """Return a filter for the publisher with the most distinct subscribers.

    Row counts are a cheap upper bound on subscriber counts, so the distinct count runs only on the top
    few publishers by row count. It falls back to all publishers if the next one could tie or win.
    """
    top_counts = (
        subscriptions.groupBy(PUBLISHER)
        .count()
        .orderBy(desc("count"))
        .take(_NUM_CANDIDATES + 1)
    )
    is_candidate = col(PUBLISHER).isin(
        [row[PUBLISHER] for row in top_counts[:_NUM_CANDIDATES]]
    )
    top_publisher = _find_top_publisher(subscriptions.filter(is_candidate), USER)
    if any(row["count"] >= top_publisher["n"] for row in top_counts[_NUM_CANDIDATES:]):
        top_publisher = _find_top_publisher(subscriptions, USER)
    return _publisher_filter(top_publisher)


def most_viewed_items_filter(views: DataFrame) -> Column:
    """Return a filter for the publisher with the most distinct viewed items."""
    return _publisher_filter(_find_top_publisher(views, ITEM))


def rank_publishers(subscriptions: DataFrame, views: DataFrame) -> DataFrame:
    """Count distinct subscribers and viewed items per publisher, and rank publishers by each count."""
    subscriber_counts = _distinct_count(subscriptions, USER, "n_subscribers")
    item_counts = _distinct_count(views, ITEM, "n_items")
    counts = subscriber_counts.join(item_counts, PUBLISHER, "full").fillna(0)
    counts = add_global_row_numbers(
        counts, [-col("n_subscribers"), PUBLISHER], "subscriber_rank"
    ).rows
    return add_global_row_numbers(
        counts, [-col("n_items"), PUBLISHER], "item_rank"
    ).rows


def estimate_reach(subscriptions: DataFrame, views: DataFrame) -> DataFrame:
    """Return each publisher's view count and approximate distinct viewers, items and subscribers.

    Each estimate shuffles only one fixed-size sketch per publisher and task.
    """

    def approx_distinct(column: str) -> Column:
        # An unmerged sketch's estimate depends on row order. Merging the sketch with
        # itself makes the estimate depend only on the set of values.
        sketch = hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    view_stats = views.groupBy(PUBLISHER).agg(
        count("*").alias("n_views"),
        approx_distinct(USER).alias("est_viewers"),
        approx_distinct(ITEM).alias("est_items"),
    )
    subscriber_stats = subscriptions.groupBy(PUBLISHER).agg(
        approx_distinct(USER).alias("est_subscribers")
    )
    return view_stats.join(subscriber_stats, PUBLISHER, "full").fillna(0)


def estimate_watch_quartiles(views: DataFrame) -> DataFrame:
    """Return the count and approximate quartiles of non-null ``watch_pct`` values per publisher."""
    quartiles = {"q1_pct": 0.25, "median_pct": 0.5, "q3_pct": 0.75}
    approx_quartiles = percentile_approx(
        "watch_pct", list(quartiles.values()), _QUANTILE_ACCURACY
    )
    by_publisher = views.filter(col("watch_pct").isNotNull()).groupBy(PUBLISHER)
    stats = by_publisher.agg(count("*").alias("n"), approx_quartiles.alias("quartiles"))
    quartile_cols = [
        col("quartiles")[i].alias(name) for i, name in enumerate(quartiles)
    ]
    return stats.select(PUBLISHER, "n", *quartile_cols)


def _distinct_count(events: DataFrame, column: str, output_col: str) -> DataFrame:
    return events.groupBy(PUBLISHER).agg(count_distinct(column).alias(output_col))


def _find_top_publisher(events: DataFrame, column: str) -> Row | None:
    return _distinct_count(events, column, "n").orderBy(desc("n"), PUBLISHER).first()


def _publisher_filter(publisher_row: Row | None) -> Column:
    """Match the publisher id as a literal to enable predicate pushdown into file scans."""
    return col(PUBLISHER) == publisher_row[PUBLISHER] if publisher_row else lit(False)
