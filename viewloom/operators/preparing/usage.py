"""Subscription usage, computed by joining views to subscription intervals (spells)."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, when

from viewloom.columns import DAY, ITEM, PUBLISHER, USER
from viewloom.concurrency import run_concurrently
from viewloom.functions.calendar import day_number
from viewloom.functions.numeric import total
from viewloom.operators.distributed.intervals import interval_join
from viewloom.operators.distributed.quantiles import exact_quantiles
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.operators.preparing.subscriptions import PAIR_KEY, build_spells
from viewloom.operators.preparing.views import deduplicate_views
from viewloom.sources.scratch import materialize

VIEW_PUBLISHER = "view_publisher_id"

_SPELL_KEY = [*PAIR_KEY, "start_day"]
_SPELL_BOUNDS = ("start_day", "end_day")


class SpellUsage:
    """Match views to subscription spells.

    A spell covers its user's views at any publisher from its start day through its end day, inclusive.
    A spell without an end day is open-ended.
    """

    def __init__(self, events: DataFrame, views: DataFrame):
        dated_views = deduplicate_views(
            views, *PAIR_KEY, ITEM, "seconds_viewed", day_number().alias(DAY)
        )
        spells = build_spells(events).select(*PAIR_KEY, *_SPELL_BOUNDS)
        self._views, self._spells = run_concurrently(
            views.sparkSession,
            lambda: materialize(dated_views),
            lambda: materialize(spells),
        )

    @cached_property
    def matches(self) -> DataFrame:
        """One row per distinct view and covering spell, with the view's publisher as ``view_publisher_id``."""
        views = self._views.withColumnRenamed(PUBLISHER, VIEW_PUBLISHER)
        return materialize(
            interval_join(views, self._spells, DAY, _SPELL_BOUNDS, on=[USER])
        )

    def unsubscribed_views(self) -> DataFrame:
        """Return the distinct views not covered by any spell for the same user and publisher."""
        return interval_join(
            self._views, self._spells, DAY, _SPELL_BOUNDS, on=PAIR_KEY, how="anti"
        )

    def per_spell(self) -> DataFrame:
        """Return view metrics for every spell. The ``own`` columns cover only views at the spell's publisher."""
        same_publisher_day = when(col(VIEW_PUBLISHER) == col(PUBLISHER), col(DAY))
        total_aggs = [
            count("*").alias("n_views"),
            total("seconds_viewed").alias("total_seconds"),
        ]
        own_aggs = [
            count(same_publisher_day).alias("n_own_views"),
            F.min(same_publisher_day).alias("first_own_day"),
            F.max(same_publisher_day).alias("last_own_day"),
        ]
        non_skewed, skewed = split_hot_groups(self.matches, _SPELL_KEY)
        usage = non_skewed.groupBy(*_SPELL_KEY).agg(
            *total_aggs, median("seconds_viewed").alias("median_seconds"), *own_aggs
        )
        if skewed is not None:
            medians = exact_quantiles(
                skewed, _SPELL_KEY, "seconds_viewed", {"median_seconds": 0.5}
            )
            usage = usage.unionByName(
                skewed.groupBy(*_SPELL_KEY)
                .agg(*total_aggs, *own_aggs)
                .join(medians, _SPELL_KEY, "left")
            )
        fill_values = dict.fromkeys(
            ["n_views", "total_seconds", "median_seconds", "n_own_views"], 0
        )
        return self._spells.join(usage, _SPELL_KEY, "left").fillna(fill_values)


def idle_spells(usage: DataFrame) -> DataFrame:
    """Return the count and share of each publisher's spells that have no views at that publisher."""
    is_idle = col("n_own_views") == 0
    counts = usage.groupBy(PUBLISHER).agg(
        count("*").alias("n_spells"), count_if(is_idle).alias("n_idle")
    )
    return counts.withColumn("idle_share", col("n_idle") / col("n_spells"))
