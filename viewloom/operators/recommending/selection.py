"""Select the small set of users to include in a submission."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from viewloom.columns import USER
from viewloom.functions.numeric import compared
from viewloom.operators.distributed.ordering import top_n_per_group

TOP_UP = "top_up"


@dataclass(frozen=True)
class ActivityTier:
    """An activity range and the number of its most active users to select."""

    name: str
    quota: int
    accepts: Callable[[Column], Column]


def select_users_by_tier(
    activity: DataFrame, tiers: Sequence[ActivityTier]
) -> DataFrame:
    """Select the most active users in each ``tier``, filling unmet quotas with other users.

    The most active users overall also rank highest in their own tiers, so a single top-N ranking per
    tier finds both the quota users and the top-up users.
    """
    total_quota = sum(tier.quota for tier in tiers)
    activity_level = compared("activity")
    sort_keys = [-activity_level, USER]
    tier_name = coalesce(
        *(when(tier.accepts(activity_level), tier.name) for tier in tiers)
    )
    top_users = top_n_per_group(
        activity.withColumn("tier", tier_name),
        ["tier"],
        sort_keys,
        total_quota,
        "place",
    )
    quota = coalesce(*(when(col("tier") == tier.name, tier.quota) for tier in tiers))
    label = when(col("place") <= quota, col("tier")).otherwise(TOP_UP)
    labelled = top_users.select(USER, label.alias("tier"), "activity")
    return labelled.orderBy(col("tier") == TOP_UP, *sort_keys).limit(total_quota)
