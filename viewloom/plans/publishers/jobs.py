"""Jobs that compute publisher metrics and subscription status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from viewloom.columns import ITEM, USER
from viewloom.operators.distributed.ordering import top
from viewloom.operators.preparing import publishers, subscriptions
from viewloom.operators.preparing.usage import SpellUsage, idle_spells
from viewloom.operators.preparing.views import with_watch_pct
from viewloom.plans.common.inputs import get_subscription_events
from viewloom.registry import job
from viewloom.sources.output import JobOutput
from viewloom.sources.schemas import EVENT_TABLES
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables


@job
def publisher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by subscribers and by viewed items. Other jobs target the top publisher of each ranking."""
    tables = Tables(spark, data_dir)
    return publishers.rank_publishers(tables.subscriptions, tables.views)


@job
def approx_publisher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's distinct viewer, item and subscriber counts in a single pass."""
    tables = Tables(spark, data_dir)
    return publishers.estimate_reach(tables.subscriptions, tables.views)


@job
def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's watch percentage quartiles in a single pass."""
    tables = Tables(spark, data_dir)
    return publishers.estimate_watch_quartiles(
        with_watch_pct(tables.views, tables.catalogue)
    )


@job
def subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription status of each user-publisher pair as of its latest event."""
    return subscriptions.get_subscription_status(
        get_subscription_events(Tables(spark, data_dir))
    )


@job
def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each subscription to the next cancellation and compute its duration in days."""
    return subscriptions.build_spells(get_subscription_events(Tables(spark, data_dir)))


@job
def subscription_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute usage per subscription spell by joining each view to the spells active on its date.

    A view counts towards all of its user's active spells, and is a spell's own view if the publisher
    also matches. If ``output_dir`` is set, ``matches`` and ``unsubscribed_views`` are written.
    """
    tables = Tables(spark, data_dir).require(*EVENT_TABLES)
    usage = SpellUsage(get_subscription_events(tables), tables.views)
    spells = usage.per_spell()
    if output_dir:
        output = JobOutput(spark, output_dir)
        spells = materialize(spells)
        output.parquet("matches", usage.matches)
        output.parquet("unsubscribed_views", usage.unsubscribed_views())
        output.report("idle_spells", idle_spells(spells))
    return spells


@job
def top_active_viewers(
    spark: SparkSession, data_dir: str, *, n_users: int = 9
) -> DataFrame:
    """Return the top active subscribers by distinct items viewed, for the publisher with the most items viewed."""
    tables = Tables(spark, data_dir)
    is_top_publisher = publishers.most_viewed_items_filter(tables.views)
    active_pairs = subscriptions.get_active_pairs(
        get_subscription_events(tables).filter(is_top_publisher)
    )
    views_by_pair = tables.views.filter(is_top_publisher).groupBy(
        *subscriptions.PAIR_KEY
    )
    item_counts = views_by_pair.agg(count_distinct(ITEM).alias("n_items")).join(
        active_pairs, subscriptions.PAIR_KEY
    )
    return top(item_counts, [-col("n_items"), USER], n_users, "user_rank")
