"""Active and lapsed subscriber counts per publisher, updated from subscription and cancellation streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from viewloom.columns import PUBLISHER
from viewloom.functions.numeric import total
from viewloom.operators.preparing.subscriptions import (
    PAIR_KEY,
    cancellation_day,
    subscription_day,
)
from viewloom.sources.filesystem import Location
from viewloom.streaming.sink import (
    UpsertTable,
    start_update_stream,
    read_state_at_batch,
)

STATUSES = ("n_active", "n_lapsed", "n_orphans")

_STATE_SCHEMA = "struct<last_sub_day: long, last_cancel_day: long>"


class SubscriberCountStream:
    """Incrementally maintain each publisher's subscriber counts by status.

    Spark's state store holds the latest subscription and cancellation day per subscriber-publisher pair.
    For each updated pair, a batch decrements the count for its previous status and increments the count
    for its current status, so duplicate events have no effect. A pair with only cancellations is counted
    as an orphan until its subscription arrives.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self._folder = folder
        schema = ", ".join(
            [f"{PUBLISHER} string", *(f"{status} long" for status in STATUSES)]
        )
        self.table = UpsertTable(
            spark, folder / "subscriber_counts", [PUBLISHER], schema
        )

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        aggs = F.max(subscription_day()).alias("last_sub_day"), F.max(
            cancellation_day()
        ).alias("last_cancel_day")
        return start_update_stream(
            events_df.dropna().groupBy(*PAIR_KEY).agg(*aggs),
            self.apply,
            self._folder,
            interval,
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Update the counts by retracting each updated pair's previous status and adding its current one."""
        additions_df = updates_df.withColumn("step", lit(1))
        if batch_id == 0:
            self._add(additions_df, batch_id)
            return
        try:
            # Materialise the batch so Spark knows its size and can broadcast it if small, avoiding a state shuffle.
            updates_df.persist().count()
            state_df = read_state_at_batch(
                updates_df.sparkSession, self._folder, batch_id - 1
            )
            previous_df = state_df.withColumn(
                "value", col("value").cast(_STATE_SCHEMA)
            ).select("key.*", "value.*")
            retractions_df = previous_df.join(updates_df, PAIR_KEY, "semi").withColumn(
                "step", lit(-1)
            )
            self._add(additions_df.unionByName(retractions_df), batch_id)
        finally:
            updates_df.unpersist()

    def _add(self, changes_df: DataFrame, batch_id: int) -> None:
        delta_exprs = (
            total("step", _subscription_status() == status) for status in STATUSES
        )
        deltas_df = changes_df.groupBy(PUBLISHER).agg(
            array(*delta_exprs).alias("gains")
        )
        joined_df = deltas_df.join(
            self.table.read(before=batch_id), PUBLISHER, "left"
        ).fillna(0)
        updated_counts = {
            status: col(status) + col("gains")[i] for i, status in enumerate(STATUSES)
        }
        self.table.upsert(joined_df.withColumns(updated_counts), batch_id)


def _subscription_status() -> Column:
    active, lapsed, orphans = STATUSES
    last_sub_day = col("last_sub_day")
    last_cancel_day = col("last_cancel_day")
    return (
        when(last_sub_day.isNull(), orphans)
        .when(last_cancel_day > last_sub_day, lapsed)
        .otherwise(active)
    )
