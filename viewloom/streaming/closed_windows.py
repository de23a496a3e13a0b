"""Sliding-window engagement metrics per publisher, emitted once when the watermark closes each window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from viewloom.columns import DAY, ITEM, PUBLISHER
from viewloom.functions.calendar import DAYS_PER_MONTH, DAYS_PER_YEAR, day_number
from viewloom.functions.engagement import (
    ENGAGED_SECONDS,
    ENGAGED_WATCH_RATIO,
    is_engaged,
    item_seconds,
    watch_pct,
)
from viewloom.functions.randomness import random_bucket
from viewloom.kernels.arrays import distinct_per_batch
from viewloom.limits import MAX_BROADCAST_ITEMS
from viewloom.operators.preparing.views import deduplicate_views
from viewloom.operators.recommending.trending import WINDOW_DAYS
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize
from viewloom.streaming.sink import start_query

WINDOW_END = "window_end_day"

# Watermark delay: a window closes once a view is dated more than this many days after the window's last day.
GRACE_DAYS = DAYS_PER_MONTH

# One day maps to one second of event time. Spark's watermark starts at 0, so dates are offset to be positive.
_EPOCH_DAY = -(2**31) * DAYS_PER_YEAR - DAYS_PER_YEAR

# Number of salt buckets per item, used when the catalogue is too large to broadcast.
_N_SALTS = 16

_POLL_SECONDS = 0.5

_METRICS_SCHEMA = (
    f"{PUBLISHER} string, {WINDOW_END} long, n_counted long, n_engaged long"
)
_PROGRESS_SCHEMA = "batch_id long, n_read long, n_too_late long, n_remembered long, n_open long, state_bytes long"


class ClosedWindowStream:
    """Aggregates 60-day windows ending at each month end and appends them to a Parquet table exactly once.

    The state holds the view ids within the watermark delay, for deduplication, and two counts per open
    window. Both are evicted as the watermark advances, so the state does not grow with the event log.
    Views that arrive behind the watermark are excluded from the metrics; :meth:`reconciled` reports them.
    """

    def __init__(self, base_dir: Location, catalogue: DataFrame):
        self._spark = catalogue.sparkSession
        self._folder = base_dir
        # Only short items need a duration lookup: longer ones hit the seconds threshold before the watch ratio.
        is_short = item_seconds().between(1, ENGAGED_SECONDS / ENGAGED_WATCH_RATIO)
        self._short_items = materialize(
            catalogue.filter(is_short).select(ITEM, "minutes")
        )
        self._is_small = self._short_items.count() <= MAX_BROADCAST_ITEMS.of(catalogue)

    def start(
        self, views: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Views should arrive roughly in event-time order."""
        dated_views = views.select(
            "view_id", PUBLISHER, ITEM, "seconds_viewed", day_number().alias(DAY)
        )
        metrics = (
            # Deduplicate map-side so that a heavily redelivered view does not skew the shuffle.
            self._with_minutes(
                dated_views.mapInArrow(distinct_per_batch, dated_views.schema)
            )
            .withColumn("watch_pct", watch_pct())
            .select(
                "view_id",
                PUBLISHER,
                is_engaged().alias("is_engaged"),
                _event_time().alias("time"),
            )
            .withWatermark("time", f"{GRACE_DAYS} seconds")
            .dropDuplicates(["view_id", "time"])
            .groupBy(PUBLISHER, _sliding_window(col("time")))
            .agg(
                count("*").alias("n_counted"), count_if("is_engaged").alias("n_engaged")
            )
            .select(PUBLISHER, _window_end_day(), "n_counted", "n_engaged")
        )
        writer = metrics.writeStream.outputMode("append").format("parquet")
        return start_query(
            writer.option("path", (self._folder / "windows").path),
            self._folder,
            trigger_interval,
        )

    def catch_up(self, views: DataFrame) -> None:
        """Process all available data and record the state size after each micro-batch."""
        rows = []
        for progress in _collect_query_progress(self.start(views)):
            agg_op, dedup_op = progress.stateOperators
            sizes = (
                dedup_op.numRowsTotal,
                agg_op.numRowsTotal,
                dedup_op.memoryUsedBytes + agg_op.memoryUsedBytes,
            )
            rows.append(
                (
                    progress.batchId,
                    progress.numInputRows,
                    dedup_op.numRowsDroppedByWatermark,
                    *sizes,
                )
            )
        progress_df = create_small_df(self._spark, rows, _PROGRESS_SCHEMA).coalesce(1)
        progress_df.write.mode("append").parquet((self._folder / "progress").path)

    def published(self) -> DataFrame:
        """Return ``n_counted`` and ``n_engaged`` for each publisher and closed window."""
        return self._spark.read.schema(_METRICS_SCHEMA).parquet(
            (self._folder / "windows").pattern
        )

    def progress(self) -> DataFrame:
        """Return per-batch counts of input rows, dropped late rows, and view ids and windows held in state."""
        return self._spark.read.schema(_PROGRESS_SCHEMA).parquet(
            (self._folder / "progress").pattern
        )

    def reconciled(self, event_log: DataFrame) -> DataFrame:
        """Reconcile each closed window's metrics with ``n_views`` from the full log; ``n_late`` is the difference."""
        views = deduplicate_views(event_log, PUBLISHER, day_number().alias(DAY))
        daily_counts = materialize(views.groupBy(PUBLISHER, DAY).count())
        windows = daily_counts.groupBy(PUBLISHER, _sliding_window(_event_time())).agg(
            F.sum("count").alias("n_views")
        )
        windows = windows.select(PUBLISHER, _window_end_day(), "n_views")
        closed_windows = windows.filter(
            col(WINDOW_END) + GRACE_DAYS < daily_counts.agg(F.max(DAY)).scalar()
        )
        n_late = (col("n_views") - col("n_counted")).alias("n_late")
        joined_df = closed_windows.join(
            self.published(), [PUBLISHER, WINDOW_END], "left"
        ).fillna(0)
        return joined_df.select(
            *closed_windows.columns, "n_counted", n_late, "n_engaged"
        )

    def _with_minutes(self, views: DataFrame) -> DataFrame:
        if self._is_small:
            return views.join(broadcast(self._short_items), ITEM, "left")
        # Salt the join key to handle skew, because adaptive query execution is disabled in stateful streams.
        salted_items = self._short_items.withColumn(
            "salt", explode(sequence(lit(0), lit(_N_SALTS - 1)))
        )
        views = views.withColumn("salt", random_bucket(lit(_N_SALTS), "view_id"))
        return views.join(salted_items, [ITEM, "salt"], "left")


def _collect_query_progress(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Collect batch progress until the query terminates, polling because Spark retains only recent updates."""
    progress_by_batch, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.stateOperators:
                progress_by_batch.setdefault(progress.batchId, progress)
    return list(progress_by_batch.values())


def _event_time() -> Column:
    return timestamp_seconds(col(DAY) - _EPOCH_DAY)


def _sliding_window(event_time: Column) -> Column:
    duration = WINDOW_DAYS
    slide = DAYS_PER_MONTH
    offset = -WINDOW_DAYS % DAYS_PER_MONTH
    return window(
        event_time, f"{duration} seconds", f"{slide} seconds", f"{offset} seconds"
    )


def _window_end_day() -> Column:
    return (unix_seconds("window.end") + _EPOCH_DAY - 1).alias(WINDOW_END)
