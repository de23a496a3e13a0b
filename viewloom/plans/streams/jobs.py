"""Streaming jobs that incrementally update a table and return it.

The table and its checkpoint are stored under ``output_dir``, so later runs with the same directory
read only new files. ``files_per_batch`` limits the size of a micro-batch.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from viewloom.operators.preparing.subscriptions import build_subscription_events
from viewloom.registry import job
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables
from viewloom.streaming.best_views import BestViewStream
from viewloom.streaming.closed_windows import ClosedWindowStream
from viewloom.streaming.deliveries import LandingZone
from viewloom.streaming.sink import UpsertTable
from viewloom.streaming.subscribers import SubscriberCountStream
from viewloom.streaming.trending import TrendingItemStream

log = logging.getLogger(__name__)


@job
def stream_best_view_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new views into the table holding the longest view per user and item."""
    tables = Tables(spark, data_dir)
    stream = BestViewStream(
        JobOutput(spark, output_dir).folder / "best_view_stream", tables.catalogue
    )
    stream.start(
        tables.read_stream("content_views", files_per_batch)
    ).awaitTermination()
    return _read_current_rows(stream.table)


@job
def stream_active_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each publisher's stored counts of active, lapsed and orphaned subscribers."""
    tables = Tables(spark, data_dir)
    sources = (
        tables.read_stream(name, files_per_batch)
        for name in ("subscriptions", "cancellations")
    )
    stream = SubscriberCountStream(
        spark, JobOutput(spark, output_dir).folder / "subscriber_stream"
    )
    stream.start(build_subscription_events(*sources)).awaitTermination()
    return _read_current_rows(stream.table)


@job
def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chart_length: int = 2,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored rankings of the most viewed items per language and 60-day window."""
    tables = Tables(spark, data_dir)
    stream_dir = JobOutput(spark, output_dir).folder / "trending_stream"
    stream = TrendingItemStream(stream_dir, tables.catalogue, chart_length)
    stream.start(
        tables.read_stream("content_views", files_per_batch)
    ).awaitTermination()
    return _read_current_rows(stream.table)


@job
def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_deliveries: int = 4,
) -> DataFrame:
    """Append each publisher's 60-day engagement metrics once the window closes, and count late views.

    Views after the last processed ``view_id`` are streamed in ID order, in ``n_deliveries`` batches. The
    result reconciles the published metrics with a full recomputation to identify late-arriving views.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir)
    stream_dir = output.claim("window_stream")
    landing_zone = LandingZone(stream_dir / "inbox", tables.views, "view_id")
    windows = ClosedWindowStream(stream_dir, tables.catalogue)
    for last_id in landing_zone.deliver(n_deliveries):
        windows.catch_up(landing_zone.stream())
        log.info("the windows have all views up to id %s", last_id)
    metrics = windows.reconciled(tables.views)
    if output_dir:
        metrics = materialize(metrics)
        output.report("late_views", metrics.filter("n_late > 0").drop("n_engaged"))
        output.report("state", windows.progress().orderBy("batch_id"))
    return metrics


def _read_current_rows(table: UpsertTable) -> DataFrame:
    """Read the table. Superseded directories are logged, not deleted, as they may belong to earlier runs."""
    for superseded_dir in table.superseded():
        log.info("%s is superseded and can be removed", superseded_dir)
    return table.read()
