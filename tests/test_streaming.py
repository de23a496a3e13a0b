"""Streamed tables must end up equal to the batch result, whatever the arrivals and failures."""

import os
import time
from functools import partialmethod

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import to_arrow_table, generate_edge_case_tables, event
from tests.plans import capture_job_plans, find_plan_lines
from viewloom.operators.preparing.subscriptions import build_subscription_events
from viewloom.plans.streams import jobs
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.tables import Tables
from viewloom.streaming.sink import UpsertTable
from viewloom.streaming.subscribers import SubscriberCountStream

STREAMED_TABLES = ("content_views", "subscriptions", "cancellations")
STREAM_JOBS = [
    jobs.stream_best_view_upsert,
    jobs.stream_active_subscribers,
    jobs.stream_trending_items,
]


def deliver(folder, **rows):
    """Add one new file to each of the given tables, dated a year before the previous one."""
    for name, arrived in rows.items():
        table = folder / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        file_no = len(list(table.iterdir()))
        pq.write_table(to_arrow_table(name, arrived), table / f"{file_no}.parquet")
        os.utime(table / f"{file_no}.parquet", (0, time.time() - file_no * 365 * 86400))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_late_rows_repeats_and_a_crash_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    source = tmp_path / "in"

    def run():
        return job(spark, str(source), str(tmp_path / "out"), files_per_batch=1)

    deliver(source, content_metadata=tables["content_metadata"])
    deliver(source, **{name: tables[name][0::3] for name in STREAMED_TABLES})
    assert_same_rows(run(), defined_rows(str(source), job.__name__))

    deliver(source, **{name: tables[name][1::3] for name in STREAMED_TABLES})
    deliver(
        source,
        **{name: tables[name][2::3] + tables[name][:40] for name in STREAMED_TABLES},
    )
    upsert = UpsertTable.upsert

    def crash_after_writing(table, rows, batch_id):
        upsert(table, rows, batch_id)
        raise RuntimeError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", crash_after_writing)
        run()
    assert_same_rows(run(), defined_rows(awkward_dir, job.__name__))


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_a_stream_starts_without_files_and_runs_through_compaction(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    source = tmp_path / "in"
    out = tmp_path / "out"
    monkeypatch.setattr(
        UpsertTable, "__init__", partialmethod(UpsertTable.__init__, compact_after=2)
    )
    deliver(source, content_metadata=tables["content_metadata"])
    for name in STREAMED_TABLES:
        (source / f"{name}.parquet").mkdir()
    assert job(spark, str(source), str(out)).isEmpty()

    for part in range(4):
        deliver(source, **{name: tables[name][part::4] for name in STREAMED_TABLES})
    result = job(spark, str(source), str(out), files_per_batch=1)
    assert_same_rows(result, defined_rows(str(source), job.__name__))
    assert len(list(out.rglob("*-snapshot-*"))) == 2
    assert "RocksDB" in next(out.rglob("offsets/0")).read_text()


def test_a_batch_of_views_does_not_read_the_stored_table(spark, tmp_path, configure):
    tables = generate_edge_case_tables()
    source = tmp_path / "in"
    deliver(
        source,
        content_metadata=tables["content_metadata"],
        content_views=tables["content_views"][:50],
    )
    deliver(source, content_views=tables["content_views"][40:60])

    def run():
        jobs.stream_best_view_upsert(
            spark, str(source), str(tmp_path / "out"), files_per_batch=1
        )
        return spark.range(0)

    configure({"spark.sql.maxMetadataStringLength": 1000})
    scans = find_plan_lines(capture_job_plans(run), "FileScan")
    assert len(scans) == 2 and all("content_metadata" in scan for scan in scans)


def test_a_cancellation_may_arrive_before_its_subscription(spark, tmp_path):
    def counts_after(**rows):
        deliver(tmp_path / "in", **rows)
        return jobs.stream_active_subscribers(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).collect()

    (tmp_path / "in/subscriptions.parquet").mkdir(parents=True)
    assert counts_after(cancellations=[event("a", day=20)]) == [("p", 0, 0, 1)]
    assert counts_after(subscriptions=[event("a", day=10)]) == [("p", 0, 1, 0)]
    assert counts_after(subscriptions=[event("a", day=20)]) == [("p", 1, 0, 0)]


def test_a_pair_keeps_two_days_however_many_events_it_has(spark, tmp_path):
    for _ in range(2):
        deliver(
            tmp_path / "in", subscriptions=[event("a", day=day) for day in range(200)]
        )
        deliver(
            tmp_path / "in", cancellations=[event("a", day=day) for day in range(100)]
        )
    counts = jobs.stream_active_subscribers(
        spark, str(tmp_path / "in"), str(tmp_path), files_per_batch=1
    )
    state = spark.read.format("statestore").load(
        str(tmp_path / "subscriber_stream/checkpoint")
    )
    assert [row.value for row in state.collect()] == [(199, 99)]
    assert counts.collect() == [("p", 1, 0, 0)]


def test_pairs_are_followed_by_an_aggregate_and_not_by_a_call_each(spark, tmp_path):
    deliver(
        tmp_path,
        subscriptions=[event(f"u{at}") for at in range(50)],
        cancellations=[event("other")],
    )
    logs = map(Tables(spark, str(tmp_path)).read_stream, STREAMED_TABLES[1:])
    counts = SubscriberCountStream(spark, Location(spark, str(tmp_path / "out")))
    query = counts.start(build_subscription_events(*logs))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.operatorName, state.numRowsTotal) == ("stateStoreSave", 51)
    assert counts.table.read().collect() == [("p", 50, 0, 1)]


def test_upserts_survive_replays_unfinished_writes_and_compaction(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        spark, Location(spark, str(tmp_path)), ["key"], schema, compact_after=2
    )
    create_small_df(spark, [(7, 7)], schema).write.parquet(
        str(tmp_path / f"{1:012d}-changes-unfinished")
    )
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.upsert(
            create_small_df(spark, [(-1, batch_id), (batch_id, None)], schema), batch_id
        )
        table.upsert(create_small_df(spark, [(-1, 99)], schema), batch_id)
    assert dict(table.read().collect()) == {-1: 3, 0: None, 1: None, 2: None, 3: None}
    assert dict(table.read(before=2).collect()) == {-1: 1, 0: None, 1: None}
    outdated = [
        os.path.basename(folder).split("-")[:2] for folder in table.superseded()
    ]
    assert [(int(at), kind) for at, kind in outdated] == [
        (0, "snapshot"),
        (1, "changes"),
        (2, "changes"),
    ]
