"""Tests that each window is emitted once with all on-time views and then evicted from state."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.made_up import FIRST_DAY, item, read_csv, view, write_tables
from tests.test_streaming import deliver
from viewloom.limits import MAX_BROADCAST_ITEMS
from viewloom.plans.definitions import load_sql_definition
from viewloom.plans.streams.jobs import stream_closed_windows
from viewloom.sources.filesystem import Location
from viewloom.sources.tables import Tables
from viewloom.streaming.closed_windows import ClosedWindowStream

MONTH_END = FIRST_DAY - FIRST_DAY % 24 + 23
ITEMS = [item("short", minutes=1), item("long", minutes=11)]


def query_window_bounds(data_dir) -> pa.Table:
    return run_duckdb_query(str(data_dir), load_sql_definition("closed_window_bounds"))


def test_window_counts_include_all_on_time_views_in_sample_data(spark, medium_dir):
    windows = {
        row[:2]: row for row in stream_closed_windows(spark, medium_dir).collect()
    }
    bounds = query_window_bounds(medium_dir).to_pylist()
    assert len(windows) == len(bounds) and any(row.n_late for row in windows.values())
    for expected in bounds:
        row = windows[expected["publisher_id"], expected["window_end_day"]]
        assert row.n_counted + row.n_late == row.n_views == expected["n_views"]
        assert expected["n_punctual"] <= row.n_counted <= row.n_views
        assert (
            max(expected["n_both"], expected["n_engaged"] - row.n_late)
            <= row.n_engaged
            <= expected["n_engaged"]
        )


def test_in_order_stream_matches_batch_result_after_crashes(
    spark, tmp_path, monkeypatch, configure
):
    configure({MAX_BROADCAST_ITEMS.key: 0})
    days = [i // 20 - 30 for i in range(1000)] + list(range(20, 220))
    items = ["short", "long", "unlisted"]
    views = [
        view(i, "a", items[i % 3], i % 40, day, f"p{i % 2}")
        for i, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        content_metadata=ITEMS,
        content_views=(views + views[::7])[::-1],
    )

    # Inject two crashes: one during a file delivery, and one between a delivery and its micro-batch.
    original_touch = Location.touch
    for target_cls, method, crash in [
        (
            Location,
            "touch",
            lambda file: (
                1 / 0 if file.path.endswith("_DELIVERED") else original_touch(file)
            ),
        ),
        (ClosedWindowStream, "catch_up", lambda *_: 1 / 0),
    ]:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(target_cls, method, crash)
            stream_closed_windows(
                spark,
                data_dir,
                str(tmp_path),
                n_deliveries=3 if target_cls is Location else 9,
            )
    result = stream_closed_windows(spark, data_dir, str(tmp_path), n_deliveries=2)
    assert_same_rows(
        result.drop("n_counted", "n_late"),
        query_window_bounds(data_dir).drop(["n_punctual", "n_both"]),
    )
    assert result.filter("n_late != 0").isEmpty()

    states = read_csv(tmp_path / "reports/state")
    dedup_sizes, open_windows = (
        [int(state[name]) for state in states] for name in ("n_remembered", "n_open")
    )
    assert dedup_sizes[-1] == 24 < 500 < max(dedup_sizes) and open_windows[
        -1
    ] <= 2 * 4 < max(open_windows)


def test_late_views_are_reported_without_rewriting_closed_window(spark, tmp_path):
    def ingest_and_collect(*views):
        deliver(tmp_path / "in", content_views=list(views))
        return stream_closed_windows(
            spark, str(tmp_path / "in"), str(tmp_path), n_deliveries=1
        ).collect()

    deliver(tmp_path / "in", content_metadata=ITEMS)
    first = view(1, "a", "short", 3, MONTH_END)
    assert (
        ingest_and_collect(first, view(2, "a", "long", 29, MONTH_END + 24, "other"))
        == []
    )
    assert ingest_and_collect(
        first, view(3, "a", "long", 29, MONTH_END + 25, "other")
    ) == [("p", MONTH_END, 1, 1, 0, 1)]
    assert ingest_and_collect(first, view(4, "a", "short", 60, MONTH_END)) == [
        ("p", MONTH_END, 2, 1, 1, 1)
    ]
    assert spark.read.parquet(str(tmp_path / "window_stream/windows")).collect() == [
        ("p", MONTH_END, 1, 1)
    ]
    assert [row["n_late"] for row in read_csv(tmp_path / "reports/late_views")] == ["1"]


def test_logs_all_batches_when_backlog_exceeds_progress_retention(
    spark, tmp_path, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": 4})
    deliver(tmp_path / "in", content_metadata=ITEMS)
    for i in range(6):
        deliver(tmp_path / "in", content_views=[view(i, "a", "short", 3, MONTH_END)])
    tables = Tables(spark, str(tmp_path / "in"))
    stream = ClosedWindowStream(
        Location(spark, str(tmp_path / "stream")), tables.catalogue
    )
    stream.catch_up(tables.read_stream("content_views", files_per_batch=1))
    assert sorted(
        batch.batch_id for batch in stream.progress().collect() if batch.n_read
    ) == [*range(6)]


def test_empty_input_emits_no_windows(spark, empty_dir):
    assert stream_closed_windows(spark, empty_dir).collect() == []
