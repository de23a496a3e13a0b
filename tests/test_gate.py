"""Tests that a release matches its validation results and that a failed run never publishes anything."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tests.made_up import FIRST_DAY, item, view, write_tables
from viewloom.cli import run_job
from viewloom.errors import CheckError, InputError
from viewloom.operators.preparing import gate
from viewloom.sources.filesystem import Location
from viewloom.sources.guards import RowConstraint, write_validated
from viewloom.sources.output import JobOutput
from viewloom.sources.releases import ReleaseStore

INVALID_OVERRIDES = [
    {"adventurer_id": "stranger", "content_id": "unlisted"},
    {"content_id": "unlisted", "seconds_viewed": None},
    {"seconds_viewed": -1, "year": 1},
    {"year": 1},
]

# Publisher 007 has exactly 2% invalid views, 7 has 29%, and the third has only a single non-engaged view.
VIEWS = [
    view(i, "a", "i", publisher="007") | (INVALID_OVERRIDES[i] if i < 4 else {})
    for i in range(200)
]
VIEWS += [
    view(200 + i, "a", "i", -1 if i < 29 else 10**6, publisher="7") for i in range(100)
]
VIEWS += [view(300, "a", "i", 29, publisher="idle"), *VIEWS[:10]]


@pytest.fixture
def release(spark, tmp_path):
    def run(views=VIEWS, **options) -> dict:
        dimension_tables = {
            "content_metadata": [item("i")],
            "adventurer_metadata": [{"adventurer_id": "a"}],
        }
        data_dir = write_tables(
            tmp_path / "in", content_views=views, **dimension_tables
        )
        rows = run_job(
            spark, "views_gated_release", data_dir, str(tmp_path), **options
        ).collect()
        return {row[0]: row[1:] for row in rows}

    return run


@pytest.fixture
def releases(spark, tmp_path) -> ReleaseStore:
    return ReleaseStore(Location(spark, str(tmp_path / "releases")))


def test_release_and_quarantine_match_validation_results(release, releases):
    assert release() == {
        "007": (200, 1, 1, 1, 1, 196, True, 196),
        "7": (100, 0, 0, 29, 0, 71, False, 0),
        "idle": (1, 0, 0, 0, 0, 0, False, 0),
    }
    first_path = releases.current().path
    partition_rows = (
        pq.read_table(f"{first_path}/views/publisher=007")
        .sort_by("view_id")
        .to_pylist()
    )
    assert partition_rows == [
        row | {"playlist_id": None, "rating": None} for row in VIEWS[4:200]
    ]
    reasons = (
        pq.read_table(f"{first_path}/quarantine")
        .sort_by("view_id")["reason"]
        .to_pylist()
    )
    assert reasons == [*gate.REJECTION_REASONS, *["bad_seconds"] * 29]

    assert release(max_rejected_share=0.29)["7"][-2:] == (True, 71)
    assert (
        releases.superseded() == [first_path]
        and len(pq.read_table(f"{releases.current().path}/views")) == 267
    )


def test_failed_runs_preserve_previous_release(
    release, releases, tmp_path, monkeypatch
):
    with pytest.raises(CheckError, match="only publishers that pass"):
        release(strict=True)
    with pytest.raises(InputError):
        releases.current()
    assert release(VIEWS[:200], strict=True).keys() == {"007"}
    files_before = set((tmp_path / "releases").rglob("*"))

    with pytest.raises(CheckError, match="an id for every view"):
        release([view(None, "a", "i", day=FIRST_DAY)])
    # Inject a fault that drops one view from the release.
    monkeypatch.setattr(
        gate, "among", lambda views, *_: views.filter("view_id BETWEEN 5 AND 199")
    )
    with pytest.raises(CheckError, match="all of a publisher's views or none"):
        release()
    with pytest.raises(KeyboardInterrupt), releases.draft() as draft:
        (draft.folder / "half-written").touch()
        raise KeyboardInterrupt
    assert set((tmp_path / "releases").rglob("*")) == files_before


def test_write_checks_constraints_and_collects_metrics_in_one_pass(spark, tmp_path):
    df = spark.range(100).join(spark.range(0, 100, 2), "id", "semi")
    constraint = RowConstraint("even ids", col("id") % 2 == 0, ["id"])
    output = JobOutput(spark, str(tmp_path))
    result = write_validated(output, "even", df, [constraint], {"sum": F.sum("id")})
    assert result.figures == {"n_rows": 50, "sum": 2450}

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "guarded write")
    write_validated(output, "even", spark.range(0, 10, 2), [constraint])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("guarded write")) == 1
    )
    with pytest.raises(CheckError, match='even ids, unlike the row {"id":null}'):
        write_validated(
            output, "even", df.select(nullif("id", lit(8)).alias("id")), [constraint]
        )
