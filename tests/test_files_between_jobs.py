"""Integration tests for jobs that exchange files: recommend, evaluate, validate and serve. All files are synthetic."""

import pytest

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import read_csv
from viewloom import cli
from viewloom.registry import get_all_jobs

JOBS = get_all_jobs()


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_job(name, data_dir=small_dir, **options):
        return cli.run_job(spark, name, data_dir, str(tmp_path / name), **options)

    return run_job


@pytest.fixture
def some_users(small_dir) -> list[str]:
    return sorted(
        set(defined_rows(small_dir, "rec_hybrid")["adventurer_id"].to_pylist())
    )[:30]


@pytest.fixture
def users_file(some_users, tmp_path) -> str:
    lines = [
        "note,adventurer_id",
        *(f"x,{user}" for user in [*some_users, some_users[0], "007", "  "]),
    ]
    (tmp_path / "users.csv").write_text("\n".join(lines))
    return str(tmp_path / "users.csv")


def test_recommend_evaluate_and_validate_through_files(
    run, small_dir, tmp_path, some_users, users_file
):
    recs = run("rec_hybrid", list_length=3, users_file=users_file)
    all_recs = defined_rows(small_dir, "rec_hybrid")
    is_requested = [
        user in some_users for user in all_recs["adventurer_id"].to_pylist()
    ]
    assert_same_rows(recs.filter("rec_rank <= 2"), all_recs.filter(is_requested))

    recs_path = str(tmp_path / "rec_hybrid/recommendations")
    n_items = recs.select("content_id").distinct().count()
    (scorecard,) = run(
        "rec_files_scorecard",
        list_files={"mine": recs_path, "lost": str(tmp_path / "no")},
    ).collect()
    assert (scorecard.method_name, scorecard.n_lists, scorecard.unique_items) == (
        "mine",
        30,
        n_items,
    )
    assert scorecard.precision_at_3 == 0
    (validation,) = run("validate_submissions", entry_paths=[recs_path]).collect()
    assert (validation.columns_ok, validation.n_rows, validation.unique_items) == (
        True,
        30,
        n_items,
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_validation_across_file_splits_matches_table_validation(
    spark, configure, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    names_by_path = {}
    for i, row in enumerate(
        spark.read.parquet(f"{data_dir}/submission_files.parquet").collect()
    ):
        (tmp_path / f"{i}.csv").write_bytes((row.body or "").encode())
        names_by_path[str(tmp_path / f"{i}.csv")] = row.file_name
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.maxPartitionNum": 4}
    )
    actual = JOBS["validate_submissions"](
        spark, data_dir, entry_paths=list(names_by_path)
    )
    expected = defined_rows(data_dir, "validate_submissions")
    assert_same_rows(actual.replace(names_by_path, subset="file_name"), expected)


@pytest.fixture(scope="module")
def exported(spark, awkward_dir, tmp_path_factory) -> dict[str, str]:
    output_dir = tmp_path_factory.mktemp("exported")
    JOBS["rec_files_roundtrip"](spark, awkward_dir, str(output_dir))
    escaped_names = {
        "first": "first",
        "second try": "second try",
        "stalled": "stalled",
        "a/b=1": "a%2Fb%3D1",
    }
    return {
        method: str(output_dir / f"lists/method_name={name}")
        for method, name in escaped_names.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "eval_micro_precision",
        "eval_like_thresholds",
        "eval_method_overlap",
        "rec_diagnosis",
    ],
)
def test_file_input_matches_table_input(spark, awkward_dir, exported, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir, list_files=exported),
        defined_rows(awkward_dir, name),
    )


def test_release_falls_back_to_backup_when_main_submission_is_unreadable(run, tmp_path):
    assert [
        row.entry_name
        for row in run("submission_release").filter("is_chosen").collect()
    ] == ["hybrid"]
    output_dir = tmp_path / "submission_release"
    # Deliberately corrupted for the test.
    (tmp_path / "main.csv.gz").write_bytes(b"no gzip")
    backup_path = str(output_dir / "collaborative")
    rows = run(
        "submission_release",
        main_path=str(tmp_path / "main.csv.gz"),
        backup_path=backup_path,
    ).collect()
    assert {row.entry_name: (row.n_rows, row.is_chosen) for row in rows} == {
        "hybrid": (0, False),
        "collaborative": (30, True),
    }
    assert read_csv(output_dir / "reports/choice") == [
        {"entry_name": "collaborative", "path": backup_path}
    ]
    missing_path = str(tmp_path / "missing")
    assert (
        run("submission_release", main_path=missing_path, backup_path=missing_path)
        .filter("is_chosen")
        .isEmpty()
    )
    assert {
        row["failed_checks"] for row in read_csv(output_dir / "reports/verdicts")
    } == {"columns;row_count"}
