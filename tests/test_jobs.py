"""Tests for job parameters, output files, reports, error handling and the CLI."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import (
    INT32_MAX,
    generate_edge_case_tables,
    event,
    item,
    read_csv,
    view,
    write_tables,
)
from viewloom import cli
from viewloom.errors import CheckError, InputError, InsufficientDataError
from viewloom.registry import get_all_jobs

JOBS = get_all_jobs()


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, awkward_dir, out):
    """Return a function that runs a job as the CLI does, on the edge-case tables by default."""

    def run_job(name, data_dir=awkward_dir, **options):
        return cli.run_job(spark, name, data_dir, str(out), **options)

    return run_job


@pytest.fixture(scope="module")
def three_item_dir(tmp_path_factory):
    """Write a three-item dataset so that every recommendation list runs out of candidates."""
    histories = {"all": "xyz", "most": "xy", "one": "x"}
    pairs = [
        (user, content_id) for user, items in histories.items() for content_id in items
    ]
    return write_tables(
        tmp_path_factory.mktemp("three_items"),
        content_views=[view(i, *pair) for i, pair in enumerate(pairs)],
        content_metadata=[item(content_id) for content_id in "xyz"],
        subscriptions=[event(user) for user in histories],
    )


def reports(out):
    return {
        report_dir.name: read_csv(report_dir)
        for report_dir in (out / "reports").iterdir()
    }


def test_cli_passes_options_and_overwrites_output(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    command = ["rec_hybrid", awkward_dir, str(out)]
    assert cli.main([*command, "--list-length", "3"]) == 0
    assert list(read_csv(out / "recommendations")[0]) == [
        "adventurer_id",
        "rec1",
        "rec2",
        "rec3",
    ]
    assert (
        cli.main([*command, "--collaborative-weight", "1", "--content-weight", "0"])
        == 0
    )
    expected = defined_rows(awkward_dir, "rec_weighted_cf")
    assert_same_rows(spark.read.parquet(str(out / "result")), expected)
    wide = expected.to_pandas().pivot(
        index="adventurer_id", columns="rec_rank", values="content_id"
    )
    written = sorted(tuple(row.values()) for row in read_csv(out / "recommendations"))
    assert written == list(wide.dropna().itertuples())


def test_cli_reports_invalid_input_without_traceback(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    assert cli.main(["data_quality_audit", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "is missing" in caplog.text


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_audit_writes_percentages_id_types_and_categories(run, out):
    run("data_quality_audit")
    actual = reports(out)
    metrics = {
        row["metric"]: row
        for row in actual["audit"]
        if row["table_name"] == "content_views"
    }
    coverage = float(metrics["rating_coverage_pct"]["metric_value"])
    assert float(metrics["nulls:rating"]["pct_of_rows"]) == pytest.approx(
        100 - coverage
    )
    assert {
        row["column_name"] for row in actual["id_types"] if row["is_string"] == "false"
    } == {"view_id"}
    assert {row["dimension"] for row in actual["categories"]} == {"gender", "genre"}
    assert actual["age_outliers"]


def test_load_stores_every_row_and_strict_failure_writes_nothing(spark, run, out):
    with pytest.raises(InputError, match="unknown month"):
        run("dated_events_load", strict=True)
    assert not out.exists()
    run("dated_events_load")
    output_df = spark.read.parquet(str(out / "content_views"))
    rows = generate_edge_case_tables()["content_views"]
    assert (output_df.count(), set(output_df.columns)) == (
        len(rows),
        {*rows[0], "day_number"},
    )


def test_cleaning_report_reconciles_row_counts(run, out, awkward_dir):
    n_output = run("clean_views").count()
    n_input = len(generate_edge_case_tables()["content_views"])
    n_pairs = len(defined_rows(awkward_dir, "longest_views"))
    (summary,) = reports(out)["cleaning"]
    assert list(map(int, summary.values())) == [
        n_input,
        n_input - n_pairs,
        n_pairs - n_output,
        n_output,
    ]


def test_histograms_skip_measures_with_missing_columns(run, out, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", without=("minutes", "age"), **generate_edge_case_tables()
    )
    measures = Counter(
        row.measure for row in run("exploration_histograms", data_dir).collect()
    )
    assert measures == {
        "views_per_user": 50,
        "items_per_user": 50,
        "views_per_item": 50,
    }
    assert len({row["mean"] for row in read_csv(out / "histograms")}) == 3


@pytest.mark.parametrize("name", ["exploration_histograms", "watch_pct_deciles"])
def test_bins_are_exact_when_products_overflow_int64(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        content_views=[view(i, "u", str(i % 3), 10**8 * i + 1) for i in range(21)],
        content_metadata=[item(str(i), INT32_MAX - i) for i in range(3)],
    )
    assert_same_rows(JOBS[name](spark, data_dir), defined_rows(data_dir, name))


def test_hybrid_skips_features_with_missing_columns(spark, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path / "absent", without=("genre_id", "description"), **tables
    )
    tables["content_metadata"] = [
        row | {"genre_id": None} for row in tables["content_metadata"]
    ]
    expected = defined_rows(write_tables(tmp_path / "null", **tables), "rec_hybrid")
    assert_same_rows(JOBS["rec_hybrid_text"](spark, data_dir), expected)


def test_item_knn_reports_match_written_recommendations(run, out, small_dir):
    recs = run("rec_item_knn", small_dir).toPandas()
    actual = reports(out)
    rec_lists = read_csv(out / "recommendations")
    assert (len(rec_lists), len(rec_lists[0])) == (len(recs) / 10, 11)
    assert actual.keys() == {
        "cleaning",
        "most_active_users",
        "coverage",
        "mix",
        "audience",
    }
    assert int(actual["coverage"][0]["unique_items"]) == recs.content_id.nunique()
    assert len(actual["most_active_users"]) == 10


def test_item_knn_raises_without_items(run, empty_dir):
    with pytest.raises(InsufficientDataError, match="no item is left"):
        run("rec_item_knn", empty_dir)


def test_recommendations_are_partitioned_by_publisher(spark, run, out):
    expected = (
        run("rec_every_publisher").where("publisher_id = '007'").drop("publisher_id")
    )
    assert_same_rows(
        spark.read.parquet(str(out / "recommendations/publisher_id=007")), expected
    )


def test_ranked_list_evaluation_reads_written_rankings(spark, run, out, awkward_dir):
    n_ranked = run("rank_heldout_items").count()
    sweep = JOBS["eval_ranked_lists"](
        spark, awkward_dir, rankings_path=str(out / "rankings")
    )
    assert {row.tp + row.fp + row.fn + row.tn for row in sweep.collect()} == {n_ranked}


@pytest.mark.parametrize(
    "name",
    [
        "submission_hybrid",
        "submission_collaborative",
        "submission_tiered_twenty",
        "submission_rank_slice",
    ],
)
def test_submissions_with_few_candidates_pass_validation(
    run, out, three_item_dir, name
):
    expected = defined_rows(three_item_dir, name)
    assert_same_rows(run(name, three_item_dir), expected)
    assert len(list((out / "entry").glob("*.csv"))) == 1
    assert len(read_csv(out / "entry")) == len(expected)
    assert [row["passed"] for row in reports(out)["checks"]] == ["true"] * 3


def test_submission_with_missing_values_fails_validation(run, out, tmp_path):
    tables = {"content_views": [view(1, "u", "x")], "content_metadata": [item("x")]}
    with pytest.raises(CheckError, match="missing_values"):
        run(
            "submission_hybrid",
            write_tables(tmp_path / "in", subscriptions=[event("u")], **tables),
        )
    assert [
        row["n_failures"] for row in reports(out)["checks"] if row["passed"] == "false"
    ] == ["2"]


def test_missing_values_allowed_in_collaborative_but_not_hybrid_submission(
    spark, out, tmp_path, monkeypatch
):
    tables = {
        "content_views": [view(1, "u", "x"), view(2, "v", "y")],
        "content_metadata": [*map(item, "xy")],
    }
    data_dir = write_tables(
        tmp_path / "in", subscriptions=[event("u"), event("v")], **tables
    )
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    assert cli.main(["submission_collaborative", data_dir, str(out)]) == 0
    written = sorted(tuple(row.values()) for row in read_csv(out / "entry"))
    assert written == [("u", "y", "x", ""), ("v", "x", "y", "")]
    with pytest.raises(CheckError, match="missing_values"):
        JOBS["submission_hybrid"](spark, data_dir)


def test_missing_report_only_column_fails_fast(run, out, tmp_path):
    with pytest.raises(InputError, match="region"):
        run(
            "rec_item_knn",
            write_tables(
                tmp_path / "in", without=("region",), **generate_edge_case_tables()
            ),
        )
    assert not out.exists()


def test_validation_report_lists_failed_checks_and_warnings(run, out, tmp_path):
    # Synthetic submission file that is intentionally invalid.
    files = [
        {"file_name": "late.csv", "body": "adventurer_id,rec1,rec2,rec3\nu,x,x,nope\n"}
    ]
    tables = {"content_views": [view(1, "u", "x")], "content_metadata": [item("x")]}
    run(
        "validate_submissions",
        write_tables(tmp_path / "in", submission_files=files, **tables),
    )
    (result,) = reports(out)["verdicts"]
    assert result["failed_checks"] == "row_count;unknown_users;unknown_items"
    assert result["warnings"] == "repeated_items;low_diversity;mostly_popular_items"


@pytest.mark.parametrize("name", ["eval_macro_precision_recall", "rec_files_roundtrip"])
def test_method_without_recommendations_is_logged_and_skipped(run, caplog, name):
    methods = {
        row.method_name for row in run(name, methods=["first", "retired"]).collect()
    }
    assert "first" in methods
    assert "skipping method retired" in caplog.text


def test_exported_lists_have_same_precision_as_source_table(
    spark, run, out, awkward_dir
):
    run("rec_files_roundtrip")
    files = {
        "first": str(out / "lists/method_name=first"),
        "lost": str(out / "nowhere"),
    }
    ranking = JOBS["eval_macro_precision_recall"](spark, awkward_dir, list_files=files)
    expected = (
        defined_rows(awkward_dir, "eval_macro_precision_recall")
        .to_pandas()
        .set_index("method_name")
    )
    (row,) = ranking.collect()
    assert row.precision_at_2 == pytest.approx(expected.precision_at_2["first"])


def test_micro_precision_details_match_summary_totals(run, out):
    metrics = run("eval_micro_precision").toPandas()
    details = read_csv(out / "details")
    assert len(details) == metrics.n_evaluated.sum()
    assert sum(int(row["hits"]) for row in details) == metrics.hits.sum()


@pytest.mark.parametrize(
    ("name", "folder", "header"),
    [
        (
            "compare_methods",
            "recommendations/method_name=trending",
            "adventurer_id,rec1,rec2",
        ),
        ("eval_ranked_lists", "curve_points", "tenths,tpr,fpr,ppv"),
        ("rec_demographic_knn", "recommendations", "adventurer_id,rec1,rec2"),
        ("rec_diagnosis", "reports/most_viewed_items", "content_id,n_views,item_rank"),
        ("rec_files_roundtrip", "lists/method_name=stalled", "adventurer_id,rec1,rec2"),
        ("rec_files_scorecard", "reports/overlap", "method_a,method_b,items_a,items_b"),
        ("rec_item_knn_train_split", "reports/split", "n_train,n_test"),
        ("rec_segment_routed", "recommendations", "adventurer_id,rec1,rec2"),
        ("rec_trending", "reports/checks", "check,n_failures,passed"),
        (
            "viewing_history_report",
            "recommended_items",
            "method_name,adventurer_id,slot_no,content_id",
        ),
        (
            "viewing_investigation",
            "reports/watch_pct_bins",
            "scheme,bin_no,n,share_pct",
        ),
    ],
)
def test_writing_output_does_not_change_result(
    run, out, awkward_dir, name, folder, header
):
    assert_same_rows(run(name), defined_rows(awkward_dir, name))
    assert ",".join(read_csv(out / folder)[0]).startswith(header)
