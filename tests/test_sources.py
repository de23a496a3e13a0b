"""Test reading input, materializing intermediate tables and writing output."""

from types import SimpleNamespace

import pytest

from tests.made_up import item, read_csv, write_tables
from viewloom.concurrency import run_concurrently
from viewloom.errors import InputError, StorageError
from viewloom.operators.recommending.lists import parse_ragged_lines
from viewloom.sources import list_files
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize, new_scratch_location, scratch_scope
from viewloom.sources.tables import Tables


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="table content_views is missing"):
        Tables(spark, str(tmp_path)).read("content_views")


def test_missing_column_is_reported_unless_optional(spark, tmp_path):
    data_dir = write_tables(tmp_path, without=("genre_id", "title"))
    with pytest.raises(
        InputError, match="content_metadata lacks required columns: genre_id$"
    ):
        Tables(spark, data_dir).read("content_metadata")
    assert (
        "genre_id"
        not in Tables(spark, data_dir, optional={"genre_id"}).catalogue.columns
    )


def test_columns_are_cast_to_declared_schema(spark, tmp_path):
    source_df = create_small_df(
        spark, [(1, 77, "x")], "line_id int, line_text int, extra string"
    )
    source_df.write.parquet(str(tmp_path / "ranking_lines.parquet"))
    tables = Tables(spark, str(tmp_path))
    assert tables.read("ranking_lines").dtypes == [
        ("line_id", "bigint"),
        ("line_text", "string"),
    ]
    assert tables.read("ranking_lines", keep_undeclared=True).collect() == [
        (1, "77", "x")
    ]


def test_directory_names_are_not_treated_as_globs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "run [1] {a}", content_metadata=[item("x")])
    assert Tables(spark, data_dir).catalogue.count() == 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_table() -> Location:
        return Location(spark, materialize(spark.range(3)).inputFiles()[0])

    existing_table = materialize_table()
    with scratch_scope(spark):
        scoped_tables = [
            materialize_table(),
            *run_concurrently(spark, materialize_table),
        ]
        assert all(table.exists() for table in scoped_tables)
    assert [
        table.exists()
        for table in (existing_table, *scoped_tables, materialize_table())
    ] == [True, False, False, True]


def test_cluster_without_checkpoint_dir_is_rejected():
    # Stub a Spark session running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context))


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "notes.txt").write_text("keep")
    for method in ("old", "new"):
        df = create_small_df(
            spark, [(method, method)], "method_name string, value string"
        )
        JobOutput(spark, str(tmp_path)).csv("lists", df, partition_by=["method_name"])
    assert read_csv(tmp_path / "lists") == [{"value": "new"}]
    with pytest.raises(StorageError, match="not replacing"):
        JobOutput(spark, str(tmp_path)).csv("foreign", df)
    assert (tmp_path / "foreign" / "notes.txt").read_text() == "keep"


def test_wide_lists_round_trip_and_missing_method_is_skipped(spark, tmp_path, caplog):
    rows = [
        ("007", "1e5", None),
        ("adventurer_id", "rec1", "rec2"),
        ("#x", ' a,"b" ', "two\nlines"),
    ]
    lists_df = create_small_df(
        spark, rows, "adventurer_id string, rec1 string, rec2 string"
    )
    paths = {
        "kept": JobOutput(spark, str(tmp_path)).csv("kept", lists_df),
        "lost": str(tmp_path / "lost"),
    }
    actual = list_files.read_method_files(spark, paths, multiline=True).collect()
    assert sorted(actual) == sorted(("kept", *row) for row in rows)
    assert "skipping method lost" in caplog.text


def test_large_list_file_is_read_into_multiple_partitions(spark, tmp_path, configure):
    rows = [(f"{i:05d}", "1e5", None) for i in range(3000)]
    lists_df = create_small_df(
        spark, rows, "adventurer_id string, rec1 string, rec2 string"
    ).coalesce(1)
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    result_df = list_files.read_lists(
        spark, JobOutput(spark, str(tmp_path)).csv("lists", lists_df)
    )
    assert result_df.rdd.getNumPartitions() > 3
    assert sorted(result_df.collect()) == rows


def test_user_ids_round_trip(spark, tmp_path):
    users_df = create_small_df(
        spark, zip([" ", " a", "007", "adventurer_id"]), "adventurer_id string"
    )
    path = list_files.write_users(JobOutput(spark, str(tmp_path)), "users", users_df)
    assert sorted(list_files.read_users(spark, path).collect()) == users_df.collect()


def test_ragged_lists_round_trip(spark, tmp_path):
    rows = [("007", rank, f"{1000 - rank:04d}") for rank in range(1, 901)] + [
        ("b", 1, "x")
    ]
    recs_df = create_small_df(
        spark, rows, "adventurer_id string, rec_rank int, content_id string"
    )
    path = list_files.write_ragged_lists(
        JobOutput(spark, str(tmp_path)), "ragged", recs_df
    )
    lines_df = list_files.read_ragged_lines(spark, path)
    assert lines_df.first().line_text == "adventurer_id,rec1,rec2"
    assert (
        sorted(parse_ragged_lines(lines_df).select(*recs_df.columns).collect()) == rows
    )
