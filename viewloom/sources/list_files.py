"""CSV I/O for recommendation lists in wide (one column per slot) or ragged (variable-length) format."""

import logging
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
)

from viewloom.columns import ITEM, METHOD, USER, get_slot_columns
from viewloom.errors import InputError
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import CSV_OPTIONS, JobOutput
from viewloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_LINE_POSITION_TYPE = "struct<file: string, block: long, row: long>"


def read_lists(
    spark: SparkSession, path: str, length: int | None = None, multiline: bool = False
) -> DataFrame:
    """Read wide-format lists with string ids. The slot count is ``length``, or is inferred from the header.

    ``multiline`` allows line breaks inside quoted ids, but prevents splitting a large file across tasks.
    """
    columns = [USER, *get_slot_columns(length)] if length else _read_header(spark, path)
    n_slots = sum(bool(re.fullmatch(r"rec\d+", column)) for column in columns)
    return _read_text_columns(spark, path, columns, multiline).select(
        USER, *get_slot_columns(n_slots)
    )


def read_method_files(
    spark: SparkSession, paths: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read each method's wide-format lists and union them into one DataFrame tagged by method.

    The result has as many slots as the widest file, and at least two. Methods with no data at their
    path are skipped with a warning.
    """
    available_paths = {
        method: path
        for method, path in paths.items()
        if Location(spark, path).holds_data()
    }
    _warn_missing_methods(paths.keys() - available_paths.keys())
    recs = create_small_df(
        spark, [], _build_string_schema([METHOD, USER, *get_slot_columns(2)])
    )
    for method, path in available_paths.items():
        method_recs = read_lists(spark, path, multiline=multiline).withColumn(
            METHOD, lit(method)
        )
        recs = recs.unionByName(method_recs, allowMissingColumns=True)
    return recs


def write_users(output: JobOutput, name: str, users: DataFrame) -> str:
    """Write user ids as CSV, quoted because the reader would skip whitespace-only lines."""
    return output.csv(name, users.select(USER), quoteAll=True)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct, non-null user ids as strings from any CSV whose header includes the user column."""
    if not Location(spark, path).holds_data():
        raise InputError(f"the file of users is missing: nothing at {path}")
    return (
        _read_text_columns(spark, path, _read_header(spark, path))
        .select(USER)
        .dropna()
        .distinct()
    )


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each ``{file_name: path}`` entry as one row per ``line``, with ``place`` as the sort key.

    Files in a directory are ordered by name, and large files are split across tasks. Every name also gets
    an empty placeholder line. An unreadable path logs a warning and produces only the placeholder.
    """

    def try_read_lines(name: str) -> DataFrame | None:
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        try:
            text_df = spark.read.text(
                Location(spark, paths[name]).pattern, lineSep="\n"
            )
            lines = text_df.select(
                lit(name), regexp_replace("value", r"\r\z", ""), position
            )
            return materialize(lines.toDF("file_name", "line", "place"))
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "cannot read %s at %s: %s",
                name,
                paths[name],
                str(error).splitlines()[0],
            )
            return None

    empty_lines = create_small_df(
        spark, [(name, "") for name in paths], "file_name string, line string"
    )
    empty_lines = empty_lines.withColumn("place", lit(None).cast(_LINE_POSITION_TYPE))
    return reduce(
        DataFrame.union,
        (lines for lines in map(try_read_lines, paths) if lines is not None),
        empty_lines,
    )


def read_method_folders(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Read wide-format lists partitioned by method into ``method_name=...`` subdirectories."""
    recs = _read_text_columns(spark, path, [USER, *get_slot_columns(length), METHOD])
    # Spark stores an empty partition value as null, and method names are never null.
    return recs.fillna({METHOD: ""})


def report_missing_methods(
    recs: DataFrame, expected_methods: Iterable[str]
) -> list[str]:
    """Return the expected methods that have no rows in ``recs``, logging a warning for each."""
    missing = set(expected_methods)
    if missing:
        present = recs.select(METHOD).filter(col(METHOD).isin(*missing)).distinct()
        missing -= {row[METHOD] for row in present.collect()}
    _warn_missing_methods(missing)
    return sorted(missing)


def write_ragged_lists(output: JobOutput, name: str, recs: DataFrame) -> str:
    """Write a header, then one line per user with all their items ordered by ``rec_rank``.

    Each list is written as a single line, so it must fit in one task's memory.
    """
    header = ",".join([USER, *get_slot_columns(2)])
    ranked_items = sort_array(collect_list(struct("rec_rank", ITEM)))
    lines = recs.groupBy(USER).agg(
        concat_ws(",", USER, ranked_items[ITEM]).alias(header)
    )
    return output.csv(name, lines.drop(USER), sep="\t", quote="")


def read_ragged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ragged CSV files into the ranking_lines schema: ``line_id`` and ``line_text``."""
    lines = spark.read.text(Location(spark, path).pattern).toDF("line_text")
    return materialize(
        lines.select(monotonically_increasing_id().alias("line_id"), "line_text")
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in a CSV header. An empty file is treated as having only the user column."""
    columns = spark.read.options(**CSV_OPTIONS).csv(
        Location(spark, path).pattern
    ).columns or [USER]
    if USER not in columns:
        raise InputError(f"the header of {path} lacks the column {USER}")
    return columns


def _read_text_columns(
    spark: SparkSession, path: str, columns: list[str], multiline: bool = False
) -> DataFrame:
    reader = spark.read.schema(_build_string_schema(columns)).options(
        **CSV_OPTIONS, multiLine=multiline
    )
    return reader.csv(Location(spark, path).pattern)


def _build_string_schema(columns: list[str]) -> str:
    return ", ".join(f"`{column}` string" for column in columns)


def _warn_missing_methods(methods: Iterable[str]) -> None:
    for method in sorted(methods):
        log.warning("skipping method %s: its lists are missing", method)
