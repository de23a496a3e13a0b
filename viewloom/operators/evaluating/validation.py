"""Validation of competition submissions, both external files and those generated by this library."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    split,
    struct,
    transform,
    when,
)

from viewloom.columns import ITEM, USER, get_slot_columns
from viewloom.functions.numeric import holds, percent, safe_divide, total
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import lookup, anti_join, spread
from viewloom.operators.recommending.lists import slots_of, to_long
from viewloom.sources.scratch import materialize

# Required submission format, and the distinct item count below which a warning is reported.
SUBMISSION_ROWS = 30
SUBMISSION_SLOTS = 3
MIN_UNIQUE_ITEMS = 20

_EXPECTED_HEADER = ",".join([USER, *get_slot_columns(SUBMISSION_SLOTS)])


def validate_files(
    files: DataFrame, users: DataFrame, catalogue: DataFrame, popular: DataFrame
) -> DataFrame:
    """Count the validation failures in each CSV ``body`` and set its ``is_valid`` flag.

    Each file is a single row, so all checks except the ID lookups are array expressions, and a
    malformed file cannot fail the job. ``popular`` is a small set of items whose occurrences are counted.
    """
    parsed = materialize(
        _parse_files(spread(files, "file_name"), _collect_item_ids(popular))
    )
    submitted_ids = (
        parsed.select("file_name", explode(ids_col))
        for ids_col in ("user_ids", "item_ids")
    )
    return _build_validation_report(parsed, *submitted_ids, users, catalogue)


def validate_lines(
    lines: DataFrame, users: DataFrame, catalogue: DataFrame, popular: DataFrame
) -> DataFrame:
    """Like :func:`validate_files`, for files of any size given as rows of ``file_name``, ``place`` and ``line``."""
    line = col("line")
    is_non_empty = col("line") != ""
    headers = lines.groupBy("file_name").agg(
        F.min(when(is_non_empty, struct("place", line))).alias("first")
    )
    headers = materialize(headers)
    rows = lookup(lines.filter(is_non_empty), headers, "file_name").filter(
        col("place") != col("first.place")
    )
    fields = split(line, ",")
    user = nullif(fields[0], lit("")).alias(USER)
    items = _extract_items(fields).alias("items")
    rows = materialize(rows.select("file_name", user, items))
    submitted_users = materialize(rows.select("file_name", USER).dropna().distinct())
    submitted_items = materialize(rows.select("file_name", explode("items")).distinct())

    popular_items = F.filter("items", lambda item: array_contains("popular", item))
    file_stats = [
        rows.withColumn("popular", _collect_item_ids(popular))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_rows"),
            count(USER).alias("n_users"),
            (count_if(isnull(USER)) + F.sum(SUBMISSION_SLOTS - F.size("items"))).alias(
                "missing_values"
            ),
            count_if(_has_duplicates(col("items"))).alias("rows_with_repeats"),
            F.sum(F.size(popular_items)).alias("popular_uses"),
        ),
        submitted_users.groupBy("file_name").agg(count("*").alias("unique_users")),
        submitted_items.groupBy("file_name").agg(count("*").alias("unique_items")),
    ]
    counts = headers.select(
        "file_name", holds(col("first.line") == _EXPECTED_HEADER).alias("columns_ok")
    )
    counts = reduce(
        lambda acc, df: acc.join(df, "file_name", "left"), file_stats, counts
    ).fillna(0)
    counts = counts.withColumn("duplicate_users", col("n_users") - col("unique_users"))
    return _build_validation_report(
        counts, submitted_users, submitted_items, users, catalogue
    )


def verdicts(report: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each validated file's failed checks, warnings, catalogue coverage and diversity ratio."""
    n_slots = col("n_rows") * SUBMISSION_SLOTS
    warnings = _true_condition_names(
        repeated_items=col("rows_with_repeats") > 0,
        low_diversity=col("unique_items") < MIN_UNIQUE_ITEMS,
        mostly_popular_items=col("popular_uses") * 2 > n_slots,
    )
    return report.select(
        "file_name",
        "is_valid",
        array_join(_failed_checks(), ";").alias("failed_checks"),
        array_join(warnings, ";").alias("warnings"),
        percent("unique_items", catalogue.agg(count("*")).scalar()).alias(
            "coverage_pct"
        ),
        safe_divide("unique_items", n_slots).alias("diversity_ratio"),
    )


def validate_submission(submission: DataFrame, scope: DataFrame) -> DataFrame:
    """Validate a wide-format submission, returning one row per ``check`` with ``n_failures`` and ``passed``."""
    n_missing = sum(
        col(name).isNull().cast("long") for name in [USER, *slots_of(submission)]
    )
    counts = submission.agg(
        total(n_missing).alias("missing_values"),
        (count(USER) - count_distinct(USER)).alias("repeated_users"),
    )
    checks = counts.select(
        unpivot_columns({c: col(c) for c in counts.columns}, "check", "n_failures")
    )
    passed = col("n_failures") == 0
    return checks.withColumn("passed", passed).union(
        validate_scope(to_long(submission), scope)
    )


def validate_scope(recs: DataFrame, scope: DataFrame) -> DataFrame:
    """Count recommendations outside ``scope``, as one row in the :func:`validate_submission` schema."""
    return anti_join(recs, scope, ITEM).agg(
        lit("items_out_of_scope").alias("check"),
        count("*").alias("n_failures"),
        (count("*") == 0).alias("passed"),
    )


def _build_validation_report(
    counts: DataFrame,
    submitted_users: DataFrame,
    submitted_items: DataFrame,
    users: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Extend each file's counts with its number of unknown user and item IDs and an ``is_valid`` flag."""

    def count_unknown(
        submitted: DataFrame, reference: DataFrame, join_key: str, output_col: str
    ) -> DataFrame:
        unmatched = anti_join(
            submitted.toDF("file_name", join_key), reference, join_key
        )
        return unmatched.groupBy("file_name").agg(count("*").alias(output_col))

    report = (
        counts.join(
            count_unknown(submitted_users, users, USER, "unknown_users"),
            "file_name",
            "left",
        )
        .join(
            count_unknown(submitted_items, catalogue, ITEM, "unknown_items"),
            "file_name",
            "left",
        )
        .fillna(0)
    )
    return report.select(
        "file_name",
        "columns_ok",
        "n_rows",
        "missing_values",
        "duplicate_users",
        "unknown_users",
        "unknown_items",
        "rows_with_repeats",
        "unique_items",
        "popular_uses",
        (F.size(_failed_checks()) == 0).alias("is_valid"),
    )


def _collect_item_ids(items: DataFrame) -> Column:
    return items.agg(collect_list(ITEM)).scalar()


def _extract_items(fields: Column) -> Column:
    return array_remove(F.slice(fields, 2, SUBMISSION_SLOTS), "")


def _has_duplicates(items: Column) -> Column:
    return F.size(array_distinct(items)) < F.size(items)


def _parse_files(files: DataFrame, popular_ids: Column) -> DataFrame:
    def size(values: Column | str) -> Column:
        return F.size(values).cast("long")

    lines = array_remove(split(coalesce("body", lit("")), r"\r?\n"), "")
    rows = transform(
        F.slice("lines", 2, F.size("lines")), lambda line: split(line, ",")
    )
    parsed = (
        files.withColumn("lines", lines)
        .withColumn("rows", rows)
        .withColumn(
            "users", array_remove(transform("rows", lambda fields: fields[0]), "")
        )
        .withColumn("lists", transform("rows", _extract_items))
        .withColumn("items", flatten("lists"))
        .withColumns(
            {"user_ids": array_distinct("users"), "item_ids": array_distinct("items")}
        )
        .withColumn("popular", popular_ids)
    )
    return parsed.select(
        "file_name",
        holds(get("lines", 0) == _EXPECTED_HEADER).alias("columns_ok"),
        size("rows").alias("n_rows"),
        (size("rows") * (SUBMISSION_SLOTS + 1) - size("users") - size("items")).alias(
            "missing_values"
        ),
        (size("users") - size("user_ids")).alias("duplicate_users"),
        size(F.filter("lists", _has_duplicates)).alias("rows_with_repeats"),
        size("item_ids").alias("unique_items"),
        size(F.filter("items", lambda item: array_contains("popular", item))).alias(
            "popular_uses"
        ),
        "user_ids",
        "item_ids",
    )


def _failed_checks() -> Column:
    count_cols = ("missing_values", "duplicate_users", "unknown_users", "unknown_items")
    return _true_condition_names(
        columns=~col("columns_ok"),
        row_count=col("n_rows") != SUBMISSION_ROWS,
        **{name: col(name) > 0 for name in count_cols},
    )


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
