"""Jobs that load, audit and clean the raw tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from viewloom.columns import DAY
from viewloom.concurrency import run_concurrently
from viewloom.errors import InputError
from viewloom.functions.calendar import date_is_defaulted, month_index, with_day_number
from viewloom.operators.preparing import audit
from viewloom.operators.preparing.frequencies import count_categories, top_categories
from viewloom.operators.preparing.gate import validate_views, write_release
from viewloom.operators.preparing.views import clean, summarize_cleaning
from viewloom.registry import job
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.releases import ReleaseStore
from viewloom.sources.schemas import EVENT_TABLES, RAW_TABLES
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

log = logging.getLogger(__name__)


@job
def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing, duplicate, out-of-range and invalid values in the five raw tables.

    Returns one row per table and metric, including zero counts, so that runs can be compared over time.
    """
    tables = Tables(spark, data_dir).require(*RAW_TABLES)
    checks = dict.fromkeys(RAW_TABLES, audit.table_metrics) | {
        "content_views": partial(audit.view_metrics, catalogue=tables.catalogue),
        "adventurer_metadata": audit.user_metrics,
    }
    metrics = _union_with_table_name(
        [
            (name, checks[name](tables.read(name, keep_undeclared=True)))
            for name in checks
        ]
    )
    if output_dir:
        output = JobOutput(spark, output_dir)
        metrics = materialize(metrics)
        gender_counts = count_categories(tables.users, gender=col("gender"))
        genre_counts = count_categories(tables.catalogue, genre=col("genre_id"))
        output.report("audit", audit.with_percentages(metrics))
        output.report("id_types", _get_id_column_types(tables))
        output.report(
            "categories",
            top_categories(gender_counts.union(genre_counts), {"genre": 10}),
        )
        output.report("age_outliers", audit.age_outliers(tables.users))
    return metrics


@job
def dated_events_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write views, subscriptions and cancellations with a day number, and return daily row counts.

    An unknown month or a null day falls back to the calendar default and is counted as defaulted. With
    ``strict``, an unknown month fails the job before anything is written.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir)
    events = {name: tables.read(name, keep_undeclared=True) for name in EVENT_TABLES}
    if strict:
        for name, df in events.items():
            _require_known_months(df, name)
    agg_exprs = count("*").alias("n_rows"), count_if(date_is_defaulted()).alias(
        "n_defaulted"
    )
    write_tasks = (
        partial(output.parquet, name, with_day_number(df))
        for name, df in events.items()
    )
    written_tables = zip(events, run_concurrently(spark, *write_tasks))
    return _union_with_table_name(
        [(name, df.groupBy(DAY).agg(*agg_exprs)) for name, df in written_tables]
    )


@job
def clean_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate views, keeping the longest per user and item, and drop bounces."""
    tables = Tables(spark, data_dir)
    if output_dir:
        JobOutput(spark, output_dir).report(
            "cleaning", summarize_cleaning(tables.views, tables.catalogue)
        )
    return clean(tables.views, tables.catalogue)


@job
def views_gated_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_rejected_share: float = 0.02,
    strict: bool = False,
) -> DataFrame:
    """Publish valid views for publishers within the rejection threshold, and quarantine invalid views.

    A view is rejected if its user or item is unknown, its watch time is null or negative, or it precedes
    the item's release. With ``strict``, any failing publisher fails the run. A successful run becomes
    the current version in ``releases``; otherwise the previous version stays current.
    """
    tables = Tables(spark, data_dir).require(
        "content_views", "content_metadata", "adventurer_metadata"
    )
    validated_views = validate_views(tables.views, tables.catalogue, tables.users)
    releases = ReleaseStore(JobOutput(spark, output_dir).claim("releases"))
    with releases.draft() as draft:
        validation_results = write_release(
            validated_views, draft, max_rejected_share, strict
        )
    log.info(
        "published %s, which supersedes %s",
        releases.current().path,
        releases.superseded(),
    )
    return validation_results


@job
def view_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that exceed the item's duration or predate its release."""
    tables = Tables(spark, data_dir)
    return audit.find_invalid_views(tables.views, tables.catalogue)


@job
def age_outliers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users over 1000 years old per region, to distinguish real populations from data entry errors."""
    return audit.age_outliers(Tables(spark, data_dir).users)


def _union_with_table_name(named_dfs: list[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("table_name"), "*") for name, df in named_dfs),
    )


def _get_id_column_types(tables: Tables) -> DataFrame:
    """Return the stored data type of each ID column. Numeric types lose leading zeros."""
    rows = [
        (table, column, dtype, dtype == "string")
        for table in RAW_TABLES
        for column, dtype in tables.as_stored(table).dtypes
        if column.endswith("_id")
    ]
    schema = (
        "table_name string, column_name string, data_type string, is_string boolean"
    )
    return create_small_df(tables.spark, rows, schema)


def _require_known_months(df: DataFrame, table_name: str) -> None:
    invalid_row = df.filter(month_index().isNull()).select("month").first()
    if invalid_row:
        raise InputError(
            f"table {table_name} has an unknown month: {invalid_row['month']!r}"
        )
