"""Jobs that build and validate competition submissions: wide-format recommendations for selected users."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    when,
)

from viewloom.columns import ITEM, USER, get_slot_columns
from viewloom.errors import ParameterError
from viewloom.functions.numeric import compared, percent
from viewloom.operators.distributed.ordering import top
from viewloom.operators.evaluating import validation
from viewloom.operators.evaluating.list_profiles import variety
from viewloom.operators.evaluating.validation import SUBMISSION_ROWS, SUBMISSION_SLOTS
from viewloom.operators.preparing.views import get_most_viewed_items
from viewloom.operators.recommending.hybrid import EngagementModel
from viewloom.operators.recommending.lists import slots_of, to_long, to_wide
from viewloom.operators.recommending.selection import ActivityTier, select_users_by_tier
from viewloom.operators.recommending.similarity import Blend
from viewloom.plans.common.audience import MODEL_TABLES, Audience
from viewloom.plans.common.outputs import tag_with_method, enforce_checks
from viewloom.registry import job
from viewloom.sources.list_files import read_lines
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Activity tiers and the number of users to select from each. Activity is the sum of a user's watch ratios.
THIRTY_USER_TIERS = (
    ActivityTier("high", 10, lambda activity: activity > 15),
    ActivityTier("medium", 10, lambda activity: activity.between(5, 15)),
    ActivityTier("low", 10, lambda activity: (activity >= 2) & (activity < 5)),
)
TWENTY_USER_TIERS = (
    ActivityTier("high", 10, lambda activity: activity >= 10),
    ActivityTier("medium", 5, lambda activity: (activity >= 5) & (activity < 10)),
    ActivityTier("low", 5, lambda activity: (activity >= 3) & (activity < 5)),
)

# User ranks, by view count, included in the rank-slice submission.
SLICE_RANKS = (*range(1, 16), *range(21, 26))


@job
def submission_hybrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main submission: 30 users across three activity tiers, with three hybrid recommendations each.

    Users with fewer than three unseen items fall back to the three most popular items. The job fails
    if the submission has missing values, duplicate users or items unknown to the model.
    """
    model = _load_audience(spark, data_dir).model
    submission = _build_hybrid_entry(model)
    if output_dir:
        output = JobOutput(spark, output_dir)
        tier_aggs = count("*").alias("n_users"), count_if("used_fallback").alias(
            "n_fallbacks"
        )
        output.report("tiers", submission.groupBy("tier").agg(*tier_aggs))
        _write_submission(output, submission, model.popularity)
    enforce_checks(
        validation.validate_submission(
            _format_submission(submission), model.popularity
        ),
        output_dir,
    )
    return submission


@job
def submission_collaborative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the backup submission: three collaborative filtering items for each of the 30 most active users.

    Short lists are padded with popular items, including seen ones. Any remaining slots stay null.
    """
    model = _load_audience(spark, data_dir).model
    submission = _build_collaborative_entry(model)
    if output_dir:
        _write_submission(JobOutput(spark, output_dir), submission, model.popularity)
    checks = validation.validate_submission(
        _format_submission(submission), model.popularity
    )
    enforce_checks(
        checks.withColumn("passed", col("passed") | (col("check") == "missing_values")),
        output_dir,
    )
    return submission


@job
def submission_tiered_twenty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a submission of ten high-, five medium- and five low-activity users, with two hybrid items each."""
    audience = _load_audience(spark, data_dir)
    return _build_two_slot_entry(
        select_users_by_tier(audience.model.activity, TWENTY_USER_TIERS),
        audience,
        output_dir,
    )


@job
def submission_rank_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a submission of the users ranked 1-15 and 21-25 by view count, with two hybrid items each."""
    audience = _load_audience(spark, data_dir)
    view_counts = audience.views.groupBy(USER).agg(count("*").alias("n_views"))
    top_users = top(view_counts, [-col("n_views"), USER], max(SLICE_RANKS), "user_rank")
    selected_users = top_users.filter(col("user_rank").isin(*SLICE_RANKS)).select(
        USER, "user_rank", "n_views"
    )
    return _build_two_slot_entry(selected_users, audience, output_dir)


@job
def validate_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entry_paths: Sequence[str] = (),
) -> DataFrame:
    """Check each submitted CSV file for format errors and unknown ids, and measure its diversity.

    Reads the files at ``entry_paths`` if provided, otherwise the submission_files table.
    """
    tables = Tables(spark, data_dir)
    paths = {path: path for path in entry_paths}
    results = _validate_submissions(spark, tables, paths)
    if output_dir:
        results = materialize(results)
        JobOutput(spark, output_dir).report(
            "verdicts", validation.verdicts(results, tables.catalogue)
        )
    return results


@job
def submission_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    main_path: str = "",
    backup_path: str = "",
) -> DataFrame:
    """Validate the main and backup submission files and select the first valid one.

    They are named 'hybrid' and 'collaborative'. If no paths are given, both are built and written
    before validation. A missing or unreadable submission is marked invalid and does not fail the job.
    """
    if bool(main_path) != bool(backup_path):
        raise ParameterError("give the paths of both entries, or of neither")
    tables = Tables(spark, data_dir).require("adventurer_metadata")
    output = JobOutput(spark, output_dir)
    paths = {"hybrid": main_path, "collaborative": backup_path}
    if not main_path:
        model = Audience(tables.require(*MODEL_TABLES)).model
        submissions = {
            "hybrid": _build_hybrid_entry(model),
            "collaborative": _build_collaborative_entry(model),
        }
        paths = {
            name: output.csv(name, _format_submission(df), quote="")
            for name, df in submissions.items()
        }
    results = materialize(_validate_submissions(spark, tables, paths))
    valid_names = {row["file_name"] for row in results.filter("is_valid").collect()}
    chosen_name = next((name for name in paths if name in valid_names), None)
    if output_dir:
        choice_rows = [(chosen_name or "none is valid", paths.get(chosen_name))]
        output.report("verdicts", validation.verdicts(results, tables.catalogue))
        output.report(
            "choice",
            create_small_df(spark, choice_rows, "entry_name string, path string"),
        )
    is_chosen = col("file_name").eqNullSafe(chosen_name)
    return results.withColumn("is_chosen", is_chosen).withColumnRenamed(
        "file_name", "entry_name"
    )


def _build_hybrid_entry(model: EngagementModel) -> DataFrame:
    recs = _with_recommendations(
        select_users_by_tier(model.activity, THIRTY_USER_TIERS),
        model,
        model.hybrid(),
        SUBMISSION_SLOTS,
    )
    used_fallback = size(_items(recs)) < SUBMISSION_SLOTS
    items = when(used_fallback, _popular_items(model)).otherwise(_items(recs))
    return materialize(
        recs.select(
            USER, "tier", *_to_slot_columns(items), used_fallback.alias("used_fallback")
        )
    )


def _build_collaborative_entry(model: EngagementModel) -> DataFrame:
    top_users = top(
        model.activity, [-compared("activity"), USER], SUBMISSION_ROWS, "user_rank"
    )
    recs = _with_recommendations(
        top_users, model, model.blend(collaborative=1.0), SUBMISSION_SLOTS
    )
    items = F.slice(
        array_union(_items(recs), _popular_items(model)), 1, SUBMISSION_SLOTS
    )
    n_filled = size(items) - size(_items(recs))
    return materialize(
        recs.select(
            USER, "user_rank", *_to_slot_columns(items), n_filled.alias("n_filled")
        )
    )


def _validate_submissions(
    spark: SparkSession, tables: Tables, paths: Mapping[str, str]
) -> DataFrame:
    """Validate the submissions at ``paths``, or the submission_files table if ``paths`` is empty."""
    reference_data = (
        tables.users,
        tables.catalogue,
        get_most_viewed_items(tables.views, SUBMISSION_SLOTS),
    )
    if paths:
        return validation.validate_lines(read_lines(spark, paths), *reference_data)
    return validation.validate_files(tables.read("submission_files"), *reference_data)


def _load_audience(spark: SparkSession, data_dir: str) -> Audience:
    return Audience(Tables(spark, data_dir).require(*MODEL_TABLES))


def _build_two_slot_entry(
    users: DataFrame, audience: Audience, output_dir: str | None
) -> DataFrame:
    """Build a submission with two hybrid items per user. Users with fewer are dropped and reported, not replaced."""
    recs = materialize(
        _with_recommendations(users, audience.model, audience.model.hybrid(), 2)
    )
    is_complete = col("rec2").isNotNull()
    submission = recs.filter(is_complete)
    if output_dir:
        output = JobOutput(recs.sparkSession, output_dir)
        success_pct = percent(count_if(is_complete), count("*")).alias("success_pct")
        output.report("success", recs.agg(count("*").alias("n_chosen"), success_pct))
        output.report("users_without_full_list", recs.filter(~is_complete))
        _write_submission(output, submission, audience.scope)
    in_scope_items = audience.scope_within(to_long(submission).select(ITEM))
    enforce_checks(
        validation.validate_submission(_format_submission(submission), in_scope_items),
        output_dir,
    )
    return submission


def _with_recommendations(
    users: DataFrame, model: EngagementModel, blend: Blend, length: int
) -> DataFrame:
    users = materialize(users)
    return users.join(
        to_wide(model.recommend(blend, length, users), length), USER, "left"
    )


def _format_submission(submission: DataFrame) -> DataFrame:
    """Select the user and slot columns, coalesced to write one file. A submission has at most a few dozen rows."""
    return submission.select(USER, *slots_of(submission)).coalesce(1)


def _write_submission(
    output: JobOutput, submission: DataFrame, scope: DataFrame
) -> None:
    output.csv("entry", _format_submission(submission))
    output.report(
        "variety",
        variety(tag_with_method(_format_submission(submission), "entry"), scope),
    )


def _items(recs: DataFrame) -> Column:
    return array_compact(array(*slots_of(recs)))


def _popular_items(model: EngagementModel) -> Column:
    return lit(model.most_popular(SUBMISSION_SLOTS)).cast("array<string>")


def _to_slot_columns(items: Column) -> list[Column]:
    return [
        get(items, i).alias(name)
        for i, name in enumerate(get_slot_columns(SUBMISSION_SLOTS))
    ]
