"""Jobs that inspect recommendation lists for diversity, bias and audience fit, and parse or export them.

Lists are read from the rec_lists table, or from the wide CSV files in ``list_files``, a mapping
from method to path. If ``users_file`` is set, they are filtered to the users in that CSV.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewloom.columns import ITEM, METHOD, USER
from viewloom.operators.distributed.joins import among, lookup
from viewloom.operators.distributed.ordering import with_group_row_numbers
from viewloom.operators.evaluating import list_profiles
from viewloom.operators.preparing.views import get_most_viewed_items, with_watch_pct
from viewloom.operators.recommending.item_features import compute_item_demographics
from viewloom.operators.recommending.lists import parse_ragged_lines, slots_of, to_long
from viewloom.plans.common.audience import Audience
from viewloom.plans.common.inputs import ListFiles, load_evaluation_lists
from viewloom.registry import job
from viewloom.sources.list_files import read_method_folders, report_missing_methods
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables, require_columns

_ITEM_FEATURES = ("genre_id", "language_code", "avg_age", "gender_ratio")


@job
def rec_diversity_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compute each method's distinct item count and its coverage of the items the audience views."""
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    return list_profiles.variety(rec_lists, materialize(Audience(tables).scope))


@job
def eval_method_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compute the item-level and list-level overlap between each pair of methods."""
    return list_profiles.overlap(
        load_evaluation_lists(Tables(spark, data_dir), list_files, users_file)
    )


@job
def rec_mix_vs_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compare each method's genre and language distribution with the catalogue's to detect bias."""
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    return list_profiles.compare_mix_to_catalogue(rec_lists, tables.catalogue)


@job
def rec_taste_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Compute how often each method's recommendations match the user's language and favourite genre.

    Co-view similarity uses neither attribute, so a low match rate suggests filtering its candidates.
    """
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    require_columns(tables.users, ["favorite_genre"], "adventurer_metadata")
    return list_profiles.preference_match_rates(
        rec_lists, tables.users, tables.catalogue
    )


@job
def rec_audience_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Count each method's users by language and top region, and report their age range."""
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    return list_profiles.summarize_audience(rec_lists, tables.users)


@job
def rec_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Annotate each recommendation with item popularity and whether the user watched and liked it."""
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    views = Audience(tables).views
    if output_dir:
        JobOutput(spark, output_dir).report(
            "most_viewed_items", get_most_viewed_items(views, 10)
        )
    return list_profiles.diagnose_recommendations(rec_lists, views, tables.catalogue)


@job
def viewing_history_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_files: ListFiles = None,
    users_file: str = "",
) -> DataFrame:
    """Return the viewing history of every user with recommendations, for manual relevance checks.

    Each user's views are ranked by ascending watch percentage, nulls last. If ``output_dir`` is set,
    the recommended items are written with the same item features.
    """
    tables = Tables(spark, data_dir)
    rec_lists = load_evaluation_lists(tables, list_files, users_file)
    demographics = compute_item_demographics(
        tables.views, tables.users, with_region=False
    )
    items = tables.catalogue.join(demographics, ITEM, "left").select(
        ITEM, "minutes", *_ITEM_FEATURES
    )
    items = materialize(items)
    if output_dir:
        recommended_items = lookup(to_long(rec_lists), items.drop("minutes"), ITEM)
        JobOutput(spark, output_dir).csv("recommended_items", recommended_items)
    recipient_views = among(tables.views, rec_lists.select(USER).distinct(), USER)
    views = with_watch_pct(recipient_views, items).select(
        "view_id", USER, ITEM, "playlist_id", "watch_pct"
    )
    sort_keys = [col("watch_pct").isNull(), "watch_pct", "view_id"]
    history = with_group_row_numbers(
        views, [USER], {"history_rank": sort_keys}, distinct=True, source=tables.views
    )
    rank = col("history_rank").cast("int")
    return lookup(history, items, ITEM).select(
        "view_id", USER, rank, ITEM, "playlist_id", *_ITEM_FEATURES, "watch_pct"
    )


@job
def ranking_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an external ranker's variable-length export lines into one row per ranked item."""
    return parse_ragged_lines(Tables(spark, data_dir).read("ranking_lines"))


@job
def rec_files_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    methods: Sequence[str] = (),
) -> DataFrame:
    """Write the lists as wide CSV partitioned by method, then read them back as one row per filled slot.

    Any of the expected ``methods`` that has no files is reported and skipped.
    """
    rec_lists = Tables(spark, data_dir).rec_lists
    path = JobOutput(spark, output_dir).csv("lists", rec_lists, partition_by=[METHOD])
    exported = read_method_folders(spark, path, len(slots_of(rec_lists)))
    report_missing_methods(exported, methods)
    return (
        to_long(exported).filter(col(ITEM) != "").select(METHOD, USER, "slot_no", ITEM)
    )
