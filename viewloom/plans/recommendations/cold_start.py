"""Cold-start recommendations for items with no viewing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewloom.columns import ITEM, USER
from viewloom.errors import InputError
from viewloom.functions.calendar import day_number, to_day_number
from viewloom.operators.distributed.joins import among
from viewloom.operators.preparing.views import compute_watch_weights
from viewloom.operators.recommending.item_encoder import ItemEncoder
from viewloom.operators.recommending.lists import to_wide
from viewloom.operators.recommending.new_releases import (
    LANGUAGE,
    recommend_new_releases,
    build_taste_vectors,
)
from viewloom.plans.common.outputs import export_lists
from viewloom.registry import job
from viewloom.sources.filesystem import Location
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

CUTOFF_DAY = to_day_number(10235, "Emberfall", 1)


@job
def rec_new_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: int = CUTOFF_DAY,
    list_length: int = 2,
    encoder_path: str = "",
    new_items_path: str = "",
) -> DataFrame:
    """Recommend the new releases in each user's language that are most similar to their viewing history.

    Uses views up to the cutoff. New items are those released after it, or the rows of the Parquet table
    at ``new_items_path`` if set. Without an ``encoder_path``, an encoder is fitted on the older items and
    saved as ``encoder`` for reuse in later runs. The encoded new items are written to ``vectors``.
    """
    tables = Tables(spark, data_dir).require(
        "content_views", "content_metadata", "adventurer_metadata"
    )
    output = JobOutput(spark, output_dir)
    is_old = day_number() <= cutoff
    old_items = tables.catalogue.filter(is_old)
    views = tables.views.filter(is_old)
    new_items = (
        _read_items(Location(spark, new_items_path))
        if new_items_path
        else tables.catalogue.filter(~is_old)
    )
    encoder_dir = (
        Location(spark, encoder_path)
        if encoder_path
        else ItemEncoder.fit(old_items).save(output, "encoder")
    )
    encoder = ItemEncoder.load(encoder_dir)
    vectors = output.parquet("vectors", encoder.encode(new_items))
    if output_dir:
        output.report("codes", encoder.coverage(new_items))

    languages = tables.users.select(USER, col("primary_language").alias(LANGUAGE))
    users = build_taste_vectors(
        compute_watch_weights(views, old_items), encoder.encode(old_items)
    ).join(languages, USER)
    seen = materialize(among(views, vectors, ITEM).select(USER, ITEM).distinct())
    recs = recommend_new_releases(
        users, vectors.join(new_items.select(ITEM, LANGUAGE), ITEM), seen, list_length
    )
    return export_lists(recs, output_dir, to_wide, list_length)


def _read_items(location: Location) -> DataFrame:
    if not location.holds_data():
        raise InputError(
            f"the table of new items is missing: nothing at {location.path}"
        )
    items = location.spark.read.parquet(location.pattern)
    if (
        ITEM in items.columns
        and not items.groupBy(ITEM).count().filter(col("count") > 1).isEmpty()
    ):
        raise InputError(f"the new items at {location.path} repeat a {ITEM}")
    return items
