"""Explainable item kNN recommendations over the full catalogue, and a backtest of neighbour search methods."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from viewloom.columns import ITEM, METHOD, SOURCE, TARGET, USER
from viewloom.concurrency import run_concurrently
from viewloom.errors import InputError, ParameterError
from viewloom.functions.calendar import day_number
from viewloom.operators.distributed.joins import among, anti_join
from viewloom.operators.evaluating.ranking import (
    compute_ranking_metrics,
    overlap_with_method,
)
from viewloom.operators.preparing.views import engaged_pairs, get_liked_items
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.explained import recommend_with_explanations
from viewloom.operators.recommending.hashed_neighbours import (
    find_lsh_neighbours,
    build_unit_vectors,
)
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_features import (
    TEXT_COLUMNS,
    build_attribute_features,
    build_text_features,
)
from viewloom.operators.recommending.item_knn import VIEW_NEIGHBOURS
from viewloom.operators.recommending.lists import to_wide
from viewloom.operators.recommending.minhash import MinHashIndex
from viewloom.plans.common.outputs import export_lists
from viewloom.plans.recommendations.cold_start import CUTOFF_DAY
from viewloom.registry import job
from viewloom.sources.filesystem import Location
from viewloom.sources.list_files import read_users
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables, require_columns

# Search methods used by item_neighbors, approx_item_neighbors and approx_content_neighbors, respectively.
SEARCH_METHODS = ("exact", "minhash", "content")


@job
def rec_because_you_watched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: str = "exact",
    neighbours_path: str = "",
    users_file: str = "",
    list_length: int = 10,
) -> DataFrame:
    """Recommend unseen items from any publisher to every viewer, each explained by a watched item.

    ``search`` selects the neighbour search method: 'exact', 'minhash' or 'content'. Set ``neighbours_path``
    to use a neighbour job's saved output instead, so lists can be refreshed without recomputing neighbours.
    """
    _validate_search_methods([search])
    tables = Tables(spark, data_dir)
    precomputed = (
        _read_neighbours(Location(spark, neighbours_path)) if neighbours_path else None
    )
    pairs = materialize(
        engaged_pairs(tables.views, tables.catalogue).select(USER, ITEM)
    )
    neighbours = (
        _search_neighbours(search, pairs, tables.catalogue, tables)
        if precomputed is None
        else precomputed
    )
    if users_file:
        pairs = materialize(among(pairs, read_users(spark, users_file), USER))
    recs = recommend_with_explanations(pairs, neighbours, list_length)
    return export_lists(recs, output_dir, to_wide, list_length)


@job
def neighbor_search_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[str] = SEARCH_METHODS,
    cutoff: int = CUTOFF_DAY,
    list_length: int = 10,
) -> DataFrame:
    """Compare approximate (LSH) and exact neighbour search on nDCG and other ranking metrics.

    Each method uses views and releases up to the cutoff, and is evaluated on the new items that users
    with a history liked after it. Returns one row per method that produced recommendations for those
    users; ``overlap`` is the share of the first method's recommendations that it also returned.
    """
    _validate_search_methods(searches)
    tables = Tables(spark, data_dir)
    is_train = day_number() <= cutoff
    train_pairs = materialize(
        engaged_pairs(tables.views.filter(is_train), tables.catalogue).select(
            USER, ITEM
        )
    )
    ground_truth = anti_join(
        get_liked_items(tables.views.filter(~is_train), tables.catalogue),
        train_pairs,
        USER,
        ITEM,
    )
    ground_truth = materialize(
        among(ground_truth, train_pairs.select(USER).distinct(), USER)
    )
    histories = materialize(
        among(train_pairs, ground_truth.select(USER).distinct(), USER)
    )

    def build_recommendations(search: str) -> DataFrame:
        neighbours = _search_neighbours(
            search, train_pairs, tables.catalogue.filter(is_train), tables
        )
        recs = recommend_with_explanations(histories, neighbours, list_length)
        return materialize(
            recs.select(lit(search).alias(METHOD), USER, ITEM, "rec_rank")
        )

    tasks = (
        partial(build_recommendations, search) for search in dict.fromkeys(searches)
    )
    recs = reduce(DataFrame.union, run_concurrently(spark, *tasks))
    return compute_ranking_metrics(recs, ground_truth, list_length).join(
        overlap_with_method(recs, searches[0]), METHOD
    )


def _validate_search_methods(searches: Sequence[str]) -> None:
    if not searches or not set(searches) <= set(SEARCH_METHODS):
        raise ParameterError(
            f"needs searches out of {', '.join(SEARCH_METHODS)}, not {list(searches)}"
        )


def _search_neighbours(
    search: str, pairs: DataFrame, items: DataFrame, tables: Tables
) -> DataFrame:
    if search == "exact":
        neighbours = CoViewSimilarity(InteractionMatrix(pairs)).nearest(VIEW_NEIGHBOURS)
    elif search == "minhash":
        neighbours = MinHashIndex(pairs).nearest(VIEW_NEIGHBOURS)
    else:
        require_columns(items, TEXT_COLUMNS, "content_metadata")
        features = build_attribute_features(items).union(
            build_text_features(items, tables.read("stop_words"))
        )
        neighbours = find_lsh_neighbours(
            build_unit_vectors(features), VIEW_NEIGHBOURS
        ).pairs
    return materialize(neighbours.select(SOURCE, TARGET, "similarity"))


def _read_neighbours(location: Location) -> DataFrame:
    """Read neighbour pairs, drop rows with nulls and deduplicate, keeping the highest similarity per pair."""
    if not location.holds_data():
        raise InputError(
            f"the table of neighbours is missing: nothing at {location.path}"
        )
    df = location.spark.read.parquet(location.pattern)
    columns = [ITEM, "neighbor_id", "similarity"]
    require_columns(df, columns, location.path)
    grouped_pairs = (
        df.select(*columns)
        .dropna()
        .toDF(SOURCE, TARGET, "similarity")
        .groupBy(SOURCE, TARGET)
    )
    return materialize(grouped_pairs.agg(F.max("similarity").alias("similarity")))
