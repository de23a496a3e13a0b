"""Jobs that compute item features and item-item similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.preparing.views import engaged_pairs, first_ratings
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.hashed_neighbours import (
    find_lsh_neighbours,
    build_unit_vectors,
)
from viewloom.operators.recommending.hybrid import COLLABORATIVE_WEIGHT, CONTENT_WEIGHT
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_features import (
    TEXT_COLUMNS,
    build_attribute_features,
    compute_item_demographics,
    build_text_features,
    compute_tfidf,
)
from viewloom.operators.recommending.item_knn import (
    RATING_NEIGHBOURS,
    VIEW_NEIGHBOURS,
    find_positive_rating_neighbours,
)
from viewloom.operators.recommending.minhash import MinHashIndex
from viewloom.operators.recommending.similarity import get_all_item_pairs
from viewloom.plans.common.audience import Audience
from viewloom.registry import job
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables, require_columns


@job
def audience_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience's user-item matrix used by the recommenders, weighted by amount watched.

    Each entry also includes the user's activity and the item's popularity.
    """
    model = Audience(Tables(spark, data_dir)).model
    interactions = lookup(
        lookup(model.weights, model.activity, USER), model.popularity, ITEM
    )
    return interactions.select(USER, ITEM, "weight", "activity", "popularity")


@job
def item_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, gender ratio and most common region of each item's viewers."""
    tables = Tables(spark, data_dir)
    return compute_item_demographics(tables.views, tables.users)


@job
def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each catalogue item as a sparse vector of scaled duration, genre and language."""
    return build_attribute_features(Tables(spark, data_dir).catalogue)


@job
def item_tfidf(
    spark: SparkSession, data_dir: str, *, vocabulary_size: int = 100
) -> DataFrame:
    """Compute per-item TF-IDF weights for the catalogue's most frequent unigrams and bigrams."""
    tables = Tables(spark, data_dir)
    require_columns(tables.catalogue, TEXT_COLUMNS, "content_metadata")
    return compute_tfidf(tables.catalogue, tables.read("stop_words"), vocabulary_size)


@job
def item_neighbors(
    spark: SparkSession, data_dir: str, *, neighbours: int = VIEW_NEIGHBOURS
) -> DataFrame:
    """Rank each item's nearest neighbours by co-view similarity, using engaged views across all publishers."""
    pairs = _build_coview_similarity(Tables(spark, data_dir)).nearest(neighbours)
    return _format_neighbours(
        pairs, col("product").cast("long").alias("common_users"), "similarity"
    )


@job
def approx_item_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbours: int = VIEW_NEIGHBOURS,
    sketch_size: int = 64,
    bucket_items: int = 64,
) -> DataFrame:
    """Approximate ``item_neighbors`` with MinHash, for logs with many very long user histories.

    A few pairs may be missed, but the returned metrics are exact. Recall is estimated on a few hundred items.
    """
    index = MinHashIndex(
        _materialize_engaged_pairs(Tables(spark, data_dir)), sketch_size
    )
    pairs = index.nearest(neighbours, bucket_items)
    if output_dir:
        pairs = materialize(pairs)
        recall = create_small_df(
            spark, [(index.recall(pairs, neighbours),)], "estimated_hit_share double"
        )
        JobOutput(spark, output_dir).report("quality", recall)
    return _format_neighbours(pairs, "common_users", "similarity")


@job
def approx_content_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbours: int = VIEW_NEIGHBOURS,
    min_hit_share: float = 0.95,
    block_items: int = 1024,
) -> DataFrame:
    """Find approximate nearest neighbours with LSH on text, genre, language and duration features.

    Items with no views are included, and the returned cosine similarities are exact. If ``output_dir``
    is set, the result is written as ``neighbours``, along with a quality report.
    """
    tables = Tables(spark, data_dir)
    require_columns(tables.catalogue, TEXT_COLUMNS, "content_metadata")
    text_features = build_text_features(tables.catalogue, tables.read("stop_words"))
    vectors = build_unit_vectors(
        build_attribute_features(tables.catalogue).union(text_features)
    )
    lsh_result = find_lsh_neighbours(vectors, neighbours, min_hit_share, block_items)
    neighbours_df = _format_neighbours(lsh_result.pairs, "similarity")
    if output_dir:
        output = JobOutput(spark, output_dir)
        output.report("quality", lsh_result.quality)
        neighbours_df = output.parquet("neighbours", neighbours_df)
    return neighbours_df


@job
def approx_similar_items(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.3
) -> DataFrame:
    """Return all item pairs in the catalogue with a co-view similarity of at least ``min_similarity``.

    Consumers can tolerate a few missing pairs, but the result is exact: at such a low threshold,
    hashing would generate more candidate pairs than the exact sparse matrix product.
    """
    return (
        _build_coview_similarity(Tables(spark, data_dir))
        .at_least(min_similarity)
        .select(
            col(SOURCE).alias("item_a"),
            col(TARGET).alias("item_b"),
            col("product").cast("long").alias("common_users"),
            "similarity",
        )
    )


@job
def item_similarity_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid recommender's collaborative, content and blended similarity for each item pair."""
    model = Audience(Tables(spark, data_dir)).model
    pairs = model.collaborative.of_pairs(
        get_all_item_pairs(model.popularity), "collab_sim"
    )
    hybrid_sim = COLLABORATIVE_WEIGHT * col("collab_sim") + CONTENT_WEIGHT * col(
        "content_sim"
    )
    return model.content.of_pairs(pairs, "content_sim").select(
        col(SOURCE).alias("item_a"),
        col(TARGET).alias("item_b"),
        "collab_sim",
        "content_sim",
        hybrid_sim.alias("hybrid_sim"),
    )


@job
def rating_item_neighbors(
    spark: SparkSession, data_dir: str, *, neighbours: int = RATING_NEIGHBOURS
) -> DataFrame:
    """Rank each rated item's nearest neighbours by the similarity of their mean-centred ratings."""
    ratings = materialize(first_ratings(Tables(spark, data_dir).views))
    return _format_neighbours(
        find_positive_rating_neighbours(ratings, neighbours), "similarity"
    )


def _format_neighbours(pairs: DataFrame, *metric_columns: Column | str) -> DataFrame:
    renamed = pairs.withColumnsRenamed({SOURCE: ITEM, TARGET: "neighbor_id"})
    return renamed.select(ITEM, "neighbor_rank", "neighbor_id", *metric_columns)


def _build_coview_similarity(tables: Tables) -> CoViewSimilarity:
    return CoViewSimilarity(InteractionMatrix(_materialize_engaged_pairs(tables)))


def _materialize_engaged_pairs(tables: Tables) -> DataFrame:
    return materialize(engaged_pairs(tables.views, tables.catalogue).select(USER, ITEM))
