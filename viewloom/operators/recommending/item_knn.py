"""Item-based k-nearest-neighbour (k-NN) recommenders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    substring_index,
)

from viewloom.columns import ITEM, PUBLISHER, SOURCE, TARGET, USER
from viewloom.functions.numeric import compared, safe_divide
from viewloom.kernels.kinds import CosineSimilarity
from viewloom.operators.distributed.joins import (
    among,
    in_tasks,
    lookup,
    anti_join,
    with_scalar_columns,
)
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.recommending.coviews import CoViewSimilarity, compute_similarity
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.scoring import Recommender
from viewloom.operators.recommending.similarity import ItemSimilarity
from viewloom.sources.scratch import materialize

# Default number of neighbours per item, excluding the item itself.
VIEW_NEIGHBOURS = 19
RATING_NEIGHBOURS = 9

# Ids are alphanumeric, so this is a safe delimiter for keys prefixed with a publisher id.
_KEY_SEPARATOR = "/"


def recommend_item_knn(
    matrix: InteractionMatrix,
    n: int,
    k: int = VIEW_NEIGHBOURS,
    full_lists_only: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` unseen items for ``users`` (default: all), using ``k`` neighbours per item."""
    histories = matrix.of_users(users)
    if full_lists_only:
        n_unseen = matrix.items.agg(count("*")).scalar() - col("count")
        histories = anti_join(
            histories, histories.groupBy(USER).count().filter(n_unseen < n), USER
        )
    neighbours = ItemSimilarity(links=CoViewSimilarity(matrix).nearest(k))
    return Recommender(matrix).recommend(histories, [(1.0, neighbours)], n)


def recommend_per_publisher(
    interactions: DataFrame,
    target_users: DataFrame,
    seen: DataFrame,
    n: int,
    k: int = VIEW_NEIGHBOURS,
) -> DataFrame:
    """Build and apply one k-NN model per publisher in a single job.

    ``interactions`` has distinct (publisher, user, item) rows, ``target_users`` the (publisher, user)
    pairs to recommend for, and ``seen`` the (user, item) pairs to exclude across all publishers.
    Prefixing ids with the publisher makes each model a block of one sparse matrix, so a large
    publisher does not cause task skew.
    """

    def add_publisher_prefix(column: str) -> Column:
        return concat_ws(_KEY_SEPARATOR, PUBLISHER, column).alias(column)

    def strip_prefix(column: str) -> Column:
        return substring_index(column, _KEY_SEPARATOR, -1).alias(column)

    matrix = InteractionMatrix(
        materialize(
            interactions.select(add_publisher_prefix(USER), add_publisher_prefix(ITEM))
        )
    )
    # Shuffle each item's neighbours as one array, and explode it only in the task that sums the scores.
    neighbour_list = collect_list(struct(TARGET, "similarity")).alias("neighbours")
    neighbours = materialize(
        CoViewSimilarity(matrix)
        .nearest(k)
        .groupBy(col(SOURCE).alias(ITEM))
        .agg(neighbour_list)
    )
    histories = materialize(
        among(
            matrix.cells.select(USER, ITEM),
            target_users.select(add_publisher_prefix(USER)),
            USER,
        )
    )
    n_exploded_rows = histories.count() * k
    scores = (
        matrix.colocated(lookup(histories, neighbours, ITEM), n_exploded_rows)
        .select(USER, inline("neighbours"))
        .groupBy(USER, col(TARGET).alias(ITEM))
        .agg(F.sum("similarity").alias("score"))
        .select(
            substring_index(USER, _KEY_SEPARATOR, 1).alias(PUBLISHER),
            strip_prefix(USER),
            strip_prefix(ITEM),
            "score",
        )
    )
    n_rows = n_exploded_rows + seen.count()
    scores, seen = (in_tasks(df, n_rows, USER, ITEM) for df in (scores, seen))
    candidates = scores.join(seen, [USER, ITEM], "anti")
    recs = top_n_per_group(
        candidates, [PUBLISHER, USER], [-compared("score"), ITEM], n, "rec_rank"
    )
    return recs.select(PUBLISHER, USER, "rec_rank", ITEM, "score")


def find_positive_rating_neighbours(
    ratings: DataFrame, k: int = RATING_NEIGHBOURS
) -> DataFrame:
    """Return each item's top ``k`` neighbours with positive similarity, based on mean-centred ratings.

    Ratings are positive, so items without a common rater never have positive similarity.
    """
    measure = CosineSimilarity(ratings.select(USER).distinct().count())
    neighbours = CoViewSimilarity(InteractionMatrix(ratings, "rating")).nearest(
        k, measure
    )
    return neighbours.filter(compared("similarity") > 0).drop("product")


def find_full_rating_neighbours(
    ratings: DataFrame, k: int = RATING_NEIGHBOURS
) -> DataFrame:
    """Return each item's top ``k`` neighbours by mean-centred ratings, with no minimum similarity.

    For items without a common rater, the similarity is the negated product of their ratios of mean to
    standard deviation. The items with the lowest ratios are therefore the best fallbacks for every item.
    """
    n_users = ratings.select(USER).distinct().count()
    matrix = InteractionMatrix(ratings, "rating")
    measure = CosineSimilarity(n_users)
    summary = struct("total", "squares")
    total_squared = col("total") * col("total")
    mean_to_std_squared = safe_divide(
        total_squared, n_users * col("squares") - total_squared, default=0
    )
    fallback_items = matrix.items.orderBy(compared(mean_to_std_squared), ITEM).limit(
        k + 1
    )
    fallback_list = collect_list(
        struct(col(ITEM).alias(TARGET), summary.alias("target"))
    ).alias("fillers")
    fallback_pairs = (
        with_scalar_columns(matrix.items, fallback_items.agg(fallback_list))
        .select(ITEM, summary.alias("source"), inline("fillers"))
        .filter(col(ITEM) != col(TARGET))
        .select(
            ITEM,
            TARGET,
            compute_similarity(measure, lit(0.0), col("source"), col("target")),
        )
    )
    # A fallback pair that does share a rater is underestimated here. It is either replaced by its
    # exact similarity or outranked by k other neighbours.
    pairs = (
        CoViewSimilarity(matrix)
        .nearest(k, measure)
        .select(SOURCE, TARGET, "similarity")
        .union(fallback_pairs)
    )
    deduplicated = pairs.groupBy(SOURCE, TARGET).agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_group(
        deduplicated, [SOURCE], [-compared("similarity"), TARGET], k, "neighbor_rank"
    )


def recommend_per_rating(ratings: DataFrame, k: int = RATING_NEIGHBOURS) -> DataFrame:
    """For each user and rated item (``source_id``), return the neighbours the user has not rated."""
    sources = ratings.select(USER, col(ITEM).alias(SOURCE))
    neighbours = find_positive_rating_neighbours(ratings, k).withColumnRenamed(
        TARGET, ITEM
    )
    unrated = anti_join(
        lookup(sources, neighbours, SOURCE, "inner"), ratings, USER, ITEM
    )
    reranked = top_n_per_group(
        unrated, [USER, SOURCE], ["neighbor_rank"], k, "rec_rank"
    )
    return reranked.select(USER, SOURCE, "rec_rank", ITEM, "similarity")
