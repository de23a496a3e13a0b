"""Content-based recommendations for cold-start items, using only their feature vectors.

The weighted sum of an item's cosine similarities to a history equals its dot product with a single
*taste* vector, the weighted sum of the history's unit vectors. This avoids joining histories to candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from viewloom.columns import ITEM, USER
from viewloom.errors import ParameterError
from viewloom.functions.numeric import array_sum, l2_normalize_entries
from viewloom.kernels.ranking import rank_by_dot_product
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.recommending.item_encoder import ENCODED_COLUMNS, DURATION_INDEX
from viewloom.operators.recommending.scoring import select_top_scores
from viewloom.operators.recommending.slabs import search_slabs
from viewloom.sources.scratch import materialize

LANGUAGE = "language_code"


def build_taste_vectors(weights: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Build each user's taste ``vector`` as a weighted sum of unit vectors, skipping items without one."""
    unit_vectors = item_vectors.select(
        ITEM, l2_normalize_entries("vector").alias("vector")
    )
    entries = lookup(weights, materialize(unit_vectors), ITEM, "inner").select(
        USER, "weight", inline("vector")
    )
    sums = entries.groupBy(USER, "index").agg(
        F.sum(col("weight") * col("value")).alias("value")
    )
    return sums.groupBy(USER).agg(
        sort_array(collect_list(struct("index", "value"))).alias("vector")
    )


def recommend_new_releases(
    users: DataFrame, candidates: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's exact top ``n`` candidates in their language, excluding ``seen`` items.

    Users and candidates both have a ``language_code`` and a ``vector``. A null language matches nothing.
    """
    if n < 1:
        raise ParameterError("a list needs at least one slot")
    duration = col("vector")[DURATION_INDEX]["value"]
    candidates = candidates.dropna(subset=LANGUAGE).withColumn(
        "vector", l2_normalize_entries("vector")
    )
    # An item has at most one categorical feature per encoded column, so the bound needs only that
    # many of the user's largest values.
    categorical_values = F.filter(
        "vector", lambda entry: entry["index"] != DURATION_INDEX
    )["value"]
    top_values = F.slice(
        sort_array(categorical_values, asc=False), 1, len(ENCODED_COLUMNS)
    )
    top_values_norm = sqrt(
        array_sum(transform(top_values, lambda value: value * value))
    )

    def compute_upper_bound(low: Column, high: Column) -> Column:
        """Bound the score for a duration range; the remaining unit norm limits the categorical term."""
        min_abs_duration = greatest(low, -high, lit(0.0))
        remaining_norm = sqrt(
            greatest(1 - min_abs_duration * min_abs_duration, lit(0.0))
        )
        return greatest(duration * low, duration * high) + col("reach") * remaining_norm

    scores = search_slabs(
        materialize(users.dropna(subset=LANGUAGE).withColumn("reach", top_values_norm)),
        materialize(candidates.withColumn("level", duration)),
        lambda user_band, item_block: rank_by_dot_product(user_band, item_block, n),
        compute_upper_bound,
        n,
        by=[LANGUAGE],
        seen=seen.select(USER, ITEM),
    )
    return select_top_scores(scores, n)
