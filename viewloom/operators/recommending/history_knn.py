"""Rank items by k-nearest-neighbour distance to a user's viewing history in audience feature space."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from viewloom.columns import ITEM, USER
from viewloom.functions.numeric import array_sum
from viewloom.kernels.distances import (
    DISTANCES_SCHEMA,
    nearest_distances,
    rank_by_knn_distance,
)
from viewloom.operators.distributed.intervals import interval_join
from viewloom.operators.distributed.joins import among, lookup, anti_join, spread
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.distributed.skew import find_heavy_users
from viewloom.operators.distributed.tiles import map_tiles
from viewloom.operators.preparing.views import with_watch_pct
from viewloom.operators.recommending.scoring import select_top_scores
from viewloom.operators.recommending.slabs import (
    SLAB,
    TIE_MARGIN,
    into_slabs,
    search_slabs,
)
from viewloom.sources.scratch import materialize

_LANGUAGE = "language_code"

# Step size used to quantize ages for the interval join.
_AGE_STEP = 2**-10


def build_item_points(
    demographics: DataFrame, catalogue: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return every viewed or catalogued item with its language, ``n_views`` and feature struct, ``point``.

    The features are the audience's mean age and gender ratio (0 if unknown) and the given categorical
    columns. These are treated as one-hot encoded, with null as its own category.
    """
    numeric_cols = [
        coalesce(name, lit(0.0)).alias(name) for name in ("avg_age", "gender_ratio")
    ]
    items = demographics.join(
        catalogue.select(ITEM, "genre_id", _LANGUAGE), ITEM, "full"
    )
    return items.select(
        ITEM,
        _LANGUAGE,
        "n_views",
        struct(*numeric_cols, *categorical_cols).alias("point"),
    )


class ViewingHistory:
    """Each user's viewed items, with the number of views that qualify as neighbours in ``copies``.

    A view qualifies if its watch percentage exceeds ``threshold``. For users with fewer than ``min_views``
    such views, all views qualify. Items with no qualifying views only count as seen. A candidate's
    ``distance`` is its mean distance to the user's ``k`` nearest qualifying views.
    """

    def __init__(
        self,
        views: DataFrame,
        catalogue: DataFrame,
        threshold: float,
        min_views: int = 0,
    ):
        counts = count("*").alias("n_views"), count_if(
            col("watch_pct") > threshold
        ).alias("copies")
        pairs = materialize(
            with_watch_pct(views, catalogue).groupBy(USER, ITEM).agg(*counts)
        )
        self._long_users = find_heavy_users(pairs)
        if min_views:
            users = pairs.groupBy(USER).agg(
                (F.sum("copies") < min_views).alias("is_thin")
            )
            copies = when(col("is_thin"), col("n_views")).otherwise(col("copies"))
            pairs = lookup(pairs, users, USER).withColumn("copies", copies)
        self._pairs = pairs.select(USER, ITEM, "copies")

    def recommend(
        self, users: DataFrame, candidates: DataFrame, points: DataFrame, k: int, n: int
    ) -> DataFrame:
        """Return each user's ``n`` nearest unseen candidates in their primary language.

        Mean age is unscaled, so the age difference dominates the distance and is a lower bound on it.
        Candidates with much younger or older audiences are therefore pruned without being scored.
        """
        short_histories, long_histories = self._by_length(points)
        languages = users.select(USER, col("primary_language").alias(_LANGUAGE))
        candidates = candidates.select(
            _LANGUAGE, ITEM, "point", col("point.avg_age").alias("level")
        )
        entries = collect_list(struct(ITEM, "copies", "point")).alias("history")
        histories = (
            short_histories.groupBy(USER)
            .agg(entries)
            .filter(array_max("history.copies") > 0)
        )

        def score_upper_bound(min_age: Column, max_age: Column) -> Column:
            def age_gaps(entry: Column) -> Column:
                age = entry["point"]["avg_age"]
                copies = least(entry["copies"], lit(k)).cast("int")
                return array_repeat(
                    greatest(min_age - age, age - max_age, lit(0.0)), copies
                )

            n_views = least(array_sum(col("history.copies")), lit(k))
            return (
                -array_sum(
                    F.slice(sort_array(flatten(transform("history", age_gaps))), 1, k)
                )
                / n_views
            )

        scores = search_slabs(
            materialize(histories.join(languages, USER)),
            candidates,
            lambda band, block: rank_by_knn_distance(band, block, k, n),
            score_upper_bound,
            n,
            by=[_LANGUAGE],
        )
        if long_histories is not None:
            distances = _compute_pruned_distances(
                among(languages, self._long_users, USER),
                candidates,
                long_histories,
                k,
                n,
            )
            scores = scores.union(distances.select(USER, ITEM, -col("distance")))
        return select_top_scores(scores, n).select(
            USER, "rec_rank", ITEM, F.abs("score").alias("distance")
        )

    def distances(self, pairs: DataFrame, points: DataFrame, k: int) -> DataFrame:
        """Return the distance for each user-item pair, omitting users with no qualifying views."""
        short_histories, long_histories = self._by_length(points)
        pairs = lookup(pairs, points.select(ITEM, "point"), ITEM)
        distances = _compute_basket_distances(pairs, short_histories, k)
        if long_histories is None:
            return distances
        return distances.unionByName(
            _compute_tiled_distances(
                among(pairs, self._long_users, USER), long_histories, k
            )
        )

    def _by_length(self, points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Join histories to item points, then split them into those that fit a basket and the rest, if any."""
        histories = lookup(self._pairs, points.select(ITEM, "point"), ITEM)
        if self._long_users is None:
            return histories, None
        return anti_join(histories, self._long_users, USER), among(
            histories, self._long_users, USER
        )


def _compute_basket_distances(
    pairs: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    views = array_repeat("point", least("copies", lit(k)).cast("int"))
    history_by_user = history.filter(col("copies") > 0).groupBy(USER)
    baskets = history_by_user.agg(flatten(collect_list(views)).alias("basket"))
    point_schema = history.schema["point"].dataType
    distances = transform(
        "basket", lambda view: _euclidean_distance(view, col("point"), point_schema)
    )
    nearest = F.slice(sort_array(distances), 1, k)
    mean = array_sum(nearest) / least(size("basket"), lit(k))
    pairs_with_baskets = spread(lookup(pairs, baskets, USER, "inner"), USER, ITEM)
    return pairs_with_baskets.select(USER, ITEM, mean.alias("distance"))


def _compute_pruned_distances(
    users: DataFrame, candidates: DataFrame, history: DataFrame, k: int, n: int
) -> DataFrame:
    """Compute distances for users with long histories, exact for their ``n`` nearest unseen candidates.

    An initial search of one slab gives a distance cutoff. Any candidate within the cutoff has all of its
    ``k`` nearest views within ``k`` times the cutoff. Each slab is therefore joined only to views within
    that radius of its age range, and is pruned if there are too few of them.
    """
    candidates, ranges = into_slabs(among(candidates, users, _LANGUAGE), [_LANGUAGE])
    age = col("point.avg_age")
    views = materialize(
        history.filter(col("copies") > 0).withColumn("step", floor(age / _AGE_STEP))
    )
    required_views = least(F.sum("copies"), lit(k)).alias("needed")
    user_stats = views.groupBy(USER).agg(avg(age).alias("age"), required_views)
    slabs = materialize(
        lookup(users.join(user_stats, USER), ranges, _LANGUAGE, "inner")
    )

    def get_unseen(user_slabs: DataFrame) -> DataFrame:
        pairs = lookup(
            candidates,
            user_slabs.select(USER, _LANGUAGE, SLAB),
            [_LANGUAGE, SLAB],
            "inner",
        )
        return pairs.join(history, [USER, ITEM], "anti")

    age_gap = greatest(col("low") - col("age"), col("age") - col("high"))
    initial = _compute_tiled_distances(
        get_unseen(top_n_per_group(slabs, [USER], [age_gap, SLAB], 1, "_rank")),
        views,
        k,
    )
    cutoffs = top_n_per_group(initial, [USER], ["distance"], n, "_rank").filter(
        col("_rank") == n
    )
    radius = k * (col("distance") + TIE_MARGIN)
    age_bounds = {"low": col("low") - radius, "high": col("high") + radius}
    step_bounds = {name: floor(bound / _AGE_STEP) for name, bound in age_bounds.items()}
    intervals = materialize(
        lookup(slabs, cutoffs.select(USER, "distance"), USER).withColumns(step_bounds)
    )
    nearby_views = materialize(
        interval_join(views, intervals, "step", ("low", "high"), on=[USER])
    )
    slab_counts = nearby_views.groupBy(USER, _LANGUAGE, SLAB, "needed").agg(
        F.sum("copies").alias("copies")
    )
    return _compute_tiled_distances(
        get_unseen(slab_counts.filter("copies >= needed")), nearby_views, k, SLAB
    )


def _compute_tiled_distances(
    pairs: DataFrame, history: DataFrame, k: int, *group_cols: str
) -> DataFrame:
    """Split long histories into bands, then average the ``k`` smallest distances across all bands."""
    per_band = map_tiles(
        history.filter(col("copies") > 0),
        materialize(pairs.select(USER, *group_cols, ITEM, "point")),
        lambda band, block: nearest_distances(band, block, k),
        DISTANCES_SCHEMA,
        row_key=ITEM,
        by=[USER, *group_cols],
    )
    nearest = top_n_per_group(per_band, [USER, ITEM], ["distance"], k, "_rank")
    return nearest.groupBy(USER, ITEM).agg(avg("distance").alias("distance"))


def _euclidean_distance(a: Column, b: Column, point_schema: StructType) -> Column:
    def squared_difference(name: str) -> Column:
        if isinstance(point_schema[name].dataType, StringType):
            return when(a[name].eqNullSafe(b[name]), 0.0).otherwise(2.0)
        return (a[name] - b[name]) * (a[name] - b[name])

    return sqrt(sum(map(squared_difference, point_schema.names)))
