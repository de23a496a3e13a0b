"""Collaborative, content-based, hybrid and popularity recommenders built on a shared engagement matrix."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewloom.columns import ITEM, USER
from viewloom.errors import ParameterError
from viewloom.functions.numeric import safe_divide
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import top
from viewloom.operators.preparing.views import compute_watch_weights
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_features import (
    TEXT_COLUMNS,
    build_attribute_features,
    build_cosine_similarity,
    build_text_features,
)
from viewloom.operators.recommending.scoring import Recommender
from viewloom.operators.recommending.similarity import Blend, ItemSimilarity
from viewloom.operators.recommending.unseen import get_first_unseen_items, number_items
from viewloom.sources.scratch import materialize

COLLABORATIVE_WEIGHT = 0.6
CONTENT_WEIGHT = 0.4


class EngagementModel:
    """Item similarities and recommendations based on the fraction of each item that users watched.

    If ``stop_words`` is given and the catalogue has both title and description, item features include text.
    """

    def __init__(
        self,
        views: DataFrame,
        catalogue: DataFrame,
        stop_words: DataFrame | None = None,
    ):
        self.weights = materialize(compute_watch_weights(views, catalogue))
        self._matrix = InteractionMatrix(self.weights, "weight")
        self._catalogue = catalogue
        self._stop_words = stop_words

    @property
    def activity(self) -> DataFrame:
        """Each user's total weight (``activity``) and item count (``n_items``)."""
        aggregations = F.sum("weight").alias("activity"), count("*").alias("n_items")
        return self.weights.groupBy(USER).agg(*aggregations)

    @property
    def popularity(self) -> DataFrame:
        """The number of engaged users per item, as ``popularity``."""
        return self._matrix.items.select(ITEM, col("n_users").alias("popularity"))

    @cached_property
    def collaborative(self) -> ItemSimilarity:
        """Item-item cosine similarity over user weights."""
        return CoViewSimilarity(self._matrix).cosines()

    @cached_property
    def content(self) -> ItemSimilarity:
        """Item-item cosine similarity over content features, scaled using only the model's items."""
        items = self._catalogue.join(self.popularity, ITEM, "semi")
        if self._stop_words is None or not set(TEXT_COLUMNS) <= set(items.columns):
            return build_cosine_similarity(build_attribute_features(items))
        items = materialize(items)
        return build_cosine_similarity(
            build_attribute_features(items).union(
                build_text_features(items, self._stop_words)
            )
        )

    def blend(self, collaborative: float = 0.0, content: float = 0.0) -> Blend:
        """Return a weighted blend of the two similarities. A similarity with zero weight is not computed."""
        if not (collaborative or content):
            raise ParameterError("a blend needs a weight above 0")
        blend = [(collaborative, self.collaborative)] if collaborative else []
        return blend + ([(content, self.content)] if content else [])

    def hybrid(self) -> Blend:
        return self.blend(COLLABORATIVE_WEIGHT, CONTENT_WEIGHT)

    def recommend(
        self, blend: Blend, n: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` unseen items for each user with a history, optionally limited to ``users``."""
        return self._recommender.recommend(self._matrix.of_users(users), blend, n)

    def recommend_each(
        self, methods: Mapping[str, Blend], n: int, users: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`recommend` for several blends in one pass, tagged by ``method_name``."""
        return self._recommender.recommend_each(
            self._matrix.of_users(users), methods, n
        )

    def recommend_with_popularity(
        self, n: int, popularity_weight: float, users: DataFrame | None = None
    ) -> DataFrame:
        """Recommend items by a weighted sum of collaborative score and popularity.

        Scores are normalized by the user's top score, and popularity by the maximum over all items.
        """
        histories = self._matrix.of_users(users)
        blend = self.blend(collaborative=1 - popularity_weight)
        top_scores = self._recommender.recommend(
            histories, self.blend(collaborative=1.0), 1
        )
        # If the top score is 0, all of the user's scores are 0 regardless of the scale factor.
        scale = top_scores.select(
            USER, safe_divide(lit(1.0), "score", default=1).alias("scale")
        )
        scaled = lookup(histories, scale, USER, "inner")
        scaled = scaled.select(
            USER, ITEM, (col("weight") * col("scale")).alias("weight")
        )
        normalized_popularity = (
            col("popularity") / self.popularity.agg(F.max("popularity")).scalar()
        )
        bias = self.popularity.select(
            ITEM, (normalized_popularity * popularity_weight).alias("bias")
        )
        return self._recommender.recommend(materialize(scaled), blend, n, bias)

    def most_popular(self, n: int) -> list[str]:
        """Return the ids of the top ``n`` items in descending order of popularity."""
        top_items = top(self.popularity, [-col("popularity"), ITEM], n, "item_rank")
        return [row[ITEM] for row in top_items.collect()]

    def popular_unseen(self, users: DataFrame, n: int) -> DataFrame:
        """Return the ``n`` most popular unseen items for each user, including users with no history."""
        items = number_items(self.popularity, [-col("popularity"), ITEM])
        unseen_items = get_first_unseen_items(
            users, self._matrix.of_users(users), items, n
        )
        return unseen_items.select(USER, "rec_rank", ITEM, "popularity")

    @cached_property
    def _recommender(self) -> Recommender:
        return Recommender(self._matrix)
