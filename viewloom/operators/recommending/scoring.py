"""Score and rank unseen items by their similarity to each user's history.

A user's score for an item is the sum, over the items in their history, of weight times similarity.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewloom.columns import ITEM, METHOD, SOURCE, TARGET, USER
from viewloom.errors import ParameterError
from viewloom.functions.numeric import compared
from viewloom.kernels.arrays import dense, to_numpy_array, lookup_indices
from viewloom.kernels.ranking import RANKED_SCHEMA, rank_baskets
from viewloom.limits import MAX_FOLLOWED_LINKS
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.recommending.interactions import InteractionMatrix, map_baskets
from viewloom.operators.recommending.similarity import Blend, ItemSimilarity
from viewloom.operators.recommending.tiled_scores import compute_tiled_scores
from viewloom.operators.recommending.unseen import get_first_unseen_items


class Recommender:
    """Ranks all items of an interaction matrix, with no score threshold, for any of its users.

    If the items fit in one block, their similarities are broadcast. Otherwise, short neighbour lists
    are scored with a join, and all other similarities with tiled matrix multiplication.
    """

    def __init__(self, matrix: InteractionMatrix):
        self._matrix = matrix
        self._items = matrix.items.select(ITEM)
        self._block = matrix.item_block
        self._fetched: dict[ItemSimilarity, np.ndarray] = {}
        self._stored: dict[ItemSimilarity, ItemSimilarity] = {}

    def recommend(
        self, histories: DataFrame, blend: Blend, n: int, bias: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``n`` unseen items, with ``rec_rank`` and ``score``.

        ``histories`` has distinct (user, candidate item) pairs with a positive ``weight``. ``bias``
        optionally provides a per-item ``bias`` that is added to every user's score.
        """
        return self.recommend_each(histories, {"": blend}, n, bias).drop(METHOD)

    def recommend_each(
        self,
        histories: DataFrame,
        methods: Mapping[str, Blend],
        n: int,
        bias: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`recommend` for several blends at once, tagged by ``method_name``."""
        if n < 1:
            raise ParameterError("a list needs at least one slot")
        if any(weight < 0 for blend in methods.values() for weight, _ in blend):
            raise ParameterError("blend weights must not be negative")
        if self._block is not None:
            return self._by_broadcast(histories, methods, n, bias)
        methods = {method: self._store(blend) for method, blend in methods.items()}
        if bias is None and len(methods) == 1:
            ((method, blend),) = methods.items()
            if len(blend) == 1 and _has_bounded_fanout(blend[0][1]):
                return self._by_join(histories, *blend[0], n).withColumn(
                    METHOD, lit(method)
                )
        items = self._items.withColumn("bias", lit(0.0))
        if bias is not None:
            items = self._items.join(bias, ITEM, "left").fillna({"bias": 0.0})
        return select_top_scores(
            compute_tiled_scores(histories, items, methods, n), n, per=[METHOD]
        )

    def _store(self, blend: Blend) -> Blend:
        for _, component in blend:
            if component not in self._stored:
                self._stored[component] = component.stored()
        return [(weight, self._stored[component]) for weight, component in blend]

    def _by_broadcast(
        self,
        histories: DataFrame,
        methods: Mapping[str, Blend],
        n: int,
        bias: DataFrame | None,
    ) -> DataFrame:
        self._fetch([component for blend in methods.values() for _, component in blend])
        similarities = {
            method: sum(
                weight * self._fetched[component] for weight, component in blend
            )
            for method, blend in methods.items()
        }
        bias_vector = np.zeros(len(self._block))
        if bias is not None:
            bias_table = bias.join(self._items, ITEM, "semi").toArrow()
            bias_vector[lookup_indices(bias_table[ITEM], self._block)] = to_numpy_array(
                bias_table["bias"]
            )
        model = histories.sparkSession.sparkContext.broadcast(
            (self._block, similarities, bias_vector)
        )
        schema = f"{RANKED_SCHEMA}, {METHOD} string"
        interactions = histories.select(USER, ITEM, "weight")
        return map_baskets(
            interactions, lambda baskets: rank_baskets(baskets, *model.value, n), schema
        )

    def _fetch(self, similarities: list[ItemSimilarity]) -> None:
        """Collect the block's similarities in a single Spark query and cache them as square arrays."""
        item_ids, n_items = self._block, len(self._block)
        uncached = [
            component
            for component in dict.fromkeys(similarities)
            if component not in self._fetched
        ]
        if not uncached:
            return
        tables = (
            component.cells().withColumn("part", lit(i))
            for i, component in enumerate(uncached)
        )
        cells = reduce(DataFrame.union, tables).toArrow()

        def build_matrix(component_index: int, is_link: bool) -> np.ndarray:
            entries = cells.filter(
                (pc.field("part") == component_index) & (pc.field("is_link") == is_link)
            )
            columns = item_ids if is_link else entries["column"].unique()
            indices = lookup_indices(entries[ITEM], item_ids), lookup_indices(
                entries["column"], columns
            )
            return dense(*indices, entries["value"], (n_items, len(columns)))

        for component_index, component in enumerate(uncached):
            factors = build_matrix(component_index, is_link=False)
            self._fetched[component] = (
                build_matrix(component_index, is_link=True) + factors @ factors.T
            )

    def _by_join(
        self, histories: DataFrame, weight: float, similarity: ItemSimilarity, n: int
    ) -> DataFrame:
        sources = self._matrix.colocated(histories).withColumnRenamed(ITEM, SOURCE)
        grouped = lookup(sources, similarity.links, SOURCE, "inner").groupBy(
            USER, col(TARGET).alias(ITEM)
        )
        link_scores = grouped.agg(
            (weight * F.sum(col("weight") * col("similarity"))).alias("score")
        )
        # Items without a link all score 0, so only the first n by id can rank in the top n.
        fallback = get_first_unseen_items(
            histories.select(USER).distinct(), histories, self._matrix.numbered_items, n
        )
        scores = link_scores.join(histories, [USER, ITEM], "anti").union(
            fallback.select(USER, ITEM, lit(0.0))
        )
        return select_top_scores(
            scores.groupBy(USER, ITEM).agg(F.sum("score").alias("score")), n
        )


def select_top_scores(
    scores: DataFrame, n: int, per: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Return each user's top ``n`` items by rounded or raw ``score``, breaking ties by ascending item id."""
    score = compared("score") if rounded else col("score")
    top_scores = top_n_per_group(scores, [USER, *per], [-score, ITEM], n, "rec_rank")
    return top_scores.select(USER, "rec_rank", ITEM, "score", *per)


def _has_bounded_fanout(similarity: ItemSimilarity) -> bool:
    """Return whether the similarity has only links, with a join fan-out within ``MAX_FOLLOWED_LINKS``."""
    if similarity.factors is not None:
        return False
    degrees = similarity.links.groupBy(SOURCE).count()
    return degrees.filter(col("count") > MAX_FOLLOWED_LINKS.of(degrees)).isEmpty()
