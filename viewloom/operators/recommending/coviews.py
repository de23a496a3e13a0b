"""Item-item co-view similarity, computed as the sparse product of a matrix with its transpose.

A typical user's items form a basket of bounded size. Pairwise products are pre-aggregated within each
task, so only partial sums are shuffled. A shared account that has watched much of the catalogue would
generate nearly every item pair, so the heaviest users are factored out instead of expanded into pairs.
Each item stores those users' weights as a short vector, and items with identical vectors and summary
statistics are compared once, as a group (``kind``). Groups are compared in tiles, which return only
candidate pairs. Any remaining heavy users are aggregated in separate tiles. No user is sampled or dropped.
"""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.functions.numeric import SCORE_SCALE, compared, safe_divide, sparse_dot
from viewloom.kernels.kinds import PAIRS_SCHEMA, CosineSimilarity, find_similar_pairs
from viewloom.kernels.products import PRODUCTS_SCHEMA, basket_products
from viewloom.limits import MAX_FACTORED_USERS
from viewloom.operators.distributed.joins import among, lookup, anti_join, spread
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.distributed.skew import salt_long_histories
from viewloom.operators.distributed.tiles import map_tiles
from viewloom.operators.recommending.interactions import InteractionMatrix, map_baskets
from viewloom.operators.recommending.long_histories import LongHistoryProducts
from viewloom.operators.recommending.similarity import ItemSimilarity
from viewloom.sources.scratch import materialize


def compute_similarity(
    metric: CosineSimilarity, product: Column, source: Column, target: Column
) -> Column:
    """Compute the similarity of two items from their inner product and summary statistics."""
    numerator, squared_denominator = metric.terms(product, source, target)
    return safe_divide(
        numerator, sqrt(greatest(squared_denominator, lit(0.0))), default=0
    )


class CoViewSimilarity:
    """Compute item-item similarities from an interaction matrix.

    Pairs are returned with ``source_id``, ``target_id``, ``similarity`` and their inner ``product``,
    which equals the number of shared users when all weights are 1.
    """

    def __init__(self, matrix: InteractionMatrix):
        entries = matrix.cells
        items = matrix.items.drop("n_users", "peak")
        heavy_users = matrix.long_users
        self._factored = _select_users_to_factor(matrix)
        if self._factored:
            items = materialize(_with_factored_weights(items, entries, self._factored))
            is_unfactored = ~col(USER).isin(self._factored)
            entries = entries.filter(is_unfactored)
            heavy_users = heavy_users.filter(is_unfactored)
            heavy_users = None if heavy_users.isEmpty() else heavy_users
        else:
            null_weights = lit(None).cast(
                f"array<struct<{USER} string, weight double>>"
            )
            items = items.withColumn("factored", null_weights)
        self._items = items.select(
            ITEM, struct(*items.drop(ITEM).columns).alias("summary")
        )
        self._matrix = matrix
        self._cells = entries
        self._long_users = heavy_users

    def nearest(
        self, k: int, metric: CosineSimilarity = CosineSimilarity()
    ) -> DataFrame:
        """Return each item's ``k`` nearest neighbors among items it shares a user with, with ``neighbor_rank``."""
        sort_keys = [-compared("similarity"), TARGET]
        if self._long_users is None:
            pairs = _symmetrize_pairs(
                self._measured(_compute_inner_products(self._cells, None), metric)
            )
        else:
            pairs = self._with_long_histories(self._cells, metric, k=k + 1)
        if self._factored:
            # Ties within a group are broken by smallest id. Keep k + 1 candidates, because they
            # may include the source item itself.
            candidates = top_n_per_group(
                self._members, ["kind"], [ITEM], k + 1, "_rank"
            )
            candidates = materialize(
                lookup(candidates, self._kinds.withColumnRenamed(ITEM, "kind"), "kind")
            )
            group_item_pairs = _compute_tiled_pairs(
                self._kinds, candidates, metric, k=k + 1
            )
            top_pairs = top_n_per_group(
                group_item_pairs, [SOURCE], sort_keys, k + 1, "_rank"
            ).drop("_rank")
            pairs = _merge_pairs(
                pairs, _expand_group_members(top_pairs, SOURCE, self._members)
            )
        return top_n_per_group(pairs, [SOURCE], sort_keys, k, "neighbor_rank")

    def at_least(self, threshold: float) -> DataFrame:
        """Return all pairs with cosine similarity at or above a positive threshold, with the smaller id as source.

        Two lossless filters prune pairs before any shuffle. First, an inner product is at most one item's
        total weight times the other's maximum weight, which rules out items of very different sizes.
        Second, the factored users' contribution is bounded by their share of the item's L2 norm.
        """
        min_cosine = threshold - 1 / SCORE_SCALE
        norm = sqrt("squares")
        bounds = (col("total") / norm).alias("reach"), (
            min_cosine * norm / col("peak")
        ).alias("need")
        entries = lookup(self._cells, self._matrix.items.select(ITEM, *bounds), ITEM)
        if self._long_users is None:
            pairs = self._measured(
                _compute_inner_products(entries, None), CosineSimilarity()
            )
        else:
            pairs = self._with_long_histories(
                entries, CosineSimilarity(), threshold=threshold
            )
        pairs = pairs.filter(
            (compared("similarity") >= threshold) & (col(SOURCE) < col(TARGET))
        )
        if not self._factored:
            return pairs
        vector = map_from_entries("summary.factored")
        groups = self._kinds.filter(
            sqrt(sparse_dot(vector, vector) / col("summary.squares")) >= min_cosine
        )
        group_pairs = _compute_tiled_pairs(
            groups, groups, CosineSimilarity(), threshold=threshold
        )
        item_group_pairs = spread(
            _expand_group_members(group_pairs, SOURCE, self._members), SOURCE, TARGET
        )
        item_pairs = _expand_group_members(item_group_pairs, TARGET, self._members)
        return _merge_pairs(pairs, item_pairs.filter(col(SOURCE) < col(TARGET)))

    def cosines(self) -> ItemSimilarity:
        """Return the cosine similarity of every pair of distinct items."""
        pairs = self._with_summaries(
            _compute_inner_products(self._cells, self._long_users)
        )
        cosine = compute_similarity(
            CosineSimilarity(), col("product"), col("source"), col("target")
        )
        similarities = _symmetrize_pairs(
            pairs.select(SOURCE, TARGET, cosine.alias("similarity"))
        )
        if not self._factored:
            return ItemSimilarity(similarities)
        factors = _explode_factored_weights(self._items).select(
            ITEM,
            col(USER).alias("feature_name"),
            (col("weight") / sqrt("summary.squares")).alias("feature_value"),
        )
        return ItemSimilarity(similarities, factors)

    @cached_property
    def _kinds(self) -> DataFrame:
        """The factored users' items grouped by summary, with the smallest item id as the group id."""
        factored_items = self._items.filter(col("summary.factored").isNotNull())
        return materialize(
            factored_items.groupBy("summary").agg(F.min(ITEM).alias(ITEM))
        )

    @cached_property
    def _members(self) -> DataFrame:
        groups = self._kinds.withColumnRenamed(ITEM, "kind")
        return materialize(
            lookup(self._items, groups, "summary", "inner").select("kind", ITEM)
        )

    def _with_long_histories(
        self, entries: DataFrame, metric: CosineSimilarity, **criteria
    ) -> DataFrame:
        """Score a superset of the pairs that meet ``criteria`` and share an unfactored user, in both directions."""
        heavy_products = LongHistoryProducts(among(entries, self._long_users, USER))
        products = map_baskets(
            anti_join(entries, self._long_users, USER), basket_products, PRODUCTS_SCHEMA
        )
        products = _sum_products(products.union(heavy_products.scattered_products()))
        unscored, scored = heavy_products.complete(
            _symmetrize_pairs(products), self._items, metric, **criteria
        )
        return self._measured(unscored, metric).unionByName(scored)

    def _with_summaries(self, pairs: DataFrame) -> DataFrame:
        pairs = lookup(pairs, self._items.toDF(SOURCE, "source"), SOURCE, "inner")
        return lookup(pairs, self._items.toDF(TARGET, "target"), TARGET, "inner")

    def _measured(self, pairs: DataFrame, metric: CosineSimilarity) -> DataFrame:
        source = col("source")
        target = col("target")
        product = col("product")
        if self._factored:
            vectors = (
                map_from_entries(summary["factored"]) for summary in (source, target)
            )
            product = product + sparse_dot(*vectors)
        similarity = compute_similarity(metric, product, source, target).alias(
            "similarity"
        )
        return self._with_summaries(pairs).select(
            SOURCE, TARGET, product.alias("product"), similarity
        )


def _select_users_to_factor(matrix: InteractionMatrix) -> list[str]:
    """Return the heaviest users whose pairwise products alone would outnumber the matrix entries."""
    if matrix.long_users is None:
        return []
    n_entries = matrix.items.agg(F.sum("n_users")).scalar()
    candidates = matrix.long_users.filter(col("n_items") > sqrt(n_entries)).orderBy(
        desc("n_items"), USER
    )
    return [row[USER] for row in candidates.take(MAX_FACTORED_USERS.of(candidates))]


def _with_factored_weights(
    items: DataFrame, entries: DataFrame, users: list[str]
) -> DataFrame:
    """Add ``factored``, each item's (user, weight) array for a small list of ``users``; null if it has none."""
    weights_agg = sort_array(collect_list(struct(USER, "weight"))).alias("factored")
    return items.join(
        entries.filter(col(USER).isin(users)).groupBy(ITEM).agg(weights_agg),
        ITEM,
        "left",
    )


def _explode_factored_weights(items: DataFrame) -> DataFrame:
    """Explode the factored users' weights back into one row per item and user."""
    return items.select(ITEM, "summary", inline("summary.factored"))


def _compute_tiled_pairs(
    sources: DataFrame, targets: DataFrame, metric: CosineSimilarity, **criteria
) -> DataFrame:
    """Return item pairs that share a factored user and meet ``criteria``, ignoring any other shared users."""

    def score_tile(source_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return find_similar_pairs(source_block, target_block, metric, **criteria)

    return map_tiles(sources, targets, score_tile, PAIRS_SCHEMA, row_key=ITEM)


def _compute_inner_products(
    entries: DataFrame, heavy_users: DataFrame | None
) -> DataFrame:
    """Compute inner products for item pairs that share a user, with the smaller id as source."""
    if heavy_users is None:
        products = map_baskets(entries, basket_products, PRODUCTS_SCHEMA)
    else:
        products = map_baskets(
            anti_join(entries, heavy_users, USER), basket_products, PRODUCTS_SCHEMA
        )
        products = products.union(
            _compute_chunked_products(among(entries, heavy_users, USER), heavy_users)
        )
    return _sum_products(products)


def _sum_products(products: DataFrame) -> DataFrame:
    return products.groupBy(SOURCE, TARGET).agg(F.sum("product").alias("product"))


def _compute_chunked_products(entries: DataFrame, heavy_users: DataFrame) -> DataFrame:
    """Salt heavy users' histories into baskets, then compute products separately for each basket and basket pair."""
    basket = collect_list(struct(*entries.drop(USER).columns)).alias("basket")
    baskets = (
        salt_long_histories(entries, heavy_users).groupBy(USER, "piece").agg(basket)
    )
    basket_pairs = lookup(
        baskets, baskets.toDF(USER, "other_piece", "other_basket"), USER, "inner"
    )
    is_cross_basket = col("piece") < col("other_piece")
    work_units = spread(
        basket_pairs.filter("piece <= other_piece"), USER, "piece", "other_piece"
    ).select(
        when(is_cross_basket, concat("basket", "other_basket"))
        .otherwise(col("basket"))
        .alias("basket"),
        when(is_cross_basket, size("basket")).otherwise(0).alias("split"),
    )

    def compute_batch_products(batches):
        for batch in batches:
            yield from basket_products(batch)

    return work_units.mapInArrow(compute_batch_products, PRODUCTS_SCHEMA)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col(TARGET).alias(SOURCE), col(SOURCE).alias(TARGET))
    both_directions = inline(array(struct(SOURCE, TARGET), swapped))
    return pairs.select(both_directions, *pairs.drop(SOURCE, TARGET).columns)


def _expand_group_members(
    pairs: DataFrame, id_col: str, members: DataFrame
) -> DataFrame:
    """Expand the group id in ``id_col`` of each pair into one row per member item."""
    items = members.select("kind", col(ITEM).alias(id_col))
    return lookup(pairs.withColumnRenamed(id_col, "kind"), items, "kind", "inner").drop(
        "kind"
    )


def _merge_pairs(fully_scored: DataFrame, factored_only: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, keeping the maximum scores, which are those that include all users."""
    pairs = fully_scored.unionByName(factored_only.filter(col(SOURCE) != col(TARGET)))
    return pairs.groupBy(SOURCE, TARGET).agg(
        F.max("product").alias("product"), F.max("similarity").alias("similarity")
    )
