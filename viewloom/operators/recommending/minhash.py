"""Approximate co-view nearest neighbours, avoiding quadratic cost on long histories.

Each item is bucketed by its smallest user hashes, which form its bottom-k MinHash sketch. The more users
two items share, the more buckets they collide in. Only each item's top candidates are then verified
against all users. Popular items get larger sketches because they appear in most histories and have many
candidates with nearly equal similarity.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.errors import ParameterError
from viewloom.functions.numeric import total
from viewloom.functions.randomness import DEFAULT_SEED, random_key
from viewloom.kernels.products import PRODUCTS_SCHEMA, basket_products
from viewloom.limits import MAX_TASK_ROWS
from viewloom.operators.distributed.joins import among, lookup, anti_join, spread
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.distributed.skew import find_heavy_users
from viewloom.operators.recommending.hashed_neighbours import (
    compute_recall,
    sample_probe_items,
    rank_neighbours,
)
from viewloom.operators.recommending.interactions import map_baskets
from viewloom.sources.scratch import materialize

# Number of candidates to verify per requested neighbour.
_SHORTLIST_FACTOR = 2

# Cap on sketch growth. Spark applies window group limits of up to 1,000 rows before the shuffle.
_LARGE_SKETCH_SIZE = 1000


class MinHashIndex:
    """MinHash sketches of the items in a materialized table of distinct (user, item) pairs.

    A sketch includes all of an item's users up to ``sketch_size``, then grows with the square root
    of the user count.
    """

    def __init__(
        self, interactions: DataFrame, sketch_size: int = 64, seed: int = DEFAULT_SEED
    ):
        if sketch_size < 1:
            raise ParameterError("sketch_size must be positive")
        self._pairs = interactions.select(USER, ITEM)
        self._sketch_size = sketch_size
        self._seed = seed
        self._sizes = materialize(
            interactions.groupBy(ITEM).agg(count("*").alias("n_users"))
        )
        hashed = interactions.select(ITEM, random_key(USER, seed=seed).alias("bucket"))
        sketches = top_n_per_group(
            hashed, [ITEM], ["bucket"], max(sketch_size, _LARGE_SKETCH_SIZE), "place"
        )
        next_bucket = lead("bucket", default=0).over(
            Window.partitionBy(ITEM).orderBy("bucket")
        )
        sketches = sketches.withColumn("next_bucket", next_bucket).join(
            self._sizes, ITEM
        )
        self._sketches = materialize(
            sketches.filter(col("place") <= self._sketched(col("n_users")))
        )

    def nearest(self, k: int, bucket_items: int = 64) -> DataFrame:
        """Return up to ``k`` ranked targets per source, with exact ``common_users`` and ``similarity``."""
        if not 1 <= k < bucket_items:
            raise ParameterError(
                "a bucket must hold more items than there are neighbours"
            )
        n_larger = greatest("n_source", "n_target")
        sample_rate = self._sketched(n_larger) / n_larger
        estimates = self.collisions(bucket_items).withColumn(
            "similarity", _cosine(col("count") / sample_rate)
        )
        candidates = rank_neighbours(estimates, _SHORTLIST_FACTOR * k)
        candidates = materialize(
            candidates.select(SOURCE, TARGET, "n_source", "n_target")
        )
        return rank_neighbours(self._verified(candidates), k)

    def collisions(self, bucket_items: int) -> DataFrame:
        """Return colliding item pairs with their user counts and collision ``count``.

        In an oversized bucket, such as a shared account's, each item is paired with the ``bucket_items``
        items that have the fewest users. These are the most similar among items that share no other user
        with it. Oversized buckets are also split by each sketch's next hash, and the same rule applies
        to each sub-bucket.
        """
        bucket_sizes = materialize(self._sketches.groupBy("bucket").count())
        size = col("count")
        (n_collisions,) = bucket_sizes.agg(
            total(size * least(size, lit(bucket_items)))
        ).first()
        oversized = among(
            self._sketches,
            materialize(bucket_sizes.filter(size > bucket_items)),
            "bucket",
        )
        matches = self._sketches
        # Join the lists that apply to every row last, so that they are shuffled only once.
        for name, df, bucket_keys in (
            ("more", oversized, ["bucket", "next_bucket"]),
            ("met", matches, ["bucket"]),
        ):
            matches = lookup(
                matches,
                _collect_smallest_items(df, bucket_keys, bucket_items, name),
                bucket_keys,
            )
        matches = matches.withColumn("met", coalesce(array_union("met", "more"), "met"))
        sources = matches.withColumnsRenamed({ITEM: SOURCE, "n_users": "n_source"})
        sources = sources.select(SOURCE, "n_source", f"met.{TARGET}", "met.n_target")
        sources = spread(
            sources,
            SOURCE,
            at_least=math.ceil(n_collisions / MAX_TASK_ROWS.of(sources)),
        )
        pairs = sources.select(
            SOURCE, "n_source", inline(arrays_zip(TARGET, "n_target"))
        )
        return pairs.filter(col(SOURCE) != col(TARGET)).groupBy(*pairs.columns).count()

    def recall(self, neighbours: DataFrame, k: int) -> float:
        """Estimate recall against the exact top ``k`` neighbours of a sample of probe items."""
        probes = sample_probe_items(self._sizes, self._sizes.count(), self._seed).toDF(
            SOURCE, "n_source"
        )
        probe_users = lookup(
            self._pairs.toDF(USER, SOURCE), broadcast(probes), SOURCE, "inner"
        )
        coviews = lookup(self._pairs.toDF(USER, TARGET), probe_users, USER, "inner")
        counts = (
            coviews.filter(col(SOURCE) != col(TARGET))
            .groupBy(SOURCE, "n_source", TARGET)
            .count()
        )
        counts = lookup(counts, self._sizes.toDF(TARGET, "n_target"), TARGET)
        ground_truth = rank_neighbours(
            counts.withColumn("similarity", _cosine(col("count"))), k
        )
        return compute_recall(neighbours, materialize(ground_truth))

    def _sketched(self, n_users: Column) -> Column:
        """Return the sketch size for an item with ``n_users`` users."""
        scaled_size = floor(sqrt(n_users * self._sketch_size))
        return least(
            n_users, scaled_size, lit(max(self._sketch_size, _LARGE_SKETCH_SIZE))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Count each pair's common users exactly, using joins for heavy users and baskets for the rest."""
        heavy_users = find_heavy_users(self._pairs)
        short_histories = (
            self._pairs
            if heavy_users is None
            else anti_join(self._pairs, heavy_users, USER)
        )
        coviews = map_baskets(
            short_histories.withColumn("weight", lit(1.0)),
            basket_products,
            PRODUCTS_SCHEMA,
        )
        coviews = coviews.toDF("first", "second", "product")
        if heavy_users is not None:
            coviews = coviews.union(
                _lookup_common_users(among(self._pairs, heavy_users, USER), candidates)
            )
        counts = coviews.groupBy("first", "second").agg(
            F.sum("product").cast("long").alias("common_users")
        )
        join_keys = {"first": least(SOURCE, TARGET), "second": greatest(SOURCE, TARGET)}
        verified = candidates.withColumns(join_keys).join(counts, list(join_keys))
        similarity = _cosine(col("common_users")).alias("similarity")
        return verified.select(SOURCE, TARGET, "common_users", similarity)


def _lookup_common_users(histories: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate pair and common user, checking only the less popular item's users."""
    is_source_smaller = struct("n_source", SOURCE) < struct("n_target", TARGET)
    distinct_pairs = candidates.select(
        when(is_source_smaller, col(SOURCE)).otherwise(col(TARGET)).alias("smaller"),
        when(is_source_smaller, col(TARGET)).otherwise(col(SOURCE)).alias("larger"),
    ).distinct()
    candidate_users = lookup(
        spread(histories, USER, ITEM).toDF(USER, "smaller"),
        distinct_pairs,
        "smaller",
        "inner",
    )
    coviews = among(candidate_users, histories.toDF(USER, "larger"), USER, "larger")
    return coviews.select(
        least("smaller", "larger"), greatest("smaller", "larger"), lit(1.0)
    )


def _collect_smallest_items(
    sketches: DataFrame, bucket_keys: Sequence[str], n: int, name: str
) -> DataFrame:
    entry = struct(col(ITEM).alias(TARGET), col("n_users").alias("n_target"))
    smallest = top_n_per_group(sketches, bucket_keys, ["n_users", ITEM], n, "place")
    return smallest.groupBy(*bucket_keys).agg(collect_list(entry).alias(name))


def _cosine(common_users: Column) -> Column:
    return common_users / sqrt(col("n_source").cast("double") * col("n_target"))
