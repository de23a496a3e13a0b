"""Labelled, scored cases for holdout evaluation of an item-based nearest-neighbour model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.functions.numeric import holds
from viewloom.functions.randomness import DEFAULT_SEED, random_key
from viewloom.operators.distributed.joins import among, replicate_rows, lookup
from viewloom.operators.preparing import splits
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.item_knn import find_full_rating_neighbours
from viewloom.operators.recommending.unseen import get_first_unseen_items, sample_unseen
from viewloom.sources.scratch import materialize

# Number of neighbours, excluding the item itself, over which an item's score is averaged.
SCORING_NEIGHBOURS = 9
NEGATIVES_PER_POSITIVE = 4
MIN_LIKED_RATING = 4


class ItemHoldout:
    """Per-user train/test split of views in item order, producing cases with a ``label`` and a ``score``.

    The label is 1 for a held-out item and 0 for a training item the user never viewed. The score is
    the item's mean similarity to those of its neighbours that the user viewed in the training set.
    """

    def __init__(self, views: DataFrame, source: DataFrame | None = None):
        split = col(splits.ITEM_SIDE)
        self.pairs = materialize(
            splits.per_user(views, [splits.ITEM_SIDE], source=source)
            .groupBy(USER, ITEM)
            .agg(
                count_if(split == splits.TRAIN).alias("n_train"),
                count_if(split == splits.TEST).alias("n_test"),
            )
        )
        self.train = InteractionMatrix(self.pairs.filter(col("n_train") > 0))
        held_out = self.pairs.filter(col("n_test") > 0)
        self._tested_users = held_out.groupBy(USER).agg(count("*").alias("n_items"))

    def negatives(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample unseen training items as negatives for each held-out item, numbered by ``draw_no``."""
        sample_sizes = self._tested_users.select(
            USER, (col("n_items") * NEGATIVES_PER_POSITIVE).alias("n_draws")
        )
        return sample_unseen(sample_sizes, self.pairs, self.train.numbered_items, seed)

    def sampled_cases(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return cases for all held-out items and the sampled negatives."""
        cases = self._scored(self.negatives(seed))
        return cases.filter(col("is_asked") | (col("label") == 1)).drop("is_asked")

    def all_cases(self) -> DataFrame:
        """Return one row per case, without negative sampling."""
        items = self.train.numbered_items
        candidates = replicate_rows(
            self._tested_users.select(USER), lit(items.count), "item_no"
        )
        cases = self._scored(lookup(candidates, items.rows, "item_no", "inner"))
        return cases.dropna(subset="label").drop("is_asked")

    def counted_cases(self) -> DataFrame:
        """Aggregate all cases to ``label``, ``score`` and ``copies`` without enumerating unrelated pairs.

        Items that the user has not viewed and that have no viewed neighbour all have label and score 0,
        so they are counted by subtraction.
        """
        items = self.train.numbered_items
        related = lookup(self._scored(), items.rows, ITEM).groupBy("label", "score")
        counts = materialize(
            related.agg(count("*").alias("copies"), count("item_no").alias("known"))
        )
        n_candidates = self._tested_users.agg(count("*")).scalar() * items.count
        unrelated = counts.agg(lit(0), lit(0.0), n_candidates - F.sum("known"))
        cases = counts.drop("known").dropna(subset="label").union(unrelated)
        return cases.filter(col("copies") > 0)

    def _scored(self, extra_pairs: DataFrame | None = None) -> DataFrame:
        """Label and score the test users' viewed items, their related items, and any ``extra_pairs``.

        A training pair expands to every item that has its item as a neighbour, including that item itself.
        Other pairs are not expanded. The label is null for items viewed only in the training set.
        """
        pairs = among(self.pairs, self._tested_users, USER).withColumn(
            "is_asked", lit(False)
        )
        if extra_pairs is not None:
            pairs = pairs.union(
                extra_pairs.select(USER, ITEM, lit(0), lit(0), lit(True))
            )
        pairs = self.train.colocated(pairs)
        is_train = col("n_train") > 0
        # Both sides are skewed: pairs on popular items, neighbourhoods on padding items. Spark can split
        # skewed partitions on both sides only for an inner join.
        neighbourhoods = self._neighbourhoods().withColumnRenamed(TARGET, ITEM)
        expanded = lookup(pairs.filter(is_train), neighbourhoods, ITEM, "inner")
        candidate_item = coalesce(SOURCE, ITEM)
        is_same_item = candidate_item == col(ITEM)
        is_held_out = F.max(is_same_item & (col("n_test") > 0))
        is_seen_in_train = F.max(is_same_item & (col("n_train") > 0))
        return (
            expanded.unionByName(pairs.filter(~is_train), allowMissingColumns=True)
            .groupBy(USER, candidate_item.alias(ITEM))
            .agg(
                when(is_held_out, 1).when(~is_seen_in_train, 0).alias("label"),
                coalesce(avg("similarity"), lit(0.0)).alias("score"),
                F.max("is_asked").alias("is_asked"),
            )
        )

    def _neighbourhoods(self) -> DataFrame:
        """Pair each item with itself and its nearest neighbours, padded with unrelated items in ID order."""
        k = SCORING_NEIGHBOURS
        items = self.train.numbered_items
        nearest = (
            CoViewSimilarity(self.train).nearest(k).select(SOURCE, TARGET, "similarity")
        )
        related = materialize(nearest.union(items.rows.select(ITEM, ITEM, lit(1.0))))
        pad_counts = related.groupBy(col(SOURCE).alias(USER)).agg(
            (k + 1 - count("*")).alias("gap")
        )
        pad_counts = pad_counts.filter(col("gap") > 0)
        if pad_counts.isEmpty():
            return related
        existing = among(related.toDF(USER, ITEM, "similarity"), pad_counts, USER)
        padding = get_first_unseen_items(pad_counts, existing, items, k).join(
            pad_counts, USER
        )
        padding = padding.filter(col("rec_rank") <= col("gap"))
        return materialize(related.union(padding.select(USER, ITEM, lit(0.0))))


def build_rating_cases(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build cases from ratings split by ``side``, using the neighbours of one random training item per user.

    A neighbour's score is its similarity, and its label indicates whether the user liked it in the test
    set. Every user with a liked test item and a training item gets a full neighbourhood of cases.
    """
    train = ratings.filter(col("side") == splits.TRAIN)
    liked = ratings.filter(
        (col("side") == splits.TEST) & (col("rating") >= MIN_LIKED_RATING)
    )
    # The split ordered pairs using the same seed, so hash the keys in reverse order to decorrelate the sample.
    sampled_item = min_by(ITEM, struct(random_key(ITEM, USER, seed=seed), ITEM)).alias(
        SOURCE
    )
    sources = (
        among(train, liked.select(USER).distinct(), USER)
        .groupBy(USER)
        .agg(sampled_item)
    )
    neighbours = find_full_rating_neighbours(train).withColumnRenamed(TARGET, ITEM)
    cases = lookup(sources, neighbours, SOURCE, "inner").join(
        liked, [USER, ITEM], "left"
    )
    label = holds(col("rating") >= MIN_LIKED_RATING).cast("int")
    return cases.select(
        USER, SOURCE, ITEM, label.alias("label"), col("similarity").alias("score")
    )
