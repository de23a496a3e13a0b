"""Item-based recommendations from any neighbour table, each explained by the top contributing watched item."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.errors import ParameterError
from viewloom.functions.numeric import compared
from viewloom.functions.randomness import random_bucket
from viewloom.kernels.votes import VOTE_RANKED_SCHEMA, VOTES_AT_ONCE, rank_by_votes
from viewloom.limits import MAX_FOLLOWED_LINKS
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.operators.distributed.tiles import cogroup_tiles

# Target number of votes per band. Larger bands let more users share each shuffled neighbour list.
_BAND_VOTES = 2**23


def recommend_with_explanations(
    histories: DataFrame, neighbours: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen items per user, given a materialized table of distinct user-item pairs.

    ``neighbours`` has one row per source and target. Each watched item votes for its targets, weighted by
    ``similarity``. ``score`` is the sum of an item's votes, ``n_votes`` is their count, and ``because_id``
    is the watched item with the highest vote.

    Users are hash-partitioned into bands of bounded size. An item's neighbour list is shuffled once to each
    band containing one of its viewers, and only then expanded into votes. Histories or neighbour lists too
    large for a band are aggregated across tasks instead.
    """
    if n < 1:
        raise ParameterError("a list needs at least one item")
    (max_degree,) = neighbours.groupBy(SOURCE).count().agg(F.max("count")).first()
    if not max_degree or max_degree > MAX_FOLLOWED_LINKS.of(neighbours):
        return _recommend_by_shuffle(histories, neighbours, n)
    regular, skewed = split_hot_groups(histories, [USER])
    n_votes = histories.count() * max_degree
    n_cores = histories.sparkSession.sparkContext.defaultParallelism
    n_bands = max(
        1, math.ceil(n_votes / _BAND_VOTES), min(n_cores, n_votes // VOTES_AT_ONCE)
    )
    recs = _recommend_by_band(regular, neighbours, n, n_bands)
    return (
        recs
        if skewed is None
        else recs.unionByName(_recommend_by_shuffle(skewed, neighbours, n))
    )


def _recommend_by_band(
    histories: DataFrame, neighbours: DataFrame, n: int, n_bands: int
) -> DataFrame:
    interactions = histories.select(
        random_bucket(lit(n_bands), USER).alias("band"), USER, ITEM
    )
    edge = struct(col("similarity").cast("double"), col(TARGET).cast("string"))
    edges = sort_array(collect_list(edge)).cast(
        "array<struct<similarity: double, target: string>>"
    )
    neighbour_lists = neighbours.groupBy(col(SOURCE).cast("string").alias(SOURCE)).agg(
        edges["target"].alias("targets"), edges["similarity"].alias("similarities")
    )
    # Both sides are aggregated by item, so they are co-partitioned and the join needs no extra shuffle.
    item_bands = interactions.groupBy(col(ITEM).alias(SOURCE)).agg(
        collect_set("band").alias("band")
    )
    band_neighbours = item_bands.join(neighbour_lists, SOURCE).withColumn(
        "band", explode("band")
    )
    return cogroup_tiles(
        interactions,
        band_neighbours,
        ["band"],
        lambda a, b: rank_by_votes(a, b, n),
        VOTE_RANKED_SCHEMA,
        n_bands,
    )


def _recommend_by_shuffle(
    histories: DataFrame, neighbours: DataFrame, n: int
) -> DataFrame:
    """Shuffle votes by user and item, so shared accounts and long neighbour lists do not cause skew."""
    candidates = lookup(
        histories.select(USER, col(ITEM).alias(SOURCE)), neighbours, SOURCE, "inner"
    )
    vote = struct(-compared("similarity"), SOURCE).alias("vote")
    votes = candidates.select(USER, col(TARGET).alias(ITEM), "similarity", vote)
    # Add watched items as rows with a null vote, so they can be filtered out without an anti join.
    votes_and_seen = votes.unionByName(
        histories.select(USER, ITEM), allowMissingColumns=True
    )
    scored = votes_and_seen.groupBy(USER, ITEM).agg(
        F.sum("similarity").alias("score"),
        count("vote").alias("n_votes"),
        F.min("vote")[SOURCE].alias("because_id"),
        bool_or(col("vote").isNull()).alias("is_seen"),
    )
    recs = top_n_per_group(
        scored.filter(~col("is_seen")),
        [USER],
        [-compared("score"), ITEM],
        n,
        "rec_rank",
    )
    return recs.select(USER, "rec_rank", ITEM, "score", "n_votes", "because_id")
