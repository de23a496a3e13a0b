"""Tests for the distributed operators that prevent a hot key from creating one oversized task."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from viewloom.operators.distributed.joins import replicate_rows, lookup
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    with_group_row_numbers,
    top,
)
from viewloom.operators.distributed.quantiles import exact_quantiles
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.operators.distributed.tiles import map_tiles
from viewloom.sources.literals import create_small_df


def skewed(spark, n_rows):
    """Return a DataFrame with a third of its rows on key 0 and the rest spread over 1,000 keys."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(0, n_rows, 1, 8).withColumn("key", key)


def test_lookup_allows_aqe_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = skewed(spark, 30_000)
    counts_df = df.groupBy("key").count()
    result = (
        lookup(df, counts_df, "key").groupBy("key").agg(F.max(col("id") + col("count")))
    )
    assert dict(result.collect())[0] == 29_997 + 10_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_split_hot_groups_isolates_hot_key_and_preserves_rows(spark):
    regular_df, hot_df = split_hot_groups(skewed(spark, 900_000), ["key"])
    assert dict(hot_df.groupBy("key").count().collect()) == {0: 300_000}
    assert regular_df.count() == 600_000
    assert split_hot_groups(skewed(spark, 30_000), ["key"])[1] is None


def test_row_numbers_and_running_totals_continue_across_partitions(spark, either_route):
    values = random.Random(1).sample(range(10_000), 500)
    df = create_small_df(spark, zip(values), "value long")
    ordered = add_global_row_numbers(df, [-col("value")], "place", {"so_far": "value"})
    values.sort(reverse=True)
    assert (ordered.count, ordered.totals) == (500, {"so_far": sum(values)})
    actual = ordered.rows.select("place", "value", "so_far").collect()
    assert sorted(actual) == list(zip(range(1, 501), values, np.cumsum(values)))


def test_group_row_numbers_handle_hot_regular_and_null_keys(spark, either_route):
    sizes = {"hot": 100, "also hot": 30, "small": 3, None: 40}
    rows = [(key, value) for key, size in sizes.items() for value in range(size)]
    df = create_small_df(spark, rows * 2, "key string, value long")
    orderings = {"up": ["value"], "down": [-col("value")]}
    actual = with_group_row_numbers(df, ["key"], orderings, distinct=True).collect()
    assert len(actual) == len(rows)
    for row in actual:
        size = sizes[row["key"]]
        assert (row["up"], row["down"], row["group_size"]) == (
            row.value + 1,
            size - row.value,
            size,
        )


def test_quantiles_match_numpy(spark, either_route):
    rng = random.Random(2)
    sizes = {"hot": 300, "small": 4, "single": 1}
    rows = [
        (k, rng.randrange(90), rng.randint(1, 4))
        for k in sizes
        for _ in range(sizes[k])
    ]
    df = create_small_df(
        spark, [*rows, ("hot", None, 9)], "key string, value long, copies long"
    )
    fractions = {"least": 0, "third": 1 / 3, "median": 0.5, "greatest": 1}
    actual = exact_quantiles(df, ["key"], "value", fractions, "copies").collect()
    assert len(actual) == len(sizes)
    for key, *quantiles in actual:
        values = [value for k, value, weight in rows if k == key for _ in range(weight)]
        assert quantiles == pytest.approx(np.quantile(values, list(fractions.values())))


def test_tiles_are_bounded_and_pair_each_row_with_each_item_once(spark, tight_limits):
    rows = spark.range(300).select("id", (col("id") < 290).alias("is_hot"))
    items = spark.range(100).select(
        col("id").alias("content_id"), (col("id") < 95).alias("is_hot")
    )

    def get_tile_shape(row_batch, item_batch):
        return row_batch.from_pydict(
            {"n_rows": [len(row_batch)], "n_items": [len(item_batch)]}
        )

    tiles = map_tiles(
        rows, items, get_tile_shape, "n_rows long, n_items long", "id", ["is_hot"]
    ).collect()
    assert sum(n_rows * n_items for n_rows, n_items in tiles) == 290 * 95 + 10 * 5
    assert max(max(tile) for tile in tiles) <= 32


def test_replicate_rows_numbers_copies_across_multiple_strides(spark):
    counts_df = create_small_df(spark, [(0,), (1,), (10_000,)], "n int")
    copies = replicate_rows(counts_df, col("n"), "copy_no").groupBy("n")
    actual = copies.agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    ).collect()
    assert sorted(actual) == [(1,) * 4, (10_000,) * 4]


def test_top_ranks_all_rows_when_fewer_than_limit(spark):
    assert top(spark.range(2), [-col("id")], 5, "place").collect() == [(1, 1), (0, 2)]
