"""Score users against a catalogue whose similarities are too large to broadcast.

Users are hash-partitioned into bands with a bounded number of history rows, and items into blocks with
a bounded number of items and incoming links. Each task multiplies one band by one block, using the links
between their items, and returns each user's top items. Computation scales with users times items, but
shuffle volume does not: histories and their top items are shuffled once per block, and links at most
once per band.

A history is split into chunks only if it is larger than a whole band. Each chunk returns a partial
score for every item, so it produces about as many rows as the catalogue has.
"""

import math
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    struct,
)

from viewloom.columns import ITEM, METHOD, SOURCE, TARGET, USER
from viewloom.functions.randomness import random_bucket
from viewloom.kernels.scores import TILE_SCHEMA, rank_tile
from viewloom.limits import MAX_BAND_CELLS, MAX_BLOCK_ITEMS
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.skew import find_heavy_users
from viewloom.operators.distributed.tiles import cogroup_tiles
from viewloom.operators.recommending.similarity import Blend
from viewloom.sources.literals import create_small_df

_LINKS_SCHEMA = f"{SOURCE} string, {TARGET} string, similarity double"
_FACTORS_SCHEMA = f"{ITEM} string, feature_name string, feature_value double"


def compute_tiled_scores(
    histories: DataFrame, items: DataFrame, methods: Mapping[str, Blend], n: int
) -> DataFrame:
    """Return scores for a superset of the top ``n`` unseen ``items`` per method and user.

    ``items`` must have a ``bias`` column. All inputs are read more than once, so they should be materialized.
    """
    components = list(
        dict.fromkeys(component for blend in methods.values() for _, component in blend)
    )
    blend_weights = {
        method: [
            sum(weight for weight, similarity in blend if similarity is component)
            for component in components
        ]
        for method, blend in methods.items()
    }
    links = _union_parts(
        items, [component.links for component in components], _LINKS_SCHEMA
    )
    factors = _union_parts(
        items, [component.factors for component in components], _FACTORS_SCHEMA
    )
    factors = factors.groupBy(ITEM).agg(
        _collect_structs("factors", "part", "feature_name", "feature_value")
    )

    n_items = items.count()
    block_size = MAX_BLOCK_ITEMS.of(items)
    band_size = MAX_BAND_CELLS.of(items)
    n_blocks = math.ceil(
        max(1, n_items / block_size, min(n_items, links.count() / block_size**2))
    )
    n_bands = math.ceil(max(1, histories.count() / band_size))
    heavy_users = (
        find_heavy_users(histories, MAX_BAND_CELLS) if n_items > band_size else None
    )

    grouped_histories = _assign_bands(
        histories, heavy_users, n_bands, band_size
    ).groupBy("_band", ITEM)
    target_block = random_bucket(lit(n_blocks), TARGET).alias("_block")
    grouped_links = links.groupBy(col(SOURCE).alias(ITEM), target_block)
    sources = lookup(
        grouped_histories.agg(_collect_structs("holders", USER, "weight", "share")),
        factors,
        ITEM,
    )
    sources = lookup(
        sources.withColumn("_block", _explode_range(n_blocks)),
        grouped_links.agg(_collect_structs("links", "part", TARGET, "similarity")),
        [ITEM, "_block"],
    )
    targets = (
        items.join(factors, ITEM, "left")
        .withColumn("_block", random_bucket(lit(n_blocks), ITEM))
        .withColumn("_band", _explode_range(n_bands))
    )

    def score_tile(tile_sources: pa.Table, tile_targets: pa.Table) -> pa.Table:
        return rank_tile(tile_sources, tile_targets, blend_weights, n)

    scores = cogroup_tiles(
        sources, targets, ["_band", "_block"], score_tile, TILE_SCHEMA
    )
    if heavy_users is None:
        return scores
    total_scores = scores.groupBy(METHOD, USER, ITEM).agg(F.sum("score").alias("score"))
    return total_scores.filter(col("score") > float("-inf"))


def _assign_bands(
    histories: DataFrame, heavy_users: DataFrame | None, n_bands: int, band_size: int
) -> DataFrame:
    """Add each row's ``_band`` and ``share``: its fraction of a split history, or 0 for an unsplit one."""
    if heavy_users is None:
        return histories.withColumns(
            {"_band": random_bucket(lit(n_bands), USER), "share": lit(0.0)}
        )
    salt = random_bucket(ceil(col("n_items") / band_size), ITEM)
    share = coalesce(1 / col("n_items"), lit(0.0))
    return lookup(histories, heavy_users, USER).withColumns(
        {"_band": random_bucket(lit(n_bands), USER, salt), "share": share}
    )


def _union_parts(
    items: DataFrame, tables: list[DataFrame | None], schema: str
) -> DataFrame:
    """Union the tables that are not None, tagging each with its component index as ``part``."""
    empty_df = create_small_df(items.sparkSession, [], f"{schema}, part int")
    tagged = (
        table.withColumn("part", lit(i))
        for i, table in enumerate(tables)
        if table is not None
    )
    return reduce(
        DataFrame.union, (table.select(*empty_df.columns) for table in tagged), empty_df
    )


def _collect_structs(name: str, *columns: str) -> Column:
    return collect_list(struct(*columns)).alias(name)


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1)))
