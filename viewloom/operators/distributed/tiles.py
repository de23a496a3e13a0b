"""All-pairs comparison of rows and items in bounded tiles, without materializing the cross join."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from viewloom.columns import ITEM
from viewloom.functions.randomness import random_bucket
from viewloom.limits import MAX_BAND_ROWS, MAX_BLOCK_ITEMS
from viewloom.operators.distributed.joins import lookup, spread, with_scalar_columns


def map_tiles(
    rows: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    row_key: str,
    by: Sequence[str] = (),
    seen: DataFrame | None = None,
    min_tile_size: int = 1,
) -> DataFrame:
    """Apply ``compare(rows, items)`` per tile, covering each row-item pair in a ``by`` group exactly once.

    Each group's rows are hashed into bands and its items into blocks. Their number scales with the
    group size, so a hot group is split into many normal-sized tiles. Both inputs are read twice.

    ``seen`` optionally holds ``row_key`` and item pairs, with their ``by`` columns. If given, each row
    gets a ``seen`` array column with its items in the current tile. If ``compare`` bounds its own array
    sizes, ``min_tile_size`` can raise the per-tile row and item limits to at least that value.
    """
    tagged = rows.select(*by, lit(True).alias("is_row")).union(
        items.select(*by, lit(False))
    )
    band_size, block_size = (
        max(limit.of(rows), min_tile_size) for limit in (MAX_BAND_ROWS, MAX_BLOCK_ITEMS)
    )
    grid = tagged.groupBy(*by).agg(
        ceil(count_if("is_row") / band_size).alias("_bands"),
        ceil(count_if(~col("is_row")) / block_size).alias("_blocks"),
    )
    n_bands = col("_bands")
    n_blocks = col("_blocks")
    band_id = random_bucket(n_bands, row_key)
    block_id = random_bucket(n_blocks, ITEM)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(when(n_buckets > 0, sequence(lit(0), n_buckets - 1)))

    def assign_tiles(df: DataFrame, **tile_exprs: Column) -> DataFrame:
        df = lookup(df, grid, by, "inner") if by else with_scalar_columns(df, grid)
        for name, expr in tile_exprs.items():
            df = df.withColumn(name, expr)
        return df.drop("_bands", "_blocks")

    tiled_rows = assign_tiles(rows, _band=band_id, _block=explode_buckets(n_blocks))
    tiled_items = assign_tiles(items, _block=block_id, _band=explode_buckets(n_bands))
    if seen is not None:
        join_keys = [row_key, *by, "_block"]
        seen_items = (
            assign_tiles(seen, _block=block_id)
            .groupBy(*join_keys)
            .agg(collect_list(ITEM).alias("seen"))
        )
        tiled_rows = tiled_rows.join(seen_items, join_keys, "left")
    return cogroup_tiles(
        tiled_rows, tiled_items, [*by, "_band", "_block"], compare, schema
    )


def cogroup_tiles(
    rows: DataFrame,
    items: DataFrame,
    tile_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_tiles: int = 1,
) -> DataFrame:
    """Cogroup by ``tile_keys`` and apply ``compare(rows, items)``. The keys must bound group size on both sides.

    At least ``n_tiles`` partitions are used, so that no task has to sort more than a few tiles.
    """
    left, right = (
        spread(df.toDF(*df.columns), *tile_keys, at_least=n_tiles)
        for df in (rows, items)
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(compare, schema)
    )
