"""Pairwise item products for long histories, avoiding one row per pair where pairs are dense.

Items are partitioned into blocks, which splits each history into bounded chunks. A pair of blocks forms
a tile. In a sparse tile, the chunks' pairwise products are enumerated directly. A dense tile is instead
accumulated as one matrix in a single task, which returns only the pairs that can qualify for the result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    size,
    sort_array,
    struct,
    when,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.functions.numeric import integer_divide
from viewloom.kernels.kinds import (
    PAIRS_SCHEMA,
    CosineSimilarity,
    find_similar_pairs_in_tile,
)
from viewloom.kernels.products import PRODUCTS_SCHEMA, basket_products
from viewloom.limits import MAX_BLOCK_ITEMS
from viewloom.operators.distributed.joins import among, lookup, anti_join, spread
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.scratch import materialize

_TILE_KEY = ["block", "other_block"]

# A tile is dense if it has at least one product per this many cells.
_CELLS_PER_PRODUCT = 16


class LongHistoryProducts:
    def __init__(self, histories: DataFrame):
        """``histories`` has the user, item and ``weight`` rows of users with long histories."""
        self._size = block_size = MAX_BLOCK_ITEMS.of(histories)
        # Sort items by their smallest user id so that each history spans few blocks.
        numbered = add_global_row_numbers(
            histories.groupBy(ITEM).agg(F.min(USER).alias(USER)), [USER, ITEM], "place"
        ).rows
        item_index = col("place") - 1
        self._places = numbered.select(
            ITEM, integer_divide(item_index, block_size), item_index % block_size
        )
        self._places = self._places.toDF(ITEM, "block", "slot")
        basket = collect_list(struct(ITEM, "weight", "slot")).alias("basket")
        chunks = materialize(
            lookup(histories, self._places, ITEM).groupBy(USER, "block").agg(basket)
        )
        self._meetings = lookup(
            chunks, chunks.toDF(USER, "other_block", "other_basket"), USER, "inner"
        )
        n_products = size("basket") * size("other_basket")
        tile_loads = self._meetings.groupBy(*_TILE_KEY).agg(
            F.sum(n_products).alias("load")
        )
        self._crowded = materialize(
            tile_loads.filter(col("load") * _CELLS_PER_PRODUCT >= block_size**2).drop(
                "load"
            )
        )

    def scattered_products(self) -> DataFrame:
        """Return partial sums of the products in sparse tiles, with the smaller item id as source."""
        is_cross_block = col("block") < col("other_block")
        chunk_pairs = anti_join(
            self._meetings.filter("block <= other_block"), self._crowded, *_TILE_KEY
        )
        baskets = spread(chunk_pairs, USER, *_TILE_KEY).select(
            when(is_cross_block, concat("basket", "other_basket"))
            .otherwise(col("basket"))
            .alias("basket"),
            when(is_cross_block, size("basket")).otherwise(0).alias("split"),
        )

        def compute_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from basket_products(batch)

        return baskets.mapInArrow(compute_products, PRODUCTS_SCHEMA)

    def complete(
        self,
        products: DataFrame,
        items: DataFrame,
        measure: CosineSimilarity,
        **filter_options
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``products`` outside dense tiles, and the qualifying pairs from dense tiles.

        ``products`` has the sums over all other users, with each pair in both directions. ``items``
        has each item's ``summary``.
        """
        tiled = lookup(products, self._places.toDF(SOURCE, "block", "slot"), SOURCE)
        tiled = materialize(
            lookup(
                tiled, self._places.toDF(TARGET, "other_block", "other_slot"), TARGET
            )
        )
        item_list = sort_array(collect_list(struct("slot", ITEM, "summary")))
        blocks = items.join(self._places, ITEM).groupBy("block").agg(item_list)
        tile_sources = lookup(self._crowded, blocks.toDF("block", "sources"), "block")
        tile_inputs = lookup(
            tile_sources, blocks.toDF("other_block", "targets"), "other_block"
        )
        for df in (self._meetings.drop(USER), tiled.drop(SOURCE, TARGET)):
            tile_inputs = tile_inputs.unionByName(
                among(df, self._crowded, *_TILE_KEY), allowMissingColumns=True
            )
        block_size = self._size

        def find_pairs(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from find_similar_pairs_in_tile(
                tile, block_size, measure, **filter_options
            ).to_batches()

        dense_pairs = (
            spread(tile_inputs, *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .applyInArrow(find_pairs, PAIRS_SCHEMA)
        )
        sparse_products = anti_join(tiled, self._crowded, *_TILE_KEY).select(
            *products.columns
        )
        return sparse_products, dense_pairs.filter(col(SOURCE) != col(TARGET))
