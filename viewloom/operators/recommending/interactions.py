"""Sparse user-item interaction matrix used to compute similarities and recommendations."""

from collections.abc import Callable, Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewloom.columns import ITEM, USER
from viewloom.kernels.arrays import to_contiguous_array
from viewloom.kernels.baskets import group_into_baskets
from viewloom.limits import MAX_BASKET_ITEMS, MAX_BLOCK_ITEMS
from viewloom.operators.distributed.joins import among, in_tasks, spread
from viewloom.operators.distributed.ordering import NumberedRows
from viewloom.operators.distributed.skew import salt_long_histories, find_heavy_users
from viewloom.operators.recommending.unseen import number_items
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize


class InteractionMatrix:
    """Distinct user-item pairs with a positive ``weight`` (``cells``), and their summary statistics.

    The cells are read several times, so they should come from a materialized table. Statistics are
    computed lazily and cached.
    """

    def __init__(self, pairs: DataFrame, weight: str | None = None):
        """``weight`` is the name of the weight column. If omitted, every pair has weight 1."""
        value = col(weight).cast("double") if weight else lit(1.0)
        self.cells = pairs.select(USER, ITEM, value.alias("weight"))

    @cached_property
    def items(self) -> DataFrame:
        """Per-item ``n_users`` and weight sum (``total``), sum of squares (``squares``) and max (``peak``)."""
        weight = col("weight")
        return materialize(
            self.cells.groupBy(ITEM).agg(
                count("*").alias("n_users"),
                F.sum(weight).alias("total"),
                F.sum(weight * weight).alias("squares"),
                F.max(weight).alias("peak"),
            )
        )

    @cached_property
    def item_block(self) -> pa.Array | None:
        """The sorted item ids, or None if they do not fit in one block."""
        limit = MAX_BLOCK_ITEMS.of(self.cells)
        ids = to_contiguous_array(
            self.items.select(ITEM).orderBy(ITEM).limit(limit + 1).toArrow()[ITEM]
        )
        return ids if len(ids) <= limit else None

    @cached_property
    def numbered_items(self) -> NumberedRows:
        """The item ids, numbered from 1 in ``item_no``."""
        if self.item_block is None:
            return number_items(self.items.select(ITEM))
        rows = [
            (item, item_no)
            for item_no, item in enumerate(self.item_block.to_pylist(), start=1)
        ]
        return NumberedRows(
            create_small_df(
                self.cells.sparkSession, rows, f"{ITEM} string, item_no long"
            ),
            len(rows),
        )

    @cached_property
    def long_users(self) -> DataFrame | None:
        """Users whose history exceeds the basket size limit. Skips the check if all items fit in a basket."""
        if self.item_block is not None and len(self.item_block) <= MAX_BASKET_ITEMS.of(
            self.cells
        ):
            return None
        return find_heavy_users(self.cells)

    def of_users(self, users: DataFrame | None) -> DataFrame:
        """Return the interactions of the given users, or all interactions if ``users`` is None."""
        return self.cells if users is None else among(self.cells, users, USER)

    def colocated(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Repartition interactions by user across all tasks, salting long histories to limit skew.

        After a broadcast join, the products can then be summed per user within each partition.
        If given, the expected output size ``n_rows`` determines the number of partitions.
        """
        keys = [USER]
        if self.long_users is not None:
            df = salt_long_histories(df, self.long_users)
            keys = [USER, "piece"]
        return (
            spread(df, *keys) if n_rows is None else in_tasks(df, n_rows, *keys)
        ).drop("piece")


def map_baskets(
    interactions: DataFrame,
    process: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to batches of users, with each user's remaining columns collected into a ``basket``.

    The caller must ensure that history sizes are bounded. Sorting the rows and splitting them by user
    within each partition is faster than aggregating them into arrays.
    """

    def process_partition(batches):
        for baskets in group_into_baskets(batches):
            yield from process(baskets)

    by_user = interactions.repartition(USER).sortWithinPartitions(USER)
    return by_user.mapInArrow(process_partition, schema)
