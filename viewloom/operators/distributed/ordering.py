"""Ranks, row numbers and running totals that never sort an unbounded group in one task.

A sort order is a sequence of columns, all ascending; negate a numeric column to sort descending.
It should break all ties, so that row numbers are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from viewloom.functions.numeric import as_column
from viewloom.operators.distributed.joins import in_tasks, lookup
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class NumberedRows:
    """A numbered DataFrame with its row count and the final value of each running total."""

    rows: DataFrame
    count: int
    totals: dict[str, int] = field(default_factory=dict)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the per-group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1 in ``rank_col``."""
    sort_keys = [as_column(key).alias(f"key{i}") for i, key in enumerate(order)]
    entry = struct(*sort_keys, struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked = top_entries.select(posexplode("entries.row").alias("_place", "_row"))
    return ranked.select("_row.*", (col("_place") + 1).alias(rank_col))


def add_global_row_numbers(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    running: Mapping[str, str] | None = None,
) -> NumberedRows:
    """Number all rows from 1, and add running totals given as ``{name: integer column}``.

    A distributed sort range-partitions the data. One summary row per partition is collected
    to the driver to compute each partition's starting offsets.
    """
    running = running or {}
    helper_cols = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    window = (
        Window.partitionBy("_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(value_col).over(window) for name, value_col in running.items()
    }
    sorted_df = materialize(
        df.orderBy(*order).withColumns(helper_cols).withColumns(local_totals)
    )
    sums = [F.sum(value_col).alias(name) for name, value_col in running.items()]
    agg_exprs = [F.count("*").alias("size"), F.min("_serial").alias("first"), *sums]
    partition_stats = sorted(sorted_df.groupBy("_slice").agg(*agg_exprs).collect())

    def get_offset(stat: str) -> Column:
        return _lookup_by_partition(
            partition_stats,
            list(accumulate((s[stat] for s in partition_stats), initial=0)),
        )

    local_index = col("_serial") - _lookup_by_partition(
        partition_stats, [s["first"] for s in partition_stats]
    )
    new_cols = {output_col: get_offset("size") + local_index + 1} | {
        n: get_offset(n) + col(n) for n in running
    }
    return NumberedRows(
        rows=sorted_df.withColumns(new_cols).drop(*helper_cols),
        count=sum(s["size"] for s in partition_stats),
        totals={name: sum(s[name] for s in partition_stats) for name in running},
    )


def with_global_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add a 1-based integer rank over the whole DataFrame."""
    return add_global_row_numbers(df, order, rank_col).rows.withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_group_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    orders: Mapping[str, SortOrder],
    distinct: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_size`` and, for each ``{name: order}``, a 1-based row number within the group.

    Regular groups use a window function, while hot groups use a distributed sort. With ``distinct``,
    rows are deduplicated first, which needs no extra shuffle for regular groups.
    For ``source``, see :func:`split_hot_groups`.
    """
    regular, hot = split_hot_groups(df, by, source)
    if distinct:
        regular = in_tasks(
            regular, (df if source is None else source).count(), *by
        ).distinct()
    numbered = _number_by_window(regular, by, orders)
    if hot is None:
        return numbered
    return numbered.unionByName(
        _number_by_global_sort(hot.distinct() if distinct else hot, by, orders)
    )


def _number_by_window(
    df: DataFrame, by: Sequence[str], orders: Mapping[str, SortOrder]
) -> DataFrame:
    window = Window.partitionBy(*by)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    new_cols = {}
    for name, order in orders.items():
        new_cols[name] = F.row_number().over(window.orderBy(*order)).cast("long")
        new_cols["group_size"] = F.count("*").over(
            window.orderBy(*order).rowsBetween(*full_frame)
        )
    return df.withColumns(new_cols)


def _number_by_global_sort(
    df: DataFrame, by: Sequence[str], orders: Mapping[str, SortOrder]
) -> DataFrame:
    """Number rows per group with global sorts. Group keys sort first, so offsets are the same in every order."""
    for name, order in orders.items():
        df = add_global_row_numbers(df, [*by, *order], name).rows
    offset = (F.min(next(iter(orders))) - 1).alias("_before")
    group_stats = materialize(
        df.groupBy(*by).agg(offset, F.count("*").alias("group_size"))
    )
    row_numbers = {name: col(name) - col("_before") for name in orders}
    return lookup(df, group_stats, by).withColumns(row_numbers).drop("_before")


def _lookup_by_partition(partition_stats: list[Row], values: list[int]) -> Column:
    """Build an expression that selects the entry of ``values`` for each row's partition."""
    by_partition = {
        stats["_slice"]: value for stats, value in zip(partition_stats, values)
    }
    literals = ", ".join(
        f"{by_partition.get(i, 0)}L" for i in range(max(by_partition, default=0) + 1)
    )
    return expr(f"array({literals})[_slice]")
