"""Skew-tolerant joins, repartitioning and row replication."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from viewloom.limits import MAX_TASK_ROWS

_STRIDE = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a large ``rows`` DataFrame to a lookup ``table`` with few rows per key (left, inner, semi or anti).

    Spark broadcasts the table if it is below the broadcast threshold. Otherwise it shuffles both
    sides, and adaptive query execution (AQE) splits skewed partitions, but only if the join does not
    share its shuffle with an upstream or downstream aggregation. Joining on a hash of the key forces
    dedicated shuffles, so skew handling always applies, and also enables radix sort.

    ``where`` is an optional extra join condition on the non-key columns of both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_table_{key}" for key in keys}

    def hash_keys(names: Iterable[str]) -> Column:
        return xxhash64(*(col(name).cast("string") for name in names))

    # Also compare the keys themselves, using a range predicate: an equality would become part of the shuffle key.
    keys_equal = " AND ".join(
        f"`{a}` >= `{b}` AND `{a}` <= `{b}`" for a, b in key_aliases.items()
    )
    condition = (hash_keys(keys) == hash_keys(key_aliases.values())) & expr(keys_equal)
    condition = condition if where is None else condition & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def among(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys exist in ``other`` (left semi join)."""
    return lookup(rows, other.select(*keys), keys, "semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys do not exist in ``other`` (left anti join)."""
    return lookup(rows, other.select(*keys), keys, "anti")


def spread(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition across all shuffle partitions, for rows that are small but expensive to process.

    ``at_least`` sets a minimum partition count, for workloads that need more than the session default.
    """
    n_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_least
    )
    return rows.repartition(n_partitions, *keys)


def in_tasks(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition roughly ``n_rows`` rows into enough partitions to bound the rows per task.

    AQE sizes partitions by compressed bytes, which expand many times over in a sort, and never exceeds
    the session's shuffle partition count. If the rows fit in one task, sizing is left to AQE.
    """
    n_partitions = math.ceil(n_rows / MAX_TASK_ROWS.of(rows))
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def replicate_rows(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in chunks that are first repartitioned across the cluster, so a large count
    neither builds a large array nor runs in a single task.
    """
    chunk_starts = sequence(lit(1).cast("long"), greatest(count, lit(1)), lit(_STRIDE))
    chunks = rows.filter(count > 0).withColumn("_start", explode(chunk_starts))
    indices = sequence("_start", least(col("_start") + _STRIDE - 1, count))
    return (
        spread(chunks, *chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_start")
    )


def with_scalar_columns(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars``, which has at most one row, to every row using a scalar subquery."""
    subquery = scalars.select(struct(*scalars.columns)).scalar()
    return rows.withColumn("_figures", subquery).select(*rows.columns, "_figures.*")
