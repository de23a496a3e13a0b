"""Data skew handling: detect hot groups that are too large for one task and process them separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, coalesce, col, count, lit

from viewloom.columns import ITEM, USER
from viewloom.functions.randomness import DEFAULT_SEED, random_bucket
from viewloom.limits import MAX_BASKET_ITEMS, MAX_GROUP_ROWS, MAX_TASK_ROWS, Limit
from viewloom.operators.distributed.joins import among, in_tasks, lookup, anti_join
from viewloom.sources.scratch import materialize

# Expected number of sampled rows for a group at the size limit. The group goes undetected if fewer than
# half that many are sampled, which happens about once in 10**8, and far less often for larger groups.
_EXPECTED_SAMPLE_HITS = 100


def split_hot_groups(
    rows: DataFrame, by: Sequence[str], source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, hot)`` by group size; ``hot`` is None if there are no hot groups.

    Group sizes are estimated from a small sample, which keeps the shuffle minimal. Sampling only
    determines each group's execution path and never affects results. If ``rows`` is an expensive
    selection from a ``source`` table, sampling ``source`` instead avoids computing it twice.
    """
    hot_keys = _find_hot_groups(rows if source is None else source, by)
    if hot_keys is None:
        return rows, None
    return anti_join(rows, hot_keys, *by), among(rows, hot_keys, *by)


def even_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or inner :func:`lookup` on materialized inputs, keeping task size bounded as they grow.

    A small table is broadcast in full. For a larger one, only its hot-key rows are broadcast, and the other
    keys use a sort-merge join with partitions sized by row count. Both inputs are read more than once.
    """
    n_rows = rows.count()
    if n_rows <= MAX_TASK_ROWS.of(rows):
        return lookup(rows, table, key, how)
    n_table_rows = table.count()
    if n_table_rows <= MAX_GROUP_ROWS.of(rows):
        return lookup(rows, broadcast(table), key, how)
    hot_keys = _find_hot_groups(rows, [key])
    regular = rows if hot_keys is None else anti_join(rows, broadcast(hot_keys), key)
    left, right = (in_tasks(df, n_rows + n_table_rows, key) for df in (regular, table))
    joined = left.join(right.hint("merge"), key, how).select(
        *rows.columns, *table.drop(key).columns
    )
    if hot_keys is None:
        return joined
    left, right = (among(df, broadcast(hot_keys), key) for df in (rows, table))
    return joined.unionByName(lookup(left, broadcast(right), key, how))


def _find_hot_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame | None:
    limit = MAX_GROUP_ROWS.of(rows)
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / limit)
    sample_counts = (
        rows.select(*by).sample(fraction, seed=DEFAULT_SEED).groupBy(*by).count()
    )
    hot_keys = sample_counts.filter(col("count") > limit * fraction / 2)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def find_heavy_users(
    pairs: DataFrame, limit: Limit = MAX_BASKET_ITEMS
) -> DataFrame | None:
    """Return the users whose item count exceeds the limit, with ``n_items``, or None if there are none."""
    item_counts = pairs.groupBy(USER).agg(count("*").alias("n_items"))
    heavy_users = materialize(item_counts.filter(col("n_items") > limit.of(pairs)))
    return None if heavy_users.isEmpty() else heavy_users


def salt_long_histories(pairs: DataFrame, heavy_users: DataFrame | None) -> DataFrame:
    """Add a ``piece`` salt column that splits long histories into buckets of about ``MAX_BASKET_ITEMS`` items."""
    if heavy_users is None:
        return pairs.withColumn("piece", lit(0))
    n_buckets = ceil(coalesce("n_items", lit(1)) / MAX_BASKET_ITEMS.of(pairs))
    return (
        lookup(pairs, heavy_users, USER)
        .withColumn("piece", random_bucket(n_buckets, ITEM))
        .drop("n_items")
    )
