"""Select unseen items per user, at a cost that scales with view history rather than catalogue size.

``items`` has a 1-based index in ``item_no``. ``seen`` contains distinct user-item pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, least, lit, posexplode

from viewloom.columns import ITEM, USER
from viewloom.functions.randomness import DEFAULT_SEED, permute_index, random_key
from viewloom.operators.distributed.joins import replicate_rows, lookup
from viewloom.operators.distributed.ordering import (
    SortOrder,
    NumberedRows,
    add_global_row_numbers,
    with_group_row_numbers,
)
from viewloom.sources.scratch import materialize


def number_items(items: DataFrame, order_by: SortOrder = (ITEM,)) -> NumberedRows:
    return add_global_row_numbers(items, order_by, "item_no")


def get_first_unseen_items(
    users: DataFrame, seen: DataFrame, items: NumberedRows, n: int
) -> DataFrame:
    """Return the first ``n`` unseen items per user, with ``rec_rank``.

    ``users`` must include every user in ``seen``. The index of the t-th unseen item is t plus the
    number of seen items preceded by fewer than t unseen items. A sentinel seen item with index 0 is
    added for every user so that users with no history are included.
    """
    seen_indices = lookup(
        seen, items.rows.select(ITEM, "item_no"), ITEM, "inner"
    ).select(USER, "item_no")
    seen_indices = seen_indices.union(users.select(USER, lit(0)))
    n_unseen_before = col("item_no") - col("nth") + 1
    unseen_indices = array(
        *(count_if(n_unseen_before < t) + (t - 1) for t in range(1, n + 1))
    )
    unseen_by_user = (
        with_group_row_numbers(seen_indices, [USER], {"nth": ["item_no"]})
        .groupBy(USER)
        .agg(unseen_indices.alias("wanted"))
    )
    slots = unseen_by_user.select(
        USER, posexplode("wanted").alias("rec_rank", "item_no")
    )
    slots = slots.withColumn("rec_rank", col("rec_rank") + 1)
    return lookup(slots, items.rows, "item_no", "inner").drop("item_no")


def sample_unseen(
    sample_sizes: DataFrame,
    seen: DataFrame,
    items: NumberedRows,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n_draws`` unseen items without replacement for each user in ``sample_sizes``.

    Users with fewer unseen items get all of them. Each user has their own random permutation of the
    items, and only a prefix long enough to leave ``n_draws`` after excluding seen items is generated.
    """
    seen_counts = seen.groupBy(USER).agg(count("*").alias("n_seen"))
    users = sample_sizes.join(seen_counts, USER, "left").fillna({"n_seen": 0})
    steps = replicate_rows(
        users, least(col("n_draws") + col("n_seen"), lit(items.count)), "step"
    )
    item_no = (
        permute_index(col("step") - 1, max(items.count, 1), random_key(USER, seed=seed))
        + 1
    )
    candidates = materialize(
        steps.select(USER, "n_draws", "step", item_no.alias("item_no"))
    )
    unseen = lookup(candidates, items.rows, "item_no", "inner").join(
        seen, [USER, ITEM], "anti"
    )
    ranked = with_group_row_numbers(unseen, [USER], {"draw_no": ["step"]})
    sampled = ranked.filter(col("draw_no") <= col("n_draws"))
    return sampled.select(USER, col("draw_no").cast("int"), ITEM)
