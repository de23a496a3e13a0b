"""Exact-size train/test splits that are unaffected by row order and duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, shiftright, when

from viewloom.columns import DAY, ITEM, USER
from viewloom.functions.calendar import day_number
from viewloom.functions.numeric import integer_divide
from viewloom.functions.randomness import DEFAULT_SEED, random_key
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    with_group_row_numbers,
)
from viewloom.operators.preparing.views import deduplicate_views

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

TRAIN_PCT = 80

# The two per-user splits, each with its sort order and the minimum view count required for a holdout.
TIME_SIDE, ITEM_SIDE = "time_side", "item_side"
_USER_SORT_COLUMNS = {TIME_SIDE: [DAY, "view_id"], ITEM_SIDE: [ITEM, "view_id"]}
_MIN_VIEWS = {TIME_SIDE: 1, ITEM_SIDE: 5}

# Each cutoff is first narrowed down to a range of 2**_RANGE_BITS view ids.
_RANGE_BITS = 16


def split_by_time(
    views: DataFrame, train_pct: int = 60, validation_pct: int = 20
) -> DataFrame:
    """Deduplicate views and split them chronologically, adding ``day_number``, ``view_no`` and ``side``."""
    dated_views = deduplicate_views(views, day_number().alias(DAY))
    ordered = add_global_row_numbers(dated_views, [DAY, "view_id"], "view_no")
    view_no = col("view_no")
    split = (
        when(view_no <= ordered.count * train_pct // 100, TRAIN)
        .when(
            view_no <= ordered.count * (train_pct + validation_pct) // 100, VALIDATION
        )
        .otherwise(TEST)
    )
    return ordered.rows.withColumn("side", split)


def time_split_column(
    views: DataFrame, train_pct: int = 60, validation_pct: int = 20
) -> Column:
    """Return the :func:`split_by_time` label as an expression over raw views, which need not be sorted."""
    sort_keys = {DAY: day_number(), "view_id": col("view_id")}
    is_holdout, is_test = _percentile_cutoff_filters(
        views, sort_keys, [train_pct, train_pct + validation_pct]
    )
    return when(is_test, TEST).when(is_holdout, VALIDATION).otherwise(TRAIN)


def late_arrival_filter(views: DataFrame, train_pct: int = TRAIN_PCT) -> Column:
    """Return a filter for the views that arrived after the first ``train_pct`` percent."""
    (is_late,) = _percentile_cutoff_filters(
        views, {"view_id": col("view_id")}, [train_pct]
    )
    return is_late


def per_user(
    views: DataFrame,
    split_cols: Sequence[str],
    *columns: str,
    train_pct: int = TRAIN_PCT,
    source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate views and split each user's history, adding ``day_number`` and the ``split_cols``.

    :data:`TIME_SIDE` holds out the latest views, and :data:`ITEM_SIDE` holds out the last in item order.
    ``source`` can be the log the views were selected from, where detecting skewed user keys is cheaper.
    """
    dated_views = views.select("view_id", USER, ITEM, *columns, day_number().alias(DAY))
    sort_orders = {split_col: _USER_SORT_COLUMNS[split_col] for split_col in split_cols}
    n_views = col("group_size")
    n_train = integer_divide(n_views * train_pct, 100)
    return (
        with_group_row_numbers(
            dated_views, [USER], sort_orders, distinct=True, source=source
        )
        .withColumns(
            {
                c: _split_label((col(c) > n_train) & (n_views >= _MIN_VIEWS[c]))
                for c in split_cols
            }
        )
        .drop("group_size")
    )


def split_randomly(
    df: DataFrame,
    keys: Sequence[str],
    train_pct: int = TRAIN_PCT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random split label ``side``, rounding the train size down. Rows must be unique on ``keys``."""
    ordered = add_global_row_numbers(df, [random_key(*keys, seed=seed), *keys], "_draw")
    is_test = col("_draw") > ordered.count * train_pct // 100
    return ordered.rows.withColumn("side", _split_label(is_test)).drop("_draw")


def split_stratified(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    validation_pct: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random split label ``side``, holding out the same share of each class to the nearest row."""
    shuffled = shuffle_within_label(df, keys, label_col, seed)
    n_validation = integer_divide(col("group_size") * validation_pct + 50, 100)
    return shuffled.select(
        *df.columns, _split_label(col("draw") <= n_validation, VALIDATION).alias("side")
    )


def assign_stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    n_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random 1-based ``fold_no``. Within each class, fold sizes differ by at most one row."""
    fold = ((col("draw") - 1) % n_folds + 1).cast("int")
    return shuffle_within_label(df, keys, label_col, seed).select(
        *df.columns, fold.alias("fold_no")
    )


def shuffle_within_label(
    df: DataFrame, keys: Sequence[str], label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each class's ``group_size``, and ``draw``, a random 1-based row number within the class."""
    return with_group_row_numbers(
        df, [label_col], {"draw": [random_key(*keys, seed=seed), *keys]}
    )


def _percentile_cutoff_filters(
    views: DataFrame, sort_keys: Mapping[str, Column], pcts: Sequence[int]
) -> list[Column]:
    """Return one filter per percentage, matching views that sort after that share of the distinct views.

    The last sort key must be ``view_id``. Distinct ids are counted per id range using bitmaps, which pack
    up to 64 ids into each shuffled row. Only the range that contains a cutoff is sorted.
    """
    keys_df = views.select(*(key.alias(name) for name, key in sort_keys.items()))
    prefix_cols = list(sort_keys)[:-1]
    bitmap_agg = bit_or(expr("shiftleft(1L, int(view_id & 63))")).alias("bits")
    bitmaps = keys_df.groupBy(*prefix_cols, shiftright("view_id", 6).alias("word")).agg(
        bitmap_agg
    )
    by_range = bitmaps.groupBy(
        *prefix_cols, shiftright("word", _RANGE_BITS - 6).alias("id_range")
    )
    range_sizes = by_range.agg(F.sum(bit_count("bits")).alias("size"))
    ordered = add_global_row_numbers(
        range_sizes, [*prefix_cols, "id_range"], "range_no", running={"end": "size"}
    )

    def find_cutoff_row(n_views: int) -> Row | None:
        start = (col("end") - col("size")).alias("start")
        cutoff_range = (
            ordered.rows.select("*", start)
            .filter(f"start <= {n_views} AND {n_views} < end")
            .first()
        )
        if cutoff_range is None:
            return None
        min_id = cutoff_range["id_range"] << _RANGE_BITS
        range_keys = keys_df.filter(
            col("view_id").between(min_id, min_id + 2**_RANGE_BITS - 1)
        )
        for name in prefix_cols:
            range_keys = range_keys.filter(col(name) == cutoff_range[name])
        return (
            range_keys.distinct()
            .orderBy("view_id")
            .offset(n_views - cutoff_range["start"])
            .first()
        )

    def build_cutoff_filter(cutoff: Row) -> Column:
        is_at_or_after = lit(True)
        for name, key in reversed(sort_keys.items()):
            is_at_or_after = (key > cutoff[name]) | (
                (key == cutoff[name]) & is_at_or_after
            )
        return is_at_or_after

    cutoffs = (find_cutoff_row(ordered.totals["end"] * pct // 100) for pct in pcts)
    return [
        lit(False) if cutoff is None else build_cutoff_filter(cutoff)
        for cutoff in cutoffs
    ]


def _split_label(is_holdout: Column, holdout_label: str = TEST) -> Column:
    return when(is_holdout, holdout_label).otherwise(TRAIN)
