"""Data quality checks for raw tables: nulls, duplicates, value ranges and constraint violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from viewloom.columns import DAY, ITEM, USER
from viewloom.functions.calendar import day_number, with_day_number
from viewloom.functions.engagement import item_seconds, watch_ratio
from viewloom.functions.numeric import percent, total
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import lookup

# Ages above this are valid, but rare enough to flag for review.
OUTLIER_AGE = 1000


def table_metrics(table: DataFrame) -> DataFrame:
    """Compute the row count, duplicate row count and per-column null counts of any table."""
    return _compute_metrics(table, _counts(table)).union(_count_duplicates(table))


def view_metrics(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute :func:`table_metrics` plus duplicate pairs, rating coverage, violations and watch ratios.

    Metrics that need no shuffle share one pass. One shuffle by user and item yields both duplicate counts.
    """
    null_flags = {
        f"_null_{i}": col(f"`{name}`").isNull() for i, name in enumerate(views.columns)
    }
    aggregates = {
        **_counts(views, list(map(col, null_flags))),
        "rating_coverage_pct": percent(count("rating"), count("*")),
        **{name: count_if(excess > 0) for name, excess in _violation_amounts().items()},
        **_min_max_mean("watch_ratio", watch_ratio()),
    }
    hashed = views.select(USER, ITEM, *_row_hash(views)).repartition(USER, ITEM)
    pairs = hashed.groupBy(*hashed.columns).count().groupBy(USER, ITEM)
    pairs = pairs.agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct"))
    duplicates = {
        "duplicate_rows": total(col("n_rows") - col("n_distinct")),
        "duplicate_pairs": total(col("n_rows") - 1),
    }
    enriched = _join_item_metadata(views.withColumns(null_flags), catalogue)
    return _compute_metrics(enriched, aggregates).union(
        _compute_metrics(pairs, duplicates)
    )


def user_metrics(users: DataFrame) -> DataFrame:
    """Compute :func:`table_metrics` plus the range, mean and outlier count of age."""
    outliers = {f"age_over_{OUTLIER_AGE}": count_if(col("age") > OUTLIER_AGE)}
    return _compute_metrics(
        users, _counts(users) | _min_max_mean("age", col("age")) | outliers
    ).union(_count_duplicates(users))


def with_percentages(metrics: DataFrame) -> DataFrame:
    """Add ``pct_of_rows`` to each table's null and duplicate counts."""
    row_counts = metrics.filter(col("metric") == "rows").select(
        "table_name", "metric_value"
    )
    is_count = col("metric").startswith("nulls:") | col("metric").startswith(
        "duplicate_"
    )
    pct = when(is_count, percent("metric_value", "n_rows")).alias("pct_of_rows")
    return metrics.join(row_counts.toDF("table_name", "n_rows"), "table_name").select(
        *metrics.columns, pct
    )


def find_invalid_views(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return distinct views that exceed the item's duration or precede its release, with the ``excess``."""
    checks = unpivot_columns(_violation_amounts(), "violation", "excess")
    checked = _join_item_metadata(views, catalogue).select(
        "view_id", USER, ITEM, checks
    )
    return (
        checked.filter("excess > 0")
        .select("view_id", "violation", USER, ITEM, "excess")
        .distinct()
    )


def age_outliers(users: DataFrame) -> DataFrame:
    """Return the count and mean age of users older than :data:`OUTLIER_AGE` per region."""
    outliers = users.filter((col("age") > OUTLIER_AGE) & col("region").isNotNull())
    return outliers.groupBy("region").agg(
        count("*").alias("n_users"), avg("age").alias("mean_age")
    )


def _counts(table: DataFrame, null_flags: Sequence[Column] = ()) -> dict[str, Column]:
    """Build row count and per-column null count aggregates, optionally from precomputed null flags."""
    named_flags = zip(
        table.columns,
        null_flags or [col(f"`{name}`").isNull() for name in table.columns],
    )
    return {"rows": count("*")} | {
        f"nulls:{name}": count_if(is_null) for name, is_null in named_flags
    }


def _count_duplicates(table: DataFrame) -> DataFrame:
    hash_counts = table.groupBy(*_row_hash(table)).count()
    return _compute_metrics(hash_counts, {"duplicate_rows": total(col("count") - 1)})


def _row_hash(table: DataFrame) -> list[Column]:
    """Build a 128-bit hash to shuffle instead of the full row. Includes null flags, as xxhash64 skips nulls."""
    values = ", ".join(f"`{name}`, isnull(`{name}`)" for name in table.columns)
    return [
        expr(f"xxhash64({salt}, {values})").alias(f"_digest_{salt}") for salt in (0, 1)
    ]


def _join_item_metadata(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    items = catalogue.select(ITEM, "minutes", day_number().alias("release_day"))
    return lookup(with_day_number(views), items, ITEM)


def _violation_amounts() -> dict[str, Column]:
    return {
        "longer_than_item": col("seconds_viewed") - item_seconds(),
        "before_release": col("release_day") - col(DAY),
    }


def _min_max_mean(name: str, value: Column) -> dict[str, Column]:
    return {
        f"{name}_min": F.min(value),
        f"{name}_max": F.max(value),
        f"{name}_mean": avg(value),
    }


def _compute_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute all aggregates in one pass, as rows of ``metric`` and ``metric_value``."""
    values = array(*(aggregate.cast("double") for aggregate in aggregates.values()))
    metrics = df.agg(map_from_arrays(lit(list(aggregates)), values).alias("metrics"))
    return metrics.select(explode("metrics").alias("metric", "metric_value"))
