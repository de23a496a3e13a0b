"""Pivot and unpivot helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def unpivot_columns(
    columns: Mapping[str, Column],
    name_col: str = "dimension",
    value_col: str = "category",
) -> Column:
    """Generate one (name, value) row per entry, so several columns can be processed in one pass."""
    structs = [
        struct(lit(key).alias(name_col), column.alias(value_col))
        for key, column in columns.items()
    ]
    return inline(array(*structs))


def pivot_categories(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, str],
    other_col: str,
    agg_expr: Column,
) -> DataFrame:
    """Group by ``keys`` and pivot ``agg_expr`` using the ``{category: column}`` mapping in ``columns``.

    Unmapped categories, including null, go to ``other_col``. Explicit columns keep the output schema
    fixed and avoid an extra pass to find the distinct pivot values.
    """
    names = [*columns.values(), other_col]
    cases = (
        when(col(pivot_col) == category, name) for category, name in columns.items()
    )
    pivot_key = coalesce(*cases, lit(other_col))
    # Wrap the aggregate in an array: Spark pivots a numeric value with two aggregations, each with a
    # shuffle, but needs only one for an array.
    pivoted_df = (
        df.withColumn("_column", pivot_key)
        .groupBy(*keys)
        .pivot("_column", names)
        .agg(array(agg_expr))
    )
    return pivoted_df.select(*keys, *(col(name)[0].alias(name) for name in names))
