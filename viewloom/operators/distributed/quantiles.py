"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    percentile,
    try_divide,
    when,
)

from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.operators.distributed.skew import split_hot_groups
from viewloom.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    frequency_col: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles ``{name: fraction}`` of each group's non-null values.

    Rows are weighted by ``frequency_col``, if given. Spark's built-in percentile buffers all of a
    group's values in memory, so it is used only for groups found to be small.
    """
    weight = col(frequency_col) if frequency_col else lit(1).cast("long")
    values = df.filter(col(value_col).isNotNull()).select(
        *by, value_col, weight.alias("_copies")
    )
    regular, hot = split_hot_groups(values, by)
    result = _quantiles_in_memory(regular, by, value_col, fractions)
    return (
        result
        if hot is None
        else result.unionByName(_quantiles_by_sorting(hot, by, value_col, fractions))
    )


def summarize_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean`` and exact quantiles per group, for a few large groups.

    Values are pre-aggregated into counts, so only distinct values are shuffled and sorted.
    """
    counts = materialize(df.groupBy(*by, value_col).agg(count("*").alias("copies")))
    n_values = F.sum(when(col(value_col).isNotNull(), col("copies")).otherwise(0))
    stats = counts.groupBy(*by).agg(
        F.sum("copies").alias("n_rows"),
        n_values.alias("n_values"),
        try_divide(F.sum(col(value_col) * col("copies")), n_values).alias("mean"),
    )
    return stats.join(
        exact_quantiles(counts, by, value_col, fractions, "copies"), list(by), "left"
    )


def _quantiles_in_memory(
    values: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    probabilities = [float(fraction) for fraction in fractions.values()]
    quantiles = values.groupBy(*by).agg(
        percentile(value_col, probabilities, col("_copies")).alias("_found")
    )
    return quantiles.select(
        *by, *(col("_found")[i].alias(name) for i, name in enumerate(fractions))
    )


def _quantiles_by_sorting(
    values: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    counts = values.groupBy(*by, value_col).agg(F.sum("_copies").alias("_copies"))
    cumulative = add_global_row_numbers(
        counts, [*by, value_col], "_row_no", running={"_end": "_copies"}
    ).rows
    start = col("_end") - col("_copies")
    group_stats = cumulative.groupBy(*by).agg(
        F.min(start).alias("_before"), F.sum("_copies").alias("_size")
    )

    def get_value_at(index: Column) -> Column:
        position = col("_before") + index
        return F.max(
            when(
                (start <= position) & (position < col("_end")),
                col(value_col).cast("double"),
            )
        )

    def interpolate_quantile(fraction: float) -> Column:
        index = (col("_size") - 1) * float(fraction)
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    quantiles = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return lookup(cumulative, materialize(group_stats), by).groupBy(*by).agg(*quantiles)
