"""Frequency counts by category, bin and value for the exploratory charts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from viewloom.functions.numeric import percent, integer_divide
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import lookup, with_scalar_columns
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    with_group_row_numbers,
)
from viewloom.sources.scratch import materialize

_DECILES = 10


def count_categories(df: DataFrame, **dimensions: Column) -> DataFrame:
    """Return the row count ``n`` per ``dimension`` and ``category``, excluding null categories."""
    categories = df.select(unpivot_columns(dimensions)).dropna()
    return categories.groupBy("dimension", "category").agg(count("*").alias("n"))


def top_categories(
    counts: DataFrame, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Add ``share_pct`` and ``category_rank``, keeping only the top N for each dimension in ``limits``."""
    counts = materialize(counts)
    totals = counts.groupBy("dimension").agg(F.sum("n").alias("n_all"))
    ranked = with_group_row_numbers(
        counts, ["dimension"], {"place": [-col("n"), "category"]}
    )
    for dimension, n in (limits or {}).items():
        ranked = ranked.filter((col("dimension") != dimension) | (col("place") <= n))
    return lookup(ranked, totals, "dimension", "inner").select(
        *counts.columns,
        percent("n", "n_all").alias("share_pct"),
        col("place").cast("int").alias("category_rank"),
    )


def count_fractions(
    df: DataFrame, numerator: Column, denominator: Column | int = 1
) -> DataFrame:
    """Return each distinct non-null ``fraction`` with its row count ``n``.

    A fraction is a struct that sorts by value and retains its integer numerator and denominator,
    so bins can be assigned without rounding error.
    """
    parts = numerator.cast("long").alias("top"), lit(denominator).cast("long").alias(
        "bottom"
    )
    counts = (
        df.select(*parts).dropna().groupBy("top", "bottom").agg(count("*").alias("n"))
    )
    value = (col("top") / col("bottom")).alias("value")
    return counts.select(struct(value, "top", "bottom").alias("fraction"), "n")


def histograms(counts: DataFrame) -> DataFrame:
    """Compute an equal-width histogram and the ``mean`` of each ``measure``, including empty bins.

    ``counts`` holds fraction counts with their ``measure`` and its number of ``bins``. Bins include their
    lower edge, and the last bin also includes its upper edge. A constant measure gets a range of width 1.
    """
    counts = materialize(counts)
    ranges = counts.groupBy("measure", "bins").agg(
        *_range_aggregates(),
        (F.sum(col("fraction.value") * col("n")) / F.sum("n")).alias("mean"),
    )
    n_bins = col("bins")
    is_constant = col("least.value") == col("greatest.value")
    bin_index = when(is_constant, integer_divide(n_bins, 2)).otherwise(
        _bin_offset_from("least", n_bins)
    )
    bin_counts = (
        counts.join(broadcast(ranges), ["measure", "bins"])
        .groupBy("measure", least(bin_index + 1, n_bins).cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n"))
    )
    margin = when(is_constant, 0.5).otherwise(0.0)
    low = col("least.value") - margin
    high = col("greatest.value") + margin

    def bin_edge(edge_index: Column) -> Column:
        return low + (high - low) * edge_index / n_bins

    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), n_bins)))
    return all_bins.join(bin_counts, ["measure", "bin_no"], "left").select(
        "measure",
        "bin_no",
        bin_edge(col("bin_no") - 1).alias("lower_edge"),
        bin_edge(col("bin_no")).alias("upper_edge"),
        coalesce("n", lit(0)).alias("n"),
        "mean",
    )


def bin_into_deciles(counts: DataFrame) -> DataFrame:
    """Group fraction counts into ten equal-width, right-closed bins under two schemes.

    'fixed' spans 0 to 1, so zeros fall in no bin. 'observed' spans the observed range, and its
    first bin also includes the minimum.
    """
    counts = materialize(counts)
    stats = counts.agg(*_range_aggregates(), F.sum("n").alias("n_all"))
    complement_numerator = col("fraction.bottom") - col("fraction.top")
    schemes = {
        "fixed": _DECILES
        - integer_divide(complement_numerator * _DECILES, col("fraction.bottom")),
        "observed": greatest(
            _DECILES - _bin_offset_from("greatest", lit(_DECILES)), lit(1)
        ),
    }
    binned = with_scalar_columns(counts, stats).select(
        "n", unpivot_columns(schemes, "scheme", "bin_no")
    )
    bin_counts = binned.groupBy("scheme", "bin_no").agg(F.sum("n").alias("n"))
    return (
        stats.filter(col("n_all") > 0)
        .withColumn("scheme", explode(lit(list(schemes))))
        .withColumn("bin_no", explode(sequence(lit(1), lit(_DECILES))))
        .join(bin_counts, ["scheme", "bin_no"], "left")
        .fillna({"n": 0})
        .select("scheme", "bin_no", "n", percent("n", "n_all").alias("share_pct"))
    )


def cumulative_distribution(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct non-null value with its rank, count, cumulative count and cumulative share."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(count("*").alias("n"))
    )
    ordered = add_global_row_numbers(
        counts, [value_col], "value_no", running={"n_at_most": "n"}
    )
    share = col("n_at_most") / max(ordered.totals["n_at_most"], 1)
    return ordered.rows.select(
        "value_no", value_col, "n", "n_at_most", share.alias("cumulative_share")
    )


def _range_aggregates() -> list[Column]:
    return [F.min("fraction").alias("least"), F.max("fraction").alias("greatest")]


def _bin_offset_from(bound: str, n_bins: Column) -> Column:
    """Return the number of whole bin widths between a fraction and a range bound; null if the range is 0.

    Uses 64-bit integer arithmetic, falling back to decimals for rows that overflow.
    """

    def compute_offset(dtype: str) -> Column:
        def cross_multiply(a: str, b: str) -> Column:
            return try_multiply(col(f"{a}.top").cast(dtype), f"{b}.bottom")

        other_bound = "least" if bound == "greatest" else "greatest"
        distance = F.abs(
            try_subtract(
                cross_multiply("fraction", bound), cross_multiply(bound, "fraction")
            )
        )
        width = try_subtract(
            cross_multiply("greatest", "least"), cross_multiply("least", "greatest")
        )
        numerator = try_multiply(
            try_multiply(distance, f"{other_bound}.bottom"), n_bins
        )
        return integer_divide(
            numerator, try_multiply(when(width > 0, width), "fraction.bottom")
        )

    return coalesce(compute_offset("long"), compute_offset("decimal(38, 0)"))
