"""Agreement metrics for two clusterings of the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, grouping_id, lit, log, when

from viewloom.functions.numeric import safe_divide, total

# Grouping IDs of a cube over two label columns.
_CELLS, _GROUPS_A, _GROUPS_B, _EVERYONE = range(4)


def agreement(df: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """Return one row with the adjusted Rand index and normalised mutual information of two label columns.

    Rows missing either label are excluded. Both metrics are computed from the contingency table and
    its marginals, so row pairs are never enumerated.
    """
    cells = (
        df.groupBy(col(label_a).alias("a"), col(label_b).alias("b")).count().dropna()
    )
    contingency = cells.cube("a", "b").agg(
        F.sum("count").alias("n"), grouping_id().alias("level")
    )
    size = col("n").cast("double")

    def sum_at_level(level: int, value: Column) -> Column:
        return total(value, col("level") == level)

    def n_groups(level: int) -> Column:
        return sum_at_level(level, lit(1))

    def n_pairs(level: int) -> Column:
        return sum_at_level(level, size * (size - 1) / 2)

    n_rows = sum_at_level(_EVERYONE, col("n"))

    def entropy(level: int) -> Column:
        return log(n_rows) - safe_divide(sum_at_level(level, size * log(size)), n_rows)

    expected_index = safe_divide(
        n_pairs(_GROUPS_A) * n_pairs(_GROUPS_B), n_pairs(_EVERYONE)
    )
    ari = safe_divide(
        n_pairs(_CELLS) - expected_index,
        (n_pairs(_GROUPS_A) + n_pairs(_GROUPS_B)) / 2 - expected_index,
    )
    entropy_sum = entropy(_GROUPS_A) + entropy(_GROUPS_B)
    nmi = safe_divide(
        greatest(entropy_sum - entropy(_CELLS), lit(0.0)), entropy_sum / 2
    )
    is_identical = (n_groups(_CELLS) == n_groups(_GROUPS_A)) & (
        n_groups(_CELLS) == n_groups(_GROUPS_B)
    )
    return contingency.agg(
        n_rows.alias("n_users"),
        n_groups(_GROUPS_A).alias("n_groups_a"),
        n_groups(_GROUPS_B).alias("n_groups_b"),
        when(n_rows > 0, when(is_identical, 1.0).otherwise(ari)).alias("ari"),
        when(n_rows > 0, when(is_identical, 1.0).otherwise(nmi)).alias("nmi"),
    )
