"""Standardization and min-max scaling of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, when

from viewloom.functions.numeric import compared
from viewloom.operators.distributed.joins import with_scalar_columns


@dataclass(frozen=True)
class Standardizer:
    """Centres columns and divides by their population standard deviation; constant columns become 0.

    Spark ML's scaler uses the sample standard deviation and only supports vector columns.
    """

    means: dict[str, float]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        # Detect constant columns by min and max, since rounding error can give them a tiny nonzero stddev.
        stddev_exprs = (
            expr(f"if(min(`{c}`) < max(`{c}`), stddev_pop(`{c}`), null)")
            for c in columns
        )
        means, deviations = df.agg(
            array(*map(avg, columns)), array(*stddev_exprs)
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, deviations)))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> Column:
        deviation = self.deviations[name]
        return (col(name) - self.means[name]) / deviation if deviation else lit(0.0)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return Standardizer.fit(df, columns).transform(df)


def scale_to_unit_range(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale a value from the given range to [0, 1]; return null if the range has zero width."""
    return when(
        compared(max_value - min_value) > 0,
        (value - min_value) / (max_value - min_value),
    )


def min_max_scale(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns min-max scaled to [0, 1], specified as ``{output_name: source_column}``."""
    bounds = df.agg(
        *(array(F.min(c), F.max(c)).alias(name) for name, c in columns.items())
    )
    scaled = {
        name: scale_to_unit_range(col(column), col(name)[0], col(name)[1])
        for name, column in columns.items()
    }
    return with_scalar_columns(df, bounds).withColumns(scaled)
