"""Date helpers for the service's calendar: ten 24-day months per year, with dates in three columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from viewloom.columns import DAY

# The month names in calendar order.
MONTHS = (
    "Frostmere",
    "Emberfall",
    "Lunaris",
    "Verdantia",
    "Solstice",
    "Duskveil",
    "Starshade",
    "Aurorath",
    "Mysthaven",
    "Eclipsion",
)
DAYS_PER_MONTH = 24
DAYS_PER_YEAR = DAYS_PER_MONTH * len(MONTHS)


def month_index() -> Column:
    """Return the zero-based index of ``month``, or null if no month name matches exactly."""
    cases = " ".join(f"WHEN '{name}' THEN {index}" for index, name in enumerate(MONTHS))
    return expr(f"CASE month {cases} END")


def day_number() -> Column:
    """Days since the start of year 0. An unknown month or a null day counts as the first."""
    return (
        col("year").cast("long") * DAYS_PER_YEAR
        + coalesce(month_index(), lit(0)) * DAYS_PER_MONTH
        + coalesce("day_of_month", lit(1))
        - 1
    )


def date_is_defaulted() -> Column:
    """Return whether :func:`day_number` falls back to a default month or day."""
    return month_index().isNull() | col("day_of_month").isNull()


def with_day_number(df: DataFrame) -> DataFrame:
    """Add ``day_number`` to a DataFrame with ``year``, ``month`` and ``day_of_month`` columns."""
    return df.withColumn(DAY, day_number())


def to_day_number(year: int, month: str, day_of_month: int) -> int:
    """Convert a date to its day number, for use as a job parameter."""
    return (
        year * DAYS_PER_YEAR + MONTHS.index(month) * DAYS_PER_MONTH + day_of_month - 1
    )
