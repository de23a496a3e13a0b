"""Arithmetic that is safe under ANSI mode and stable under reordered floating-point sums."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    map_values,
    sqrt,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

# Compare scores at this precision so that distributed summation order does not affect ties.
SCORE_DECIMALS = 9
SCORE_SCALE = 10**SCORE_DECIMALS


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def compared(score: Column | str) -> Column:
    """Round a score to the comparison precision. Cheaper than Spark's decimal rounding."""
    return floor(as_column(score) * SCORE_SCALE + 0.5) / SCORE_SCALE


def safe_divide(
    numerator: Column | str, divisor: Column | str, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` if the divisor is 0 or either operand is null."""
    quotient = try_divide(numerator, divisor)
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def percent(numerator: Column | str, divisor: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``divisor``, or null if the divisor is 0."""
    return safe_divide(as_column(numerator) * 100.0, divisor)


def integer_divide(numerator: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers without casting to double."""
    return call_function("div", numerator, lit(divisor))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    values = (
        as_column(amount) if condition is None else when(condition, as_column(amount))
    )
    return coalesce(F.sum(values), lit(0))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_normalize_entries(vector: Column | str) -> Column:
    """Scale the ``value`` fields of an array of structs to unit L2 norm. A zero vector is unchanged."""

    def normalize(sum_squares: Column) -> Column:
        norm = sqrt(sum_squares)
        return transform(
            vector, lambda x: x.withField("value", safe_divide(x["value"], norm, 0))
        )

    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x["value"] * x["value"], normalize
    )


def sparse_dot(left: Column, right: Column) -> Column:
    """Return the dot product of two feature-to-value maps, treating a null map as the zero vector."""
    products = transform_values(
        left,
        lambda feature, value: value
        * coalesce(try_element_at(right, feature), lit(0.0)),
    )
    return coalesce(array_sum(map_values(products)), lit(0.0))


def linear_combination(
    columns: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus ``intercept``."""
    terms = (
        f"`{column}` * {float(weight)!r}D" for column, weight in zip(columns, weights)
    )
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))
