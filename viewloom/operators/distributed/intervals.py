"""Point-in-interval range join, implemented as a binned equi-join."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, greatest, least, lit, sequence

from viewloom.errors import ParameterError
from viewloom.functions.numeric import integer_divide
from viewloom.operators.distributed.joins import lookup

# Maximum number of bins per interval, even when outliers widen the value range.
_MAX_BINS = 4096


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    position_col: str,
    bounds: tuple[str, str],
    on: Sequence[str] = (),
    how: str = "inner",
    bin_width: int | None = None,
) -> DataFrame:
    """Join points to intervals where the ``on`` keys match and ``position_col`` is within ``bounds``.

    Positions are integers, both bounds are inclusive, and a null bound means unbounded. A null position
    matches no interval. ``how`` is inner, left, semi or anti. The inputs must not share column names other
    than the join keys. Both are read twice, so they should be materialized.

    The value range is split into bins, whose width defaults to the mean interval length. Each point falls in
    one bin and each interval is replicated to the bins it overlaps, typically two. Points are therefore
    compared only with nearby intervals, and a hot key is spread over many bins, which can be split further.
    """
    if bin_width is not None and bin_width < 1:
        raise ParameterError("bin_width must be positive")
    min_pos, max_pos = (
        value or 0
        for value in points.agg(F.min(position_col), F.max(position_col)).first()
    )
    start = greatest(bounds[0], lit(min_pos)).cast("long")
    end = least(bounds[1], lit(max_pos)).cast("long")
    intervals = intervals.filter(start <= end)
    width = bin_width or intervals.agg(avg(end - start + 1)).first()[0] or 1
    width = math.ceil(max(width, (max_pos - min_pos + 1) / _MAX_BINS))

    def get_bin(position: Column) -> Column:
        return integer_divide(position.cast("long") - min_pos, width)

    binned_intervals = intervals.withColumn(
        "_bin", explode(sequence(get_bin(start), get_bin(end)))
    )
    binned_points = points.withColumn("_bin", get_bin(col(position_col)))
    return lookup(
        binned_points,
        binned_intervals,
        [*on, "_bin"],
        how,
        where=col(position_col).between(start, end),
    ).drop("_bin")
