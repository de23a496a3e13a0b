"""Conversions between recommendation list formats.

Recommenders return long format: user, ``rec_rank`` and item. Files use either wide format, with slot
columns ``rec1`` to ``recN``, or ragged lines with any number of items.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    posexplode,
    posexplode_outer,
    size,
    split,
    substring_index,
    when,
)

from viewloom.columns import ITEM, USER, get_slot_columns


def slots_of(wide_recs: DataFrame) -> list[str]:
    """Return the slot column names of a wide-format DataFrame, in rank order."""
    return get_slot_columns(
        sum(bool(re.fullmatch(r"rec\d+", column)) for column in wide_recs.columns)
    )


def to_wide(recs: DataFrame, length: int, by: Sequence[str] = (USER,)) -> DataFrame:
    """Pivot to one row per list with ``length`` slot columns, padding shorter lists with nulls."""
    slot_columns = [
        F.max(when(col("rec_rank") == rank, col(ITEM))).alias(name)
        for rank, name in enumerate(get_slot_columns(length), start=1)
    ]
    return recs.groupBy(*by).agg(*slot_columns)


def full_lists(recs: DataFrame, length: int) -> DataFrame:
    """Pivot to wide format, keeping only users with an item in every slot."""
    return to_wide(recs, length).dropna()


def to_long(wide_recs: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null slot, with the non-slot columns, ``slot_no`` and the item."""
    slot_columns = slots_of(wide_recs)
    id_columns = [column for column in wide_recs.columns if column not in slot_columns]
    exploded = wide_recs.select(
        *id_columns, posexplode(array(*slot_columns)).alias("slot_no", ITEM)
    )
    return exploded.filter(col(ITEM).isNotNull()).withColumn(
        "slot_no", col("slot_no") + 1
    )


def parse_ragged_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into one row per distinct item, with ``rec_rank`` and ``list_length``.

    Headers, lines without a user and empty fields are skipped. Whitespace is not trimmed.
    """
    fields = col("fields")
    items = array_distinct(array_remove(F.slice(fields, 2, size(fields)), ""))
    return (
        lines.filter(~substring_index("line_text", ",", 1).isin("", USER))
        .select("line_id", split("line_text", ",").alias("fields"))
        .select("line_id", fields[0].alias(USER), items.alias("items"))
        .withColumn("list_length", size("items"))
        .select(
            "line_id",
            USER,
            "list_length",
            posexplode_outer("items").alias("place", ITEM),
        )
        .filter(col(ITEM).isNotNull())
        .select(
            "line_id", (col("place") + 1).alias("rec_rank"), USER, ITEM, "list_length"
        )
    )
