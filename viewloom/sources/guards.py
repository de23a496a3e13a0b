"""Row constraints evaluated during a table write, so that they validate exactly the rows written."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    assert_true,
    concat,
    count,
    lit,
    spark_partition_id,
    struct,
    to_json,
)

from viewloom.errors import CheckError
from viewloom.sources.output import JobOutput

_FAILURE_PREFIX = "guard failed: "


class RowConstraint(NamedTuple):
    """A condition every row must satisfy; null is a violation. Errors include the row's ``shown`` columns."""

    name: str
    condition: Column
    shown: Sequence[str] = ()


class WriteResult(NamedTuple):
    """A table read back from storage, and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict


def write_validated(
    output: JobOutput,
    name: str,
    df: DataFrame,
    constraints: Sequence[RowConstraint] = (),
    figures: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> WriteResult:
    """Write a table, raising :class:`CheckError` on the first row that violates a constraint.

    ``n_rows`` and the aggregates in ``figures`` need no extra pass over the data. They are observed after
    the last shuffle, where Spark counts a retried task only once.
    """
    observation = Observation()
    aggregates = {"n_rows": count("*"), **(figures or {})}

    def validate_and_observe(final_df: DataFrame) -> DataFrame:
        for constraint in constraints:
            final_df = final_df.filter(
                assert_true(
                    constraint.condition, _build_failure_message(name, constraint)
                ).isNull()
            )
        return final_df.observe(
            observation, *(expr.alias(key) for key, expr in aggregates.items())
        )

    try:
        written_df = output.parquet(
            name, df, partition_by, on_write=validate_and_observe
        )
    except (PySparkException, Py4JJavaError) as error:
        if not (
            failure_match := re.search(f"{_FAILURE_PREFIX}(.*) in task", str(error))
        ):
            raise
        raise CheckError(failure_match[1]) from error
    return WriteResult(written_df, observation.get)


def _build_failure_message(table_name: str, constraint: RowConstraint) -> Column:
    # The partition id also blocks predicate pushdown. Below a join, the check would see rows that are never written.
    row_json = to_json(struct(*constraint.shown), {"ignoreNullFields": "false"})
    prefix = lit(
        f"{_FAILURE_PREFIX}{table_name} must have {constraint.name}, unlike the row "
    )
    return concat(prefix, row_json, lit(" in task "), spark_partition_id())
