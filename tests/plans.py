"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including shuffles, without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_job_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        result_df = job()
    return "\n".join([*plans, get_physical_plan(result_df)])


def find_plan_lines(plan: str, *keywords: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if all(keyword in line for keyword in keywords)
    ]


def get_max_row_count(executed_df: DataFrame, operator_name: str = "") -> int:
    """Return the maximum number of rows output or shuffled by any operator, optionally filtered by name."""

    def iter_row_counts(node) -> Iterator[int]:
        node_name = node.nodeName()
        for metric in (
            "numOutputRows",
            "pythonNumRowsReceived",
            "shuffleRecordsWritten",
        ):
            if operator_name in node_name and node.metrics().contains(metric):
                yield node.metrics().apply(metric).value()
        if node_name == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    return max(iter_row_counts(executed_df._jdf.queryExecution().executedPlan()))
