"""Output helpers shared across jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewloom.columns import METHOD
from viewloom.errors import CheckError
from viewloom.operators.evaluating.curves import ScoredCases
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize


def export_lists(
    recs: DataFrame,
    output_dir: str | None,
    to_wide: Callable[[DataFrame, int], DataFrame],
    length: int,
) -> DataFrame:
    """Return the recommendations, also writing them as wide-format CSV if ``output_dir`` is set."""
    if output_dir:
        recs = materialize(recs)
        JobOutput(recs.sparkSession, output_dir).csv(
            "recommendations", to_wide(recs, length)
        )
    return recs


def enforce_checks(checks: DataFrame, output_dir: str | None) -> None:
    """Raise ``CheckError`` if any check failed, first writing a report if ``output_dir`` is set.

    ``checks`` should be small, as failures are collected to the driver.
    """
    if output_dir:
        checks = materialize(checks)
        JobOutput(checks.sparkSession, output_dir).report("checks", checks)
    failed = [row["check"] for row in checks.filter("NOT passed").collect()]
    if failed:
        raise CheckError(f"the result fails these checks: {', '.join(sorted(failed))}")


def tag_with_method(lists: DataFrame, method: str) -> DataFrame:
    """Add a method column to one recommender's wide-format lists so methods can be compared."""
    return lists.withColumn(METHOD, lit(method))


def evaluate_cases(
    cases: DataFrame, threshold_tenths: Sequence[int], output_dir: str | None
) -> DataFrame:
    """Summarise scored cases. If ``output_dir`` is set, also write them and their ROC, PR and F1 curves."""
    if not output_dir:
        return ScoredCases(cases).summary(threshold_tenths)
    output = JobOutput(cases.sparkSession, output_dir)
    scored = ScoredCases(output.parquet("cases", cases))
    output.csv("roc_pr_points", scored.curves())
    output.csv("f1_points", scored.sweep(threshold_tenths))
    return scored.summary(threshold_tenths)
