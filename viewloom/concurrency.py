"""Concurrent submission of independent job steps to Spark."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable, max_workers: int | None = None
) -> list:
    """Run steps that trigger Spark jobs in threads, so low-parallelism stages don't leave the cluster idle.

    Steps inherit the caller's job group. All run at once unless ``max_workers`` limits concurrency.
    Results are returned in step order.
    """
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
