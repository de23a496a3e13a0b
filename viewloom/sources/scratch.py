"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewloom.errors import StorageError
from viewloom.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# SparkContext local property, inherited by any threads that a job starts.
_SCOPE_PROPERTY = "viewloom.scratchScope"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage as Parquet and reading it back.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader and gives
    the optimizer accurate size statistics.
    """
    location = new_scratch_location(df.sparkSession)
    # Dictionary encoding would slow the write and make a large table look small enough to broadcast.
    df.write.option("parquet.enable.dictionary", False).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.pattern)


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique scratch location accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    run_dir = _get_run_folder(spark, get_checkpoint_root(spark))
    return (
        run_dir
        / (spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or "")
        / uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written elsewhere before then."""
    sc = spark.sparkContext
    scope_name = f"scope-{uuid4().hex}"
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with (
        _get_run_folder(spark, get_checkpoint_root(spark)) / scope_name
    ).created_for_a_while():
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_name)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise StorageError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return root or tempfile.gettempdir()


@cache
def _get_run_folder(spark: SparkSession, root: str) -> Location:
    run_dir = Location(spark, root) / f"viewloom-{uuid4().hex}"
    run_dir.create_for_this_run()
    return run_dir
