"""Writers for a job's output directory."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from viewloom.errors import StorageError
from viewloom.sources.filesystem import Location
from viewloom.sources.scratch import materialize, new_scratch_location

log = logging.getLogger(__name__)

# RFC 4180 quoting with a header, preserving whitespace around values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_LOGGED_ROWS = 20


class JobOutput:
    """Writes each named result of a job to a subdirectory of its output directory.

    Writing the same name again overwrites that result. The output directory itself is never cleared,
    and attempting to overwrite a subdirectory that this library did not write raises an error.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        """If ``output_dir`` is not set, results go to scratch space and last until the application exits."""
        self._spark = spark
        self.folder = (
            Location(spark, output_dir) if output_dir else new_scratch_location(spark)
        )

    def parquet(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        row_group_bytes: int | None = None,
        on_write: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write a Parquet table and read it back. The ``on_write`` transform runs in the write stage."""
        target = self.claim(name)
        writer = _create_writer(on_write(_rebalance(df, partition_by)), partition_by)
        if row_group_bytes:
            writer = writer.option("parquet.block.size", row_group_bytes)
        writer.parquet(target.path)
        quoted_columns = (f"`{column.replace('`', '``')}`" for column in df.columns)
        return (
            self._spark.read.schema(df.schema)
            .parquet(target.pattern)
            .select(*quoted_columns)
        )

    def csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> str:
        """Write CSV files, each with a header, and return the directory path."""
        target = self.claim(name)
        _create_writer(_rebalance(df, partition_by), partition_by).options(
            **CSV_OPTIONS | options
        ).csv(target.path)
        return target.path

    def report(self, name: str, df: DataFrame) -> None:
        """Write a summary as CSV under ``reports`` and log its first rows."""
        summary = materialize(df)
        path = self.csv(f"reports/{name}", summary)
        if log.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in summary.take(_MAX_LOGGED_ROWS)
            )
            log.info("report %s, written to %s%s", name, path, preview)

    def claim(self, name: str) -> Location:
        """Reserve and return a result's location using a marker file. Raise if it exists without a marker."""
        target = self.folder / name
        marker = self.folder / "_written" / name
        if not marker.exists():
            if target.exists():
                raise StorageError(
                    f"{target.path} was not written by this job; not replacing it"
                )
            marker.touch()
        return target


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions produce one file and skewed partitions are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _create_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)
