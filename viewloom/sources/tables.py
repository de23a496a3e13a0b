"""Readers that validate input tables against their declared schemas."""

from collections.abc import Collection, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from viewloom.concurrency import run_concurrently
from viewloom.errors import InputError
from viewloom.sources.filesystem import Location
from viewloom.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS


class Tables:
    """Lazily loaded input tables, each a file or directory at ``<data_dir>/<name>.parquet``.

    All declared columns are required, except those in ``OPTIONAL_COLUMNS`` or ``optional``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ):
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._optional = OPTIONAL_COLUMNS.union(optional)
        self._stored: dict[str, DataFrame] = {}

    def require(self, *names: str) -> "Tables":
        """Open and validate the given tables up front, so that a long job fails fast on bad input."""
        run_concurrently(self.spark, *(partial(self.read, name) for name in names))
        return self

    @cached_property
    def views(self) -> DataFrame:
        return self.read("content_views")

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.read("content_metadata")

    @cached_property
    def users(self) -> DataFrame:
        return self.read("adventurer_metadata")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read("subscriptions")

    @cached_property
    def cancellations(self) -> DataFrame:
        return self.read("cancellations")

    @cached_property
    def rec_lists(self) -> DataFrame:
        return self.read("rec_lists")

    def read(self, name: str, keep_undeclared: bool = False) -> DataFrame:
        """Read a table and cast it to its declared schema, optionally keeping undeclared columns."""
        return self._conform(name, self.as_stored(name), keep_undeclared)

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source with its declared schema.

        The directory may be empty. If it already contains files, their columns are validated up front.
        """
        location = self._location(name)
        if location.holds_data() or not location.exists():
            self.read(name)
        # By default Spark would ignore a file that arrives with a timestamp over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so a single file is passed as a glob.
        source_path = (
            location.pattern
            if location.is_folder()
            else f"{self._folder.pattern}/{{{name}}}.parquet"
        )
        return reader.parquet(source_path)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, without validating or casting columns."""
        if name not in self._stored:
            location = self._location(name)
            if not location.exists():
                raise InputError(f"table {name} is missing: nothing at {location.path}")
            self._stored[name] = self.spark.read.parquet(location.pattern)
        return self._stored[name]

    def _location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def _conform(
        self, name: str, raw_df: DataFrame, keep_undeclared: bool = False
    ) -> DataFrame:
        schema = SCHEMAS[name]
        require_columns(
            raw_df, (c for c in schema.names if c not in self._optional), name
        )
        present_fields = [field for field in schema if field.name in raw_df.columns]
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in present_fields
        ]
        extra_columns = [
            f"`{c}`"
            for c in raw_df.columns
            if keep_undeclared and c not in schema.names
        ]
        return raw_df.selectExpr(*cast_exprs, *extra_columns)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`InputError` listing any required columns missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(
            f"table {table_name} lacks required columns: {', '.join(missing)}"
        )
