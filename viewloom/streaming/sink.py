"""An exactly-once upsert sink on plain Parquet, for use with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df

_COMMITTED = "_COMMITTED"
_SNAPSHOT, _CHANGES = "snapshot", "changes"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _Version(NamedTuple):
    batch_id: int
    kind: str
    name: str


class UpsertTable:
    """A table with one row per key, where each micro-batch writes its changes to a new version directory.

    Versions are immutable and visible only once their commit marker exists, so writes are atomic and
    replayed batches are detected. An upsert reads existing data only for compaction: when there are more
    than ``compact_after`` live versions, they are merged into a snapshot to limit read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        key_cols: Sequence[str],
        schema: str,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(key_cols)
        self._schema = schema
        self._compact_after = compact_after
        self._empty = create_small_df(spark, [], schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, considering only batch IDs below ``before`` if it is given."""
        stored_df = self._stored(before)
        if len(self._live(before)) <= 1:
            return stored_df.select(*self._empty.columns)
        latest_row = max_by(
            struct(*self._empty.drop(*self._keys).columns), "batch_id"
        ).alias("row")
        return (
            stored_df.groupBy(*self._keys)
            .agg(latest_row)
            .select("*", "row.*")
            .select(*self._empty.columns)
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert rows unless the batch is already committed. The input must have one row per key."""
        live_versions = self._live()
        if live_versions and live_versions[-1].batch_id >= batch_id:
            # A stateful stream commits its state only if the replayed batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        self._commit(
            updates_df.to(self._empty.schema),
            batch_id,
            _CHANGES if live_versions else _SNAPSHOT,
        )
        if len(live_versions) >= self._compact_after:
            self._commit(self.read(), batch_id, _SNAPSHOT)

    def superseded(self) -> list[str]:
        """Return version paths no longer needed for reads or replays, for a retention policy to delete."""
        versions = self._versions()
        retained = self._live(before=versions[-1].batch_id) if versions else []
        return [
            (self._folder / version.name).path
            for version in versions
            if retained and version < retained[0]
        ]

    def _stored(self, before: int | None = None) -> DataFrame:
        """Read all rows in the live versions, including superseded rows, with their ``batch_id``."""
        paths = [
            (self._folder / version.name).pattern for version in self._live(before)
        ]
        if not paths:
            return self._empty.withColumn("batch_id", lit(0).cast("long"))
        return self._spark.read.schema(f"{self._schema}, batch_id long").parquet(*paths)

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> None:
        version_dir = self._folder / f"{batch_id:012d}-{kind}-{uuid4().hex}"
        df.withColumn("batch_id", lit(batch_id).cast("long")).write.parquet(
            version_dir.path
        )
        (version_dir / _COMMITTED).touch()

    def _versions(self) -> list[_Version]:
        parsed_names = (
            (name.split("-"), name) for name in self._folder.folders_holding(_COMMITTED)
        )
        return sorted(
            _Version(int(batch_id), kind, name)
            for (batch_id, kind, _), name in parsed_names
        )

    def _live(self, before: int | None = None) -> list[_Version]:
        """Return the latest snapshot and the incremental versions committed after it."""
        versions = [
            v for v in self._versions() if before is None or v.batch_id < before
        ]
        snapshot_index = max(
            (i for i, v in enumerate(versions) if v.kind == _SNAPSHOT), default=0
        )
        return versions[snapshot_index:]


def start_update_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` on each micro-batch; see :func:`start_query`."""
    return start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )


def start_query(
    writer: DataStreamWriter, folder: Location, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint under ``folder``.

    The query triggers every ``interval`` (e.g. '1 minute'); without one, it processes available data and stops.
    State can outgrow the heap, so RocksDB is used unless the session configures another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    conf = folder.spark.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    # A query copies the session config on start, so the provider can be unset afterwards.
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)


def read_state_at_batch(
    spark: SparkSession, folder: Location, batch_id: int
) -> DataFrame:
    """Read the state store (``key``, ``value``) checkpointed under ``folder`` as of a recent batch."""
    return (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load((folder / "checkpoint").path)
    )
