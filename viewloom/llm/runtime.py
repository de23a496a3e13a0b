"""Helpers for broadcasting models and small tables, and for checkpointing shuffle-heavy steps."""

import pickle
import re
from collections.abc import Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from viewloom.limits import Limit
from viewloom.sources.scratch import materialize

# Maximum number of ids and positions to broadcast. Larger joins shuffle the texts instead.
MAX_BROADCAST_VALUES = Limit("spark.viewloom.maxBroadcastValues", 2_000_000)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# These reduce memory and disk usage without affecting results. A session that sets both is never modified.
SESSION_SETTINGS = {_ARROW_BATCH_BYTES_KEY: "4m", _SHUFFLE_CLEANUP_KEY: "true"}


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless the session already configures a size.

    Several copies of each text batch are held outside the executor heap. The setting is not restored,
    because the caller executes the plans later. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SESSION_SETTINGS[_ARROW_BATCH_BYTES_KEY])


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of ``n_values`` integers if it is within the broadcast limit."""
    return broadcast(df) if n_values <= MAX_BROADCAST_VALUES.of(df) else df


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files, unless the session disables cleanup."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_KEY, SESSION_SETTINGS[_SHUFFLE_CLEANUP_KEY])
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


def get_model_memory_budget(settings: Mapping[str, str]) -> int:
    """Return the bytes available to both the driver and each Python worker under these Spark settings.

    An executor's Python workers share its non-heap memory. Returns 0 if ``spark.executor.cores`` is
    unset, because the number of workers is then unknown.
    """
    if "spark.executor.cores" not in settings:
        return 0
    n_workers = int(settings["spark.executor.cores"]) // int(
        settings.get("spark.task.cpus", 1)
    )
    executor_heap, driver_heap = (
        _parse_memory_size(settings.get(f"spark.{role}.memory", "1g"))
        for role in ("executor", "driver")
    )
    configured_memory = settings.get("spark.executor.pyspark.memory") or settings.get(
        "spark.executor.memoryOverhead"
    )
    default_overhead = int(
        executor_heap * float(settings.get("spark.executor.memoryOverheadFactor", 0.1))
    )
    return min(
        (
            _parse_memory_size(configured_memory)
            if configured_memory
            else default_overhead
        )
        // max(n_workers, 1),
        driver_heap,
    )


def _parse_memory_size(size: str) -> int:
    """Parse a Spark memory size string into bytes. The default unit is MiB."""
    number, unit = re.match(r"\s*(\d+)([bkmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


class _ModelPickleWrapper:
    """Cloudpickle wrapper that unpickles as the model. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
