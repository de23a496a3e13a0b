"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from viewloom import limits

# These limits are low enough for a few hundred rows to exercise every code path meant for very large data.
TIGHT_LIMITS = {
    limits.MAX_GROUP_ROWS.key: 20,
    limits.MAX_BASKET_ITEMS.key: 12,
    limits.MAX_FACTORED_USERS.key: 2,
    limits.MAX_BLOCK_ITEMS.key: 15,
    limits.MAX_UNSORTED_ITEMS.key: 15,
    limits.MAX_BROADCAST_ITEMS.key: 3,
    limits.MAX_BAND_ROWS.key: 16,
    limits.MAX_BAND_CELLS.key: 25,
    limits.MAX_FOLLOWED_LINKS.key: 19,
    limits.MAX_FETCHED_PARTS.key: 2,
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
