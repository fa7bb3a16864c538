"""Spark session configuration required by some pipeline steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 25


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write two years of monthly partitions at once, unless a limit is already set.

    By default, Spark first sorts a task's rows by partition, spilling to disk if needed. It still
    falls back to sorting the remaining rows once the writer limit is reached.
    """
    if spark.conf.get(_MAX_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in original_values.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
