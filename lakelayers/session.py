"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates far more classes than the default codegen cache size of 100, and many are reused.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With a class loader per session, every stream restart would recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let AQE use a shuffled hash join, which avoids sorting, when every partition of the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these defaults, so any other session also works."""
    builder = SparkSession.builder.appName("lakelayers").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep them, as they use a cloned session."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
