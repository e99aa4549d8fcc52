"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

PLANNING_SETTINGS = {
    # Capturing the Python call site of every column expression can dominate a small job's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Window functions are CPU-heavy per shuffled byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # A run reuses more generated classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A file stream would otherwise launch one listing task per file in each micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one if none is active."""
    builder = SparkSession.builder.appName("tickerloom")
    builder = builder.config(map={**PLANNING_SETTINGS, **(settings or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply :func:`temporary_settings` only for keys that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, defaults)
