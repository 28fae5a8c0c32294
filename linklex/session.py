"""Spark session configuration. Library functions return the same results with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cache the generated code for an entire loop to avoid recompiling it on each iteration.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Compressed input bytes per small task. The data can expand up to 50x in a hash table.
TASK_BYTES = 8 << 20

# Row counts grow after the scan, so start with more shuffle partitions than scan tasks.
# Adaptive query execution coalesces the small ones.
_PARTITIONS_PER_SCAN_TASK = 4
_MAX_PARTITIONS = 10_000


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding library defaults."""
    builder = SparkSession.builder.appName("linklex").config(
        map={**SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the ``settings`` that the user has not already set."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return overriding(spark, {name: settings[name] for name in unset_names})


@contextmanager
def small_tasks(table: DataFrame, spark: SparkSession | None = None) -> Iterator[None]:
    """Temporarily limit partition sizes, so a larger ``table`` gets more tasks, not larger ones.

    Intended for aggregations on high-cardinality keys, where a task holds its whole input in
    memory. Applies to queries run inside the block on ``spark``, which defaults to the table's
    session. User-configured sizes are preserved, and the shuffle partition count is never lowered.
    """
    spark = spark or table.sparkSession
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(
        _PARTITIONS_PER_SCAN_TASK * size_bytes // TASK_BYTES, _MAX_PARTITIONS
    )
    conf_key = "spark.sql.shuffle.partitions"
    overrides = (
        {conf_key: str(num_partitions)}
        if num_partitions > int(spark.conf.get(conf_key))
        else {}
    )
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "parquet.block.size",
    )
    with use_default_settings(
        spark, dict.fromkeys(size_keys, str(TASK_BYTES))
    ), overriding(spark, overrides):
        yield
