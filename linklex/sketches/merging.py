"""Salting for two-stage aggregation of sketches from a large number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_NUM_MERGE_BUCKETS = 256


def add_merge_salt(df: DataFrame) -> DataFrame:
    """Add the salt column ``merger``, an extra grouping key for the first aggregation stage.

    Every task emits a full sketch for each large group. Without the salt, a single task would have
    to merge them all; with it, the second stage receives at most 256 sketches per group.
    """
    return df.withColumn("merger", spark_partition_id() % _NUM_MERGE_BUCKETS)
