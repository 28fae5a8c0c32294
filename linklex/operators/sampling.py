"""Deterministic, exact-size sampling with replacement.

``DataFrame.sample`` guarantees neither the size nor the rows, since it depends on partitioning.
Here each draw is a hash of the seed and the draw index, so any task can compute any draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, conv, count, lit, sha1, substring

from linklex.functions.text import normalize


def sample_positions(
    spark: SparkSession, seed: str, draws: int, population: int
) -> DataFrame:
    """Sample ``draws`` positions below ``population``; return each ``line_no`` and its ``weight``.

    Draw i is the first 15 hex digits of the SHA-1 of ``seed:i``, modulo the population size. The
    seed is trimmed and lowercased. An empty population yields no rows.
    """
    if draws < 0 or population < 0:
        raise ValueError("draws and population must not be negative")
    digest = sha1(concat_ws(":", normalize(lit(seed)), col("id").cast("string")))
    position = conv(substring(digest, 1, 15), 16, 10).cast("bigint") % max(
        population, 1
    )
    return (
        spark.range(draws if population else 0)
        .groupBy(position.alias("line_no"))
        .agg(count("*").alias("weight"))
    )


def take_rows(
    rows: DataFrame, sample: DataFrame, position_col: str = "line_no"
) -> DataFrame:
    """Return the rows whose ``position_col`` value was sampled, each with its ``weight``."""
    return rows.join(sample.withColumnRenamed("line_no", position_col), position_col)
