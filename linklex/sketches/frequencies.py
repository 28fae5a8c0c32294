"""Approximate frequencies using count-min and frequent-item sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    xxhash64,
)

from linklex.operators.counts import sum_counts
from linklex.sketches.merging import add_merge_salt

# Each row of the count-min sketch overestimates by more than 0.00001 of the total with probability
# below 1 / e, so the probability that all four rows do is below 2%.
WIDTH = math.ceil(math.e / 0.00001)
DEPTH = 4


def _hash_to_cells(column: str) -> Column:
    """Hash ``column`` to one cell per sketch row, returned as indices into the flattened sketch."""
    return array(
        *[
            pmod(xxhash64(lit(row), column), lit(WIDTH)) + row * WIDTH
            for row in range(DEPTH)
        ]
    )


def build_count_min_sketch(edges: DataFrame) -> DataFrame:
    """Build a count-min sketch of link targets as ``DEPTH * WIDTH`` rows of ``cell`` and ``cnt``.

    Empty cells are included. Two sketches can be merged by summing ``cnt`` per ``cell``.
    """
    hits = edges.filter(col("dst").isNotNull()).select(
        explode(_hash_to_cells("dst")), lit(1)
    )
    zero_counts = edges.sparkSession.range(DEPTH * WIDTH).select("id", lit(0))
    return sum_counts(hits.union(zero_counts).toDF("cell", "cnt"), "cell")


def estimate_in_degree(sketch: DataFrame, pages: DataFrame) -> DataFrame:
    """Return an upper-bound in-degree ``estimate`` per ``page_id`` and the ``total`` link count."""
    total = sketch.filter(col("cell") < WIDTH).agg(F.sum("cnt")).scalar()
    return (
        pages.select("page_id")
        .dropna()
        .distinct()
        .withColumn("cell", explode(_hash_to_cells("page_id")))
        .join(sketch, "cell")
        .groupBy("page_id")
        .agg(F.min("cnt").alias("estimate"))
        .withColumn("total", total)
    )


def find_frequent_words(words: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all words that make up at least ``share`` of the rows, and none below half that share.

    Returns ``word``, its ``estimate`` and the exact ``total`` in a single pass that shuffles only
    sketches. With k counters the error is at most 3.5 / k of the total, here ``share`` / 4.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    num_counters = lit(math.ceil(14 / share))
    max_results = lit(math.ceil(2 / share))
    partial_sketch = call_function("approx_top_k_accumulate", col("word"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_words = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        add_merge_salt(words)
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total"))
        # Spark cannot combine zero sketches. With this always-true key, empty input gives no rows.
        .groupBy(col("total") > 0)
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_words).alias("word", "estimate"), "total")
        .filter(col("estimate") >= 0.75 * share * col("total"))
    )
