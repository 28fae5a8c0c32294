"""Approximate distinct counts and set overlap using HyperLogLog and theta sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from linklex.graph.matrix import LinkMatrix
from linklex.operators.links import in_degree
from linklex.operators.ranking import require_positive, top_n
from linklex.scratch import materialize
from linklex.sketches.merging import add_merge_salt
from linklex.sketches.neighbourhoods import sketch_neighbourhoods

# A sketch of precision p keeps at most 2 ** p entries, for a standard error near 2 ** (-p / 2).
FINE_PRECISION = 14

# Matrix blocks are smaller by this factor when edges carry sketches instead of scalars.
_SKETCH_LOAD_FACTOR = 6


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Return an HLL sketch's cardinality estimate, independent of insertion order.

    An unmerged sketch uses an order-dependent estimator. Merging the sketch with itself switches
    to the estimator that depends only on the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_referrers(edges: DataFrame) -> DataFrame:
    """Return the exact in-link ``cnt`` and a distinct-referrer ``estimate`` per ``page_id``."""
    num_referrers = _estimate_cardinality(hll_sketch_agg("src", FINE_PRECISION))
    return (
        edges.filter(col("dst").isNotNull())
        .groupBy(col("dst").alias("page_id"))
        .agg(
            count("*").alias("cnt"), least(num_referrers, count("*")).alias("estimate")
        )
    )


def build_daily_sketches(words: DataFrame) -> DataFrame:
    """Return the word ``cnt`` and an HLL ``sketch`` of the words (at most 16 KB) per ``day``."""
    # Hash first so that the empty string is counted; the sketch would otherwise ignore it.
    sketch = hll_sketch_agg(xxhash64("word"), FINE_PRECISION)
    return (
        add_merge_salt(words)
        .groupBy("day", "merger")
        .agg(count("*").alias("cnt"), sketch.alias("sketch"))
        .groupBy("day")
        .agg(F.sum("cnt").alias("cnt"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_vocabulary_sizes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts using only the daily sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "cnt",
        _estimate_cardinality("sketch").alias("day_estimate"),
        _estimate_cardinality(cumulative_sketch).alias("total_estimate"),
    )


def reach(edges: DataFrame, clicks: int = 3) -> DataFrame:
    """Estimate how many nodes can reach each ``node`` within ``clicks`` hops, including itself.

    Each iteration merges a node's set with those of its referrers, so it sends at most one sketch
    per edge regardless of set size (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    require_positive(clicks=clicks)
    estimate = coalesce(_estimate_cardinality("sketch"), "size").alias("estimate")
    with LinkMatrix(edges.select("src", "dst"), _SKETCH_LOAD_FACTOR) as matrix:
        return materialize(
            sketch_neighbourhoods(matrix, clicks).select("node", estimate)
        )


def estimate_referrer_overlap(edges: DataFrame, n: int = 20) -> DataFrame:
    """Estimate the pairwise Jaccard ``overlap`` of referrers among the ``n`` most linked pages."""
    top_pages = top_n(in_degree(edges), "page_id", n).select(
        col("page_id").alias("dst"),
        row_number().over(Window.orderBy("page_id")).alias("place"),
    )
    sketches = (
        add_merge_salt(edges.select("src", "dst").join(broadcast(top_pages), "dst"))
        .groupBy("dst", "place", "merger")
        .agg(theta_sketch_agg("src", FINE_PRECISION).alias("sketch"))
        .groupBy("dst", "place")
        .agg(theta_union_agg("sketch", FINE_PRECISION))
    )
    preceding_positions = explode(sequence(lit(0), col("place") - 1))
    pairs = sketches.toDF("page_a", "place", "a").join(
        sketches.toDF("page_b", "place", "b").withColumn("place", preceding_positions),
        "place",
    )
    intersection = theta_sketch_estimate(theta_intersection("a", "b"))
    union = theta_sketch_estimate(theta_union("a", "b", FINE_PRECISION + 2))
    return pairs.select(
        "page_a", "page_b", least(intersection / union, lit(1.0)).alias("overlap")
    )
