"""Exact triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    when,
)

from linklex.graph.views import neighbour_pairs
from linklex.operators.skew import join_skewed
from linklex.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Count the ``neighbours`` and ``triangles`` of every ``node`` that has a neighbour.

    Each undirected edge is oriented towards its higher-degree endpoint. With m edges, this bounds
    the out-degree by sqrt(2m) and leaves hubs with almost no outgoing edges. Each triangle is found
    once, by intersecting the adjacency lists of an edge's endpoints, so the pairs of a node's
    neighbours are never enumerated.
    """
    pairs = materialize(neighbour_pairs(edges))
    degrees = materialize(
        pairs.select(explode(array("src", "dst")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("neighbours"))
    )
    for endpoint in ("src", "dst"):
        pairs = join_skewed(
            pairs,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            size=f"{endpoint}_degree",
        )

    src_is_lower = col("src_degree") <= col("dst_degree")
    adjacency = materialize(
        pairs.groupBy(
            when(src_is_lower, col("src")).otherwise(col("dst")).alias("low")
        ).agg(
            collect_list(when(src_is_lower, col("dst")).otherwise(col("src"))).alias(
                "above_low"
            )
        )
    )
    candidate_edges = adjacency.filter(size("above_low") > 1).withColumn(
        "middle", explode("above_low")
    )
    triangles = (
        join_skewed(
            candidate_edges, adjacency.toDF("middle", "above_middle"), ["middle"]
        )
        .withColumn("top", explode(array_intersect("above_low", "above_middle")))
        .select(explode(array("low", "middle", "top")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("triangles"))
    )
    return degrees.join(triangles, "node", "left").fillna(0, ["triangles"])
