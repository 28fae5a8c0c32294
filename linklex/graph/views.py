"""Node and link views of an edge table, which may contain duplicates and null ``dst`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null ids that appear in ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("node")).dropna().distinct()


def distinct_links(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null (``src``, ``dst``) pairs, including self-loops."""
    return edges.select("src", "dst").dropna().distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (flagged ``forward``) and its reverse, preserving other columns."""

    def build_edge(src_col: str, dst_col: str, forward: bool):
        return struct(
            col(src_col).alias("src"),
            col(dst_col).alias("dst"),
            lit(forward).alias("forward"),
        )

    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    both_directions = array(
        build_edge("src", "dst", True), build_edge("dst", "src", False)
    )
    return edges.select(inline(both_directions), *other_columns)


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, without self-loops and with the smaller id as ``src``."""
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def neighbour_links(edges: DataFrame) -> DataFrame:
    """Return the undirected graph as one link in each direction between neighbours."""
    return add_reverse_edges(neighbour_pairs(edges)).drop("forward")


def neighbour_edges(edges: DataFrame) -> DataFrame:
    """Like :func:`neighbour_links`, but skip deduplication to avoid a shuffle."""
    return add_reverse_edges(edges.filter(col("src") != col("dst"))).select(
        "src", "dst"
    )
