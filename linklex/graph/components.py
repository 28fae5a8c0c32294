"""Connected and strongly connected components.

Both algorithms use label propagation with collision-free labels. Label order is randomized so that
long chains of ascending ids do not slow convergence.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from linklex.graph.flooding import (
    TOP_LABEL,
    propagate_until_converged,
    random_labels,
    max_label_step,
)
from linklex.graph.matrix import MatrixBlock, LinkMatrix
from linklex.graph.propagation import LinkIndex, own_value, search
from linklex.graph.views import add_reverse_edges, neighbour_edges, distinct_nodes
from linklex.operators.links import compute_degrees, in_degree
from linklex.operators.ranking import top_n
from linklex.operators.skew import join_skewed, get_rows_per_shard
from linklex.scratch import materialize, materialize_with_count

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The maximum label. A node that starts inactive with it is never updated and propagates nothing.
_EXCLUDED_LABEL = 2**63 - 1

_MIN_LABEL = -(2**63)


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Convert ``node``, ``label`` to ``node``, ``group_id`` (smallest node) and ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    joined = join_skewed(labels, groups, ["label"], size="group_size")
    return joined.select("node", "group_id", "group_size")


def connected_components(
    nodes: DataFrame, edges: DataFrame, patience: int = 16
) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its connected component.

    If the labels have not converged after ``patience`` steps, nodes with the same label are
    contracted and the smaller graph is solved recursively, so the number of steps is logarithmic
    in the diameter.
    """
    placeholder_edges = materialize(nodes.select("node")).withColumn("dst", lit(None))
    with LinkMatrix(neighbour_edges(edges).union(placeholder_edges)) as matrix:
        return matrix_connected_components(matrix, patience=patience).drop("rank")


def _ranks(block: MatrixBlock) -> np.ndarray:
    """Return labels that favor high-degree nodes, which propagate them in the fewest steps."""
    return (256 * np.log2(1 + block.totals)).astype(
        np.int64
    ) * TOP_LABEL + random_labels(block)


def _cross_label_edges(
    block: MatrixBlock, labels: np.ndarray, at_targets: np.ndarray
) -> pa.Table:
    """Return the label pair of each link to a greater label, skipping unlabeled nodes (label 0)."""
    src_labels = labels[0, block.sources]
    dst_labels = at_targets[0, block.targets]
    return pa.table({"src": src_labels, "dst": dst_labels}).filter(
        (src_labels > 0) & (src_labels < dst_labels)
    )


def matrix_connected_components(
    matrix: LinkMatrix, excluded_nodes: DataFrame | None = None, patience: int = 16
) -> DataFrame:
    """Compute :func:`connected_components` on a symmetric matrix, ignoring ``excluded_nodes``.

    Each node also gets a unique ``rank`` that increases with its degree.
    """

    def init_state(block: MatrixBlock, is_excluded: np.ndarray | int = 0) -> np.ndarray:
        labels = np.where(is_excluded, _EXCLUDED_LABEL, _ranks(block))
        return np.vstack([labels, labels != _EXCLUDED_LABEL])

    def get_labels_and_ranks(block: MatrixBlock, state: np.ndarray) -> np.ndarray:
        return np.stack([state[0], _ranks(block)])

    if excluded_nodes is None:
        state = matrix.made(init_state)
    else:
        state = matrix.load(excluded_nodes.select("node", lit(1)), init_state)
    state, converged = propagate_until_converged(
        matrix, state, max_label_step(), patience
    )
    labels = matrix.map_nodes([state], get_labels_and_ranks, ["label", "rank"])
    labels = materialize(labels.filter(col("label") != _EXCLUDED_LABEL))
    if converged:
        return labels
    contracted_edges = matrix.map_links(
        labels.drop("rank"), 1, _cross_label_edges, "src bigint, dst bigint"
    )
    contracted_edges = materialize(contracted_edges.distinct())

    contracted_nodes = labels.select(col("label").alias("node")).distinct()
    label_mapping = connected_components(
        contracted_nodes, contracted_edges, patience
    ).toDF("label", "merged")
    relabelled = join_skewed(labels, label_mapping, ["label"])
    return materialize(relabelled.select("node", col("merged").alias("label"), "rank"))


def strongly_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its strongly connected component (SCC).

    Each pass finds the highest-priority label upstream and downstream of every node. If the two
    match, the node belongs to that label's SCC. A link whose endpoints differ in either label is
    in no SCC and is dropped, splitting the remaining graph into progressively smaller subgraphs.
    """
    links, link_count = materialize_with_count(links.filter(col("src") != col("dst")))
    is_resolved = col("upstream") == col("downstream")
    # Nodes that no pass assigns to a component keep their own id as a singleton label.
    assignments = [
        nodes.select("node", lit(0).alias("pass"), col("node").alias("label"))
    ]
    while link_count:
        # Give the highest in-degree node the top-priority label so the giant SCC resolves at once.
        pass_number = len(assignments)
        pivot = top_n(in_degree(links), "page_id", 1).first().page_id
        converged = False
        if link_count > get_rows_per_shard(links.sparkSession):
            resolved_nodes, links, converged = _run_block_scc_pass(
                links, pivot, seed=pass_number
            )
            assignments.append(resolved_nodes.select("node", lit(pass_number), "label"))
        if not converged:
            with LinkIndex(add_reverse_edges(links)) as index:
                state = _propagate_min_labels(index, links, pivot, seed=pass_number)
                assignments.append(
                    state.filter(is_resolved).select(
                        "node", lit(pass_number), "upstream"
                    )
                )
                links = materialize(
                    _filter_same_label_links(index, state.filter(~is_resolved))
                )
        links, link_count = materialize_with_count(_trim_sources_and_sinks(links))
    label = struct(F.max("pass"), max_by("label", "pass")).alias("label")
    return reduce(DataFrame.union, assignments).groupBy("node").agg(label)


def _run_block_scc_pass(
    links: DataFrame, pivot: int, seed: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Run one SCC pass and return the labeled nodes, the remaining links and a convergence flag.

    If labels are still propagating along a long path, only the known part of the pivot's SCC gets
    a ``label``. It is contracted into the pivot, and the pass must be rerun on the smaller graph.
    """

    def init_state(block: MatrixBlock) -> np.ndarray:
        labels = np.where(
            block.nodes.to_numpy() == pivot, TOP_LABEL, random_labels(block, seed)
        )
        return np.stack([labels, np.ones_like(labels)])

    def flag_resolved(_: MatrixBlock, state: np.ndarray) -> np.ndarray:
        upstream, downstream = state[::2]
        is_resolved = (upstream == downstream) & (converged | (upstream == TOP_LABEL))
        return np.stack([is_resolved, upstream, downstream])

    def should_keep_link(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return (
            (src[0] == 0) & (src == dst).all(axis=0)
            if converged
            else (src[0] & dst[0]) == 0
        )

    with LinkMatrix(links.select("src", "dst")) as matrix:
        initial_state = matrix.made(init_state)
        states, converged_flags = zip(
            *(
                propagate_until_converged(
                    matrix, initial_state, max_label_step(reverse)
                )
                for reverse in (False, True)
            )
        )
        converged = all(converged_flags)
        label = (TOP_LABEL - col("upstream") + _MIN_LABEL).alias("label")
        resolved_nodes = matrix.map_nodes(
            states, flag_resolved, ["is_closed", "upstream"]
        ).filter("is_closed = 1")
        contracted_endpoints = [
            when(col(f"{endpoint}_mark") == 1, pivot)
            .otherwise(col(endpoint))
            .alias(endpoint)
            for endpoint in ("src", "dst")
        ]
        remaining_links = (
            matrix.select_links(states, flag_resolved, should_keep_link)
            .select(*contracted_endpoints)
            .distinct()
        )
        return (
            materialize(resolved_nodes.select("node", label)),
            materialize(remaining_links),
            converged,
        )


def _propagate_min_labels(
    index: LinkIndex, links: DataFrame, pivot: int, seed: int
) -> DataFrame:
    # The hash is a bijection on bigints. The XOR mask gives the pivot the minimum label.
    xor_mask = xxhash64(lit(seed), lit(pivot).cast("bigint")).bitwiseXOR(
        lit(_MIN_LABEL)
    )
    label = xxhash64(lit(seed), "node").bitwiseXOR(xor_mask)
    initial_state = distinct_nodes(links).withColumns(
        {"upstream": label, "downstream": label, "changed": lit(True)}
    )

    is_own_state = ~col("arrived")
    is_forward = col("forward")
    upstream = F.min(when(is_own_state | is_forward, col("upstream")))
    downstream = F.min(when(is_own_state | ~is_forward, col("downstream")))
    is_final = (greatest("upstream", "downstream") == _MIN_LABEL) & ~col("changed")
    return search(
        index,
        initial_state,
        col("changed"),
        lambda state: state.filter(is_final),
        upstream=upstream,
        downstream=downstream,
        changed=(upstream < own_value("upstream"))
        | (downstream < own_value("downstream")),
    ).drop("changed")


def _trim_sources_and_sinks(links: DataFrame) -> DataFrame:
    """Drop the links of nodes with zero in-degree or out-degree, which cannot be on a cycle."""
    interior_nodes = compute_degrees(links).filter(
        (col("in_links") > 0) & (col("out_links") > 0)
    )
    for join_key, degree_col in (("src", "out_links"), ("dst", "in_links")):
        valid_endpoints = interior_nodes.withColumnRenamed("page_id", join_key)
        links = join_skewed(links, valid_endpoints, [join_key], "left_semi", degree_col)
    return links.select("src", "dst")


def _filter_same_label_links(index: LinkIndex, state: DataFrame) -> DataFrame:
    """Return the links whose endpoints have the same upstream and downstream labels."""
    is_forward = col("forward")
    sender = col("src")
    receiver = col("node")
    return (
        index.follow(state)
        .groupBy(
            when(is_forward, sender).otherwise(receiver).alias("src"),
            when(is_forward, receiver).otherwise(sender).alias("dst"),
            "upstream",
            "downstream",
        )
        .count()
        .filter(col("count") == 2)
        .select("src", "dst")
    )
