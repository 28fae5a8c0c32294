"""Breadth-first searches of unbounded depth. Each step follows only the frontier's links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_and, coalesce, col, lit, when

from linklex.graph.flooding import propagate_until_converged, max_label_step
from linklex.graph.matrix import MatrixBlock, Superstep, LinkMatrix
from linklex.graph.propagation import LinkIndex, own_value, received_value, search
from linklex.graph.views import add_reverse_edges
from linklex.operators.skew import get_rows_per_shard
from linklex.scratch import materialize, materialize_with_count

# Bit flags for how a node is connected to the centre.
_FROM_CENTRE, _TO_CENTRE, _ATTACHED = 1, 2, 4
_ALL_FLAGS = _FROM_CENTRE | _TO_CENTRE | _ATTACHED


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its ``distance`` and nearest ``origin`` (smallest on ties)."""
    is_frontier = col("fresh")
    initial_state = origins.withColumns(
        {"distance": lit(0), "origin": col("node"), "fresh": lit(True)}
    )
    links, num_links = materialize_with_count(links.select("src", "dst"))
    settled = initial_state.limit(0)
    if num_links > get_rows_per_shard(links.sparkSession):
        visited, links = _search_origins_in_blocks(
            links, materialize(origins.select("node").distinct())
        )
        if links is None:
            return visited.drop("fresh")
        settled = visited.filter(~is_frontier)
        initial_state = visited.filter(is_frontier)
    with LinkIndex(links) as index:
        reached = search(
            index,
            initial_state,
            is_frontier,
            lambda state: state.filter(~is_frontier),
            distance=coalesce(own_value("distance"), F.min("distance") + 1),
            origin=coalesce(own_value("origin"), F.min("origin")),
            fresh=bool_and("arrived"),
        )
    return reached.union(settled.select(*reached.columns)).drop("fresh")


def _search_origins_in_blocks(
    links: DataFrame, origins: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Run a multi-source BFS on the block matrix.

    Returns the visited nodes, with the frontier flagged as ``fresh``, and the links left to search
    (``None`` if the search converged).
    """

    def send(_: MatrixBlock, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (state[:2] * state[2]).view(np.uint64), state

    def update(_: MatrixBlock, state: np.ndarray, messages: np.ndarray) -> np.ndarray:
        level, origin = messages.view(np.int64)
        is_new = (state[0] == 0) & (level > 0)
        return np.vstack([np.where(is_new, [level + 1, origin], state[:2]), is_new])

    # XOR with this mask maps the smallest id to the largest unsigned value, so max selects it.
    xor_mask = 2**63 - 1
    initial_state = origins.selectExpr(
        "node", "1L as level", f"node ^ {xor_mask} as origin", "1L as fresh"
    )
    with LinkMatrix(links) as matrix:
        state, converged = propagate_until_converged(
            matrix,
            matrix.load(initial_state),
            Superstep(send, update, combine=np.maximum),
        )
        visited = materialize(
            matrix.map_nodes([state], lambda _, rows: rows, initial_state.columns[1:])
            .filter("level > 1")
            .union(initial_state.withColumn("fresh", lit(0)))
            .selectExpr("node", "int(level - 1)", f"origin ^ {xor_mask}", "fresh = 1")
            .toDF("node", "distance", "origin", "fresh")
        )
        if converged:
            return visited, None
        remaining_links = matrix.select_links(
            [state], lambda _, rows: rows[:1], lambda _, dst: dst[0] == 0
        )
        return visited, materialize(remaining_links.select("src", "dst"))


def classify_bow_tie_regions(
    nodes: DataFrame, links: DataFrame, centre: DataFrame
) -> DataFrame:
    """Assign each node a ``region`` relative to the centre: core, in, out, attached or apart.

    The forward, backward and undirected searches run together as three bit flags of one state.
    On a large graph, the first two run on the block matrix beforehand to prune the links.
    """
    links, num_links = materialize_with_count(links.select("src", "dst"))
    known_flags = initial_state = centre.select("node", lit(_ALL_FLAGS).alias("bits"))
    if num_links > get_rows_per_shard(links.sparkSession):
        known_flags, initial_state, links = _propagate_flags_in_blocks(
            links, materialize(known_flags)
        )

    link_mask = when(col("forward"), _FROM_CENTRE | _ATTACHED).otherwise(
        _TO_CENTRE | _ATTACHED
    )
    merged_flags = bit_or(
        col("bits").bitwiseAND(coalesce(received_value(col("passes")), lit(_ALL_FLAGS)))
    )
    initial_state = initial_state.withColumn("fresh", lit(True))
    with LinkIndex(
        add_reverse_edges(links).select("src", "dst", link_mask.alias("passes"))
    ) as index:
        reached = search(
            index,
            initial_state,
            col("fresh"),
            lambda state: state.filter((col("bits") == _ALL_FLAGS) & ~col("fresh")),
            bits=merged_flags,
            fresh=~merged_flags.eqNullSafe(own_value("bits")),
        )

    flags = col("bits")
    region = (
        when(flags == _ALL_FLAGS, "core")
        .when(flags == _TO_CENTRE | _ATTACHED, "in")
        .when(flags == _FROM_CENTRE | _ATTACHED, "out")
        .when(flags == _ATTACHED, "attached")
        .otherwise("apart")
    )
    reached = (
        reached.drop("fresh")
        .union(known_flags)
        .groupBy("node")
        .agg(bit_or(flags).alias("bits"))
    )
    return nodes.join(reached, "node", "left").select("node", region.alias("region"))


def _propagate_flags_in_blocks(
    links: DataFrame, centre: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the forward and backward searches on the block matrix.

    Returns the flagged nodes, those of them that are endpoints of an active link, and the active
    links. A link is active if it could still propagate a new flag.
    """

    def compute_flags(_: MatrixBlock, state: np.ndarray) -> np.ndarray:
        return state[:1] * (_FROM_CENTRE | _ATTACHED) | state[2] * (
            _TO_CENTRE | _ATTACHED
        )

    with LinkMatrix(links) as matrix:
        initial_state = materialize(
            matrix.load(centre.selectExpr("node", "1L as found", "1L as fresh"))
        )
        forward_state, forward_converged = propagate_until_converged(
            matrix, initial_state, max_label_step()
        )
        backward_state, backward_converged = propagate_until_converged(
            matrix, initial_state, max_label_step(backward=True)
        )
        pending_dst_flag = _ATTACHED if forward_converged else _FROM_CENTRE
        pending_src_flag = _ATTACHED if backward_converged else _TO_CENTRE

        def is_active(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
            return ((src[0] & pending_src_flag) == 0) | (
                (dst[0] & pending_dst_flag) == 0
            )

        known_flags = materialize(
            matrix.map_nodes(
                [forward_state, backward_state], compute_flags, ["bits"]
            ).filter("bits > 0")
        )
        active_links = materialize(
            matrix.select_links(
                [forward_state, backward_state], compute_flags, is_active
            )
        )
    endpoints = active_links.selectExpr(
        "stack(2, src, src_mark, dst, dst_mark) as (node, bits)"
    )
    return (
        known_flags.union(centre),
        endpoints.filter("bits > 0").distinct(),
        active_links.select("src", "dst"),
    )
