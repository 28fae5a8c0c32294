"""Bidirectional breadth-first search (BFS) for shortest paths between many node pairs.

The nodes that one search side reaches in a step are stored as a single row of arrays. Frontiers are
routed to the blocks that hold their adjacency lists, and the expanded links are then partitioned by
pair to separate new nodes from visited ones. Rows are bundled, so no step shuffles one row per link
or even per node.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
)

from linklex.graph.link_lists import (
    BUNDLE_SCHEMA,
    AdjacencyLists,
    pack_bundles,
    bundle_rows,
    stable_hash,
    chunk_by_size,
    task_count,
    unpack_bundles,
)
from linklex.scratch import Checkpoint, CheckpointedUnion, materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A side with at most this many frontier links is always expanded, which reduces the step count.
_LOW_DEGREE_THRESHOLD = 32

# Approximate per-task limits on the links expanded by a block and received by a group.
_FOLLOWED_PER_TASK = 4_000_000
_RECEIVED_PER_TASK = 1_000_000

# A pair with more links and visited nodes than this is split into slices by node to limit skew.
_LARGEST_SLICE = 250_000

SIDE_KEYS = ["pair", "outward"]
_REACHED_COLUMNS = [*SIDE_KEYS, "distance", "nodes", "paths"]


class SearchLayer(NamedTuple):
    """The result of one BFS step.

    ``sides`` holds the expanded sides and their new ``distance``. ``arrivals`` holds the links from
    ``src`` to each new ``node``, with the fraction (``part``) of the node's paths that use the link.
    ``meetings`` holds each ``node`` where two sides meet, with the number of paths ``through`` it,
    their ``length`` and the node's distance from the source (``out_distance``).
    """

    sides: DataFrame
    arrivals: DataFrame
    meetings: DataFrame


def bidirectional_bfs(
    lists: AdjacencyLists, endpoints: DataFrame
) -> Iterator[SearchLayer]:
    """Search all pairs from both ends until their sides meet, yielding one layer per step.

    ``endpoints`` holds the start ``node`` of each side and the ``cost`` of expanding it. The visited
    nodes of finished pairs are pruned whenever the number of active pairs has halved.
    """
    endpoints = endpoints.withColumns({"distance": lit(0), "seen": lit(1)})
    initial_layer = endpoints.withColumns(
        {"nodes": array("node"), "paths": array(lit(1.0))}
    )
    reached = CheckpointedUnion(initial_layer.select(*_REACHED_COLUMNS))
    sides, num_sides, workload = _get_active_sides(endpoints.drop("node"))
    num_sides_at_last_prune = num_sides
    while num_sides:
        radii = sides.selectExpr(*SIDE_KEYS, "distance as radius", "growing", "slices")
        visited = reached.rows.join(broadcast(radii), SIDE_KEYS)
        if 2 * num_sides <= num_sides_at_last_prune:
            visited = materialize(visited)
            num_sides_at_last_prune = num_sides
            reached = CheckpointedUnion(visited.select(*_REACHED_COLUMNS))
        layer = materialize(_expand_frontiers(lists, visited, workload))
        links_expr = "inline(arrays_zip(heads, tails, parts)) as (node, src, part)"
        yield SearchLayer(
            sides.filter("growing").selectExpr(*SIDE_KEYS, "distance + 1 as distance"),
            layer.selectExpr(*SIDE_KEYS, "distance", links_expr),
            layer.select("pair", inline("meetings")),
        )
        reached.add(layer)
        sides, num_sides, workload = _get_active_sides(
            _advance_sides(lists, sides, layer)
        )


def _get_active_sides(sides: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the sides of pairs that can still meet, flagging those to expand next as ``growing``.

    Also returns the number of sides and the next step's workload (links plus visited nodes).
    """
    pair_window = Window.partitionBy("pair")
    checkpoint = Checkpoint()
    workload = F.sum(expr("seen + if(growing, cost, 0)"))
    active_sides = checkpoint.save(
        sides.withColumn("open", count_if(col("cost") > 0).over(pair_window))
        .withColumn("least", F.min("cost").over(pair_window))
        .filter(col("open") == 2)
        .withColumn(
            "growing", col("cost") <= greatest("least", lit(_LOW_DEGREE_THRESHOLD))
        )
        .withColumn("slices", ceil(workload.over(pair_window) / _LARGEST_SLICE))
        .drop("open", "least"),
        count=count("*"),
        load=workload,
    )
    return active_sides, checkpoint.metrics["count"], checkpoint.metrics["load"]


def _advance_sides(
    lists: AdjacencyLists, sides: DataFrame, layer: DataFrame
) -> DataFrame:
    """Update each side's distance, ``seen`` count and next expansion ``cost`` (0 once it has met)."""
    frontier = layer.selectExpr(*SIDE_KEYS, "nodes as node")
    costs = lists.ask(
        frontier,
        "cost",
        _sum_costs_by_side,
        "pair bigint, outward boolean, cost bigint",
    )
    return (
        sides.selectExpr(
            *SIDE_KEYS, "distance", "seen", "if(growing, 0, cost) as cost", "0 as met"
        )
        .union(
            layer.selectExpr(
                *SIDE_KEYS, "distance", "size(nodes)", "0", "size(meetings)"
            )
        )
        .union(costs.selectExpr(*SIDE_KEYS, "0", "0", "cost", "0"))
        .groupBy(*SIDE_KEYS)
        .agg(
            F.max("distance").alias("distance"),
            F.sum("seen").alias("seen"),
            expr("if(sum(met) = 0, sum(cost), 0)").alias("cost"),
        )
    )


def _sum_costs_by_side(
    asked: pa.Table, places: np.ndarray, costs: pa.Array
) -> list[pa.RecordBatch]:
    with_costs = asked.append_column("cost", costs.take(places))
    sums = with_costs.group_by(SIDE_KEYS, use_threads=False).aggregate(
        [("cost", "sum")]
    )
    return (
        sums.select([*SIDE_KEYS, "cost_sum"])
        .rename_columns([*SIDE_KEYS, "cost"])
        .to_batches()
    )


def _expand_frontiers(
    lists: AdjacencyLists, visited: DataFrame, workload: int
) -> DataFrame:
    """Expand the growing frontiers by one hop and compare the result with the visited nodes."""
    groups = task_count(visited, workload, _RECEIVED_PER_TASK)
    num_batches = workload // (lists.blocks * _FOLLOWED_PER_TASK) + 1
    columns = [*SIDE_KEYS, "distance", "slices", "paths", "nodes as node"]
    bundles = [
        bundle_rows(
            visited.selectExpr(*columns).coalesce(groups),
            partial(_bundle_by_group, groups),
        )
    ]
    for batch in range(num_batches):
        frontier = visited.filter(
            f"growing and distance = radius and pair % {num_batches} = {batch}"
        )
        frontier = frontier.withColumn("distance", col("distance") + 1).selectExpr(
            *columns
        )
        bundles.append(
            lists.ask(
                frontier.coalesce(groups),
                "far",
                partial(_follow, groups),
                BUNDLE_SCHEMA,
            )
        )
    node_type = lists.node_type
    schema = (
        f"pair bigint, outward boolean, distance int, nodes array<{node_type}>, paths array<double>, "
        f"heads array<{node_type}>, tails array<{node_type}>, parts array<double>, "
        f"meetings array<struct<node: {node_type}, length: int, out_distance: int, through: double>>"
    )
    partitioned = reduce(DataFrame.union, bundles).repartitionById(groups, "address")
    return partitioned.groupBy("address").applyInArrow(_find_newly_reached, schema)


def _follow(
    groups: int, front: pa.Table, places: np.ndarray, lists: pa.Array
) -> Iterator[pa.RecordBatch]:
    degrees = lists.value_lengths().to_numpy()[places]
    for chunk in chunk_by_size(degrees):
        neighbours = lists.take(places[chunk]).flatten()
        yield from _bundle_by_group(
            groups, front.take(chunk.repeat(degrees[chunk])), neighbours
        )


def _bundle_by_group(
    groups: int, rows: pa.Table, far: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Hash-partition visited nodes into bundles, or their links if the targets ``far`` are given."""
    row_nodes = rows["node"]
    src, node = (
        (pa.nulls(len(rows), row_nodes.type), row_nodes)
        if far is None
        else (row_nodes, far)
    )
    partition_ids = (
        stable_hash(rows["pair"]) + stable_hash(node) % rows["slices"].to_numpy()
    ) % groups
    rows = rows.drop_columns(["slices", "node"])
    return pack_bundles(
        rows.append_column("node", node).append_column("src", src), partition_ids
    )


def _find_newly_reached(dealt: pa.Table) -> pa.Table:
    """Return each side's new ``nodes``, their ``paths`` counts and incoming links, and ``meetings``.

    Once a pair has met, only the links to its meeting nodes are kept.
    """
    rows = unpack_bundles(dealt["data"])
    pair, outward, distance, row_paths = (
        rows[name].to_numpy() for name in (*SIDE_KEYS, "distance", "paths")
    )
    nodes, sources = (rows[name].combine_chunks() for name in ("node", "src"))
    pair = pair - pair.min()
    is_link = np.asarray(sources.is_valid())

    # A visit is a distinct (pair, node, direction). A pair's two visits to a node sort adjacently.
    keys = (
        2 * (pair * len(nodes) + nodes.dictionary_encode().indices.to_numpy()) + outward
    )
    keys, row_to_visit = np.unique(keys, return_inverse=True)
    visited_rows = np.flatnonzero(~is_link)
    visit_to_row = np.empty(len(keys), np.intp)
    visit_to_row[row_to_visit] = np.arange(len(row_to_visit))
    visit_to_row[row_to_visit[visited_rows]] = visited_rows
    is_new = is_link[visit_to_row]
    paths = np.where(
        is_new, np.bincount(row_to_visit, row_paths, len(keys)), row_paths[visit_to_row]
    )

    backward = np.flatnonzero(np.diff(keys >> 1) == 0)
    forward = backward + 1
    is_frontier = is_new & ~np.isin(pair[visit_to_row], pair[visit_to_row[forward]])
    keep_mask = is_frontier.copy()
    keep_mask[backward], keep_mask[forward] = is_new[backward], is_new[forward]
    frontier = np.flatnonzero(is_frontier)
    link_rows = np.flatnonzero(keep_mask[row_to_visit])
    side_ids = 2 * pair + outward
    side_ids = side_ids.astype(np.min_scalar_type(side_ids.max()))
    unique_sides, first_idx = np.unique(side_ids[link_rows], return_index=True)

    def collect_by_side(
        row_idx: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> dict[str, pa.Array]:
        order = np.argsort(side_ids[row_idx], kind="stable")
        offsets = np.append(
            np.searchsorted(side_ids[row_idx[order]], unique_sides), len(row_idx)
        )
        return {
            name: pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))
            for name, values in columns.items()
        }

    meetings = {
        "node": nodes.take(visit_to_row[forward]),
        "length": distance[visit_to_row[forward]] + distance[visit_to_row[backward]],
        "out_distance": distance[visit_to_row[forward]],
        "through": paths[forward] * paths[backward],
    }
    meeting_rows = visit_to_row[np.where(is_new[forward], forward, backward)]
    fractions = row_paths[link_rows] / paths[row_to_visit[link_rows]]
    return pa.table(
        {
            name: rows[name].take(link_rows[first_idx])
            for name in (*SIDE_KEYS, "distance")
        }
        | collect_by_side(
            visit_to_row[frontier],
            nodes=nodes.take(visit_to_row[frontier]),
            paths=paths[frontier],
        )
        | collect_by_side(
            link_rows,
            heads=nodes.take(link_rows),
            tails=sources.take(link_rows),
            parts=fractions,
        )
        | collect_by_side(
            meeting_rows, meetings=pa.record_batch(meetings).to_struct_array()
        )
    )
