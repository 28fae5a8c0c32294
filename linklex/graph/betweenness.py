"""Approximate betweenness centrality from shortest paths between sampled node pairs.

Each pair contributes the fraction of its shortest paths that pass through a node (Riondato and
Upfal, "ABRA", 2016). Paths are found by bidirectional BFS, expanding the frontier with fewer links
(Borassi and Natale, "KADABRA", 2016). On low-diameter graphs with m links, the frontiers meet after
about sqrt(m) links, whereas a one-directional BFS visits all m. Grids and rings see no speedup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from linklex.graph.link_lists import AdjacencyLists
from linklex.graph.meetings import SIDE_KEYS, SearchLayer, bidirectional_bfs
from linklex.operators.numbering import number_rows
from linklex.operators.ranking import require_positive
from linklex.scratch import (
    Checkpoint,
    CheckpointedUnion,
    materialize,
    materialize_with_count,
    scratch_scope,
)

# Maximum number of pairs searched per batch. Bounds disk usage and broadcast size.
_MAX_BATCH_SIZE = 65_536


def betweenness(
    nodes: DataFrame,
    links: DataFrame,
    max_error: float = 0.2,
    leaders: int = 100,
    pairs: int = 8192,
    min_share: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return each ``node`` with its estimated ``betweenness`` and ``standard_error``.

    Betweenness is the sum, over all ordered pairs of other nodes, of the fraction of their shortest
    directed paths that pass through the node. Sampling starts with ``pairs`` pairs and continues
    until the mean relative standard error of the top ``leaders`` nodes is at most ``max_error``.
    For this check, estimates are floored at ``min_share`` of all pairs, so the sample size need not
    grow with the graph. If every pair gets sampled, the result is exact.

    Nodes on no sampled path get 0, with the error of a single hit. ``links`` must be distinct.
    """
    require_positive(pairs=pairs, leaders=leaders)
    if max_error <= 0 or min_share <= 0:
        raise ValueError("max_error and min_share must be positive")

    sums = nodes.withColumns({"total": lit(0.0), "squares": lit(0.0)})
    checkpoint = Checkpoint()
    sample_size = 0
    required_size = pairs
    with AdjacencyLists(links.filter(col("src") != col("dst"))) as adjacency:
        degrees = materialize(adjacency.degrees())
        sources, source_count = _shuffle_endpoints(degrees.filter("outward"), seed)
        targets, target_count = _shuffle_endpoints(degrees.filter("not outward"), seed)
        population = source_count * target_count
        while sample_size < min(required_size, population):
            batch_end = min(required_size, population, sample_size + _MAX_BATCH_SIZE)
            with scratch_scope(nodes.sparkSession):
                sampled_pairs = _sample_pairs(
                    nodes.sparkSession.range(sample_size, batch_end),
                    source_count,
                    target_count,
                )
                endpoints = materialize(_ends(sampled_pairs, sources.union(targets)))
                dependencies = _compute_pair_dependencies(
                    endpoints, list(bidirectional_bfs(adjacency, endpoints))
                )
                combined = sums.union(
                    dependencies.withColumn("squares", col("credit") ** 2)
                )
                updated_sums = combined.groupBy("node").sum("total", "squares")
                sums = checkpoint.save(updated_sums.toDF("node", "total", "squares"))
            sample_size = batch_end
            estimates = _compute_estimates(sums, sample_size, population)
            error = _relative_error(estimates, leaders, min_share * population)
            # The error scales as 1/sqrt(n). Oversample by 20% so another batch is rarely needed.
            required_size = (
                math.ceil(1.2 * sample_size * (error / max_error) ** 2)
                if error > max_error
                else sample_size
            )
    return _compute_estimates(sums, sample_size, population)


def _compute_estimates(sums: DataFrame, sample_size: int, population: int) -> DataFrame:
    mean = col("total") / max(sample_size, 1)
    squared_deviations = when(
        col("total") > 0, col("squares") - sample_size * mean**2
    ).otherwise(1.0)
    variance = greatest(squared_deviations, lit(0.0)) / max(sample_size - 1, 1)
    standard_error = sqrt(
        variance * (population * (population - sample_size) / max(sample_size, 1))
    )
    estimates = sums.select("node", float(population) * mean, standard_error)
    return estimates.toDF("node", "betweenness", "standard_error")


def _relative_error(estimates: DataFrame, top_k: int, min_estimate: float) -> float:
    nonzero = estimates.filter(col("betweenness") > 0)
    top_nodes = nonzero.orderBy(desc("betweenness"), "node").limit(top_k)
    relative_error = col("standard_error") / greatest("betweenness", lit(min_estimate))
    (mean_error,) = top_nodes.agg(avg(relative_error)).first()
    return round(mean_error or 0, 6)


def _shuffle_endpoints(endpoints: DataFrame, seed: int) -> tuple[DataFrame, int]:
    sort_keys = [xxhash64(lit(seed), "node", "outward"), "node"]
    return materialize_with_count(number_rows(endpoints, sort_keys, "place"))


def _sample_pairs(
    pair_ids: DataFrame, source_count: int, target_count: int
) -> DataFrame:
    """Map each ``pair`` to its indices (``place``) in the shuffled source and target lists.

    Both lists are cycled in lockstep, and the target index is offset after each full period. This
    samples all nodes equally often and never repeats a pair.
    """
    period = min(math.lcm(source_count, target_count), 2**62)
    stack_args = (
        f"true, id % {source_count}, false, (id + id div {period}) % {target_count}"
    )
    endpoint_indices = expr(f"stack(2, {stack_args}) as (outward, place)")
    return pair_ids.select(col("id").alias("pair"), endpoint_indices)


def _ends(sampled_pairs: DataFrame, shuffled_endpoints: DataFrame) -> DataFrame:
    """Look up the source and target ``node`` of each pair, dropping self-pairs."""
    endpoints = shuffled_endpoints.join(broadcast(sampled_pairs), ["outward", "place"])
    occurrences = count("*").over(Window.partitionBy("pair", "node"))
    return (
        endpoints.withColumn("times", occurrences)
        .filter("times = 1")
        .select(*SIDE_KEYS, "node", "cost")
    )


def _compute_pair_dependencies(
    endpoints: DataFrame, layers: list[SearchLayer]
) -> DataFrame:
    """Return a ``node``, ``credit`` row for each pair with a shortest path through the node.

    The meeting nodes at a given distance form a cut that every path crosses exactly once. Path
    shares are backpropagated from that cut to both endpoints, through the BFS layers in reverse.
    """
    if not layers:
        return endpoints.select("node", lit(0.0).alias("credit"))
    level_keys = ["pair", "length", "out_distance"]
    meetings = CheckpointedUnion(layers[0].meetings)
    for layer in layers[1:]:
        meetings.add(layer.meetings)
    meeting_nodes = materialize(meetings.rows)
    level_totals = meeting_nodes.groupBy(*level_keys).agg(
        F.sum("through").alias("total")
    )
    cuts = (
        level_totals.groupBy("pair")
        .agg(F.min(struct(*level_keys, "total")).alias("cut"))
        .select("cut.*")
    )
    cut_nodes = meeting_nodes.join(broadcast(cuts), level_keys)
    initial_shares = cut_nodes.withColumn(
        "outward", expr("explode(array(true, false))")
    ).selectExpr(
        *SIDE_KEYS,
        "node",
        "if(outward, out_distance, length - out_distance) as distance",
        "through / total as share",
    )
    interior_shares = _backpropagate_shares(initial_shares, layers).join(
        broadcast(endpoints), ["pair", "node"], "left_anti"
    )
    return (
        interior_shares.groupBy("pair", "node")
        .agg(F.max("share").alias("credit"))
        .drop("pair")
    )


def _backpropagate_shares(
    initial_shares: DataFrame, layers: list[SearchLayer]
) -> DataFrame:
    """Return ``initial_shares`` plus each ``share`` propagated to a ``node`` nearer its endpoint.

    Each step materializes only the frontier: newly propagated shares, and pending shares on sides
    that the layer did not expand.
    """
    initial_shares = materialize(initial_shares)
    all_shares = CheckpointedUnion(initial_shares)
    frontier = initial_shares.limit(0)
    # Skip the first layer: it leads to the endpoints, which get no credit.
    for expanded_sides, arrivals, _ in reversed(layers[1:]):
        pending = frontier.filter(col("distance") > 1).select(*initial_shares.columns)
        deferred = pending.join(
            broadcast(expanded_sides), [*SIDE_KEYS, "distance"], "left_anti"
        )
        propagated = (
            arrivals.filter(col("distance") > 1)
            .join(pending.union(initial_shares), [*SIDE_KEYS, "node", "distance"])
            .groupBy(
                *SIDE_KEYS,
                col("src").alias("node"),
                (col("distance") - 1).alias("distance"),
            )
            .agg(
                F.sum(col("share") * col("part")).alias("share"),
                lit(True).alias("moved"),
            )
        )
        frontier = materialize(
            propagated.unionByName(deferred, allowMissingColumns=True)
        )
        all_shares.add(frontier.filter("moved"))
    return all_shares.rows
