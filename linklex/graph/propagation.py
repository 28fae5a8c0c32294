"""Message-passing joins and iteration loops shared by the iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number, when

from linklex.graph.views import distinct_nodes
from linklex.operators.skew import (
    SHARD_COLUMN,
    replicate_to_shards,
    assign_shards,
    find_hot_keys,
    get_rows_per_shard,
)
from linklex.scratch import Checkpoint, materialize, materialize_with_count
from linklex.session import use_default_settings

Step = Callable[[DataFrame], DataFrame]

# Each checkpoint costs a write, but each step without one deepens the query plan and makes a lost
# task more expensive to recompute.
STEPS_PER_SAVE = 4

# A search that has not converged after this many steps looks for links to prune.
STEPS_BEFORE_SHEDDING = 16

# Omit the codegen stage id from class names so that chained steps reuse the same compiled code.
_SHARED_CODE = {"spark.sql.codegen.useIdInClassName": "false"}

# Links per index partition: the target minimum, and the size above which more than one partition
# per core is used.
_FEW_LINKS, _MANY_LINKS = 20_000, 500_000


class LinkIndex:
    """Cached links, partitioned and sorted by ``src`` once so that each step shuffles only nodes.

    Hot source keys are sharded across partitions to limit skew. The cache is backed by a
    materialized table, from which Spark recovers after executor loss. Use as a context manager.
    """

    def __init__(self, links: DataFrame) -> None:
        spark = links.sparkSession
        self.links, num_links = materialize_with_count(links)
        num_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            max(spark.sparkContext.defaultParallelism, num_links // _MANY_LINKS),
            num_links // _FEW_LINKS + 1,
        )

        self.size, self._hot, self._keys, sharded_links = (
            num_links,
            None,
            ["src"],
            self.links,
        )
        # Shard a source only if its links would fill a significant fraction of a partition.
        skew_threshold = max(
            get_rows_per_shard(spark), num_links // (16 * num_partitions)
        )
        if num_links > skew_threshold:
            hot_keys, num_hot_keys = materialize_with_count(
                find_hot_keys(sharded_links, ["src"], rows_per_shard=skew_threshold)
            )
            if num_hot_keys:
                self._hot = hot_keys
                self._keys = ["src", SHARD_COLUMN]
                sharded_links = assign_shards(sharded_links, hot_keys, ["src"])
        is_first = (
            row_number().over(Window.partitionBy(*self._keys).orderBy("dst")) == 1
        )
        self._cached = sharded_links.repartition(
            num_partitions, *self._keys
        ).withColumn("_first", is_first)

    def __enter__(self) -> LinkIndex:
        with ExitStack() as cleanup:
            cleanup.enter_context(
                use_default_settings(self.links.sparkSession, _SHARED_CODE)
            )
            cleanup.callback(self._cached.unpersist)
            # Populate the cache eagerly; only then does the planner use its partitioning.
            self._cached.persist().count()
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def _as_sources(self, nodes: DataFrame) -> DataFrame:
        sources = nodes.withColumnRenamed("node", "src")
        return (
            sources
            if self._hot is None
            else replicate_to_shards(sources, self._hot, ["src"])
        )

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each node to its outgoing links: ``node`` becomes the target, ``src`` the sender."""
        messages = self._as_sources(nodes).join(self._cached.hint("merge"), self._keys)
        return messages.withColumnRenamed("dst", "node").drop(SHARD_COLUMN, "_first")

    def without_sources(self, nodes: DataFrame) -> DataFrame:
        """Return the links whose source is not in ``nodes``."""
        sources = self._as_sources(nodes.select("node")).hint("merge")
        return self._cached.join(sources, self._keys, "left_anti").select(
            *self.links.columns
        )

    def relay(self, send_condition: Column) -> Step:
        """Build a step that sends rows matching ``send_condition`` along their outgoing links.

        Message rows have ``arrived`` set. Every node also keeps its own row, once per shard, so
        read it with :func:`own_value`. The plan references its input only once, which allows
        steps to be chained.
        """
        link_keys = {key: f"link_{key}" for key in self._keys}
        links = self._cached.withColumnsRenamed(link_keys).hint("merge")
        join_conditions = [
            col(key) == col(link_key) for key, link_key in link_keys.items()
        ]
        arrived_flags = expr(
            "explode(if(dst is null, array(false), if(_first, array(false, true), array(true))))"
        )
        receiver = expr("if(arrived, dst, src)")
        return lambda nodes: (
            self._as_sources(nodes)
            .join(links, [*join_conditions, send_condition], "left")
            .withColumn("arrived", arrived_flags)
            .withColumn("node", receiver)
        )

    def exchange(self, send_condition: Column, **aggregations: Column) -> Step:
        """Build a step that runs :meth:`relay` and aggregates each node's rows into its new state."""
        relay = self.relay(send_condition)
        columns = [value.alias(name) for name, value in aggregations.items()]
        return lambda nodes: relay(nodes).groupBy("node").agg(*columns)

    def gather(self, **aggregations: Column) -> Step:
        """Build a step that follows all links and aggregates only the incoming messages per node."""
        columns = [value.alias(name) for name, value in aggregations.items()]
        return lambda nodes: self.follow(nodes).groupBy("node").agg(*columns)


def own_value(name: str) -> Column:
    """Aggregate relayed rows to the node's previous value of ``name``, or null if it had no row."""
    return F.max(when(~col("arrived"), col(name)))


def received_value(value: Column) -> Column:
    """Return ``value`` for message rows and null for a node's own row."""
    return when(col("arrived"), value)


def repeat(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    """Apply ``step`` exactly ``num_steps`` times and return the checkpointed result."""
    checkpoint = Checkpoint()
    for iteration in range(1, num_steps + 1):
        state = step(state)
        if iteration % STEPS_PER_SAVE == 0 or iteration == num_steps:
            state = checkpoint.save(state)
    return state


def iterate_until_converged(
    state: DataFrame, step: Step, busy: Column, max_steps: float = math.inf
) -> tuple[DataFrame, bool]:
    """Apply ``step`` until no row is ``busy`` or ``max_steps`` is reached.

    Both conditions are checked only at checkpoints. Returns the state and whether it converged.
    """
    checkpoint, steps_done = Checkpoint(), 0
    while True:
        for _ in range(STEPS_PER_SAVE):
            state = step(state)
        state = checkpoint.save(state, busy=count_if(busy))
        steps_done = steps_done + STEPS_PER_SAVE
        if not checkpoint.metrics["busy"] or steps_done >= max_steps:
            return state, not checkpoint.metrics["busy"]


def search(
    index: LinkIndex,
    state: DataFrame,
    send_condition: Column,
    select_inactive: Callable[[DataFrame], DataFrame],
    busy: Column | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Exchange messages until no node is ``busy`` (default: ``send_condition``), pruning links.

    ``select_inactive`` returns the nodes of a state that will never send again. Whenever their links
    make up at least half of the index, it is rebuilt without them, and nodes with no links left are
    moved out of the state. This keeps long-tail iterations from reprocessing the whole graph.
    """
    finished = []
    prune_interval = STEPS_BEFORE_SHEDDING
    busy = send_condition if busy is None else busy
    with ExitStack() as index_stack:
        while True:
            state, converged = iterate_until_converged(
                state,
                index.exchange(send_condition, **aggregations),
                busy,
                prune_interval,
            )
            if converged:
                return reduce(DataFrame.unionByName, finished, state)
            active_links, num_active_links = materialize_with_count(
                index.without_sources(select_inactive(state))
            )
            if 2 * num_active_links > index.size:
                prune_interval *= 2
                continue
            linked_nodes = materialize(distinct_nodes(active_links))
            finished.append(state.join(linked_nodes, "node", "left_anti"))
            state, prune_interval = (
                state.join(linked_nodes, "node", "left_semi"),
                STEPS_BEFORE_SHEDDING,
            )
            index_stack.close()
            index = index_stack.enter_context(LinkIndex(active_links))
