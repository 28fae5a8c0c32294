"""A block-partitioned sparse link matrix, for iterations in which most nodes send at every step.

Nodes are hash-partitioned into blocks, and each block stores the outgoing links of its nodes. The
routing between blocks is computed once. After that, a superstep shuffles plain numeric arrays with
one entry per block and target, whereas a join would shuffle and aggregate a keyed row per link.

A *hub* is a source with too many links for one block. It is replicated to every block, and its
links are distributed across them. Messages sent to a hub reach all of its replicas.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from linklex.operators.skew import find_hot_keys, get_rows_per_shard
from linklex.scratch import Checkpoint, materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Use one block per core unless that would put more than this many links in a block.
LINKS_PER_BLOCK = 6_000_000

# Arrays are shuffled as message rows (``parcels``). Each row is addressed to a block and holds one
# part of a serialized payload.
_MESSAGE_SCHEMA = "block int, sender int, part int, data binary, total double"
_PART_BYTES = 250_000

# Sentinel sender IDs for the data a block retains locally and for its last checkpointed state.
_SELF, _SAVED = -1, -2

# Target number of edges to deduplicate and serialize at a time before shuffling them to the blocks.
_EDGES_PER_CHUNK = 500_000

_ROWS_PER_BATCH = 20_000

# Until checkpointed, each message exchange deepens the query plan and leaves shuffle files on disk.
_REPLIES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class MatrixBlock:
    """One task's partition of the matrix. A *state* is an array with one column per block node."""

    number: int
    nodes: pa.Array
    # Per node: whether it is a hub, whether this is its primary replica, and its total link weight.
    is_hub: np.ndarray
    is_home: np.ndarray
    totals: np.ndarray
    # Per link, sorted by target: the index of its source, and its weight (empty if all are 1).
    sources: np.ndarray
    weights: np.ndarray
    # Start offsets of each target's links and of each block's targets. Hub targets come last.
    starts: np.ndarray
    bounds: np.ndarray
    # Indices of the local nodes that each block links to, and the split points between blocks.
    places: np.ndarray
    cuts: np.ndarray

    @property
    def targets(self) -> np.ndarray:
        """The target index of each link."""
        lengths = np.diff(self.starts, append=len(self.sources))
        return np.arange(len(self.starts)).repeat(lengths)

    def weighed(self, link_values: np.ndarray) -> np.ndarray:
        """Multiply each link's value by its weight."""
        return link_values * self.weights if len(self.weights) else link_values

    def push(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> Iterator[np.ndarray]:
        """Aggregate weighted source values per target, yielding one array per destination block."""
        num_targets = len(self.starts)
        aggregates = np.empty(
            (len(values), num_targets), float if combine is np.add else values.dtype
        )
        sources = self.sources.astype(np.intp)
        targets = self.targets
        for row, result in zip(values, aggregates):
            result[:] = _scatter_reduce(
                combine, targets, self.weighed(row[sources]), num_targets
            )
        for start, end in pairwise(self.bounds):
            yield np.hstack(
                [aggregates[:, start:end], aggregates[:, self.bounds[-1] :]]
            )

    def collect(
        self, partials: Sequence[np.ndarray], combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Combine the partial aggregates pushed by all blocks, per node."""
        indices = self.places.astype(np.intp)
        num_nodes = len(self.nodes)
        rows = map(np.concatenate, zip(*partials))
        return np.stack(
            [_scatter_reduce(combine, indices, row, num_nodes) for row in rows]
        )

    def answer(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each block, the values of the local nodes that it links to."""
        return (
            values.take(indices, axis=1) for indices in np.split(self.places, self.cuts)
        )

    def at_targets(self, responses: Sequence[np.ndarray]) -> np.ndarray:
        """Concatenate the responses of all blocks into one column per target."""
        sizes = np.diff(self.bounds)
        hub_values = responses[self.number][:, sizes[self.number] :]
        return np.hstack(
            [*(values[:, :size] for values, size in zip(responses, sizes)), hub_values]
        )

    def pull(
        self, responses: Sequence[np.ndarray], combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate the responses per source. For a hub, only its links in this block count."""
        targets, num_nodes = self.targets, len(self.nodes)
        link_values = (self.weighed(row[targets]) for row in self.at_targets(responses))
        return np.stack(
            [
                _scatter_reduce(combine, self.sources, row, num_nodes)
                for row in link_values
            ]
        )

    def pull_to_hubs(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Compute this block's partial hub aggregates. The targets are local, so need no shuffle."""
        if not self.is_hub.any():
            return values[:, :0]
        responses = [
            np.zeros((len(values), size), values.dtype) for size in np.diff(self.bounds)
        ]
        responses[self.number] = values[
            :, np.split(self.places, self.cuts)[self.number]
        ]
        return self.pull(responses, combine)[:, self.is_hub]


def _scatter_reduce(
    combine: np.ufunc, indices: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Reduce ``values`` by index into a zero-initialized array of length ``size``."""
    if combine is np.add:
        return np.bincount(indices, values, size).astype(float, copy=False)
    result = np.zeros(size, values.dtype)
    nonzero = np.flatnonzero(values)
    combine.at(result, indices[nonzero], values[nonzero])
    return result


NodeFunction = Callable[[MatrixBlock, np.ndarray], np.ndarray]

# Named arrays of arbitrary lengths, sent from one block to another.
MessagePayload = dict[str, np.ndarray]


@dataclass(frozen=True)
class Superstep:
    """One iteration of message passing, along the links or, if ``backward``, against them.

    ``send`` maps a state to the outgoing values, which are multiplied by the link weights, and the
    rows that the nodes retain. ``update`` computes the next state from the retained rows and the
    incoming sums. If ``pooled`` is set, its sum over all nodes is broadcast as an extra incoming
    row. ``rounding`` can reduce the precision of values before they are shuffled. With ``combine``
    set to ``np.maximum``, a node receives the maximum instead of the sum, or 0 if it gets no value.
    """

    send: Callable[[MatrixBlock, np.ndarray], tuple[np.ndarray, np.ndarray]]
    update: Callable[[MatrixBlock, np.ndarray, np.ndarray], np.ndarray]
    pooled: NodeFunction | None = None
    rounding: Callable[[np.ndarray], np.ndarray] | None = None
    backward: bool = False
    combine: np.ufunc = np.add


class LinkMatrix:
    """A cached block matrix of ``src``, ``dst`` edges. Use as a context manager.

    An edge with a null endpoint only adds the other endpoint as a node. The ``weight`` of duplicate
    edges is summed; without that column, every distinct edge has weight 1. ``load`` is the relative
    data volume per link, and divides the maximum number of links per block.
    """

    def __init__(self, edges: DataFrame, load: int = 1) -> None:
        endpoints = {
            "src": coalesce("src", "dst"),
            "dst": expr("if(src is null, null, dst)"),
        }
        edges = edges.withColumns(endpoints).where(col("src").isNotNull())
        spark = edges.sparkSession
        num_edges = edges.count()
        cores = spark.sparkContext.defaultParallelism
        rows_per_shard = get_rows_per_shard(spark)
        num_blocks = min(
            num_edges // rows_per_shard + 1,
            cores * (load * num_edges // (cores * LINKS_PER_BLOCK) + 1),
        )
        self.blocks = num_blocks
        self.block_size = num_edges // num_blocks + 1
        self._node_type = edges.schema["src"].dataType.simpleString()

        # Find a key that hashes to each partition. Raw block IDs would collide and leave cores idle.
        hashed = spark.range(64 * num_blocks, numPartitions=1).selectExpr(
            f"pmod(hash(id), {num_blocks})"
        )
        self._addresses = np.unique(hashed.toArrow()[0], return_index=True)[1].tolist()

        # A hub has at least a quarter of a block's edges, so there are at most four per block.
        hot_keys = find_hot_keys(
            edges, ["src"], rows_per_shard=max(rows_per_shard, self.block_size // 4)
        )
        hubs = hot_keys.select("src", self._home("src").alias("home")).toArrow()
        self._hubs = hubs["src"].to_pylist()

        block = when(self._is_hub("src"), self._home("dst")).otherwise(
            self._home("src")
        )
        peer = when(self._is_hub("dst"), num_blocks).otherwise(self._home("dst"))
        columns = [name for name in ("dst", "src", "weight") if name in edges.columns]
        routed_edges = edges.select(block.alias("block"), peer.alias("peer"), *columns)
        empty_edges = to_arrow_schema(routed_edges.drop("block").schema).empty_table()

        def build_links(parcels):
            block_id = parcels["block"][0].as_py()
            return _build_messages(
                block_id,
                _build_block_links(block_id, parcels, empty_edges, hubs, num_blocks),
            )

        def build_index(parcels):
            block_id = parcels["block"][0].as_py()
            return _build_messages(
                _SELF, [(block_id, _build_block_index(block_id, parcels, hubs))]
            )

        self._blanks = spark.range(num_blocks, numPartitions=1).selectExpr(
            "int(id) as block",
            "0 as sender",
            "0 as part",
            "binary(null) as data",
            "0d as total",
        )
        messages = self._deliver(
            routed_edges.mapInArrow(_pack_edges, _MESSAGE_SCHEMA).union(self._blanks)
        )
        for func in (build_links, build_index):
            messages = self._deliver(
                messages.groupBy("address").applyInArrow(func, _MESSAGE_SCHEMA)
            )
        self._cached = messages.sortWithinPartitions("address")

    def __enter__(self) -> LinkMatrix:
        try:
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._cached.persist().count()
        except BaseException:
            self._cached.unpersist()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    def _home(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self.blocks)).cast("int")

    def _is_hub(self, column: str) -> Column:
        return col(column).isin(self._hubs)

    def _deliver(self, df: DataFrame) -> DataFrame:
        address_expr = (
            f"bigint(array({', '.join(map(str, self._addresses))})[block]) as address"
        )
        return df.selectExpr(address_expr, "*").repartition(self.blocks, "address")

    def _visit(
        self, partitioned_df: DataFrame, func: Callable, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        """Call ``func`` with each block and the rows that were routed to it."""

        def apply_to_block(rows, block_data):
            arrays = _deserialize_arrays(_reassemble_messages(block_data)[_SELF])
            nodes = arrays.pop("nodes")
            fields = {
                name: array.to_numpy(zero_copy_only=False)
                for name, array in arrays.items()
            }
            table = func(
                MatrixBlock(block_data["block"][0].as_py(), nodes, **fields), rows
            )
            return pa.Table.from_batches(
                table.to_batches(_ROWS_PER_BATCH), table.schema
            )

        # Re-alias the columns to avoid an ambiguous self-join when the input derives from the cache.
        grouped_blocks = self._cached.toDF(*self._cached.columns).groupBy("address")
        return (
            partitioned_df.groupBy("address")
            .cogroup(grouped_blocks)
            .applyInArrow(apply_to_block, schema)
        )

    def _visit_with_state(self, df: DataFrame, func: Callable) -> DataFrame:
        def apply_with_state(block: MatrixBlock, node_rows: pa.Table) -> pa.Table:
            values = node_rows.drop_columns(["address", "block", "node"])
            aligned = values.take(pc.index_in(block.nodes, node_rows["node"]))
            return func(
                block,
                np.stack([row.fill_null(0).to_numpy() for row in aligned.columns]),
            )

        all_blocks = sequence(lit(0), lit(self.blocks - 1))
        block_ids = when(self._is_hub("node"), all_blocks).otherwise(
            F.array(self._home("node"))
        )
        typed_df = df.withColumn("node", col("node").cast(self._node_type))
        return self._visit(
            self._deliver(typed_df.withColumn("block", explode(block_ids))),
            apply_with_state,
        )

    def filled(self, *values: float) -> DataFrame:
        """Return a materialized state in which every node has the same ``values``."""
        return self.made(lambda block: np.outer(values, np.ones(len(block.nodes))))

    def made(self, init_fn: Callable[[MatrixBlock], np.ndarray]) -> DataFrame:
        """Return a materialized state built by calling ``init_fn`` on each block."""

        def init_state(block: MatrixBlock, _: pa.Table) -> pa.Table:
            return _build_state_messages(block, init_fn(block))

        return materialize(self._visit(self._deliver(self._blanks), init_state))

    def load(
        self, df: DataFrame, convert: NodeFunction = lambda _, state: state
    ) -> DataFrame:
        """Build a state from the numeric columns of ``df``, optionally transformed by ``convert``.

        ``df`` must be unique on ``node``. Values default to 0 for nodes without a row.
        """
        return self._visit_with_state(
            df,
            lambda block, values: _build_state_messages(block, convert(block, values)),
        )

    def advance(
        self,
        state: DataFrame,
        supersteps: Sequence[Superstep],
        checkpoint: Checkpoint,
        total: NodeFunction | None = None,
        as_changes: bool = False,
    ) -> DataFrame:
        """Run ``supersteps`` and checkpoint the state, recording the sum of ``total`` as a metric.

        If the supersteps retain the full state, ``as_changes`` shuffles it as a delta against
        ``state``, so that unchanged nodes add no shuffle data.
        """
        base_state = self._deliver(state.withColumn("sender", lit(_SAVED)))
        for ending, beginning in pairwise([None, *supersteps, None]):
            messages = self._deliver(state) if ending else base_state
            messages = messages.union(base_state) if ending and as_changes else messages
            state = self._visit(
                messages,
                partial(_advance_superstep, ending, beginning, total, as_changes),
            )
        return checkpoint.save(state, total=expr("sum(if(part = 0, total, 0))"))

    def rows(self, states: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
        """Return every ``node`` with the leading rows of the stacked ``states`` as ``columns``."""

        def to_node_table(block: MatrixBlock, state: np.ndarray) -> pa.Table:
            table = pa.table({"node": block.nodes} | dict(zip(columns, state)))
            return table.filter(block.is_home)

        schema = ", ".join(
            [f"node {self._node_type}", *(f"{name} double" for name in columns)]
        )
        return self._visit_states(states, to_node_table, schema)

    def map_links(
        self,
        df: DataFrame,
        num_shared_rows: int,
        func: Callable[[MatrixBlock, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, its state, and the leading rows of its targets' states.

        The state is built from the bigint columns of ``df``, which must be unique on ``node``. The
        first ``num_shared_rows`` state rows of each node are sent to the blocks that link to it.
        """
        publish = partial(
            _publish_node_values, lambda _, state: state[:num_shared_rows]
        )
        return self._look(self._visit_with_state(df, publish), func, schema)

    def map_nodes(
        self, states: Sequence[DataFrame], show: NodeFunction, columns: Sequence[str]
    ) -> DataFrame:
        """Return every ``node`` with the bigints ``show`` computes from the stacked ``states``."""

        def to_node_table(block: MatrixBlock, state: np.ndarray) -> pa.Table:
            values = show(block, state).astype(np.int64)
            table = pa.table({"node": block.nodes} | dict(zip(columns, values)))
            return table.filter(block.is_home)

        schema = ", ".join(
            [f"node {self._node_type}", *(f"{name} bigint" for name in columns)]
        )
        return self._visit_states(states, to_node_table, schema)

    def select_links(
        self,
        states: Sequence[DataFrame],
        label_fn: NodeFunction,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return the links whose source and target labels satisfy ``predicate``.

        Nodes and labels are integers; ``label_fn`` computes the labels from the stacked ``states``.
        Returns ``src``, ``dst``, and the first label of each as ``src_mark`` and ``dst_mark``.
        """

        def publish_labels(block: MatrixBlock, state: np.ndarray) -> pa.Table:
            labeled = np.vstack(
                [block.nodes.to_numpy(), label_fn(block, state).astype(np.int64)]
            )
            return _publish_node_values(lambda _, rows: rows, block, labeled)

        def filter_links(
            block: MatrixBlock, src_state: np.ndarray, dst_state: np.ndarray
        ) -> pa.Table:
            sources, targets = block.sources, block.targets
            mask = predicate(
                src_state[1:].take(sources, axis=1), dst_state[1:].take(targets, axis=1)
            )
            (src, src_mark), (dst, dst_mark) = (
                src_state[:2, sources[mask]],
                dst_state[:2, targets[mask]],
            )
            return pa.table(
                {"src": src, "dst": dst, "src_mark": src_mark, "dst_mark": dst_mark}
            )

        schema = "src bigint, dst bigint, src_mark bigint, dst_mark bigint"
        return self._look(
            self._visit_states(states, publish_labels), filter_links, schema
        )

    def correspond(
        self,
        df: DataFrame,
        init_fn: Callable[[MatrixBlock, np.ndarray], Iterable[MessagePayload]],
        reply_fns: Sequence[
            Callable[[MatrixBlock, list[MessagePayload]], Iterable[MessagePayload]]
        ],
        finalize_fn: Callable[[MatrixBlock, list[MessagePayload]], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Exchange compressed messages between blocks, for values whose size varies by node.

        In each round, a block emits one payload to retain followed by one for each block, and
        receives payloads in the same order. ``init_fn`` builds the first payloads from the numeric
        columns of ``df``, which must be unique on ``node``. Returns every ``node`` with the columns
        that ``finalize_fn`` computes from the last payloads.
        """

        def encode_payloads(
            block: MatrixBlock, payloads: Iterable[MessagePayload]
        ) -> pa.Table:
            serialized = (_serialize_arrays(payload, "zstd") for payload in payloads)
            retained = _build_messages(_SELF, [(block.number, next(serialized))])
            return pa.concat_tables(
                [retained, _build_messages(block.number, enumerate(serialized))]
            )

        def decode_payloads(parcels: pa.Table) -> list[MessagePayload]:
            payloads = map(_deserialize_arrays, _reassemble_messages(parcels).values())
            return [
                {name: array.to_numpy() for name, array in payload.items()}
                for payload in payloads
            ]

        def run_round(
            reply_fn: Callable, block: MatrixBlock, parcels: pa.Table
        ) -> pa.Table:
            return encode_payloads(block, reply_fn(block, decode_payloads(parcels)))

        def to_node_table(block: MatrixBlock, parcels: pa.Table) -> pa.Table:
            table = pa.table(
                {"node": block.nodes} | finalize_fn(block, decode_payloads(parcels))
            )
            return table.filter(block.is_home)

        messages = self._visit_with_state(
            df, lambda block, values: encode_payloads(block, init_fn(block, values))
        )
        checkpoint = Checkpoint()
        for round_num, reply_fn in enumerate(reply_fns, 1):
            messages = self._visit(
                self._deliver(messages), partial(run_round, reply_fn)
            )
            messages = (
                messages
                if round_num % _REPLIES_PER_CHECKPOINT
                else checkpoint.save(messages)
            )
        return self._visit(
            self._deliver(messages), to_node_table, f"node {self._node_type}, {schema}"
        )

    def _visit_states(
        self, states: Sequence[DataFrame], func: Callable, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        def apply_to_stacked_states(block: MatrixBlock, parcels: pa.Table) -> pa.Table:
            decoded = [
                _decode_state(_deserialize_arrays(data))
                for data in _reassemble_messages(parcels).values()
            ]
            return func(block, np.vstack(decoded))

        indexed_states = [
            state.withColumn("sender", lit(index)) for index, state in enumerate(states)
        ]
        return self._visit(
            self._deliver(reduce(DataFrame.union, indexed_states)),
            apply_to_stacked_states,
            schema,
        )

    def _look(self, published_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def apply_with_targets(block: MatrixBlock, parcels: pa.Table) -> pa.Table:
            state, *responses = (
                _decode_state(_deserialize_arrays(data))
                for data in _reassemble_messages(parcels).values()
            )
            return func(block, state, block.at_targets(responses))

        return self._visit(self._deliver(published_df), apply_with_targets, schema)


def _publish_node_values(
    show: NodeFunction, block: MatrixBlock, state: np.ndarray
) -> pa.Table:
    """Retain the state and send each block the output of ``show`` for the nodes it links to."""
    responses = (
        _serialize_arrays(_encode_state(values))
        for values in block.answer(show(block, state))
    )
    return pa.concat_tables(
        [
            _build_state_messages(block, state),
            _build_messages(block.number, enumerate(responses)),
        ]
    )


def _advance_superstep(
    ending: Superstep | None,
    beginning: Superstep | None,
    total: NodeFunction | None,
    as_changes: bool,
    block: MatrixBlock,
    parcels: pa.Table,
) -> pa.Table:
    """Finish one superstep and start the next, so that each superstep needs only one shuffle."""

    def sum_over_nodes(value_fn: NodeFunction | None) -> float:
        return float(value_fn(block, state)[block.is_home].sum()) if value_fn else 0.0

    def apply_xor_delta(retained: np.ndarray) -> np.ndarray:
        if not as_changes:
            return retained
        return (retained.view(np.uint64) ^ base_state.view(np.uint64)).view(
            retained.dtype
        )

    payloads = {
        sender: _deserialize_arrays(data)
        for sender, data in _reassemble_messages(parcels).items()
    }
    state = base_state = (
        _decode_state(payloads.pop(_SAVED)) if _SAVED in payloads else None
    )
    if ending:
        retained = apply_xor_delta(_decode_state(payloads.pop(_SELF)))
        state = ending.update(
            block, retained, _aggregate_messages(ending, block, list(payloads.values()))
        )
    payloads.clear()
    if not beginning:
        return _build_state_messages(block, state, sum_over_nodes(total))

    values, retained = beginning.send(block, state)
    broadcast = {"pooled": np.array([sum_over_nodes(beginning.pooled)])}
    if beginning.backward:
        broadcast["hubs"] = block.pull_to_hubs(values, beginning.combine).ravel()
    outgoing = (
        block.answer(values)
        if beginning.backward
        else block.push(values, beginning.combine)
    )
    outgoing = map(beginning.rounding, outgoing) if beginning.rounding else outgoing
    messages = _build_messages(
        block.number,
        enumerate(
            _serialize_arrays(_encode_state(array) | broadcast) for array in outgoing
        ),
    )
    return pa.concat_tables(
        [_build_state_messages(block, apply_xor_delta(retained)), messages]
    )


def _aggregate_messages(
    superstep: Superstep, block: MatrixBlock, payloads: list[dict[str, pa.Array]]
) -> np.ndarray:
    values = [_decode_state(arrays) for arrays in payloads]
    aggregates = (block.pull if superstep.backward else block.collect)(
        values, superstep.combine
    )
    if superstep.backward:
        hub_aggregates = reduce(
            superstep.combine, (arrays["hubs"].to_numpy() for arrays in payloads)
        )
        aggregates[:, block.is_hub] = hub_aggregates.reshape(len(aggregates), -1)
    if superstep.pooled:
        global_sum = sum(arrays["pooled"][0].as_py() for arrays in payloads)
        aggregates = np.vstack([aggregates, np.full(len(block.nodes), global_sum)])
    return aggregates


def _run_starts(table: pa.Table) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_first = np.arange(len(table)) == 0
    for column in table.columns if len(table) > 1 else ():
        current, previous = column[1:], column[:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_first[1:] |= differs.to_numpy()
    return np.flatnonzero(is_first)


def _merge_duplicate_edges(edges: pa.Table) -> pa.Table:
    """Sort and deduplicate edges by their key columns, summing the weights of duplicates."""
    keys = [name for name in edges.column_names if name != "weight"]
    edges = edges.combine_chunks().sort_by([(key, "ascending") for key in keys])
    starts = _run_starts(edges.select(keys))
    merged = edges.select(keys).take(starts)
    if "weight" not in edges.column_names:
        return merged
    weights = np.add.reduceat(edges["weight"].to_numpy(), starts)
    return merged.append_column("weight", pa.array(weights))


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate edges and serialize them into message rows that each hold a complete table."""
    batches = iter(batches)
    for first in batches:
        buffered, num_rows = [first], len(first)
        while (
            num_rows < _EDGES_PER_CHUNK and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_rows += len(batch)
        edges = _merge_duplicate_edges(pa.Table.from_batches(buffered))
        runs = np.unique(
            edges["block"].to_numpy(), return_index=True, return_counts=True
        )
        for block_id, start, length in zip(*runs):
            block_edges = edges.slice(start, length).drop_columns("block")
            data = _serialize_arrays(
                dict(zip(block_edges.column_names, block_edges.columns)), "zstd"
            )
            yield from _build_messages(
                _SELF, [(block_id, data)], part_bytes=data.size
            ).to_batches()


def _build_block_links(
    block_id: int,
    parcels: pa.Table,
    empty_edges: pa.Table,
    hubs: pa.Table,
    num_blocks: int,
) -> Iterator[tuple[int, pa.Buffer]]:
    """Build a block's link arrays and send each block the list of its nodes that they target."""
    tables = [
        pa.table(_deserialize_arrays(data.as_buffer()))
        for data in parcels["data"].drop_null()
    ]
    edges = _merge_duplicate_edges(pa.concat_tables(tables or [empty_edges]))
    source_nodes = pc.unique(edges["src"])
    edges = edges.filter(edges["dst"].is_valid())
    sources = pc.index_in(edges["src"], source_nodes).to_numpy()
    weights = (
        edges["weight"].to_numpy()
        if "weight" in edges.column_names
        else np.ones(len(edges))
    )
    totals = np.bincount(sources, weights, len(source_nodes)).astype(float)
    is_hub = pc.is_in(source_nodes, hubs["src"]).to_numpy(zero_copy_only=False)

    starts = _run_starts(edges.select(["dst"]))
    targets = edges["dst"].take(starts).combine_chunks()
    bounds = np.searchsorted(
        edges["peer"].to_numpy()[starts], np.arange(num_blocks + 1)
    )
    weights = weights[:0] if (weights == 1).all() else weights
    weights = (
        weights.astype(np.uint8)
        if (weights.astype(np.uint8) == weights).all()
        else weights
    )
    strides = np.diff(starts, prepend=0).astype(np.int32)
    for peer in range(num_blocks):
        peer_targets = [targets[bounds[peer] : bounds[peer + 1]], targets[bounds[-1] :]]
        arrays = {"origins": source_nodes.filter(is_hub), "totals": totals[is_hub]}
        if peer == block_id:
            arrays = {"origins": source_nodes, "totals": totals, "sources": sources}
            arrays |= {"weights": weights, "strides": strides, "bounds": bounds}
        yield peer, _serialize_arrays(
            arrays | {"targets": pa.concat_arrays(peer_targets)}, "zstd"
        )


def _build_block_index(block_id: int, parcels: pa.Table, hubs: pa.Table) -> pa.Buffer:
    """Index a block's nodes once all are known, and serialize its ``MatrixBlock`` fields."""
    payloads = [
        _deserialize_arrays(data) for data in _reassemble_messages(parcels).values()
    ]
    source_nodes, totals, targets = (
        pa.concat_arrays([arrays[name] for arrays in payloads])
        for name in ("origins", "totals", "targets")
    )
    nodes = pc.unique(pa.concat_arrays([source_nodes, targets])).sort()
    local_arrays = payloads[block_id]
    remote_hubs = hubs["src"].filter(pc.not_equal(hubs["home"], block_id))
    fields = {
        "nodes": nodes,
        "is_hub": pc.is_in(nodes, hubs["src"]),
        "is_home": pc.invert(pc.is_in(nodes, remote_hubs)),
        "totals": np.bincount(
            pc.index_in(source_nodes, nodes), totals, len(nodes)
        ).astype(float),
        "sources": pc.index_in(local_arrays["origins"], nodes).take(
            local_arrays["sources"]
        ),
        "starts": pc.cumulative_sum(local_arrays["strides"]),
        "places": pc.index_in(targets, nodes),
        "cuts": np.cumsum([len(arrays["targets"]) for arrays in payloads])[:-1],
    }
    return _serialize_arrays(
        fields | {name: local_arrays[name] for name in ("weights", "bounds")}
    )


def _serialize_arrays(arrays: dict, compression: str | None = None) -> pa.Buffer:
    """Serialize named arrays of arbitrary lengths as one row of lists in Arrow IPC stream format."""
    list_columns = {}
    for name, array in arrays.items():
        flat = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        list_columns[name] = pa.LargeListArray.from_arrays([0, len(flat)], flat)
    batch = pa.record_batch(list_columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _deserialize_arrays(data: bytes | pa.Buffer) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(data).read_next_batch()
    return {
        name: column.values for name, column in zip(batch.schema.names, batch.columns)
    }


def _encode_state(state: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a state of 64-bit values, omitting zeros and 16-bit words that are zero in all values."""
    bits = state.ravel().view(np.uint64)
    nonzero_bitmap = np.empty(0, np.uint8)
    if not bits.all():
        bits, nonzero_bitmap = bits[bits != 0], np.packbits(bits != 0)
    word_indices = np.flatnonzero(
        np.bitwise_or.reduce(bits, keepdims=True).view(np.uint16)
    )
    words = bits.view(np.uint16)
    if len(word_indices) < 4:
        words = words.reshape(-1, 4).T[word_indices].ravel()
    metadata = {"shape": np.array(state.shape), "type": np.empty(0, state.dtype)}
    return metadata | {
        "filled": nonzero_bitmap,
        "used": word_indices,
        "quarters": words,
    }


def _decode_state(arrays: dict[str, pa.Array]) -> np.ndarray:
    """Decode a state produced by :func:`_encode_state`."""
    shape, dtype_marker, nonzero_bitmap, word_indices, words = (
        arrays[name].to_numpy()
        for name in ("shape", "type", "filled", "used", "quarters")
    )
    if 0 < len(word_indices) < 4:
        padded = np.zeros((len(words) // len(word_indices), 4), np.uint16)
        for index, column in zip(word_indices, words.reshape(len(word_indices), -1)):
            padded[:, index] = column
        words = padded.ravel()
    if not len(nonzero_bitmap):
        return words.view(dtype_marker.dtype).reshape(shape)
    state = np.zeros(shape.prod(), dtype_marker.dtype)
    state[np.unpackbits(nonzero_bitmap, count=len(state)).view(bool)] = words.view(
        dtype_marker.dtype
    )
    return state.reshape(shape)


def _build_state_messages(
    block: MatrixBlock, state: np.ndarray, total: float = 0.0
) -> pa.Table:
    return _build_messages(
        _SELF, [(block.number, _serialize_arrays(_encode_state(state)))], total
    )


def _build_messages(
    sender: int,
    payloads: Iterable[tuple[int, pa.Buffer]],
    total: float = 0.0,
    part_bytes: int = _PART_BYTES,
) -> pa.Table:
    """Split ``(block, data)`` payloads into message rows of at most ``part_bytes`` of data each."""
    int_fields = [(name, pa.int32()) for name in ("block", "sender", "part")]
    schema = pa.schema([*int_fields, ("data", pa.binary()), ("total", pa.float64())])
    batches = []
    for block, data in payloads:
        for part in range(math.ceil(data.size / part_bytes)):
            chunk = data[part * part_bytes : (part + 1) * part_bytes].to_pybytes()
            batches.append(
                pa.record_batch([[block], [sender], [part], [chunk], [total]], schema)
            )
    return pa.Table.from_batches(batches, schema)


def _reassemble_messages(parcels: pa.Table) -> dict[int, bytes]:
    """Reassemble each sender's payload, ordered by sender so that sums are deterministic."""
    parts_by_sender: dict[int, list[pa.Buffer]] = {}
    sort_keys = zip(parcels["sender"].to_pylist(), parcels["part"].to_pylist())
    for (sender, _), data in sorted(
        zip(sort_keys, parcels["data"]), key=lambda item: item[0]
    ):
        parts_by_sender.setdefault(sender, []).append(data.as_buffer())
    return {sender: b"".join(parts) for sender, parts in parts_by_sender.items()}
