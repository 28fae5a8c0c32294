"""Block-partitioned adjacency lists, for many concurrent searches that each look up a few nodes.

Links, queries and results are shuffled as *bundles*: rows that each hold a small, compressed Arrow
table for one partition ID (``address``). A join would sort and shuffle every entry as its own row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linklex.operators.skew import find_hot_keys, get_rows_per_shard
from linklex.scratch import materialize_with_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = "address int, data binary"
_ROWS_PER_BUNDLE = 30_000

# Use one block per core unless that would put more than this many links in a block.
_LINKS_PER_BLOCK = 4_000_000

# Target number of rows to buffer and partition at a time.
_ROWS_AT_ONCE = 500_000

# Hubs are detected from a sample in which the smallest hub has about this many links. Sampling
# error only affects where links are stored.
_SAMPLED_LINKS_PER_HUB = 200


class _BlockLayout(NamedTuple):
    """Partitioning into ``blocks`` blocks per direction. Links of ``hubs`` span all of them."""

    blocks: int
    hubs: dict[bool, pa.Array]

    def is_hub(self, nodes: pa.ChunkedArray, outward: bool) -> np.ndarray:
        return pc.is_in(nodes, self.hubs[outward]).to_numpy()

    def deal_links(self, links: pa.Table) -> Iterator[pa.RecordBatch]:
        for outward, columns in ((True, ["src", "dst"]), (False, ["dst", "src"])):
            edges = links.select(columns).rename_columns(["node", "far"])
            partition_key = pc.if_else(
                self.is_hub(edges["node"], outward), edges["far"], edges["node"]
            )
            yield from pack_bundles(
                edges, stable_hash(partition_key) % self.blocks + outward * self.blocks
            )

    def deal_questions(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        for outward in (True, False):
            filtered = queries.filter(pc.equal(queries["outward"], outward))
            is_hub = self.is_hub(filtered["node"], outward)
            offset = outward * self.blocks
            hub_queries = filtered.filter(is_hub)
            non_hub_queries = filtered.filter(~is_hub)
            yield from pack_bundles(
                non_hub_queries,
                stable_hash(non_hub_queries["node"]) % self.blocks + offset,
            )
            for block in range(self.blocks if len(hub_queries) else 0):
                yield from pack_bundles(
                    hub_queries, np.full(len(hub_queries), offset + block)
                )


class AdjacencyLists:
    """Cached adjacency lists of distinct ``src``, ``dst`` links. Use as a context manager."""

    def __init__(self, links: DataFrame) -> None:
        spark = links.sparkSession
        links, num_links = materialize_with_count(links.select("src", "dst"))
        endpoints_expr = "stack(2, src, true, dst, false) as (node, outward)"
        self.node_type = (
            links.selectExpr(endpoints_expr).schema["node"].dataType.simpleString()
        )
        blocks_per_direction = (
            task_count(links, 2 * num_links, _LINKS_PER_BLOCK) + 1
        ) // 2
        self.blocks = 2 * blocks_per_direction

        # A hub has at least a quarter of a block's links, so there are at most about four per block.
        hub_threshold = max(
            get_rows_per_shard(spark), num_links // (4 * blocks_per_direction)
        )
        sample_threshold = min(hub_threshold, _SAMPLED_LINKS_PER_HUB)
        sample = links.sample(sample_threshold / hub_threshold, seed=0).selectExpr(
            endpoints_expr
        )
        hot_keys = find_hot_keys(
            sample, ["node", "outward"], rows_per_shard=sample_threshold
        ).toArrow()
        hubs = {
            outward: hot_keys["node"].filter(pc.equal(hot_keys["outward"], outward))
            for outward in (True, False)
        }
        self._layout = _BlockLayout(
            blocks_per_direction,
            {outward: nodes.combine_chunks() for outward, nodes in hubs.items()},
        )

        grouped = self._deliver(bundle_rows(links, self._layout.deal_links)).groupBy(
            "address"
        )
        adjacency = grouped.applyInArrow(
            _build_adjacency_lists, "address int, far binary, cost binary"
        )
        self._cached = self._deliver(adjacency).sortWithinPartitions("address")

    def __enter__(self) -> AdjacencyLists:
        try:
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._cached.persist().count()
        except BaseException:
            self._cached.unpersist()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    def _deliver(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.blocks, "address")

    def degrees(self) -> DataFrame:
        """Return the degree of each ``node`` per direction (``outward`` or not) as ``cost``."""
        outward_offset = self._layout.blocks

        def unpack_degrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for address, data in zip(batch["address"].to_pylist(), batch["cost"]):
                    table = unpack_bundles([data])
                    outward = pa.repeat(address >= outward_offset, len(table))
                    yield from table.add_column(1, "outward", outward).to_batches()

        schema = f"node {self.node_type}, outward boolean, cost bigint"
        partial_degrees = self._cached.select("address", "cost").mapInArrow(
            unpack_degrees, schema
        )
        return (
            partial_degrees.groupBy("node", "outward")
            .sum("cost")
            .toDF(*partial_degrees.columns)
        )

    def ask(
        self,
        queries: DataFrame,
        column: str,
        func: Callable[[pa.Table, np.ndarray, pa.Array], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Look up each queried node's neighbor list (``far``) or degree (``cost``).

        A query has an ``outward`` flag and an array column ``node``, and is flattened as in
        :func:`bundle_rows`. In each block, ``func`` receives the queries that have links there,
        their indices into the block's ``column``, and that column. Queries for a hub are broadcast
        to all blocks, each of which returns a partial result.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def lookup(block_queries, block_data):
            if not len(block_queries) or not len(block_data):
                return arrow_schema.empty_table()
            block_queries = unpack_bundles(block_queries["data"])
            adjacency = unpack_bundles(block_data["data"])
            indices = pc.index_in(block_queries["node"], adjacency["node"])
            block_queries = block_queries.filter(indices.is_valid())
            indices = indices.drop_null().to_numpy()
            results = func(block_queries, indices, adjacency[column].combine_chunks())
            return pa.Table.from_batches(results, arrow_schema)

        grouped_queries = self._deliver(
            bundle_rows(queries, self._layout.deal_questions)
        ).groupBy("address")
        grouped_blocks = (
            self._cached.select("address", column)
            .toDF("address", "data")
            .groupBy("address")
        )
        return grouped_queries.cogroup(grouped_blocks).applyInArrow(lookup, schema)


def task_count(df: DataFrame, num_rows: int, max_rows_per_task: int) -> int:
    """Return the task count for ``num_rows`` rows: up to one per core, more if over the row limit."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return min(
        num_rows // get_rows_per_shard(spark) + 1,
        cores * (num_rows // (cores * max_rows_per_task) + 1),
    )


def bundle_rows(
    df: DataFrame, bundle_fn: Callable[[pa.Table], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Bundle rows with ``bundle_fn`` after flattening their arrays, which must be equal in length."""

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _flatten_batch(batch))
        for first in chunks:
            buffered, num_rows = [first], len(first)
            while (
                num_rows < _ROWS_AT_ONCE and (chunk := next(chunks, None)) is not None
            ):
                buffered.append(chunk)
                num_rows += len(chunk)
            yield from bundle_fn(pa.Table.from_batches(buffered).combine_chunks())

    return df.mapInArrow(bundle_partition, BUNDLE_SCHEMA)


def chunk_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Split the indices of lists with these ``sizes`` into chunks small enough to flatten."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _ROWS_AT_ONCE)) + 1
    return np.split(np.arange(len(sizes)), split_points)


def _flatten_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    list_columns = [
        field.name for field in batch.schema if pa.types.is_list(field.type)
    ]
    if not list_columns:
        yield batch
        return
    sizes = batch[list_columns[0]].value_lengths().to_numpy()
    for indices in chunk_by_size(sizes):
        parent_indices = indices.repeat(sizes[indices])
        yield pa.record_batch(
            {
                name: (
                    column.take(indices).flatten()
                    if name in list_columns
                    else column.take(parent_indices)
                )
                for name, column in zip(batch.schema.names, batch.columns)
            }
        )


def stable_hash(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a non-negative hash of each value that is deterministic across tasks."""
    return (pd.util.hash_array(values.to_numpy(zero_copy_only=False)) >> 32).view(
        np.int64
    )


def pack_bundles(
    table: pa.Table, partition_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group the rows of ``table`` by ``partition_ids`` and serialize them into bundles."""
    sizes = np.bincount(partition_ids)
    table = table.take(
        np.argsort(partition_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    )
    bundles = [
        {"address": partition_id, "data": _serialize_table(batch)}
        for partition_id, (size, end) in enumerate(zip(sizes, np.cumsum(sizes)))
        if size
        for batch in table[end - size : end].to_batches(_ROWS_PER_BUNDLE)
    ]
    yield pa.RecordBatch.from_pylist(
        bundles, pa.schema({"address": "int32", "data": "binary"})
    )


def unpack_bundles(data: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more bundles into a single table."""
    tables = [pa.ipc.open_stream(bundle.as_buffer()).read_all() for bundle in data]
    return pa.concat_tables(tables).combine_chunks()


def _serialize_table(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_adjacency_lists(dealt: pa.Table) -> pa.Table:
    """Build a block's neighbor lists and node degrees, serialized in separate columns."""
    edges = unpack_bundles(dealt["data"])
    encoded = edges["node"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    degrees = np.bincount(codes)
    order = np.sort(codes << 32 | np.arange(len(codes))) & 2**32 - 1
    offsets = np.append(0, np.cumsum(degrees)).astype(np.int32)
    neighbors = pa.ListArray.from_arrays(
        offsets, edges["far"].combine_chunks().take(order)
    )
    nodes = pa.table({"node": encoded.dictionary, "far": neighbors, "cost": degrees})
    batches = nodes.to_batches(_ROWS_PER_BUNDLE)
    columns = {"address": pa.repeat(dealt["address"][0], len(batches))}
    for name in ("far", "cost"):
        columns[name] = [
            _serialize_table(batch.select(["node", name])) for batch in batches
        ]
    return pa.table(columns)
