"""Exact search for the highest inner products, in a stored forest of M-trees.

Close vectors share a tree, trees have a bounded size, and the queries that visit a tree come in
blocks of bounded size. So no task grows with the table, however many vectors are equal.

A query first searches one promising tree. The last score of its list there is a *floor* for the
whole forest. It then goes only to the trees whose covering radii reach that floor, starts there
with the floor as its bound, and brings back only what scores as much.

How much can be skipped depends on the data: most trees and pages where the vectors form clusters or
fill few dimensions, and next to nothing where they are spread evenly over many.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from linklex.llm.batches import list_array
from linklex.llm.mtree import TreeEntries, BestFirstSearch, bulk_load
from linklex.llm.regions import Regions, sample_pivots, nearest_pivot
from linklex.llm.vectors import as_matrix, require_integer_vectors
from linklex.operators.ranking import limit_per_group, require_positive
from linklex.scratch import Checkpoint, materialize

_ENTRY_SCHEMA = (
    "tree bigint, page bigint, child bigint, radius double, parent_distance double,"
    " vec_id bigint, vector array<bigint>"
)
_HIT_COLUMNS = ["query_id", "vec_id", "score"]

# The page above all roots. It has an entry for each region in a tree, numbered by ``vec_id``.
TOP_PAGE = -1

# By default a tree, and a block of queries, holds so many numbers: 32,768 vectors of 64.
NUMBERS_PER_PART = 1 << 21

_REGIONS_PER_TREE = 32

# The bound on the broadcast list of block counts. In a larger forest, neighbouring trees share one.
_MAX_BLOCK_COUNTS = 100_000

# As many queries search side by side as have so many places in their queues together.
_QUEUE_PLACES = 1 << 21


def _prepare_vectors(
    vectors: DataFrame, checkpoint: Checkpoint
) -> tuple[DataFrame, int, int]:
    """The vectors that have an id, their number, and the width of a matrix that holds them."""
    rows = checkpoint.save(
        vectors.dropna(), rows=F.count("*"), width=F.max(F.size("vector"))
    )
    return rows, checkpoint.metrics["rows"], checkpoint.metrics["width"] or 1


def _assign_to_trees(placed: DataFrame, regions: int, rows_per_tree: int) -> DataFrame:
    """Lay the regions end to end, each in the order of a hash, and cut them into trees."""
    sizes = np.zeros(regions + 1, np.int64)
    for region, size in placed.groupBy("region").count().collect():
        sizes[region + 1] = size
    starts = lit(np.cumsum(sizes))
    start = starts[col("region")]
    end = starts[col("region") + 1]
    place = start + pmod(xxhash64("vec_id", "vector"), end - start)
    return placed.withColumn("tree", floor(place / rows_per_tree))


@dataclass(frozen=True)
class MetricForest:
    """The ``entries`` of all pages of all trees: a table that can be written and reused."""

    entries: DataFrame
    regions: Regions

    @property
    def trees(self) -> int:
        """The number of trees."""
        return int(self.regions.last.max(initial=0)) + 1

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        numbers_per_tree: int = NUMBERS_PER_PART,
        page_size: int = 256,
    ) -> MetricForest:
        """Index every whole-number vector that has an id. A repeated row is indexed once."""
        require_positive(numbers_per_tree=numbers_per_tree)
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")

        def load(members: pa.Table) -> pa.Table:
            rows = np.column_stack(
                [members["vec_id"].to_numpy(), as_matrix(members["vector"])]
            )
            rows = np.unique(rows, axis=0)
            pages = _build_region_entries(members, pivots), bulk_load(
                rows[:, 0], rows[:, 1:], page_size
            )
            return pa.concat_tables(
                map(partial(_entries_to_table, members["tree"][0].as_py()), pages)
            )

        checkpoint = Checkpoint()
        rows, count, width = _prepare_vectors(
            require_integer_vectors(vectors), checkpoint
        )
        trees = max(math.ceil(count * width / numbers_per_tree), 1)
        pivots = sample_pivots(rows, _REGIONS_PER_TREE * trees, width)
        located = rows.withColumn("nearest", nearest_pivot(pivots))
        placed = checkpoint.save(located.select("vec_id", "vector", "nearest.*"))
        dealt = _assign_to_trees(placed, len(pivots), max(math.ceil(count / trees), 1))
        entries = dealt.groupBy("tree").applyInArrow(load, _ENTRY_SCHEMA)
        return cls.from_table(checkpoint.save(entries))

    @classmethod
    def from_table(cls, entries: DataFrame) -> MetricForest:
        """The forest whose ``entries`` were stored earlier."""
        top = (
            entries.filter(col("page") == TOP_PAGE)
            .groupBy("vec_id", "vector")
            .agg(F.max("radius"), F.min("tree"), F.max("tree"))
        )
        _, vectors, *columns = top.toArrow().sort_by("vec_id").columns
        if not len(vectors) and not entries.isEmpty():
            raise ValueError("the stored forest has no top page; build it again")
        pivots = as_matrix(vectors, 1).astype(np.float64)
        return cls(entries, Regions(pivots, *(column.to_numpy() for column in columns)))

    def search(
        self, queries: DataFrame, k: int = 10, numbers_per_block: int = NUMBERS_PER_PART
    ) -> DataFrame:
        """Each query's ``k`` best: ``query_id``, ``rank`` from 1, ``vec_id`` and exact ``score``.

        Queries are vectors too, and none finds a vector of its own id. The smaller ``vec_id`` wins
        a tie. With fewer than ``k`` candidates a query gets them all, and with none no row. Missing
        components of a shorter vector count as 0, so an empty one scores 0. A query without an id
        is left out and a repeated one is answered once; different queries of one id share a list.
        A score that does not fit into a bigint fails the job.
        """
        require_positive(k=k, numbers_per_block=numbers_per_block)

        def best_of(hits: DataFrame) -> DataFrame:
            best = limit_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
            return best.select("query_id", col("pos").alias("rank"), "vec_id", "score")

        queries = (
            require_integer_vectors(queries)
            .distinct()
            .filter(lit(len(self.regions.pivots) > 0))
        )
        homes = queries.withColumn("tree", self.regions.home_tree())
        homes, _, width = _prepare_vectors(homes, Checkpoint())
        block_rows = max(numbers_per_block // width, 1)
        at_home = best_of(
            self._hits(homes.withColumn("floor", lit(-math.inf)), k, block_rows)
        )
        if self.trees == 1:
            return at_home

        at_home = materialize(at_home)
        floors = at_home.filter(col("rank") == k).selectExpr(
            "query_id as vec_id", "score"
        )
        elsewhere = self._hits(self._onward_visits(homes, floors), k, block_rows)
        return best_of(at_home.drop("rank").union(elsewhere))

    def _onward_visits(self, homes: DataFrame, floors: DataFrame) -> DataFrame:
        """Each query with its ``floor``, once for every other ``tree`` that may reach it."""
        routes = materialize(
            homes.withColumnRenamed("tree", "home")
            .join(floors, "vec_id", "left")
            .withColumn("floor", coalesce(col("score").cast("double"), lit(-math.inf)))
            .withColumn("runs", self.regions.trees_in_reach())
        )
        return (
            routes.select("vec_id", "vector", "floor", "home", inline("runs"))
            .withColumn("tree", explode(sequence("first", "last")))
            .filter(col("tree") != col("home"))
            .select("vec_id", "vector", "floor", "tree")
        )

    def _hits(self, visits: DataFrame, k: int, block_rows: int) -> DataFrame:
        """The best of each query in each ``tree`` that it visits. Other trees are not shuffled."""
        stretch = floor(col("tree") / math.ceil(self.trees / _MAX_BLOCK_COUNTS))
        block_counts = materialize(
            visits.groupBy("tree")
            .count()
            .groupBy(stretch.alias("stretch"))
            .agg(ceil(F.max("count") / block_rows).alias("blocks"))
        )

        def by_block(rows: DataFrame, block: Column) -> GroupedData:
            counted = rows.withColumn("stretch", stretch).join(
                broadcast(block_counts), "stretch"
            )
            return counted.select(*rows.columns, block.alias("block")).groupBy(
                "tree", "block"
            )

        every_block = explode(sequence(lit(0), col("blocks") - 1))
        stored = by_block(self.entries.filter(col("page") != TOP_PAGE), every_block)
        asked = by_block(visits, pmod(xxhash64("tree", "vec_id", "vector"), "blocks"))
        return stored.cogroup(asked).applyInArrow(
            lambda tree, block: _search_block(tree, block, k),
            ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
        )


def _build_region_entries(members: pa.Table, pivots: np.ndarray) -> TreeEntries:
    """For each region with members in a tree, an entry that covers those and leads to the root."""
    farthest = members.group_by("region", use_threads=False).aggregate(
        [("to_pivot", "max")]
    )
    regions = farthest["region"].to_numpy().astype(np.int64)
    radii = farthest["to_pivot_max"]
    page = np.full_like(regions, TOP_PAGE)
    root = np.zeros_like(regions)
    return TreeEntries(
        page, root, radii.to_numpy(), np.zeros(len(regions)), regions, pivots[regions]
    )


def _entries_to_table(tree: int, entries: TreeEntries) -> pa.Table:
    columns = entries._replace(vector=list_array(entries.vector))._asdict()
    return pa.table({"tree": np.full(len(entries.page), tree), **columns})


def _search_block(stored: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if stored.num_rows and asked.num_rows:
        stored = stored.sort_by("page")
        lengths = (pc.list_value_length(side["vector"]) for side in (stored, asked))
        width = max(pc.max(length).as_py() for length in lengths)
        columns = (stored[name].to_numpy() for name in TreeEntries._fields[:-1])
        tree = TreeEntries(*columns, as_matrix(stored["vector"], width))
        together = _QUEUE_PLACES // (int(tree.page[-1]) + 1 + k) + 1
        for some in asked.combine_chunks().to_batches(together):
            ids = some["vec_id"].to_numpy()
            vectors = as_matrix(some["vector"], width)
            hits.append(
                np.array(
                    BestFirstSearch(
                        tree, ids, vectors, k, some["floor"].to_numpy()
                    ).run()
                )
            )
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)
