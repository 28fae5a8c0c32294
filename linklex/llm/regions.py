"""Top-level routing index for a forest of M-trees, used to prune the trees a query must search.

A *region* is the set of vectors nearest to one *pivot*. Regions are ordered so that nearby ones are
adjacent, and the ordered vectors are partitioned into equal-sized trees. A small region therefore
shares a tree with its neighbours, while a large one spans several trees.

The score of any vector in a region is at most the pivot's score plus the query norm times the
covering radius (Ram and Gray, "Maximum inner-product search using cone trees", 2012). Pivot
selection affects how much is pruned, but never the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64

from linklex.llm.batches import apply_in_slices, struct_array
from linklex.llm.vectors import as_matrix, cast_for_exact_products, squared_norms

# Pivots are sent to every task, so cap both their count and their total number of elements.
MAX_REGIONS, MAX_PIVOT_NUMBERS = 4096, 1 << 20

# Approximate number of vector-pivot inner products computed per chunk.
_MAX_PRODUCTS = 1 << 20

# Pad upper bounds by this fraction of the largest possible product, well above rounding error.
_TOLERANCE = 1e-9


def sample_pivots(vectors_df: DataFrame, max_pivots: int, dim: int) -> np.ndarray:
    """Sample up to ``max_pivots`` distinct vectors by hash, in greedy nearest-neighbour order."""
    sample_size = max(min(max_pivots, MAX_REGIONS, MAX_PIVOT_NUMBERS // dim), 1)
    sample = (
        vectors_df.orderBy(xxhash64("vector", "vec_id")).limit(sample_size).toArrow()
    )
    pivots = np.unique(as_matrix(sample["vector"], dim), axis=0)
    points = pivots.astype(np.float64)
    unvisited = np.arange(len(pivots))
    tour = [0]
    while len(unvisited):
        nearest = squared_norms(points[unvisited] - points[tour[-1]]).argmin()
        tour.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return pivots[tour[1:]]


def nearest_pivot(pivots: np.ndarray) -> Column:
    """Return a struct of each row's ``region`` and its distance ``to_pivot``.

    Equal vectors always get the same result.
    """

    def compute(vectors: pa.ListArray) -> pa.Array:
        points, centres = cast_for_exact_products(
            as_matrix(vectors, pivots.shape[1]), pivots
        )
        regions = (squared_norms(centres) - 2 * points @ centres.T).argmin(axis=1)
        squared_distances = squared_norms(points - centres[regions]).astype(np.float64)
        return struct_array(
            region=regions.astype(np.int32), to_pivot=np.sqrt(squared_distances)
        )

    return _apply_in_chunks(
        col("vector"), pivots, compute, "region int, to_pivot double"
    )


@dataclass(frozen=True)
class Regions:
    """The pivot, covering radius, and first and last tree id of each region, in region order."""

    pivots: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def home_tree(self) -> Column:
        """Route each query to one of the trees in the region whose pivot scores highest."""

        def compute(vectors: pa.ListArray) -> pa.Array:
            best = (self._as_points(vectors) @ self.pivots.T).argmax(axis=1)
            return struct_array(
                first=self.first[best], trees=(self.last - self.first + 1)[best]
            )

        tree_range = _apply_in_chunks(
            col("vector"), self.pivots, compute, "first bigint, trees bigint"
        )
        return tree_range["first"] + pmod(xxhash64("vec_id"), tree_range["trees"])

    def trees_in_reach(self) -> Column:
        """Return ``first``-to-``last`` ranges of trees where a query may score at least ``floor``."""

        def compute(queries: pa.StructArray) -> pa.Array:
            points = self._as_points(queries.field("vector"))
            radii = self.radii + _TOLERANCE * (
                self.radii + np.sqrt(squared_norms(self.pivots))
            )
            upper_bounds = points @ self.pivots.T + np.outer(
                np.sqrt(squared_norms(points)), radii
            )
            query_idx, region_idx = np.nonzero(
                upper_bounds >= queries.field("floor").to_numpy()[:, None]
            )

            first = self.first[region_idx]
            last = self.last[region_idx]
            is_start = np.ones(len(query_idx), bool)
            is_start[1:] = (query_idx[1:] != query_idx[:-1]) | (
                first[1:] > last[:-1] + 1
            )
            offsets = np.searchsorted(
                query_idx[is_start], np.arange(len(queries) + 1)
            ).astype(np.int32)
            ranges = struct_array(
                first=first[is_start], last=last[np.roll(is_start, -1)]
            )
            return pa.ListArray.from_arrays(offsets, ranges)

        return_type = "array<struct<first: bigint, last: bigint>>"
        return _apply_in_chunks(
            struct("vector", "floor"), self.pivots, compute, return_type
        )

    def _as_points(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert queries to a matrix, dropping non-indexed dimensions, which affect no score."""
        dim = self.pivots.shape[1]
        return as_matrix(pc.list_slice(vectors, 0, dim), dim).astype(np.float64)


def _apply_in_chunks(
    column: Column,
    pivots: np.ndarray,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    chunk_size = _MAX_PRODUCTS // max(pivots.shape) + 1

    def compute_chunks(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(rows[i : i + chunk_size]) for i in range(0, len(rows), chunk_size)]
        )

    return apply_in_slices(column, lambda: compute_chunks, return_type)
