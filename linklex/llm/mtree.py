"""A task-local M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

A tree consists of *pages* of *entries*. Each entry stores a vector and its distance to the page's
parent. Non-leaf entries also store a child page and the covering radius of that subtree.

The inner product is not a metric, so each vector is augmented with one coordinate that brings its
norm up to the maximum norm, and each query is augmented with a zero. A higher score then means a
smaller Euclidean distance (Bachrach et al., 2014). Distances are used only for pruning; results are
ranked by their exact scores.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linklex.llm.vectors import cast_for_exact_products, squared_norms

NO_CHILD = -1

# A distance derived from a score is accurate to the square root of the rounding error. Bounds are
# widened by this fraction of the vector norm, which is well above that error.
_TOLERANCE = 1e-5

# Query-entry pairs are scored individually up to this count, or this fraction of a page's pairs.
# Beyond that, a matrix product is faster even though it computes some unneeded scores.
_FEW_PAIRS, _SMALL_SHARE = 256, 0.05


class TreeEntries(NamedTuple):
    """The entries of a tree, ordered by ``page``. The root is page 0."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


def _norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_norms(points))


def _partition_points(points: np.ndarray, page_size: int) -> Iterator[np.ndarray]:
    """Yield up to ``page_size`` clusters of point indices, each with at most half of the points."""
    n_seeds = min(page_size - 1, math.ceil(2 * len(points) / page_size))
    seeds = points[np.linspace(0, len(points) - 1, n_seeds).astype(np.int64)]
    nearest_seed = np.argmax(points @ seeds.T, axis=1)
    order = np.argsort(nearest_seed, kind="stable")
    for cluster in np.split(order, np.flatnonzero(np.diff(nearest_seed[order])) + 1):
        yield from np.array_split(cluster, 2 if 2 * len(cluster) > len(points) else 1)


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> TreeEntries:
    """Build a tree top-down, using each cluster's most central vector as its routing entry."""
    points = vectors.astype(np.float64)
    sq_norms = squared_norms(points)
    points = np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)])

    pages = []
    queue = deque([(np.arange(len(ids)), None)])
    while queue:
        rows, parent = queue.popleft()
        children = np.full(len(rows), NO_CHILD)
        radii = np.zeros(len(rows))
        if len(rows) > page_size:
            clusters = [
                rows[cluster] for cluster in _partition_points(points[rows], page_size)
            ]
            rows = np.array(
                [idx[np.argmax(points[idx] @ points[idx].sum(0))] for idx in clusters]
            )
            radii = [
                _norms(points[idx] - points[row]).max()
                for idx, row in zip(clusters, rows)
            ]
            children = len(pages) + 1 + len(queue) + np.arange(len(clusters))
            queue.extend(zip(clusters, rows))
        parent_distances = _norms(
            points[rows] - points[rows if parent is None else parent]
        )
        pages.append(
            (np.full(len(rows), len(pages)), children, radii, parent_distances, rows)
        )
    *columns, rows = map(np.concatenate, zip(*pages))
    return TreeEntries(*columns, ids[rows], vectors[rows])


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    Each query has its own priority queue of pages, ordered by a lower bound on the distance to any
    vector in the subtree. Queries advance in lockstep so that those visiting the same page share
    one matrix product. The number of pages per iteration grows to keep the iteration count low.

    ``computed`` counts the inner products evaluated so far. Each query excludes vectors with its
    own id and skips those that score below its entry in ``min_scores``.
    """

    def __init__(
        self,
        tree: TreeEntries,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -np.inf,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self.computed = 0
        self._vectors, self._queries = cast_for_exact_products(tree.vector, queries)
        self._page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        max_sq_norm = squared_norms(tree.vector.astype(np.float64)).max()
        self._squares = squared_norms(queries.astype(np.float64)) + max_sq_norm

        self._queue = np.full((len(ids), tree.page[-1] + 1), np.inf)
        self._to_parent = np.zeros(self._queue.shape)
        self._queue[:, 0] = 0
        self._best_scores = np.full((len(ids), k), -np.inf, self._queries.dtype)
        self._best_ids = np.zeros((len(ids), k), np.int64)
        self._reach = np.full(len(ids), np.finfo(np.float64).max)
        # A large minimum score may have been rounded up when cast to double, so lower it one ULP.
        self._floors = np.nextafter(np.broadcast_to(min_scores, len(ids)), -np.inf)
        self._narrow(np.arange(len(ids)), self._floors)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, neighbour ids and scores of each query's top ``k`` results."""
        pages_per_step = 1.0
        while len(active := np.flatnonzero(self._queue.min(axis=1) <= self._reach)):
            n_pages = min(int(pages_per_step), self._queue.shape[1])
            pages = np.argpartition(self._queue[active], n_pages - 1, axis=1)[
                :, :n_pages
            ].ravel()
            query_idx = np.repeat(active, n_pages)
            order = np.argsort(pages, kind="stable")
            for page_group in np.split(
                order, np.flatnonzero(np.diff(pages[order])) + 1
            ):
                self._visit(pages[page_group[0]], query_idx[page_group])
            pages_per_step *= 1.6
        found = self._best_scores > self._floors[:, None]
        query_ids = np.repeat(self._ids, found.sum(axis=1))
        return (
            query_ids,
            self._best_ids[found],
            self._best_scores[found].astype(np.int64),
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                self._squares[query_idx, None] - 2 * scores.astype(np.float64), 0
            )
        )

    def _visit(self, page: int, query_idx: np.ndarray) -> None:
        query_idx = query_idx[self._queue[query_idx, page] <= self._reach[query_idx]]
        if not len(query_idx):
            return
        self._queue[query_idx, page] = np.inf
        entries = slice(*self._page_starts[page : page + 2])
        children = self._tree.child[entries]
        radii = self._tree.radius[entries]

        # Prune by the triangle inequality (query, parent, entry) before computing any products.
        bounds = np.abs(
            self._to_parent[query_idx, page, None] - self._tree.parent_distance[entries]
        )
        scores = self._score(
            query_idx, entries, bounds - radii <= self._reach[query_idx, None]
        )
        if children[0] == NO_CHILD:
            self._admit(query_idx, self._tree.vec_id[entries], scores)
        else:
            distances = self._distances(query_idx, scores)
            queue_idx = np.ix_(query_idx, children)
            self._to_parent[queue_idx], self._queue[queue_idx] = (
                distances,
                distances - radii,
            )

    def _score(
        self, query_idx: np.ndarray, entries: slice, mask: np.ndarray
    ) -> np.ndarray:
        """Score at least the pairs in ``mask``, returning ``-inf`` for any pair not computed."""
        queries = self._queries[query_idx]
        vectors = self._vectors[entries]
        if np.count_nonzero(mask) > max(_FEW_PAIRS, _SMALL_SHARE * mask.size):
            columns = np.flatnonzero(mask.any(axis=0))
            products = queries @ vectors[columns].T
            indices = (slice(None), columns)
        else:
            indices = np.nonzero(mask)
            products = np.einsum("ij,ij->i", queries[indices[0]], vectors[indices[1]])
        self.computed += products.size
        if products.shape == mask.shape:
            return products
        scores = np.full(mask.shape, -np.inf, queries.dtype)
        scores[indices] = products
        return scores

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a leaf's scores into the affected top-k lists and shrink their search radii."""
        best = scores.max(axis=1)
        affected = (best >= self._best_scores[query_idx, -1]) & (
            best > self._floors[query_idx]
        )
        query_idx = query_idx[affected]
        scores = scores[affected]
        scores[self._ids[query_idx, None] == ids] = -np.inf

        ids = np.hstack([self._best_ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._best_scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._best_ids.shape[1]]
        self._best_ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self._best_scores[query_idx] = scores = np.take_along_axis(
            scores, top_k, axis=1
        )
        self._narrow(query_idx, scores[:, -1])

    def _narrow(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Cap each query's search radius at the distance for its score, plus a tolerance."""
        distances = self._distances(query_idx, scores[:, None])[:, 0]
        search_radii = distances + _TOLERANCE * np.sqrt(self._squares[query_idx])
        self._reach[query_idx] = np.minimum(self._reach[query_idx], search_radii)
