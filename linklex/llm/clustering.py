"""Exact k-means on integer vectors, using bounds to skip most distance computations.

Each vector stores a lower bound on its distance to every centroid but its own (Hamerly, 2010).
While its assigned centroid is closer than that bound, the other centroids are skipped. The bound
must be relaxed when centroids move, but not always by the full drift: a centroid moving past or
away from a cluster gets closer to its members by less than that (Ryšavý and Hamerly,
"Geometric methods to accelerate k-means algorithms", 2016).

Vectors are never shuffled. Each iteration checkpoints them with their bounds and pre-aggregates
cluster sums within each partition, so skewed cluster sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, sha2, size

from linklex.llm.vectors import (
    as_matrix,
    cast_for_exact_products,
    squared_norms,
    require_integer_vectors,
)
from linklex.operators.ranking import require_positive
from linklex.scratch import Checkpoint

_STATE_SCHEMA = (
    "vec_id bigint, vector array<bigint>, cluster int, distance bigint, others double,"
    " scanned boolean"
)

# Relative slack on the bounds, so that floating-point rounding never makes them too tight.
_TOLERANCE = 1e-6

# Approximate number of distances computed per chunk when comparing vectors with all centroids.
_SCAN_CELLS = 1 << 22


@dataclass(frozen=True)
class KMeansResult:
    """The final ``centroids``, one per row, and the cluster ``assignments``.

    ``assignments`` has each vector's ``vec_id``, zero-based ``cluster`` and squared ``distance``.
    ``scanned`` counts the vectors compared with all centroids in each assignment step.
    """

    centroids: np.ndarray
    assignments: DataFrame
    scanned: list[int]

    def inertias(self) -> list[int]:
        """Return the sum of squared distances within each cluster."""
        sums = dict(self.assignments.groupBy("cluster").sum("distance").collect())
        return [sums.get(cluster, 0) for cluster in range(len(self.centroids))]


def centroid_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds ``[i, j]`` on how much closer centroid ``j`` got to any point in sphere ``i``.

    The spheres are centred on ``old_centroids``. Each bound is derived in the plane through the
    sphere's centre and the centroid's old and new positions. Taking the midpoint of the move as
    the origin, a point's distance decreases by at most the drift times the cosine of its angle to
    the move, and by at most twice its projection onto that direction. For a sphere entirely behind
    the midpoint the distance increases, which tightens its lower bounds.
    """
    bounds = np.zeros((len(old_centroids), len(old_centroids)))
    for j, (start, end) in enumerate(zip(old_centroids, new_centroids)):
        displacement = (end - start).astype(np.float64)
        if not (drift := np.linalg.norm(displacement)):
            continue
        centres = (old_centroids - start) - displacement / 2
        projection = centres @ displacement / drift
        perp_dist = np.linalg.norm(
            centres - np.outer(projection / drift, displacement), axis=1
        )
        centre_dist = np.hypot(projection, perp_dist)
        max_projection = projection + radii

        half_angle = np.arcsin(
            np.divide(
                radii,
                centre_dist,
                out=np.ones(len(old_centroids)),
                where=centre_dist > radii,
            )
        )
        min_angle = np.maximum(np.arctan2(perp_dist, projection) - half_angle, 0) * (
            centre_dist > radii
        )
        approaching_bound = np.minimum(drift * np.cos(min_angle), 2 * max_projection)
        receding_bound = drift * max_projection / (centre_dist + radii + drift / 2)
        bounds[:, j] = (
            np.where(max_projection > 0, approaching_bound, receding_bound)
            + _TOLERANCE * drift
        )
    return bounds


def _assign_clusters(
    centroids: np.ndarray, loosening: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = as_matrix(batch["vector"], centroids.shape[1])
        points, centres = cast_for_exact_products(points, centroids)
        cluster = batch["cluster"].to_numpy().copy()
        lower_bounds = batch["others"].to_numpy() - loosening[cluster]
        distance = squared_norms(points - centres[cluster])

        needs_scan = np.sqrt(distance.astype(np.float64)) >= lower_bounds
        scan_indices = np.flatnonzero(needs_scan)
        chunk_size = _SCAN_CELLS // len(centres) + 1
        for start in range(0, len(scan_indices), chunk_size):
            chunk = points[rows := scan_indices[start : start + chunk_size]]
            dist_matrix = (
                squared_norms(chunk)[:, None]
                - 2 * chunk @ centres.T
                + squared_norms(centres)
            )
            cluster[rows] = nearest = dist_matrix.argmin(axis=1)
            nearest_idx = np.arange(len(rows)), nearest
            distance[rows], dist_matrix[nearest_idx] = dist_matrix[nearest_idx], np.inf
            lower_bounds[rows] = (1 - _TOLERANCE) * np.sqrt(
                dist_matrix.min(axis=1).astype(np.float64)
            )

        updated_columns = [cluster, distance.astype(np.int64), lower_bounds, needs_scan]
        yield pa.record_batch(
            [batch["vec_id"], batch["vector"], *updated_columns], batch.schema.names
        )


def _update_centroids(
    state: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean, rounded down, and its radius around the old centroid."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum offsets from the centroid: they are bounded by the distances, which avoids overflow.
        sums = np.zeros_like(centroids)
        sizes, max_distances = np.zeros((2, len(centroids)), np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            np.add.at(
                sums, cluster, as_matrix(batch["vector"], dim) - centroids[cluster]
            )
            np.add.at(sizes, cluster, 1)
            np.maximum.at(max_distances, cluster, batch["distance"].to_numpy())
        flat_indices = np.flatnonzero(np.repeat(sizes, dim))
        clusters = flat_indices // max(dim, 1)
        columns = [
            flat_indices,
            sums.ravel()[flat_indices],
            sizes[clusters],
            max_distances[clusters],
        ]
        yield pa.record_batch(columns, ["cell", "sum", "size", "farthest"])

    dim = centroids.shape[1]
    totals = (
        state.select("vector", "cluster", "distance")
        .mapInArrow(
            aggregate_partition, "cell bigint, sum bigint, size bigint, farthest bigint"
        )
        .groupBy("cell")
        .agg(F.sum("sum"), F.sum("size"), F.max("farthest"))
    )
    flat_indices, sums, sizes, max_distances = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    means = centroids.copy()
    radii = np.zeros(len(centroids))
    means.flat[flat_indices] += sums // sizes
    radii[flat_indices // max(dim, 1)] = np.sqrt(max_distances)
    return means, radii


def cluster_vectors(
    vectors: DataFrame, k: int = 16, max_iter: int = 3, seed: int = 1
) -> KMeansResult:
    """Run up to ``max_iter`` k-means iterations and assign each vector to its nearest centroid.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``"seed:vec_id"``, in
    that order. Each iteration replaces a centroid with its cluster's mean, rounded down; centroids
    of empty clusters are unchanged. Ties go to the lowest centroid index. The result is therefore
    independent of partitioning.

    All rows are included, even duplicates and rows with a null id; the latter are chosen last for
    initialization. Shorter vectors are zero-padded. Fewer than ``k`` vectors give one centroid
    each, and empty input gives none. A distance that overflows a bigint fails the job.
    """
    require_positive(k=k)
    if max_iter < 0:
        raise ValueError("rounds cannot be negative")
    unassigned = require_integer_vectors(vectors).selectExpr(
        "*", "0 as cluster", "0L as distance", "0D as others", "false as scanned"
    )
    checkpoint, scan_counts = Checkpoint(), []
    state = checkpoint.save(unassigned, width=F.max(size("vector")))

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_vectors = (
        state.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(k)
        .select("vector")
        .toArrow()
    )
    centroids = as_matrix(initial_vectors["vector"], checkpoint.metrics["width"] or 0)
    bound_decrements = np.zeros(len(centroids))
    while len(centroids):
        assigned = state.mapInArrow(
            partial(_assign_clusters, centroids, bound_decrements), _STATE_SCHEMA
        )
        state = checkpoint.save(assigned, scanned=count_if("scanned"))
        scan_counts.append(checkpoint.metrics["scanned"])
        if len(scan_counts) > max_iter:
            break
        new_centroids, radii = _update_centroids(state, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        off_diagonal = ~np.eye(len(centroids), dtype=bool)
        bound_decrements = centroid_drift_bounds(centroids, new_centroids, radii).max(
            axis=1, where=off_diagonal, initial=-np.inf
        )
        centroids = new_centroids
    return KMeansResult(
        centroids, state.select("vec_id", "cluster", "distance"), scan_counts
    )
