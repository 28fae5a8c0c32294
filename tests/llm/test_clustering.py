"""Tests for k-means with distance bounds against a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from linklex.llm.clustering import centroid_drift_bounds, cluster_vectors
from linklex.llm.vector_queries import embedding_clusters
from tests.llm.embeddings import (
    make_blobs,
    make_edge_case_embeddings,
    quantize_embeddings,
    make_vector_df,
    write_embeddings,
)
from tests.support import collect_rows


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int
) -> tuple[list, list[tuple]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            "none" if row[0] is None else sha256(f"1:{row[0]}".encode()).hexdigest()
        ), row[1]

    points = np.array([vector for _, vector in rows], object)
    centroids = np.array(
        [vector for _, vector in sorted(rows, key=sampling_key)[:k]], object
    )
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            centroids[cluster] = points[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    ids = [vec_id for vec_id, _ in rows]
    return centroids.tolist(), list(zip(ids, nearest.tolist(), distances.min(axis=1)))


def assert_matches_reference_kmeans(spark, rows: list[tuple], k: int, rounds: int):
    clustering = cluster_vectors(make_vector_df(spark, rows), k, rounds)
    centroids, assignments = reference_kmeans(rows, k, rounds)
    assert clustering.centroids.tolist() == centroids
    assert Counter(collect_rows(clustering.assignments)) == Counter(assignments)
    return clustering


centroids = arrays(np.int64, (3, 2), elements=st.integers(-9, 9))


@settings(max_examples=300, deadline=None)
@given(
    centroids,
    centroids,
    arrays(float, 3, elements=st.sampled_from([0, 0.5, 1, 3, 8, 30])),
)
def test_drift_bound_holds_for_every_point_within_cluster_radius(old, new, radii):
    angles = np.linspace(0, 2 * np.pi, 241)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    disc = np.vstack([scale * circle for scale in np.linspace(0, 1, 9)])
    bounds = centroid_drift_bounds(old, new, radii)
    for center, radius, bound in zip(old, radii, bounds):
        points = (center + radius * disc)[:, None]
        distance_decreases = np.linalg.norm(points - old, axis=2) - np.linalg.norm(
            points - new, axis=2
        )
        assert (distance_decreases.max(axis=0) <= bound + 1e-12).all()
    assert (bounds <= np.linalg.norm(new - old, axis=1) * 1.00001).all()


def test_bound_is_tighter_than_drift_when_centroid_moves_sideways_or_away():
    old = np.array([[0, 0], [100, 0]])
    radii = np.array([10.0, 10.0])
    moves = {"towards": [-10, 0], "past": [0, 10], "away": [10, 0]}
    bounds = {
        direction: centroid_drift_bounds(old, old + [[0, 0], move], radii)[0, 1]
        for direction, move in moves.items()
    }
    assert bounds["towards"] == pytest.approx(10, abs=0.01)
    assert bounds["past"] < 0.6 and bounds["away"] < -7


def test_bounds_skip_most_scans_without_changing_assignments(spark, as_if_large):
    rows = list(enumerate(make_blobs(5, 1500, 4, 8, 90).tolist()))
    scanned = assert_matches_reference_kmeans(spark, rows, k=8, rounds=7).scanned
    assert (
        scanned[0] == 1500
        and len(scanned) > 4
        and sum(scanned[2:]) < 400 * len(scanned[2:])
    )


def test_ties_go_to_first_centroid_and_empty_clusters_keep_their_centroid(spark):
    lattice = [[x, y] for x in range(-3, 4) for y in range(-3, 4)] + [[1, 1]] * 40
    clustering = assert_matches_reference_kmeans(
        spark, list(enumerate(lattice)), k=9, rounds=1
    )
    assert len(set(map(tuple, clustering.centroids.tolist()))) < 9


def test_matches_reference_with_large_values_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, [2**60 + 1, 5]),
        (2, [2**60 + 2**30, 7]),
        (None, [2**60, -4]),
        (3, [2**60 + 3, 0]),
    ]
    assert_matches_reference_kmeans(spark, [*rows, rows[0]], k=2, rounds=2)


def test_short_vectors_are_padded_and_fewer_than_k_vectors_are_their_own_centroids(
    spark,
):
    rows = [(1, [3]), (2, []), (3, [1] * 3000), (4, None), (5, [None])]
    clustering = cluster_vectors(make_vector_df(spark, rows))
    assert clustering.centroids.shape == (3, 3000) and clustering.inertias() == [
        0,
        0,
        0,
    ]
    assert sorted(collect_rows(clustering.assignments.select("vec_id"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_empty_input_returns_no_clusters(spark, tmp_path):
    result = embedding_clusters(spark, write_embeddings(tmp_path, []))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert result.collect() == []


def test_query_clusters_only_embeddings_with_expected_dimension(spark, tmp_path):
    data_dir = write_embeddings(
        tmp_path, [*make_edge_case_embeddings(), (5000, [0.5] * 63), (5001, [])]
    )
    centroids, assignments = reference_kmeans(
        quantize_embeddings(make_edge_case_embeddings(), 64), 16, 3
    )
    inertias = [
        sum(d for _, cluster, d in assignments if cluster == cluster_id)
        for cluster_id in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sorted(collect_rows(embedding_clusters(spark, data_dir))) == sorted(expected)
