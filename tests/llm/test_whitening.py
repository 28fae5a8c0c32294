"""Tests that compare incremental eigendecomposition with decomposing the full covariance matrix."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from linklex.llm import whitening
from linklex.llm.spectra import ScatterSpectrum, rank_one_update
from linklex.llm.vector_queries import whitened_embeddings
from linklex.llm.whitening import fit_whitening
from tests.llm.embeddings import (
    make_blobs,
    make_edge_case_embeddings,
    quantize_embeddings,
    make_vector_df,
    write_embeddings,
)
from tests.support import collect_rows

# Zeros, ties, near ties and widely varying magnitudes: cases that need or nearly need deflation.
edge_case_numbers = st.sampled_from(
    [
        0,
        1e-30,
        1e-15,
        1e-12,
        1e-8,
        1e-4,
        0.3,
        1,
        1 + 1e-15,
        1 + 1e-14,
        1 + 1e-9,
        2,
        7e3,
        1e9,
    ]
)


def assert_eigendecomposition(
    eigenvalues: np.ndarray, basis: np.ndarray, matrix: np.ndarray
) -> None:
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.all(np.diff(eigenvalues) >= 0) and eigenvalues[0] >= 0
    np.testing.assert_allclose(
        basis.T @ basis, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
    )
    np.testing.assert_allclose(
        basis * eigenvalues @ basis.T, matrix, rtol=0, atol=1e-13 * scale
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.tuples(edge_case_numbers, edge_case_numbers, st.booleans()),
        min_size=1,
        max_size=9,
    )
)
def test_rank_one_update_is_accurate_within_rounding_error(entries):
    eigenvalues = np.sort([float(value) for value, *_ in entries])
    vector = np.array(
        [-weight if negate else weight for _, weight, negate in entries], float
    )
    updated = rank_one_update(eigenvalues, np.eye(len(eigenvalues)), vector)
    assert_eigendecomposition(*updated, np.diag(eigenvalues) + np.outer(vector, vector))


@settings(max_examples=100, deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 40), st.integers(1, 6)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 40),
)
def test_spectrum_is_independent_of_block_size_and_partitioning(rows, num_blocks):
    def build_spectrum(partition: np.ndarray) -> ScatterSpectrum:
        blocks = filter(len, np.array_split(partition.astype(float), num_blocks))
        return reduce(
            ScatterSpectrum.with_rows, blocks, ScatterSpectrum.empty(rows.shape[1])
        )

    merged = build_spectrum(rows[::2]).merge(build_spectrum(rows[1::2]))
    centered = rows - rows.mean(axis=0)
    assert merged.rows == len(rows)
    np.testing.assert_allclose(merged.mean, rows.mean(axis=0), atol=1e-14)
    assert_eigendecomposition(merged.values, merged.basis, centered.T @ centered)


def test_tree_merge_of_spectra_stays_accurate_with_large_offset(
    spark, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    points = make_blobs(4, 900, 20, 6, 400)
    vectors_df = make_vector_df(
        spark, list(enumerate((points + 10**14).tolist()))
    ).repartition(7)
    model = fit_whitening(vectors_df, components=3)

    variances, basis = np.linalg.eigh(np.cov(points.T, bias=True))
    np.testing.assert_allclose(model.variances, variances[:-4:-1], rtol=1e-12)
    np.testing.assert_allclose(
        model.explained, variances[:-4:-1] / variances.sum(), rtol=1e-12
    )
    np.testing.assert_allclose(abs(model.components), abs(basis[:, :-4:-1]), atol=1e-12)
    assert (
        model.identity_error(vectors_df)
        < 1e-12
        < 0.1
        < model.identity_error(vectors_df.limit(9))
    )


def test_handles_edge_case_vectors(spark):
    rows = [(1, [4, 0]), (1, [4, 0]), (None, [0]), (3, []), (4, None), (5, [None, 1])]
    model = fit_whitening(make_vector_df(spark, rows))
    assert (model.variances.tolist(), model.components.tolist()) == ([4], [[1], [0]])
    whitened = collect_rows(
        make_vector_df(spark, [*rows, (6, [6, 1, 1])]).select(model.whiten())
    )
    assert whitened == [([1],), ([1],), ([-1],), ([-1],), (None,), (None,), ([2],)]


def test_whitens_data_with_repeated_eigenvalues(spark):
    unit_vectors_df = make_vector_df(
        spark, list(enumerate(np.vstack([np.eye(5), -np.eye(5)]).tolist()))
    )
    model = fit_whitening(unit_vectors_df, components=3)
    assert (
        model.explained == pytest.approx([0.2] * 3)
        and model.identity_error(unit_vectors_df) < 1e-14
    )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_zero_variance_returns_no_components(spark, tmp_path, rows):
    assert whitened_embeddings(spark, write_embeddings(tmp_path, rows)).collect() == []


def test_whitened_embeddings_fits_on_distinct_vectors_and_transforms_all_rows(
    spark, tmp_path
):
    embeddings = [*make_edge_case_embeddings(), (5000, [0.25, -0.5])]
    result_df = whitened_embeddings(spark, write_embeddings(tmp_path, embeddings))
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(-1, 16) for name in table.column_names
    }
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]

    rows = sorted(quantize_embeddings(embeddings, 64, 1_000_000))
    points = np.array([vector + [1_000_000] * (64 - len(vector)) for _, vector in rows])
    distinct_points = np.unique(points, axis=0)
    scaled_deviations = len(distinct_points) * points - distinct_points.sum(axis=0)
    variances, basis = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    expected = (
        scaled_deviations
        / len(distinct_points)
        @ (basis / np.sqrt(variances))[:, :-17:-1]
    )

    assert actual["vec_id"][:, 0].tolist() == [vec_id for vec_id, _ in rows]
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(distinct_points)
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-11)
    np.testing.assert_allclose(
        actual["explained"][-1], variances[:-17:-1] / variances.sum(), 1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"][0, 0] < 1e-12
    )
