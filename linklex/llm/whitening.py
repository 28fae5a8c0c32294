"""PCA whitening of vectors by incremental eigendecomposition.

Each partition incrementally computes the spectrum of its own rows, and a tree reduction merges the
results. A final pass over all rows refines the leading eigenvectors with the Rayleigh-Ritz method,
which removes the rounding errors that the updates accumulated among them. No task holds more than
one batch of rows and a few d x d matrices, where d is the vector dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, when

from linklex.llm.batches import apply_in_slices, list_array
from linklex.llm.spectra import ScatterSpectrum
from linklex.llm.vectors import as_matrix, is_finite
from linklex.operators.ranking import require_positive
from linklex.scratch import Checkpoint, materialize

_SPECTRUM_SCHEMA = (
    "rows bigint, mean array<double>, values array<double>, basis array<double>"
)

# Maximum number of spectra merged by one task, or by the driver in the final step.
_FAN_IN = 16

# Extra directions included in the refinement, since an eigenvector just past the cutoff may have
# mixed with the last requested one if their eigenvalues are close.
_SPARE_DIRECTIONS = 8

# Relative tolerance: eigenvalues below this fraction of the largest are treated as zero.
_NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: unit ``components`` as columns, by descending ``variances``.

    ``total_variance`` covers all directions. Vectors are centred in two steps, first on ``origin``
    (one of the input vectors) and then on the residual ``mean``, so a large common offset causes no
    loss of precision. Shorter vectors are padded with ``fill``, and elements beyond the fitted
    dimension are ignored.
    """

    origin: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    fill: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: Column | str = "vector") -> Column:
        """Project a vector onto the components, in standard deviations; null if not finite."""

        def whiten_batch(vectors: pa.ListArray) -> pa.Array:
            coordinates = list_array(self._coordinates(vectors.fill_null([])))
            return pa.ListArray.from_arrays(
                coordinates.offsets, coordinates.values, mask=vectors.is_null()
            )

        vector = col(vector) if isinstance(vector, str) else vector
        finite_vector = when(is_finite(vector), vector.cast("array<double>"))
        return apply_in_slices(finite_vector, lambda: whiten_batch, "array<double>")

    def covariance(self, vectors: DataFrame) -> np.ndarray:
        """Compute the covariance matrix of the whitened vectors in one full pass."""
        size = len(self.variances) + 1

        def accumulate_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((size, size))
            for batch in batches:
                rows = np.column_stack(
                    [np.ones(len(batch)), self._coordinates(batch["vector"])]
                )
                moments += rows.T @ rows
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "moment": moments.ravel()}
            )

        cells = _filter_finite_vectors(vectors).mapInArrow(
            accumulate_moments, "cell bigint, moment double"
        )
        moments = np.zeros((size, size))
        for cell, moment in cells.groupBy("cell").sum("moment").collect():
            moments.flat[cell] = moment
        moments /= max(moments[0, 0], 1)
        return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        errors = self.covariance(vectors) - np.eye(len(self.variances))
        return float(np.abs(errors).max(initial=0))

    def _coordinates(self, vectors: pa.ListArray) -> np.ndarray:
        rows = as_matrix(vectors, len(self.origin), self.fill)[:, : len(self.origin)]
        return (rows - self.origin - self.mean) @ (
            self.components / np.sqrt(self.variances)
        )


def fit_whitening(
    vectors: DataFrame, components: int = 16, fill: float = 0.0
) -> Whitening:
    """Fit a whitening transform to the leading ``components`` of the population covariance.

    Duplicate rows and rows with a null id are included. Shorter and empty vectors are padded with
    ``fill``. Zero-variance directions cannot be whitened and are dropped, so there may be fewer
    components than requested: none for an empty table or a single point. Repeated eigenvalues get
    an arbitrary orthonormal basis of their eigenspace. Each component's largest-magnitude element
    is positive.
    """
    require_positive(components=components)
    rows = materialize(_filter_finite_vectors(vectors))
    origin = np.array(rows.agg(max_by("vector", F.size("vector"))).first()[0] or [])
    if not len(origin):
        return Whitening(origin, origin, np.empty((0, 0)), np.empty(0), 0.0, fill)

    spectrum = _merge_spectra(_compute_partition_spectra(rows, origin, fill))
    subspace = spectrum.basis[:, -components - _SPARE_DIRECTIONS :]
    total_variance = float(spectrum.values.sum() / spectrum.rows)
    initial_model = Whitening(
        origin,
        spectrum.mean,
        subspace,
        np.ones(subspace.shape[1]),
        total_variance,
        fill,
    )

    variances, rotation = np.linalg.eigh(initial_model.covariance(rows))
    top_indices = np.flatnonzero(variances > _NO_VARIANCE * variances[-1])[::-1][
        :components
    ]
    refined = subspace @ rotation[:, top_indices]
    signs = np.sign(
        refined[np.abs(refined).argmax(axis=0), np.arange(len(top_indices))]
    )
    return replace(
        initial_model, components=refined * signs, variances=variances[top_indices]
    )


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_finite("vector")).select(
        col("vector").cast("array<double>")
    )


def _to_record_batch(spectrum: ScatterSpectrum) -> pa.RecordBatch:
    num_rows, *arrays = spectrum
    lists = (list_array([array.ravel()]) for array in arrays)
    return pa.record_batch([[num_rows], *lists], ScatterSpectrum._fields)


def _merge_arrow_spectra(spectra: pa.Table) -> ScatterSpectrum:
    def to_spectrum(
        rows: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray
    ) -> ScatterSpectrum:
        return ScatterSpectrum(int(rows), mean, values, basis.reshape(len(mean), -1))

    columns = spectra.sort_by("part").select(ScatterSpectrum._fields).columns
    return reduce(
        ScatterSpectrum.merge,
        map(to_spectrum, *(column.to_numpy() for column in columns)),
    )


def _compute_partition_spectra(
    rows: DataFrame, origin: np.ndarray, fill: float
) -> DataFrame:
    def compute_spectrum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            as_matrix(batch["vector"], len(origin), fill) - origin for batch in batches
        )
        spectrum = reduce(
            ScatterSpectrum.with_rows,
            filter(len, blocks),
            ScatterSpectrum.empty(len(origin)),
        )
        if spectrum.rows:
            yield _to_record_batch(spectrum)

    return rows.mapInArrow(compute_spectrum, _SPECTRUM_SCHEMA).withColumn(
        "part", spark_partition_id()
    )


def _merge_spectra(spectra: DataFrame) -> ScatterSpectrum:
    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        merged = pa.Table.from_batches([_to_record_batch(_merge_arrow_spectra(group))])
        return merged.append_column("part", pa.array([key[0]]))

    checkpoint = Checkpoint()
    spectra = checkpoint.save(spectra, last=F.max("part"))
    num_parts = checkpoint.metrics["last"] + 1
    while num_parts > _FAN_IN:
        grouped = spectra.withColumn("group", (col("part") / _FAN_IN).cast("int"))
        spectra = grouped.groupBy("group").applyInArrow(
            merge_group, f"{_SPECTRUM_SCHEMA}, part int"
        )
        num_parts = math.ceil(num_parts / _FAN_IN)
    return _merge_arrow_spectra(spectra.toArrow())
