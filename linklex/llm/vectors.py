"""Helpers for vector DataFrames and for converting their batches to matrices inside tasks.

*Vectors* are rows with a bigint ``vec_id`` and an array ``vector``. Operators read only these two
columns, so extra columns never cause name collisions. All operators ignore vectors that are null
or contain a null or non-finite element.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, isnotnull, transform
from pyspark.sql.types import IntegralType


def is_finite(vector: Column | str) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def quantize(
    embeddings: DataFrame, scale: int, offset: int = 0, column: str = "embedding"
) -> DataFrame:
    """Quantize the finite arrays in ``column`` to integer vectors as floor(scale * x) + offset."""

    def quantize_element(element: Column) -> Column:
        return floor(element.cast("double") * scale) + offset

    vector = transform(column, quantize_element).alias("vector")
    return embeddings.filter(is_finite(column)).select("vec_id", vector)


def require_integer_vectors(vectors: DataFrame) -> DataFrame:
    """Return the null-free vectors as bigints. Raises ``ValueError`` for non-integer elements."""
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise ValueError("the vectors must hold whole numbers; quantize them first")
    return vectors.filter(forall("vector", isnotnull)).select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = 0, fill: float = 0
) -> np.ndarray:
    """Stack vectors as rows, padded to ``width`` or the longest vector, whichever is greater."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    shape = len(vectors), int(lengths.max(initial=width))
    if len(values) == math.prod(shape):
        return values.reshape(shape)
    matrix = np.full(shape, fill, values.dtype)
    matrix[np.arange(shape[1]) < lengths[:, None]] = values
    return matrix


def cast_for_exact_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to the fastest dtype that keeps row products and distances exact.

    Uses ``float64`` while these sums stay below 2 ** 53, and Python integers otherwise.
    """
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    fits_float64 = (2 * max_abs) ** 2 * matrices[0].shape[1] < 2**53
    return [
        matrix.astype(np.float64 if fits_float64 else object) for matrix in matrices
    ]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)
