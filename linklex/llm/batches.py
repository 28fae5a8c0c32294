"""Utilities for processing Arrow batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], pa.Array]


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slices, unless it is already configured.

    The JVM and the Python worker hold several off-heap copies of each batch. At Spark's default
    size, that takes hundreds of megabytes per running task. The setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(4 * SLICE_BYTES))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from slices(values[: len(values) // 2], max_bytes)
        yield from slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def apply_in_slices(
    column: Column,
    fn_factory: Callable[[], BatchFunction],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function to a column in slices. Each task calls ``fn_factory`` once to build it."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or fn_factory()
            yield from map(batch_fn, slices(batch, max_bytes))

    return arrow_udf(run, return_type)(column)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in order, with bounded buffering."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.to_pydict().values() for batch in batches for chunk in slices(batch)
        )
        rows, buffered_size = [], 0
        for row in transform(row for columns in chunks for row in zip(*columns)):
            rows.append(row)
            buffered_size += sum(
                len(value) if isinstance(value, (str, bytes)) else 8 for value in row
            )
            if buffered_size > SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, buffered_size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(arrays: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    """Build a list array from one or more NumPy arrays, or from the rows of a matrix."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 bits with the platform-independent SplitMix64 output function."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def random_numbers(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` 64-bit values of the pseudorandom sequence for ``seed``."""
    return splitmix64(splitmix64(np.array([seed])) + np.arange(count, dtype=np.uint64))


class CharacterTable:
    """Per-character lookup table, populated lazily up to the highest code point seen so far."""

    def __init__(self, value_fn: Callable[[str], int], dtype: type = np.int64) -> None:
        self._number_of = value_fn
        self._numbers = np.empty(0, dtype)

    def look_up(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the table values for the given code points."""
        if missing := range(len(self._numbers), int(codepoints.max(initial=0)) + 1):
            new_values = np.fromiter(
                map(self._number_of, map(chr, missing)), self._numbers.dtype
            )
            self._numbers = np.append(self._numbers, new_values)
        return self._numbers[codepoints]


class TokenizedWords(NamedTuple):
    """A batch's words in order, each with a text index (``owners``) and vocabulary index (``ids``)."""

    owners: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), token_lists.value_lengths().to_numpy()
    )
    encoded = tokens.dictionary_encode()
    return TokenizedWords(
        text_indices[is_word], encoded.indices.to_numpy()[is_word], encoded.dictionary
    )
