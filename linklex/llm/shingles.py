"""Word shingle sets, their MinHash signatures and exact Jaccard similarity.

Text is split on ASCII whitespace, with A to Z lowercased. A shingle set holds the 64-bit hash of
each distinct sequence of ``width`` consecutive words. A text with fewer words yields a single
shingle, and a text with no words yields an empty set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, greatest, least

from linklex.llm.batches import (
    apply_in_slices,
    list_array,
    random_numbers,
    splitmix64,
    split_words,
    struct_array,
    text_or_empty,
)

# Number of MinHash values per tree that form a set's region key, and its path (one byte each).
REGION_DEPTH, PATH_DEPTH = 4, 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard similarity, in ``percent``, of ``width``-word shingles for texts to match."""

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and self.width > 0):
            raise ValueError(
                "percent must lie between 50 and 100, and width must be positive"
            )

    def sizes_allow(self, left_size: Column, right_size: Column) -> Column:
        """Return whether sets of these two sizes could meet the threshold."""
        return 100 * least(left_size, right_size) >= self.percent * greatest(
            left_size, right_size
        )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    text_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad after each text, which also completes the single shingle of a text with too few words.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded_hashes = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(word_ids)) + width * text_indices] = hashes[word_ids]
    shingles = padded_hashes[:-width]
    for shift in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + padded_hashes[shift : shift - width]

    starts = np.cumsum(word_counts + width) - (word_counts + width)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _min_hashes(sets: list[np.ndarray], num_hashes: int, seed: int) -> np.ndarray:
    """Return the MinHash matrix, with one row per random permutation and one column per set."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
    ]
    starts = np.cumsum([0, *map(len, padded_sets[:-1])])
    hashes = splitmix64(np.concatenate(padded_sets)).astype(np.uint32)
    multipliers = random_numbers(seed, num_hashes).astype(np.uint32) | 1
    permuted = np.empty_like(hashes)
    return np.array(
        [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the full shingle set of a text as an array of hashes."""

    def compute(texts: pa.Array) -> pa.Array:
        return list_array(
            [shingles.view(np.int64) for shingles in _shingle_sets(texts, width)]
        )

    return apply_in_slices(text_or_empty(text), lambda: compute, "array<bigint>")


def signature(text: Column | str, width: int, num_trees: int, seed: int = 0) -> Column:
    """Return a struct of a shingle set's ``size``, ``digest``, and per-tree ``region`` and ``path``."""

    def compute(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        min_hashes = _min_hashes(sets, (REGION_DEPTH + PATH_DEPTH) * num_trees, seed)
        levels = splitmix64(min_hashes).reshape(-1, num_trees, len(sets))
        regions = np.arange(num_trees, dtype=np.uint64)[:, None]
        paths = np.uint64(0)
        for level in levels[:REGION_DEPTH]:
            regions = splitmix64(regions) ^ level
        for level in levels[REGION_DEPTH:]:
            paths = paths << 8 | level & 0xFF
        return struct_array(
            size=np.array([len(shingles) for shingles in sets], np.int64),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            region=list_array(regions.T.astype(np.int64)),
            path=list_array(paths.T.astype(np.int64)),
        )

    return_type = "size bigint, digest binary, region array<bigint>, path array<bigint>"
    return apply_in_slices(text_or_empty(text), lambda: compute, return_type)


def are_similar(
    left_text: Column | str, right_text: Column | str, threshold: SimilarityThreshold
) -> Column:
    """Return whether two texts' exact Jaccard similarity meets the threshold. Both must have words."""
    percent = threshold.percent
    width = threshold.width

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        union_size = len(_sorted_unique(np.concatenate([left, right])))
        return 100 * (len(left) + len(right) - union_size) >= percent * union_size

    def compute(pairs: pa.ListArray) -> pa.Array:
        texts = pairs.flatten().dictionary_encode()
        sets = _shingle_sets(texts.dictionary, width)
        index_pairs = texts.indices.to_numpy().reshape(-1, 2)
        return pa.array([meets_threshold(sets[i], sets[j]) for i, j in index_pairs])

    pair = array(text_or_empty(left_text), text_or_empty(right_text))
    return apply_in_slices(pair, lambda: compute, "boolean")
