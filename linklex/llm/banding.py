"""Calibrate the number of LSH bands a text needs to find its near-duplicates at a target recall.

The embedding's random walks are slow to resynchronize after a block insertion or deletion. Each
text is therefore embedded from both ends to its midpoint, so such an edit affects only one half.

The fraction of samples that survive scattered edits has no closed form and grows with text length,
so it is estimated by simulation. For a geometric series of lengths, random texts receive the
maximum number of edits the threshold allows and are fingerprinted with successive seeds until few
enough pairs still lack a common band. Calibration is independent of the corpus.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from linklex.llm.batches import random_numbers, splitmix64
from linklex.llm.edit_embedding import EditEmbedding

# Missed pairs allowed per length. The number of trials is this value divided by the miss rate.
_MISSES_PER_LENGTH = 8

# Pairs needing more fingerprints than this are too dissimilar to distinguish from random collisions.
_MAX_REPEATS = 500


@dataclass(frozen=True)
class EditThreshold:
    """Match threshold: at most ``max_edits`` edits, and at most one per ``chars_per_edit`` characters.

    The second limit is relative to the longer text. Without it, any two short texts would match,
    since their edit distance never exceeds the length of the longer one.
    """

    max_edits: int = 32
    chars_per_edit: int = 8

    def __post_init__(self) -> None:
        if self.max_edits < 1 or self.chars_per_edit < 1:
            raise ValueError("max_edits and chars_per_edit must be positive")

    def allowance(self, length: int) -> int:
        """Return the maximum edit distance for a pair whose longer text has the given length."""
        return min(self.max_edits, length // self.chars_per_edit)


@dataclass(frozen=True)
class BandingPlan:
    """Number of fingerprint seeds for each calibrated text length. Other lengths are interpolated."""

    embedding: EditEmbedding
    lengths: tuple[int, ...]
    repeats: tuple[int, ...]

    def buckets(self, texts: Sequence[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's first fingerprint and a 64-bit key per band of all its fingerprints."""
        repeats = np.ceil(
            np.interp(list(map(len, texts)), self.lengths, self.repeats)
        ).astype(int)
        offsets = np.cumsum(repeats) - repeats
        num_bands = 2 * self.embedding.bands
        keys = np.empty((repeats.sum(), num_bands), np.uint64)
        for repeat in reversed(range(repeats.max())):
            indices = np.flatnonzero(repeats > repeat)
            fingerprints = _bidirectional_bands(
                self.embedding, repeat, [texts[i] for i in indices]
            )
            coefficients = random_numbers(repeat, fingerprints[0].size).reshape(
                num_bands, -1
            )
            band_hashes = ((fingerprints + np.uint64(1)) * coefficients).sum(axis=2)
            keys[offsets[indices] + repeat] = splitmix64(band_hashes)
        return fingerprints, np.split(
            keys.view(np.int64).ravel(), offsets[1:] * num_bands
        )


def _bidirectional_bands(
    embedding: EditEmbedding, repeat: int, texts: Sequence[str]
) -> np.ndarray:
    """Return the bands of each text's first half and of its reversed second half."""
    halves = [
        oriented[: (len(text) + 1) // 2]
        for text in texts
        for oriented in (text, text[::-1])
    ]
    fingerprints = replace(embedding, seed=embedding.seed + repeat).fingerprints(halves)
    return fingerprints.reshape(len(texts), -1, embedding.band_size)


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    chars = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        new_char = rng.choice(string.ascii_uppercase)
        chars[position] = rng.choice(["", new_char, new_char + text[position]])
    return "".join(chars)


def _estimate_required_repeats(
    embedding: EditEmbedding, length: int, num_edits: int, miss_rate: float
) -> int:
    rng = random.Random(length)
    trials = math.ceil(_MISSES_PER_LENGTH / miss_rate)
    letters = (random_numbers(length, trials * length) % 26 + ord("a")).astype(np.uint8)
    texts = [row.tobytes().decode() for row in letters.reshape(trials, length)]
    missed_pairs = [(text, _apply_random_edits(rng, text, num_edits)) for text in texts]
    for repeat in range(_MAX_REPEATS):
        fingerprints = _bidirectional_bands(
            embedding, repeat, [text for pair in missed_pairs for text in pair]
        )
        collisions = (fingerprints[::2] == fingerprints[1::2]).all(axis=2).any(axis=1)
        missed_pairs = [
            pair for pair, collided in zip(missed_pairs, collisions) if not collided
        ]
        if len(missed_pairs) <= _MISSES_PER_LENGTH:
            return repeat + 1
    raise ValueError(
        "bands cannot find texts that differ so much; raise chars_per_edit"
    )


@cache
def plan_banding(
    embedding: EditEmbedding, closeness: EditThreshold, miss_rate: float
) -> BandingPlan:
    """Build a banding plan that misses about ``miss_rate`` of the pairs at the edit threshold."""
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie between 0 and 1")
    # The worst case is the shortest length that allows max_edits. Sweep down and up from there.
    worst_case_length = closeness.max_edits * closeness.chars_per_edit
    repeats_by_length = {}
    for factor in (1 / 1.5, 1.5):
        length = worst_case_length
        while num_edits := closeness.allowance(length):
            if length not in repeats_by_length:
                repeats_by_length[length] = _estimate_required_repeats(
                    embedding, length, num_edits, miss_rate
                )
            if repeats_by_length[length] == 1:
                break
            length = int(length * factor)
    # A pair can only collide on seeds used by both texts, so the shorter text needs as many repeats.
    for length in [
        length for length in repeats_by_length if length <= worst_case_length
    ]:
        min_match_length = length - closeness.allowance(length)
        repeats_by_length[min_match_length] = max(
            repeats_by_length[length], repeats_by_length.get(min_match_length, 1)
        )
    return BandingPlan(embedding, *zip(*sorted(repeats_by_length.items())))
