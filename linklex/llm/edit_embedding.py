"""Fingerprints that embed edit distance into Hamming distance (CGK embedding).

At each step, a *random walk* emits the character under its cursor and advances if the random bit
for that step and character is set. All texts share the same random bits, so after an insertion or
deletion two walks diverge until they realign, and match from then on (Chakraborty, Goldenberg and
Koucký, "Streaming algorithms for embedding and computing edit distance in the low distance
regime", 2016). A fingerprint samples steps from several walks and splits them into LSH bands (Zhang
and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from linklex.llm.batches import code_points, random_numbers, splitmix64

# All walks share one sequence of random bits. Consecutive walks start this far apart, and each
# character adds its own offset below this value, which keeps the working set in the CPU cache.
_STRIDE = 1 << 12

# Texts of similar length are processed together in a matrix of roughly this many characters.
_MATRIX_CHARS = 1 << 20

# Maps text positions, indexed by (text, walk, sample), to the number of steps taken to pass them.
_Trail = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class EditEmbedding:
    """Embedding parameters. Fingerprints are only comparable if their shape and seed match."""

    walks: int = 6
    bands_per_walk: int = 3
    band_size: int = 10
    seed: int = 0

    @property
    def bands(self) -> int:
        """The number of bands in a fingerprint."""
        return self.walks * self.bands_per_walk

    def fingerprints(self, texts: Sequence[str]) -> np.ndarray:
        """Return one byte per sampled step, in an array of shape (texts, bands, band_size)."""
        lengths = np.array([len(text) for text in texts], np.int64)
        result = np.zeros((len(texts), self.bands, self.band_size), np.uint8)
        jump_table = self._tape(lengths.max(initial=0))
        pending = np.argsort(-lengths)
        pending = pending[: np.count_nonzero(lengths)]
        buffer = np.empty(
            self.walks * (_MATRIX_CHARS + lengths.max(initial=0)), np.int64
        )
        while len(pending):
            batch, pending = np.split(
                pending, [_MATRIX_CHARS // lengths[pending[0]] + 1]
            )
            chars = np.zeros((len(batch), lengths[batch[0]]), np.uint32)
            for row, text_idx in zip(chars, batch):
                row[: lengths[text_idx]] = code_points(texts[text_idx])
            samples = self._sample(
                chars, lengths[batch], self._walk(chars, jump_table, buffer)
            )
            result[batch] = samples.reshape(len(batch), self.bands, self.band_size)
        return result

    def _tape(self, max_length: int) -> np.ndarray:
        """Build a jump table mapping each random bit's index to the index after the next set bit."""
        num_bits = (self.walks + 2) * _STRIDE + 3 * max_length
        jumps = np.where(
            random_numbers(self.seed, num_bits) >> 63,
            np.arange(1, num_bits + 1),
            num_bits,
        )
        return np.minimum.accumulate(jumps[::-1])[::-1].copy()

    def _walk(
        self, chars: np.ndarray, jump_table: np.ndarray, buffer: np.ndarray
    ) -> _Trail:
        """Run all random walks over a matrix of texts, one character position at a time."""
        hashed = chars * np.uint32(0x9E3779B1) // (2**32 // _STRIDE)
        offsets = hashed.T.astype(np.int64, order="C")
        walk_idx = np.arange(self.walks)[:, None]
        trace = buffer[: self.walks * chars.size].reshape(
            len(offsets), self.walks, len(chars)
        )
        cursor = walk_idx * _STRIDE + offsets[0]
        for trace_row, offset_delta in zip(trace, np.diff(offsets, axis=0, append=0)):
            jump_table.take(cursor, out=trace_row, mode="clip")
            np.add(trace_row, offset_delta, out=cursor)
        text_idx = np.arange(len(chars))[:, None, None]
        return (
            lambda pos: trace[pos, walk_idx, text_idx]
            - offsets[pos, text_idx]
            - walk_idx * _STRIDE
        )

    def _sampled_steps(self, total_steps: np.ndarray) -> np.ndarray:
        """Draw a step uniformly below the walk's total for each (text, walk, sample).

        As in reservoir sampling, step *s* replaces a sample with probability 1 / (*s* + 1). Samples
        therefore span a text of any length, and walks of similar length share most of them.
        """
        num_samples = self.bands_per_walk * self.band_size
        draws = random_numbers(~self.seed, 80 * self.walks * num_samples).reshape(
            80, self.walks, -1
        )
        replacements = np.zeros(draws.shape)
        for i in range(1, len(replacements)):
            replacements[i] = np.floor(
                (replacements[i - 1] + 1) * 2.0**64 / (draws[i] + 1.0)
            )
        steps = np.empty((len(total_steps), self.walks, num_samples), np.int64)
        for walk, sample in np.ndindex(self.walks, num_samples):
            candidates = replacements[:, walk, sample]
            steps[:, walk, sample] = candidates[
                candidates.searchsorted(total_steps[:, walk]) - 1
            ]
        return steps

    def _sample(
        self, chars: np.ndarray, lengths: np.ndarray, steps_to_pass: _Trail
    ) -> np.ndarray:
        last_pos = lengths[:, None, None] - 1
        steps = self._sampled_steps(steps_to_pass(last_pos)[:, :, 0])
        # Binary search for the first position the walk has not yet passed at each sampled step.
        positions = np.zeros_like(steps)
        for bit in reversed(range(chars.shape[1].bit_length())):
            probe = np.minimum(positions + (1 << bit) - 1, last_pos)
            positions = np.where(steps_to_pass(probe) <= steps, probe + 1, positions)
        sampled_chars = chars[np.arange(len(chars))[:, None, None], positions]
        return splitmix64(steps << 21 | sampled_chars).astype(np.uint8)
