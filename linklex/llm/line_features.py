"""Language-independent line features for the quality model."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linklex.llm.batches import CharacterTable, code_points, split_words

FEATURES = (
    "certainty",
    "length",
    "capitals",
    "digits",
    "pauses",
    "symbols",
    "opens_with_capital",
    "ends_in_pause",
    "word_length",
    "short_words",
    "reused_words",
    "stuttered_words",
    "commonest_word",
    "repeated_line",
)

# Clause and sentence punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION_MARKS = ".,;:،।、。，"

# Short lines carry little signal, so their features are scaled down (by half at this length).
_HALF_CERTAINTY_CHARS = 40

# Features are extracted in blocks of about this many characters, counting a per-line overhead.
_BLOCK_CHARS, _CHARS_PER_LINE = 1 << 21, 32

_CHAR_CLASSES = _LETTER, _CAPITAL, _DIGIT, _SPACE, _PAUSE, _SYMBOL = range(6)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PAUSE if character in _PUNCTUATION_MARKS else _SYMBOL


class Lines(NamedTuple):
    """The flattened lines of a batch of texts. ``sizes`` holds the line count of each text."""

    contents: pa.Array
    lengths: np.ndarray
    is_repeated: np.ndarray
    sizes: np.ndarray


def split_lines(texts: pa.Array) -> Lines:
    """Split texts on line feeds. An empty text yields one empty line."""
    line_lists = pc.split_pattern(texts, "\n")
    contents = line_lists.flatten()
    sizes = line_lists.value_lengths().to_numpy().astype(np.int64)
    lengths = pc.utf8_length(contents).to_numpy().astype(np.int64)
    keys = np.repeat(np.arange(len(texts)) << 32, sizes)
    keys |= contents.dictionary_encode().indices.to_numpy()
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    return Lines(
        contents, lengths, (np.bincount(key_ids) > 1)[key_ids] & (lengths > 0), sizes
    )


def _sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the square root of the ratio, which separates small values better than the ratio."""
    return np.sqrt(count / np.maximum(total, 1))


def _word_features(lines: pa.Array) -> dict[str, np.ndarray]:
    line_ids, word_ids, vocabulary = split_words(lines)

    def sum_by_line(
        line_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_ids, weights, len(lines))

    n_words = sum_by_line(line_ids)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    keys = line_ids << 32 | word_ids
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(len(lines), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, counts - 1)
    return {
        "word_length": np.log1p(sum_by_line(line_ids, lengths) / np.maximum(n_words, 1))
        / 2,
        "short_words": _sqrt_ratio(sum_by_line(line_ids[lengths <= 3]), n_words),
        "reused_words": (n_words - sum_by_line(unique_keys >> 32))
        / np.maximum(n_words, 1),
        "stuttered_words": _sqrt_ratio(
            sum_by_line(line_ids[1:][keys[1:] == keys[:-1]]), n_words
        ),
        "commonest_word": max_repeats / np.maximum(n_words, 1),
    }


class LineFeatureExtractor:
    """Computes the ``FEATURES`` of each line."""

    def __init__(self) -> None:
        self._kinds = CharacterTable(_classify_char)

    def describe(self, lines: Lines, indices: np.ndarray) -> np.ndarray:
        """Return a feature matrix with one row for each line selected by ``indices``."""
        contents = lines.contents.take(indices)
        lengths = lines.lengths[indices]
        char_classes = self._kinds.look_up(
            code_points("\n".join([*contents.to_pylist(), ""]))
        )
        bins = (
            np.repeat(np.arange(len(indices)) * len(_CHAR_CLASSES), lengths + 1)
            + char_classes
        )
        counts = (
            np.bincount(bins, minlength=len(indices) * len(_CHAR_CLASSES))
            .reshape(-1, len(_CHAR_CLASSES))
            .T
        )
        line_ends = np.cumsum(lengths + 1) - 1

        features = _word_features(contents) | {
            "certainty": np.ones(len(indices)),
            "length": np.log1p(lengths) / 8,
            "capitals": counts[_CAPITAL] / (counts[_CAPITAL] + counts[_LETTER] + 2),
            "digits": _sqrt_ratio(counts[_DIGIT], lengths),
            "pauses": _sqrt_ratio(counts[_PAUSE], lengths),
            "symbols": _sqrt_ratio(counts[_SYMBOL], lengths),
            "opens_with_capital": char_classes[line_ends - lengths] == _CAPITAL,
            "ends_in_pause": char_classes[line_ends - 1] == _PAUSE,
            "repeated_line": lines.is_repeated[indices],
        }
        certainty = lengths / (lengths + _HALF_CERTAINTY_CHARS)
        return np.column_stack([certainty * features[name] for name in FEATURES])

    def weigh(self, lines: Lines, weights: np.ndarray) -> np.ndarray:
        """Compute ``add_neighbour_features(...) @ weights`` without materializing the matrix.

        Features are extracted one block at a time. Only three values are stored per line: its
        contributions to its own score, the next line's score and the previous line's score.
        """
        weights = weights.reshape(3, -1)
        indices = np.arange(len(lines.lengths))
        splits = np.flatnonzero(
            np.diff(np.cumsum(lines.lengths + _CHARS_PER_LINE) // _BLOCK_CHARS)
        )
        to_self, to_next, to_previous = terms = np.empty((3, len(indices)))
        for block in np.split(indices, splits + 1):
            terms[:, block] = (
                weights[:, :-1] @ self.describe(lines, block).T + weights[:, -1:]
            )
        ends = np.cumsum(lines.sizes)
        to_next[ends - 1], to_previous[ends - lines.sizes] = 0, 0
        return to_self + np.roll(to_next, 1) + np.roll(to_previous, -1)


def add_neighbour_features(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines.

    Each of the three groups includes a bias term, and is all zeros if the chain has no such line.
    """
    current = np.column_stack([features, np.ones(len(features))])
    lag = np.roll(current, 1, axis=0)
    lead = np.roll(current, -1, axis=0)
    ends = np.cumsum(sizes)
    lag[ends - sizes], lead[ends - 1] = 0, 0
    return np.hstack([current, lag, lead])
