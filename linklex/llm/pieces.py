"""Where ``SPLIT_PATTERN`` cuts texts into pieces, worked out for a whole batch at once."""

from __future__ import annotations

import re
import sys
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from linklex.llm.batches import binary_array, code_points

_OTHER, _LETTER, _DIGIT, _WHITE, _END = range(5)

_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _WHITE: r"\s"}


class PreTokenizedBatch(NamedTuple):
    """Texts laid end to end, each closed by one extra character that is a piece of its own.

    ``spellings`` has the pieces in order, as bytes. ``leading`` marks the bytes that begin a
    character. ``gaps`` has the start and end, in characters, of each run of several white ones.
    """

    spellings: pa.Array
    leading: np.ndarray
    gaps: list[list[int]]


class PreTokenizer:
    """Cuts texts inside a task."""

    @cached_property
    def _kinds(self) -> np.ndarray:
        """The kind of every code point.

        Which characters are letters depends on the version of Unicode, so a tokenizer's own matcher
        is asked. With a class as its pattern, it encodes those characters and skips all others.
        """
        points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        characters = points.tobytes().decode("utf-32-le")
        ranks = {bytes([byte]): byte for byte in range(256)}
        kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for kind, members in _CHAR_CLASS_PATTERNS.items():
            matcher = tiktoken.Encoding(
                "kind", pat_str=f"{members}+", mergeable_ranks=ranks, special_tokens={}
            )
            kinds[code_points(bytes(matcher.encode_ordinary(characters)).decode())] = (
                kind
            )
        return kinds

    def _mark(
        self, joined: str, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Which characters start a piece and which are white. Those at ``ends`` close a text."""
        points = code_points(joined)
        kinds = self._kinds[points]
        kinds[ends] = _END

        starts, white = kinds == _END, kinds == _WHITE
        visible = ~(starts | white)
        starts[0] = True
        starts[1:] |= kinds[1:] != kinds[:-1]
        # The last white character before a visible one leaves its run. A space joins what follows.
        starts[:-1] |= white[:-1] & visible[1:]
        starts[1:] &= ~((points[:-1] == ord(" ")) & visible[1:])
        for contraction in re.finditer("'(?:s|t|re|ve|m|ll|d)", joined):
            if starts[contraction.start()]:
                starts[contraction.start() + 1], starts[contraction.end()] = False, True
        return starts, white

    def cut(self, texts: list[str]) -> PreTokenizedBatch:
        """The pieces of all texts."""
        joined = "\0".join([*texts, ""])
        starts, white = self._mark(
            joined, np.cumsum([len(text) + 1 for text in texts]) - 1
        )

        data = np.frombuffer(joined.encode(), np.uint8)
        leading = data & 0xC0 != 0x80
        cuts = np.zeros(len(data) + 1, bool)
        cuts[:-1][leading], cuts[-1] = starts, True
        spellings = binary_array(data, np.flatnonzero(cuts))

        edges = np.flatnonzero(np.diff(white[:-1] & white[1:], prepend=False))
        return PreTokenizedBatch(
            spellings, leading, (edges.reshape(-1, 2) + [0, 1]).tolist()
        )

    def split(self, text: str) -> list[str]:
        """The pieces of a single text."""
        bounds = np.flatnonzero(self._mark(text + "\0", len(text))[0]).tolist()
        return [text[start:end] for start, end in zip(bounds, bounds[1:])]

    def safe_cuts(self, window: str) -> np.ndarray:
        """Where a text that begins with ``window`` can be cut without changing any of its pieces.

        That is between any two pieces, except after the last character of a longer white run: at
        the end of a text, that one would no longer leave its run.
        """
        starts, white = self._mark(window + "\0", len(window))
        starts[2:] &= ~(white[:-2] & white[1:-1] & ~white[2:])
        # Whether the last character starts a piece can depend on the one after it.
        return np.flatnonzero(starts[1:-2]) + 1
