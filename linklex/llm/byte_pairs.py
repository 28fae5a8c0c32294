"""Byte-level BPE encoding and decoding with the ``tiktoken`` library.

A null text is encoded like the empty text, to no ids, and null ids decode to no bytes. Rows are
independent of each other, so repeated rows get equal results and an empty table an empty one. A
very long text is encoded in segments that end between pieces, which changes no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce

from linklex.llm.batches import apply_in_slices, list_array, struct_array, text_or_empty
from linklex.llm.pieces import PreTokenizer
from linklex.llm.vocabulary import SPLIT_PATTERN, Vocabulary

# The library is handed at most so many characters at once. Its pattern matcher overflows its stack
# on long runs of white space.
SEGMENT_CHARS = 1 << 16


class Codec:
    """Encodes and decodes single texts inside a task."""

    def __init__(
        self, vocabulary: Vocabulary, segment_chars: int = SEGMENT_CHARS
    ) -> None:
        self._vocabulary = vocabulary
        self._segment_chars = segment_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._cutter = PreTokenizer()

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        specials = self._vocabulary.specials
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens=specials
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _segments(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Parts that encode as they would within the whole, each with the encoding to use."""
        start, reach = 0, self._segment_chars
        while len(text) - start > self._segment_chars:
            window = text[start : start + reach]
            cuts = self._cutter.safe_cuts(window)
            if not len(cuts) and start + reach < len(text):
                reach *= 2
                continue
            if reach == self._segment_chars:
                yield self._splitting, (segment := window[: cuts[-1]])
            else:
                # A piece that is longer than a segment goes past the matcher and is only merged.
                segment = window[: cuts.min(initial=len(window))]
                yield from (
                    (self._unsplit, piece) for piece in self._cutter.split(segment)
                )
            start = start + len(segment)
            reach = self._segment_chars
        yield self._splitting, text[start:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text. Special strings of the vocabulary become their own ids."""
        parts = []
        for place, part in enumerate(self._vocabulary.split_specials(text)):
            if place % 2:
                parts.append(np.array([self._vocabulary.specials[part]], np.int32))
            else:
                encoded = (
                    how.encode_ordinary(segment)
                    for how, segment in self._segments(part)
                )
                parts.extend(np.fromiter(ids, np.int32, len(ids)) for ids in encoded)
        return np.concatenate(parts)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        return list_array([self.encode(text) for text in texts.to_pylist()])

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids."""
        lists = ids.to_numpy(zero_copy_only=False)
        return pa.array(
            [self._splitting.decode_bytes(row.tolist()) for row in lists], pa.binary()
        )

    def round_trip_batch(self, texts: pa.Array) -> pa.StructArray:
        """The ``ids`` of every text and the bytes ``decoded`` from them."""
        ids = self.encode_batch(texts)
        return struct_array(ids=ids, decoded=self.decode_batch(ids))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The token ids of a text of any length, as an array of integers."""
    texts = text_or_empty(text)
    return apply_in_slices(texts, lambda: Codec(vocabulary).encode_batch, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The raw bytes of token ids. They are no UTF-8 where the ids begin or end within a character.

    Null ids are skipped. An id that the vocabulary lacks fails the job.
    """
    present = coalesce(array_compact(ids), array()).cast("array<int>")
    return apply_in_slices(present, lambda: Codec(vocabulary).decode_batch, "binary")


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """A struct of a text's ``ids`` and the bytes ``decoded`` from them, in one pass."""
    returns = "ids array<int>, decoded binary"
    return apply_in_slices(
        text_or_empty(text), lambda: Codec(vocabulary).round_trip_batch, returns
    )
