"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a list of token ids does not give the token count of the truncated text: its last word is
re-tokenized, and an extra character can even lower the count. However, dropping the last token from
a prefix's BPE encoding gives the encoding of a shorter prefix. A table of each prefix's last token
and count can therefore be built byte by byte and reused for any truncation or token budget lookup.

Null text is treated as empty and has the single count 0. Rows are processed independently, so
duplicate rows get identical results and an empty input produces an empty output.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when

from linklex.llm.batches import (
    apply_in_slices,
    binary_array,
    list_array,
    struct_array,
    text_or_empty,
)
from linklex.llm.pieces import PreTokenizer
from linklex.llm.vocabulary import Vocabulary

# Larger slices let more pieces reuse the same rows of the prefix table.
_SLICE_BYTES = 1 << 23


def _as_signed_bytes(values: pa.Array) -> np.ndarray:
    """Return an int8 view of a binary array's concatenated bytes. The array must be unsliced."""
    return np.frombuffer(values.buffers()[2], np.int8, values.total_values_length)


def _common_prefix_lengths(pieces: pa.Array) -> np.ndarray:
    """Return how many leading bytes each sorted, distinct piece shares with the previous one."""
    data = _as_signed_bytes(pieces)
    lengths = pc.binary_length(pieces).to_numpy()
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(data))
    local_offsets = positions - np.repeat(starts, lengths)
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    is_mismatch = (local_offsets >= prev_lengths) | (
        data != data[positions - prev_lengths]
    )
    return np.minimum.reduceat(np.where(is_mismatch, local_offsets, len(data)), starts)


class PrefixTokenCounter:
    """Builds prefix token count tables for a batch of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._specials = Vocabulary({}, vocabulary.specials)
        self._cutter = PreTokenizer()
        self._single = [vocabulary.ranks[bytes([byte])] for byte in range(256)]

        # _merges[right][left] is the merged token. _endings[token] lists the suffix tokens on the
        # right edge of its merge tree, each with its length and the rank of the merge consuming it.
        self._merges = {token: {} for token in self._single}
        self._endings = {token: ((token, 1, math.inf),) for token in self._single}
        for token_bytes, token in sorted(
            vocabulary.ranks.items(), key=lambda item: item[1]
        ):
            self._extend(last_tokens := [-1], counts := [0], token_bytes)
            if counts[-1] == 2:
                *suffixes, (right, length, _) = self._endings[last_tokens[-1]]
                self._merges[right][last_tokens[-1 - length]], self._merges[token] = (
                    token,
                    {},
                )
                root_entry = (token, len(token_bytes), math.inf)
                self._endings[token] = (*suffixes, (right, length, token), root_entry)

    def _extend(
        self, last_tokens: list[int], counts: list[int], new_bytes: bytes
    ) -> None:
        """Extend a piece's prefix table in place with the last token and count for each new byte.

        A new byte merges with a suffix token of the preceding prefix if that merge has priority
        over the one that would otherwise consume the suffix token. This then repeats leftwards.
        """
        merges = self._merges
        endings = self._endings
        byte_tokens = self._single
        for start, byte in enumerate(new_bytes, len(last_tokens) - 1):
            token = byte_tokens[byte]
            while start:
                left_merges = merges[token]
                for left, length, competing_rank in endings[last_tokens[start]]:
                    if left in left_merges and left_merges[left] < competing_rank:
                        token, start = left_merges[left], start - length
                        break
                else:
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)

    def _steps(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count delta for each byte, reusing table rows for common prefixes."""
        encoded = pieces.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        distinct = encoded.dictionary.take(order)
        last_tokens = [-1]
        counts = [0]
        tables = array("i")
        piece_bytes = distinct.to_numpy(zero_copy_only=False)
        for piece, prefix_len in zip(
            piece_bytes, _common_prefix_lengths(distinct).tolist()
        ):
            del last_tokens[prefix_len + 1 :], counts[prefix_len + 1 :]
            self._extend(last_tokens, counts, piece[prefix_len:])
            tables.fromlist(counts)

        flat_counts = np.array(tables)
        offsets = np.append(0, np.cumsum(pc.binary_length(distinct)))
        deltas = binary_array(
            np.diff(flat_counts)[flat_counts[1:] > 0].astype(np.int8), offsets
        )
        return _as_signed_bytes(deltas.take(np.argsort(order)).take(encoded.indices))

    def _count_piece(self, piece: str) -> int:
        self._extend([-1], counts := [0], piece.encode())
        return counts[-1]

    def _ordinary_tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        pieces = self._cutter.cut(texts)
        joined_text = "\0".join(texts)
        counts = np.zeros(len(pieces.leading), np.int32)
        counts[1:] = self._steps(pieces.spellings)[:-1]
        counts = np.cumsum(counts, out=counts)[pieces.leading]
        # A whitespace run splits into two pieces before a word, but is one at the end of a prefix.
        count_whitespace_tokens = cache(self._count_piece)
        for start, end in pieces.gaps:
            counts[end] = counts[start] + count_whitespace_tokens(
                joined_text[start:end]
            )
        for table in np.split(
            counts, np.cumsum([len(text) + 1 for text in texts])[:-1]
        ):
            table -= table[0]
            yield table

    def _special_table(self, preceding_text: str, special_token: str) -> np.ndarray:
        """Return the tokens added by each prefix of a special token (plain text until complete)."""
        tail = "".join(self._cutter.split(preceding_text)[-2:])
        prefix_pieces = [
            self._cutter.split(tail + special_token[:end])
            for end in range(len(special_token))
        ]
        counts = [sum(map(self._count_piece, pieces)) for pieces in prefix_pieces]
        return np.array([*counts, counts[0] + 1], np.int32) - counts[0]

    def tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield an array per text with the token count of ``text[:i]`` for ``0 <= i <= len(text)``."""
        split_texts = [self._specials.split_specials(text) for text in texts]
        ordinary_tables = self._ordinary_tables(
            [part for parts in split_texts for part in parts[::2]]
        )
        for parts in split_texts:
            tables = [next(ordinary_tables)]
            for preceding_text, special_token in zip(parts[::2], parts[1::2]):
                special_counts = (
                    self._special_table(preceding_text, special_token) + tables[-1][-1]
                )
                tables += [
                    special_counts[1:-1],
                    next(ordinary_tables) + special_counts[-1],
                ]
            yield np.concatenate(tables)


def prefix_token_counts(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a storable array with the token count of the first ``i`` characters at 0-based ``i``."""
    counter = PrefixTokenCounter(vocabulary)

    def compute(texts: pa.Array) -> pa.Array:
        return list_array(list(counter.tables(texts.to_pylist())))

    return apply_in_slices(
        text_or_empty(text), lambda: compute, "array<int>", _SLICE_BYTES
    )


def tokens_in_prefix(counts: Column, num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters, or the whole text if shorter."""
    return get(counts, least(lit(num_chars), size(counts) - 1))


def fitting_chars(counts: Column, budget: Column | int) -> Column:
    """Look up the length of the longest prefix with at most ``budget`` tokens."""
    return array_max(
        transform(counts, lambda count, num_chars: when(count <= budget, num_chars))
    )


def truncate_to_budget(
    text: Column | str, counts: Column, budget: Column | int
) -> Column:
    """Truncate a text to its longest prefix of at most ``budget`` tokens, using its prefix counts."""
    return F.left(text_or_empty(text), fitting_chars(counts, budget))


def token_summary(
    text: Column | str, vocabulary: Vocabulary, budgets: Sequence[int] = ()
) -> Column:
    """Return a struct of a text's ``n_tokens`` and a ``fitting_chars`` array, one entry per budget.

    When budgets are known up front, this avoids transferring the full prefix table out of the task.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    counter = PrefixTokenCounter(vocabulary)

    def compute(texts: pa.Array) -> pa.Array:
        summaries = np.array(
            [
                [
                    table[-1],
                    *(np.flatnonzero(table <= budget)[-1] for budget in budgets),
                ]
                for table in counter.tables(texts.to_pylist())
            ],
            np.int64,
        )
        return struct_array(
            n_tokens=summaries[:, 0], fitting_chars=list_array(summaries[:, 1:])
        )

    return_type = "n_tokens bigint, fitting_chars array<bigint>"
    return apply_in_slices(
        text_or_empty(text), lambda: compute, return_type, _SLICE_BYTES
    )
