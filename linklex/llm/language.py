"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent n-grams of a text or a language, by rank. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-gram-based text categorization", 1994). N-grams are sequences of one to three lowercased letters,
with a space marking a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from linklex.llm.batches import (
    CharacterTable,
    apply_in_slices,
    code_points,
    slices,
    text_or_empty,
)
from linklex.operators.ranking import limit_per_group, require_positive

UNDETERMINED = "und"

# Limits the size of the model, which is shipped to every task.
MAX_LANGUAGES = 500

# Each n-gram is packed into one integer, using this many bits per code point.
_BITS_PER_CHAR = 21
_WORD_BOUNDARY = ord(" ")

# Longer texts are processed in windows of this many characters.
_WINDOW_CHARS = 1 << 18


def _letter_table() -> CharacterTable:
    return CharacterTable(
        lambda char: ord(char.lower()[0]) if char.isalpha() else _WORD_BOUNDARY
    )


def _count_ngrams(
    text: str, letter_table: CharacterTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, and their counts."""
    padded, window_counts = f"  {text} ", []
    for start in range(0, len(text) + 1, _WINDOW_CHARS):
        chars = letter_table.look_up(
            code_points(padded[start : start + _WINDOW_CHARS + 2])
        )
        left = chars[:-2]
        middle = chars[1:-1]
        right = chars[2:]
        bigrams = middle << _BITS_PER_CHAR | right
        in_word = middle != _WORD_BOUNDARY
        trigrams = left << 2 * _BITS_PER_CHAR | bigrams
        ngrams = [
            middle[in_word],
            bigrams[in_word | (right != _WORD_BOUNDARY)],
            trigrams[in_word],
        ]
        window_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(window_counts) == 1:
        return window_counts[0]
    ngrams, counts = map(np.concatenate, zip(*window_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _partial_ngram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), 1 << 23
            ):
                ngrams, counts = _count_ngrams(
                    " ".join(texts.to_pylist()), letter_table
                )
                lang_column = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": lang_column, "gram": ngrams, "cnt": counts}
                )


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language. An n-gram missing from a profile has a penalty of ``size``."""

    grams: dict[str, list[int]]
    size: int


def fit_profiles(examples: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the ``size`` most frequent n-grams in ``text``.

    Rows with a null language or no letters are ignored. Frequency ties are broken by n-gram length,
    then by code points, both ascending.
    """
    counts = (
        examples.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_or_empty().alias("text"))
        .mapInArrow(_partial_ngram_counts, "lang string, gram bigint, cnt bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("cnt").alias("cnt"))
    )
    profiles = (
        limit_per_group(counts, ["lang"], [desc("cnt"), "gram"], size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(dict(profiles), size)


class _LanguageMatcher:
    def __init__(self, profiles: LanguageProfiles, top: int) -> None:
        self._languages = sorted(profiles.grams)
        self._size = profiles.size
        self._top = top
        self._letters = _letter_table()
        # The last column is a sentinel for n-grams that appear in no profile.
        self._known = np.unique(np.concatenate([*profiles.grams.values(), [2**63 - 1]]))
        self._ranks = np.full(
            (len(self._languages), len(self._known)), -self._size, np.int32
        )
        for ranks, language in zip(self._ranks, self._languages):
            ngrams = profiles.grams[language]
            ranks[self._known.searchsorted(ngrams)] = np.arange(len(ngrams))

    def _match(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, self._letters)
        if not (len(ngrams) and self._languages):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._top]]
        columns = self._known.searchsorted(profile)
        columns[self._known[columns] != profile] = -1
        rank_diffs = np.abs(self._ranks[:, columns] - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self._size).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (len(profile) * self._size)

    def match_batch(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
        return pa.array([self._match(text) for text in texts.to_pylist()], result_type)


def identify_language(
    text: Column | str, profiles: LanguageProfiles, top: int = 300
) -> Column:
    """Return a struct of the closest ``lang`` and its ``score``, using the text's ``top`` n-grams.

    N-grams are counted over the full text. The score is 1 if all ranks match and 0 if the language
    profile contains none of the n-grams. Ties go to the language that sorts first. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if there are no profiles.
    Rows are scored independently.
    """
    require_positive(top=top)
    texts = text_or_empty(text)
    schema = "lang string, score double"
    return apply_in_slices(
        texts, lambda: _LanguageMatcher(profiles, top).match_batch, schema
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Keep documents with a language score above ``min_score``, dropping those with no letters."""
    return docs.filter(identify_language("text", profiles)["score"] > min_score)
