"""Word frequency jobs over a corpus, which is any DataFrame with a ``text`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linklex.functions.lexicon import COMMON_WORDS, DELIMITERS, STOP_WORDS
from linklex.operators.counts import count_statistics
from linklex.operators.ranking import sort_by_frequency, top_n
from linklex.operators.sampling import sample_positions, take_rows
from linklex.operators.tokens import (
    StopWords,
    count_tokens,
    drop_stop_words_cased,
    exclude_words,
    normalize_tokens,
    extract_strict_words,
    tokenize_delimiters,
    tokenize_whitespace,
)


def word_count(docs: DataFrame) -> DataFrame:
    """Count whitespace-delimited tokens, preserving case and punctuation."""
    return count_tokens(tokenize_whitespace(docs))


def title_count(
    docs: DataFrame, stop_words: StopWords = STOP_WORDS, delimiters: str = DELIMITERS
) -> DataFrame:
    """Count trimmed, lowercased words, excluding stop words.

    Stop words are filtered after aggregation, so each word is checked once, not per occurrence.
    """
    words = normalize_tokens(tokenize_delimiters(docs, delimiters))
    return exclude_words(count_tokens(words), stop_words, counted=True)


def top_titles(
    docs: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    delimiters: str = DELIMITERS,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` most frequent words from :func:`title_count`, in ascending order."""
    return top_n(title_count(docs, stop_words, delimiters), "word", n)


def top_words_cased(docs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent case-sensitive tokens, excluding ``COMMON_WORDS``."""
    tokens = drop_stop_words_cased(tokenize_delimiters(docs), COMMON_WORDS)
    return top_n(count_tokens(tokens), "word", n)


def top_title_statistics(
    docs: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    delimiters: str = DELIMITERS,
    n: int = 10,
) -> DataFrame:
    """Compute the mean, sum, minimum, maximum and variance of the :func:`top_titles` counts."""
    return count_statistics(top_titles(docs, stop_words, delimiters, n))


def top_weighted_words(
    weighted_docs: DataFrame, stop_words: StopWords = STOP_WORDS, n: int = 20
) -> DataFrame:
    """Return the ``n`` most frequent strictly tokenized words, weighting each row by ``weight``."""
    return sort_by_frequency(
        count_tokens(extract_strict_words(weighted_docs, stop_words), "weight"), n
    )


def sampled_top_words(
    docs: DataFrame,
    seed: str,
    draws: int = 10_000,
    n: int = 20,
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Return the ``n`` most frequent strictly tokenized words in a deterministic sample of rows.

    ``docs`` must have a contiguous, zero-based ``line_no`` column, as added by ``number_lines``.
    """
    positions = sample_positions(docs.sparkSession, seed, draws, docs.count())
    return top_weighted_words(take_rows(docs, positions), stop_words, n)
