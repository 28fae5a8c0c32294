"""Tokenization, stop word removal and word counting.

The tokenizers replace the text column with a ``word`` column and preserve all other columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from linklex.functions.lexicon import (
    DELIMITERS,
    STOP_WORDS,
    STRICT_SEPARATORS,
    WHITESPACE,
)
from linklex.functions.text import normalize, split_on_delimiters, trim_padding
from linklex.operators.skew import join_lookup

# Stop words are given as a collection of strings or a DataFrame with a ``word`` column.
StopWords = Collection[str] | DataFrame

# Stop word tables with up to this many rows are inlined as literals; larger ones are joined.
MAX_INLINE_STOP_WORDS = 1_000


def _explode_tokens(docs: DataFrame, token_array: Column, text: str) -> DataFrame:
    other_cols = [name for name in docs.columns if name != text]
    return docs.select(*other_cols, explode(token_array).alias("word"))


def _is_in_word_list(word: Column, words: Collection[str]) -> Column:
    return word.isin(sorted({entry for entry in words if entry is not None}))


def tokenize_whitespace(docs: DataFrame, text: str = "text") -> DataFrame:
    """Split on space, tab, LF, CR and form feed, returning one row per non-empty token."""
    return tokenize_delimiters(docs, WHITESPACE, text)


def tokenize_delimiters(
    docs: DataFrame, delimiters: str = DELIMITERS, text: str = "text"
) -> DataFrame:
    """Split on any literal character in ``delimiters``, returning one row per non-empty token."""
    return _explode_tokens(docs, split_on_delimiters(text, delimiters), text)


def tokenize_regex(
    docs: DataFrame, pattern: str = STRICT_SEPARATORS, text: str = "text"
) -> DataFrame:
    """Split on ``pattern``, returning one row per token that would be non-empty if trimmed."""
    return _explode_tokens(docs, split(text, pattern), text).filter(
        trim_padding("word") != ""
    )


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Trim and lowercase ``word``. A token of only control characters becomes an empty string."""
    return tokens.withColumn("word", normalize("word"))


def drop_stop_words(
    tokens: DataFrame, words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Drop rows whose ``word`` is in the in-memory collection ``words``."""
    return tokens.filter(~_is_in_word_list(col("word"), words))


def drop_stop_words_cased(tokens: DataFrame, words: Collection[str]) -> DataFrame:
    """Drop rows whose normalized ``word`` is in ``words``, leaving the other tokens unchanged."""
    return tokens.filter(~_is_in_word_list(normalize("word"), words))


def exclude_words(
    tokens: DataFrame, stop_words: StopWords, counted: bool = False
) -> DataFrame:
    """Drop rows whose ``word`` exactly matches a stop word. Stop words are not normalized.

    A stop word DataFrame is anti-joined, and Spark broadcasts it if its measured size allows.
    Otherwise, hot keys are detected first and kept out of the shuffle to avoid skew. Set
    ``counted`` to skip that pass when the tokens are already aggregated to one row per word.
    """
    if not isinstance(stop_words, DataFrame):
        return drop_stop_words(tokens, stop_words)
    stop_words_df = stop_words.select("word")
    if counted:
        return tokens.join(stop_words_df, "word", "left_anti").select(*tokens.columns)
    return join_lookup(tokens, stop_words_df, "word", "left_anti").select(
        *tokens.columns
    )


def count_tokens(
    tokens: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each word per ``by`` group, or sum the ``weight`` column if given."""
    return tokens.groupBy(*by, "word").agg(
        (F.sum(weight) if weight else count("*")).alias("cnt")
    )


def extract_plain_words(
    docs: DataFrame,
    stop_words: StopWords = STOP_WORDS,
    delimiters: str = DELIMITERS,
    text: str = "text",
) -> DataFrame:
    """Split on ``delimiters``, normalize and drop stop words, returning one row per occurrence."""
    return exclude_words(
        normalize_tokens(tokenize_delimiters(docs, delimiters, text)), stop_words
    )


def count_words_per_text(
    docs: DataFrame, stop_words: StopWords, text: str = "text"
) -> DataFrame:
    """Return each text's distinct plain words and their ``cnt``, counted without a shuffle."""
    other_cols = [name for name in docs.columns if name != text]
    words = sort_array(transform(split_on_delimiters(text, DELIMITERS), normalize))
    run_ends_sql = "array_compact(transform(_words, (w, i) -> if(w <=> get(_words, i + 1), null, i + 1)))"
    word_count_sql = (
        "struct(_words[e - 1] as word, bigint(e - ifnull(get(_ends, i - 1), 0)) as cnt)"
    )
    # Exploding a single-element array stops Spark from re-evaluating the array at each reference.
    counts = (
        docs.select(*other_cols, explode(array(words)).alias("_words"))
        .withColumn("_ends", explode(array(expr(run_ends_sql))))
        .select(
            *other_cols, inline(expr(f"transform(_ends, (e, i) -> {word_count_sql})"))
        )
    )
    return exclude_words(counts, stop_words)


def extract_strict_words(
    docs: DataFrame, stop_words: StopWords = STOP_WORDS, text: str = "text"
) -> DataFrame:
    """Like :func:`extract_plain_words`, but also split on digits and quotes, and drop empty words."""
    return exclude_words(normalize_tokens(tokenize_regex(docs, text=text)), stop_words)


def build_word_arrays(
    docs: DataFrame, key: str, stop_words: StopWords, text: str = "text"
) -> DataFrame:
    """Return each text's unique ``key`` and a ``words`` array of its plain words, in order.

    Texts with no words are dropped. No shuffle is needed unless ``stop_words`` is a DataFrame with
    more than ``MAX_INLINE_STOP_WORDS`` rows.
    """
    if isinstance(stop_words, DataFrame):
        rows = stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
        if len(rows) > MAX_INLINE_STOP_WORDS:
            return _build_word_arrays_with_join(docs, key, stop_words, text)
        stop_words = [row.word for row in rows]
    words = F.filter(
        transform(split_on_delimiters(text, DELIMITERS), normalize),
        lambda word: ~_is_in_word_list(word, stop_words),
    )
    # Exploding a single-element array stops Spark from re-evaluating the array for the filter.
    return docs.select(key, explode(array(words)).alias("words")).filter(
        size("words") > 0
    )


def _build_word_arrays_with_join(
    docs: DataFrame, key: str, stop_words: DataFrame, text: str
) -> DataFrame:
    tokens = docs.select(
        key, posexplode(split_on_delimiters(text, DELIMITERS)).alias("pos", "word")
    )
    sorted_tokens = sort_array(collect_list(struct("pos", "word")))
    return (
        exclude_words(normalize_tokens(tokens), stop_words)
        .groupBy(key)
        .agg(sorted_tokens["word"].alias("words"))
    )
