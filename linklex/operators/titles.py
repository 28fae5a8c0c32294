"""Transformations of the title table, which has multiple rows for a renamed page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, max_by, transform, when

from linklex.functions.lexicon import DELIMITERS
from linklex.functions.text import normalize, split_on_delimiters
from linklex.functions.times import utc_date
from linklex.operators.tokens import StopWords, exclude_words, extract_plain_words


def get_latest_titles(titles: DataFrame, keep_untitled: bool = False) -> DataFrame:
    """Return the latest non-null ``title`` for each page, ordered by ``line_no``."""
    has_title = col("title").isNotNull()
    return (
        titles.filter(col("page_id").isNotNull() & (has_title | keep_untitled))
        .groupBy("page_id")
        .agg(max_by("title", when(has_title, col("line_no"))).alias("title"))
    )


def explode_title_words(titles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row per word occurrence in each title."""
    return extract_plain_words(titles, stop_words, text="title")


def explode_distinct_title_words(titles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row per distinct word in each title, deduplicating without a shuffle."""
    words = array_distinct(
        transform(split_on_delimiters("title", DELIMITERS), normalize)
    )
    return exclude_words(
        titles.withColumn("word", explode(words)).drop("title"), stop_words
    )


def explode_daily_words(titles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return a UTC ``day`` and ``word`` row per occurrence, skipping titles with no timestamp."""
    dated = titles.filter(col("seen_at").isNotNull())
    return explode_title_words(
        dated.select(utc_date("seen_at").alias("day"), "title"), stop_words
    )
