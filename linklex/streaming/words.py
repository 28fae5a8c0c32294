"""Live tables built from a stream of titles."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linklex.operators.titles import explode_daily_words, explode_title_words
from linklex.operators.tokens import StopWords, count_tokens
from linklex.streaming.live_table import LiveTable, StreamingTopN


class TitleCounts(LiveTable):
    """Running counts of title words, with the time each word was first and last seen."""

    FEEDS = ("titles",)
    FIXED = ("stop_words",)
    SCHEMA = "word string, cnt bigint, first_seen timestamp, last_seen timestamp"
    KEY = ("word",)

    def follow(self, titles: DataFrame, stop_words: StopWords) -> Self:
        """Start consuming a stream of titles."""
        counts = (
            explode_title_words(titles, stop_words)
            .groupBy("word")
            .agg(
                count("*").alias("cnt"),
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
        )
        return self._follow(counts)


class DailyTopWords(StreamingTopN):
    """The most frequent title words per UTC day. A late title updates the ranking for its day."""

    FEEDS = ("titles",)
    FIXED = ("stop_words",)
    SCHEMA = "day date, word string, cnt bigint, pos int"
    KEY = ("day",)
    ITEM = "word"

    def follow(self, titles: DataFrame, stop_words: StopWords) -> Self:
        """Start consuming a stream of titles."""
        return self._follow(
            count_tokens(explode_daily_words(titles, stop_words), by=["day"])
        )
