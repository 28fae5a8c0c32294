"""Tables maintained incrementally from file sources with Structured Streaming.

No watermarks are set: late rows are always processed and update previously published results.
"""

from linklex.streaming.links import (
    DistinctLinks,
    EarlyLinks,
    LeagueRanks,
    LinkBursts,
    LiveInDegree,
    OrphanPages,
    SlidingTopLinks,
)
from linklex.streaming.live_table import LiveTable, read_feed
from linklex.streaming.words import DailyTopWords, TitleCounts

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "title_count": TitleCounts,
    "daily_top_words": DailyTopWords,
    "sliding_top_links": SlidingTopLinks,
    "league_ranks": LeagueRanks,
    "orphan_pages": OrphanPages,
    "distinct_links": DistinctLinks,
    "live_in_degree": LiveInDegree,
    "link_bursts": LinkBursts,
    "early_links": EarlyLinks,
}

__all__ = [
    "LIVE_TABLES",
    "DailyTopWords",
    "DistinctLinks",
    "EarlyLinks",
    "LeagueRanks",
    "LinkBursts",
    "LiveInDegree",
    "LiveTable",
    "OrphanPages",
    "SlidingTopLinks",
    "TitleCounts",
    "read_feed",
]
