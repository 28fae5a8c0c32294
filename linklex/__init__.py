"""Word frequency and link popularity analysis for a site's pages, on Apache Spark.

This package exports the core jobs and their underlying operators. Reports over a directory of
tables are in :mod:`linklex.plans`, and live tables are in :mod:`linklex.streaming`.
"""

from linklex.jobs.links import orphan_pages, popularity_league, top_popular_links
from linklex.jobs.words import (
    sampled_top_words,
    title_count,
    top_title_statistics,
    top_titles,
    top_words_cased,
    word_count,
)
from linklex.operators.counts import count_statistics
from linklex.operators.links import (
    explode_links,
    filter_unlinked,
    in_degree,
    in_degree_all,
    league_links,
    page_mentions,
    parse_adjacency,
)
from linklex.operators.ranking import (
    rank_by_count,
    sort_by_frequency,
    sort_by_key,
    top_n,
)
from linklex.operators.sampling import sample_positions, take_rows
from linklex.operators.tokens import (
    count_tokens,
    drop_stop_words,
    drop_stop_words_cased,
    exclude_words,
    normalize_tokens,
    tokenize_delimiters,
    tokenize_regex,
    tokenize_whitespace,
)
from linklex.scratch import scratch_scope
from linklex.sources.text import (
    read_counts,
    read_lines,
    read_lookup,
    write_keys,
    write_pairs,
)

__all__ = [
    "count_statistics",
    "count_tokens",
    "drop_stop_words",
    "drop_stop_words_cased",
    "exclude_words",
    "explode_links",
    "filter_unlinked",
    "in_degree",
    "in_degree_all",
    "league_links",
    "normalize_tokens",
    "orphan_pages",
    "page_mentions",
    "parse_adjacency",
    "popularity_league",
    "rank_by_count",
    "read_counts",
    "read_lines",
    "read_lookup",
    "sample_positions",
    "sampled_top_words",
    "scratch_scope",
    "sort_by_frequency",
    "sort_by_key",
    "take_rows",
    "title_count",
    "tokenize_delimiters",
    "tokenize_regex",
    "tokenize_whitespace",
    "top_n",
    "top_popular_links",
    "top_title_statistics",
    "top_titles",
    "top_words_cased",
    "word_count",
    "write_keys",
    "write_pairs",
]
