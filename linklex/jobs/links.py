"""Link popularity jobs over an adjacency table with a ``src`` column and a ``dsts`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linklex.operators.links import (
    explode_links,
    filter_unlinked,
    in_degree,
    in_degree_all,
    compute_league_in_degree,
)
from linklex.operators.ranking import rank_by_count, top_n


def orphan_pages(adjacency: DataFrame) -> DataFrame:
    """Return the source pages with no incoming links. A self-loop counts as an incoming link."""
    return filter_unlinked(in_degree_all(adjacency))


def top_popular_links(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` pages with the highest in-degree, in ascending order."""
    return top_n(in_degree(explode_links(adjacency)), "page_id", n)


def popularity_league(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Rank each league member by the number of members with a lower in-degree.

    Rank 0 is the least popular. Members with no incoming links are excluded before ranking.
    """
    ranked = rank_by_count(compute_league_in_degree(explode_links(adjacency), league))
    return ranked.select("page_id", "rank").orderBy("rank", "page_id")
