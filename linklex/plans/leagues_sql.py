"""Reference SQL for the league reports."""

from linklex.plans.common_sql import (
    CRAWL_COUNTS,
    CURRENT_TITLES,
    DUMP_COUNTS,
    DUMP_EDGES,
    NOT_STOP_WORD,
    count_statistics_sql,
    tokenize_sql,
)

_MEMBERS = (
    "(SELECT DISTINCT league_id, page_id FROM league_members WHERE page_id IS NOT NULL)"
)

MEMBER_COUNTS = f"""(
    SELECT league_id, coalesce(cnt, 0) AS cnt
    FROM {_MEMBERS} LEFT JOIN {CRAWL_COUNTS} USING (page_id)
)"""

LEAGUE_BACKLINKS = f"""
SELECT dst AS page_id, src, count(*) AS cnt
FROM {DUMP_EDGES} WHERE dst IN (SELECT page_id FROM league) GROUP BY ALL
"""

RANK_ALL_LEAGUES = f"""
SELECT league_id, page_id, cnt, rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1 AS rank
FROM {_MEMBERS} JOIN {DUMP_COUNTS} USING (page_id)
"""

LEAGUE_STATISTICS = f"""
SELECT league_id, n_keys AS members, n_zeros AS unlinked,
    mean_cnt, sum_cnt, min_cnt, max_cnt, var_cnt
FROM {count_statistics_sql(MEMBER_COUNTS, "league_id")}
"""

LEAGUE_TOP_WORDS = f"""
WITH kept AS (
    SELECT league_id, word, count(DISTINCT page_id) AS cnt
    FROM league_members JOIN {tokenize_sql(CURRENT_TITLES, "title")} USING (page_id)
    WHERE {NOT_STOP_WORD} GROUP BY league_id, word
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY cnt DESC, word DESC) <= 5
)
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY cnt, word)::INT AS pos FROM kept
"""

LEAGUE_LINK_FLOWS = f"""
SELECT a.league_id AS from_league, b.league_id AS to_league, count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY a.league_id) AS share
FROM crawl_links JOIN {_MEMBERS} a ON src = a.page_id JOIN {_MEMBERS} b ON dst = b.page_id
GROUP BY a.league_id, b.league_id
"""
