"""Reference SQL for the search reports."""

from linklex.plans.common_sql import (
    CRAWL_COUNTS,
    CURRENT_TITLES,
    NOT_STOP_WORD,
    TITLE_WORDS,
    tokenize_sql,
)

_WORDS_WITH_LINK_COUNTS = f"""(
    SELECT DISTINCT word, page_id, coalesce(cnt, 0) AS cnt
    FROM {tokenize_sql(CURRENT_TITLES, "title")} LEFT JOIN {CRAWL_COUNTS} USING (page_id)
    WHERE {NOT_STOP_WORD}
)"""

TITLE_INVERTED_INDEX = f"""
WITH postings AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY page_id) - 1) // 1000 AS block_no
    FROM (SELECT DISTINCT word, page_id FROM {TITLE_WORDS} WHERE page_id IS NOT NULL)
)
SELECT word, block_no, count(*)::INT AS n_pages,
    string_agg(page_id::VARCHAR, ' ' ORDER BY page_id) AS page_ids
FROM postings GROUP BY ALL
"""

WORD_LINK_POPULARITY = f"""
SELECT word, count(*) AS n_pages, count(*) FILTER (cnt = 0) AS unlinked,
    sum(cnt)::BIGINT AS in_links
FROM {_WORDS_WITH_LINK_COUNTS} GROUP BY word
"""

BEST_PAGES_PER_WORD = f"""
SELECT *, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, page_id DESC)::INT AS pos
FROM {_WORDS_WITH_LINK_COUNTS} QUALIFY pos <= 10
"""

ORPHAN_LINK_SUGGESTIONS = f"""
WITH words AS {_WORDS_WITH_LINK_COUNTS}, offers AS (
    SELECT word, count(*) AS n_pages, first(page_id ORDER BY cnt DESC, page_id DESC) AS suggested_id
    FROM words WHERE cnt > 0 GROUP BY word
), choices AS (
    SELECT page_id, word, suggested_id FROM words JOIN offers USING (word)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY n_pages, word) = 1
)
SELECT page_id, word, suggested_id
FROM (SELECT src AS page_id FROM crawl_links EXCEPT SELECT dst FROM crawl_links)
    LEFT JOIN choices USING (page_id)
"""

TITLE_MENTIONS = f"""
WITH names AS (
    SELECT page_id, list(word ORDER BY pos) AS words
    FROM {tokenize_sql(CURRENT_TITLES, "title")} WHERE {NOT_STOP_WORD} GROUP BY page_id
),
mentioned AS (SELECT words AS name, max(page_id) AS dst FROM names GROUP BY 1 HAVING count(*) = 1),
places AS (
    SELECT page_id AS src, words, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM names
),
mentions AS (
    SELECT src, dst, min(pos)::INT AS pos, len(name)::INT AS n_words
    FROM places JOIN mentioned ON word = name[1]
    WHERE src <> dst AND words[pos : pos + len(name) - 1] = name GROUP BY ALL
)
SELECT *, EXISTS (FROM crawl_links WHERE src = mentions.src AND dst = mentions.dst) AS linked
FROM mentions
"""
