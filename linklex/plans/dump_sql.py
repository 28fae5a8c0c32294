"""Reference SQL for the link dump reports."""

from linklex.plans.common_sql import (
    ADJACENCY,
    VALIDATED_LINK_LINES,
    CRAWL_COUNTS,
    CRAWL_EDGES,
    CURRENT_TITLES,
    DUMP_COUNTS,
    DUMP_EDGES,
    DUMP_PAGES,
)

PARSE_ADJACENCY = f"""
SELECT line_no, status, src,
    CASE WHEN status = 'ok' THEN coalesce(array_to_string(dsts, ' '), '') END AS targets,
    len(dsts)::INT AS n_targets
FROM {VALIDATED_LINK_LINES} LEFT JOIN {ADJACENCY} USING (line_no)
"""

WEIGHTED_EDGE_LIST = f"SELECT src, dst, count(*) AS cnt FROM {DUMP_EDGES} GROUP BY ALL"

IN_DEGREE_ALL = f"""
SELECT page_id, coalesce(cnt, 0) AS cnt FROM {DUMP_PAGES} LEFT JOIN {DUMP_COUNTS} USING (page_id)
"""

RANK_ALL_PAGES = f"SELECT *, rank() OVER (ORDER BY cnt) - 1 AS rank FROM {DUMP_COUNTS}"

DEAD_END_PAGES = f"""
SELECT page_id, coalesce(cnt, 0) AS cnt
FROM (SELECT src AS page_id FROM {ADJACENCY} EXCEPT SELECT src FROM {DUMP_EDGES})
    LEFT JOIN {DUMP_COUNTS} USING (page_id)
"""

WANTED_PAGES = f"""
SELECT dst AS page_id, count(*) AS cnt, count(DISTINCT src) AS referrers
FROM {DUMP_EDGES} WHERE dst NOT IN (SELECT src FROM {ADJACENCY}) GROUP BY dst
"""

PAGE_CATALOG = f"""
WITH sources AS (
    SELECT src AS page_id, sum(len(dsts))::BIGINT AS listed FROM {ADJACENCY} GROUP BY src
)
SELECT page_id, title, coalesce(cnt, 0) AS in_links, coalesce(listed, 0) AS out_links,
    listed IS NOT NULL AS has_line, has_line AND in_links = 0 AS is_orphan
FROM {CURRENT_TITLES} FULL JOIN sources USING (page_id) FULL JOIN {DUMP_COUNTS} USING (page_id)
"""

INPUT_INTEGRITY_REPORT = f"""
WITH adjacency AS {ADJACENCY}, dumped AS {DUMP_PAGES}, named AS (
    SELECT DISTINCT page_id, title FROM titles WHERE page_id IS NOT NULL AND title IS NOT NULL
)
SELECT 'skipped_lines' AS problem, count(*) AS cnt
    FROM link_lines ANTI JOIN adjacency USING (line_no)
UNION ALL SELECT 'repeated_sources', count(*)
    FROM (SELECT src FROM adjacency GROUP BY src HAVING count(*) > 1)
UNION ALL SELECT 'untitled_pages', count(*) FROM dumped ANTI JOIN named USING (page_id)
UNION ALL SELECT 'titles_without_line', count(DISTINCT page_id)
    FROM named ANTI JOIN adjacency ON page_id = src
UNION ALL SELECT 'renamed_pages', count(*)
    FROM (SELECT page_id FROM named GROUP BY page_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_members', count(DISTINCT page_id)
    FROM league ANTI JOIN dumped USING (page_id)
"""

LINK_CHANGES = f"""
WITH dumped AS {DUMP_EDGES}, crawled AS (SELECT src, dst FROM {CRAWL_EDGES}), changes AS (
    SELECT *, 'added' AS change FROM (FROM crawled EXCEPT FROM dumped)
    UNION ALL SELECT *, 'dropped' FROM (FROM dumped EXCEPT FROM crawled)
)
SELECT * FROM changes
WHERE src IN (SELECT src FROM {ADJACENCY} INTERSECT SELECT src FROM crawl_links)
"""

POPULARITY_MOVERS = f"""
SELECT page_id,
    dumped.cnt AS old_cnt, (rank() OVER (ORDER BY old_cnt) - 1) / count(*) OVER () AS old_standing,
    crawled.cnt AS new_cnt, (rank() OVER (ORDER BY new_cnt) - 1) / count(*) OVER () AS new_standing,
    new_standing - old_standing AS move
FROM {DUMP_COUNTS} dumped JOIN {CRAWL_COUNTS} crawled USING (page_id)
"""
