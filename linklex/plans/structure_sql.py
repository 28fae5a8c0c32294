"""Reference SQL for the graph structure reports that can be expressed in plain recursive SQL."""

from linklex.plans.common_sql import (
    CRAWL_COUNTS,
    CRAWL_EDGES,
    CRAWL_PAGES,
    UNDIRECTED_EDGES,
)

BOW_TIE_REGIONS = f"""
WITH RECURSIVE links AS {CRAWL_EDGES}, neighbours AS {UNDIRECTED_EDGES},
    centre AS (SELECT page_id FROM {CRAWL_COUNTS} ORDER BY cnt DESC, page_id DESC LIMIT 1),
    below AS (SELECT * FROM centre UNION SELECT dst FROM below JOIN links ON page_id = src),
    above AS (SELECT * FROM centre UNION SELECT src FROM above JOIN links ON page_id = dst),
    beside AS (SELECT * FROM centre UNION SELECT dst FROM beside JOIN neighbours ON page_id = src)
SELECT page_id, CASE
    WHEN page_id IN (FROM above) AND page_id IN (FROM below) THEN 'core'
    WHEN page_id IN (FROM above) THEN 'in'
    WHEN page_id IN (FROM below) THEN 'out'
    WHEN page_id IN (FROM beside) THEN 'attached'
    ELSE 'apart' END AS region
FROM {CRAWL_PAGES}
"""
