"""Reference SQL for the crawled link graph reports."""

from linklex.plans.common_sql import CRAWL_EDGES, CRAWL_PAGES, UNDIRECTED_EDGES

DEGREE_DISTRIBUTION = f"""
WITH degrees AS (
    SELECT 'in' AS direction, count(dst) AS degree
    FROM {CRAWL_PAGES} LEFT JOIN crawl_links ON page_id = dst GROUP BY page_id
    UNION ALL SELECT 'out', count(dst)
    FROM {CRAWL_PAGES} LEFT JOIN crawl_links ON page_id = src GROUP BY page_id
)
SELECT direction, degree, count(*) AS n_pages,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS n_at_least
FROM degrees GROUP BY direction, degree
"""

MUTUAL_LINKS = f"""
WITH pairs AS (SELECT src, dst, count(*) AS cnt FROM {CRAWL_EDGES} GROUP BY ALL)
SELECT a.src AS page_a, a.dst AS page_b, a.cnt AS cnt_ab, b.cnt AS cnt_ba
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

CO_CITED_PAGES = """
WITH links AS (SELECT DISTINCT src, dst FROM crawl_links WHERE src <> dst), pairs AS (
    SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared
    FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL HAVING shared >= 2
)
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY shared DESC, related_id DESC)::INT AS pos
FROM pairs QUALIFY pos <= 5
"""

PAGE_TRIANGLES = f"""
WITH links AS {UNDIRECTED_EDGES}, pairs AS (SELECT * FROM links WHERE src < dst), corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS page_id
    FROM pairs a JOIN pairs b ON a.dst = b.src
    WHERE (a.src, b.dst) IN (SELECT (src, dst) FROM pairs)
), counts AS (
    SELECT page_id,
        (SELECT count(*) FROM links WHERE src = page.page_id) AS neighbours,
        (SELECT count(*) FROM corners WHERE page_id = page.page_id) AS triangles
    FROM {CRAWL_PAGES} page
)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM counts
"""

WRITE_ADJACENCY_LINES = """
SELECT src, src || ': ' || coalesce(string_agg(dst::VARCHAR, ' ' ORDER BY dst), '') AS line
FROM crawl_links GROUP BY src
"""
