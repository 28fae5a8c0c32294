"""Reference SQL for the page edit reports."""

from linklex.plans.common_sql import ADJACENCY, DUMP_COUNTS, LATEST_UPDATES

_CURRENT_ADJACENCY = f"""(
    SELECT src, dsts, NULL::BIGINT AS update_id FROM {ADJACENCY} ANTI JOIN page_updates USING (src)
    UNION ALL SELECT src, dsts, update_id FROM {LATEST_UPDATES} WHERE NOT removed
)"""
_CURRENT_EDGES = f"(FROM (SELECT src, unnest(dsts) AS dst FROM {_CURRENT_ADJACENCY}) WHERE dst IS NOT NULL)"

APPLY_PAGE_UPDATES = f"""
WITH lists AS (
    SELECT src, string_agg(dst::VARCHAR, ' ' ORDER BY dst) AS listed
    FROM {_CURRENT_EDGES} GROUP BY src
)
SELECT src, coalesce(listed, '') AS targets, update_id
FROM (SELECT DISTINCT src, update_id FROM {_CURRENT_ADJACENCY}) LEFT JOIN lists USING (src)
"""

REFRESH_IN_DEGREE = f"""
WITH edited AS (SELECT dst AS page_id, count(*) AS cnt FROM {_CURRENT_EDGES} GROUP BY dst)
SELECT page_id, coalesce(dumped.cnt, 0) AS old_cnt, coalesce(edited.cnt, 0) AS new_cnt
FROM {DUMP_COUNTS} dumped FULL JOIN edited USING (page_id) WHERE old_cnt <> new_cnt
"""

LINK_HISTORY = f"""
WITH states AS (
    SELECT src, NULL AS edited_at, flatten(list(dsts)) AS dsts FROM {ADJACENCY} GROUP BY src
    UNION ALL
    SELECT src, edited_at, CASE WHEN NOT removed THEN dsts END FROM page_updates
    QUALIFY row_number() OVER (PARTITION BY src, edited_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT *, row_number() OVER in_time AS number, lead(edited_at) OVER in_time AS replaced_at
    FROM states WINDOW in_time AS (PARTITION BY src ORDER BY edited_at NULLS FIRST)
),
held AS (
    SELECT *, number - row_number() OVER (PARTITION BY src, dst ORDER BY number) AS missed
    FROM (SELECT * EXCLUDE (dsts), unnest(list_distinct(dsts)) AS dst FROM versions)
)
SELECT src, dst, (row_number() OVER (PARTITION BY src, dst ORDER BY missed))::INT AS period_no,
    first(edited_at ORDER BY number) AS valid_from, last(replaced_at ORDER BY number) AS valid_to
FROM held GROUP BY src, dst, missed
"""

EDIT_REVERTS = f"""
WITH edits AS (
    SELECT update_id, src,
        row_number() OVER (PARTITION BY src ORDER BY edited_at, update_id) AS version_no,
        CASE WHEN NOT removed THEN list_sort(list_distinct(coalesce(dsts, []))) END AS targets
    FROM (SELECT DISTINCT * FROM page_updates)
),
dumped AS (
    SELECT src, list_sort(list_distinct(flatten(list(dsts)))) AS targets
    FROM {ADJACENCY} GROUP BY src
),
versions AS (
    SELECT *, nullif(
        lag(version_no) OVER (PARTITION BY src, targets ORDER BY version_no), version_no - 1
    ) AS restores
    FROM (
        FROM edits UNION SELECT NULL, src, 0, dumped.targets FROM edits LEFT JOIN dumped USING (src)
    )
)
SELECT update_id, src, version_no, restores, (
    SELECT min(later.version_no) FROM versions later
    WHERE later.src = own.src AND own.version_no BETWEEN later.restores + 1 AND later.version_no - 1
) AS undone_by
FROM versions own WHERE version_no > 0
"""
