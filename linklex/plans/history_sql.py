"""Reference SQL for the saved count reports."""

from linklex.plans.common_sql import SAVED_TOTALS, TITLE_COUNTS, count_statistics_sql

SAVED_COUNT_STATISTICS = f"""
SELECT * EXCLUDE (n_zeros) FROM {count_statistics_sql(SAVED_TOTALS, "run_no, kind")}
"""

LEAGUE_RANK_HISTORY = f"""
WITH totals AS (
    SELECT run_no, TRY_CAST(key AS BIGINT) AS page_id, sum(cnt)::BIGINT AS cnt FROM {SAVED_TOTALS}
    WHERE kind = 'page' AND regexp_full_match(key, '[+-]?[0-9]{{1,18}}') GROUP BY ALL
), ranks AS (
    SELECT *, rank() OVER (PARTITION BY run_no ORDER BY cnt) - 1 AS rank
    FROM totals SEMI JOIN league USING (page_id) WHERE cnt > 0
)
SELECT *, lag(rank) OVER (PARTITION BY page_id ORDER BY run_no) AS prev_rank FROM ranks
"""

MERGE_SAVED_COUNTS = f"""
WITH saved AS (
    SELECT key AS word, sum(cnt)::BIGINT AS cnt FROM {SAVED_TOTALS} WHERE kind = 'word' GROUP BY key
)
SELECT word, coalesce(saved.cnt, 0) AS saved_cnt, coalesce(arrived.cnt, 0) AS new_cnt,
    saved_cnt + new_cnt AS cnt
FROM saved FULL JOIN {TITLE_COUNTS} arrived USING (word)
"""
