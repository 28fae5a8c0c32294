"""Reference SQL for the sampling reports."""

from linklex.plans.common_sql import STRICT_TITLE_WORDS, trim_sql


def sample_positions_sql(draws_expr: str) -> str:
    """Build SQL for the title positions and weights from ``draws_expr`` draws with seed 42."""
    return f"""(
        SELECT ('0x' || left(sha1('42:' || draw), 15))::BIGINT % population AS position,
            count(*) AS weight
        FROM (
            SELECT unnest(range({draws_expr})) AS draw, population
            FROM (SELECT count(*) AS population FROM titles) WHERE population > 0
        )
        GROUP BY ALL
    )"""


_INDEXED_TITLES = (
    "(SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, * FROM titles)"
)

SAMPLE_LINES = f"""
SELECT position, line_no, title, weight
FROM {_INDEXED_TITLES} JOIN {sample_positions_sql("(population + 4) // 5")} USING (position)
"""

SAMPLED_TOP_WORDS = f"""
SELECT word, sum(weight)::BIGINT AS cnt, row_number() OVER (ORDER BY cnt DESC, word)::INT AS pos
FROM {_INDEXED_TITLES} JOIN {sample_positions_sql("10000")} USING (position)
    JOIN {STRICT_TITLE_WORDS} USING (line_no)
GROUP BY word QUALIFY pos <= 20
"""

REPLAY_DRAWN_SAMPLES = f"""
WITH counts AS (
    SELECT lower({trim_sql("user_name")}) AS user_name, word, count(*) AS cnt
    FROM drawn_lines JOIN {STRICT_TITLE_WORDS} USING (line_no)
    WHERE user_name IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY cnt DESC, word)::INT AS pos
FROM counts QUALIFY pos <= 20
"""
