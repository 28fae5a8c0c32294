"""Reference SQL for the intermediate results of the core jobs."""

from linklex.functions.lexicon import COMMON_WORDS, STOP_WORDS
from linklex.plans.common_sql import (
    ADJACENCY,
    CRAWL_COUNTS,
    DUMP_EDGES,
    STRICT_TITLE_TOKENS,
    TITLE_COUNTS,
    TITLE_TOKENS,
    TITLE_WORDS,
    statistic_rows_sql,
)
from linklex.plans.samples_sql import sample_positions_sql

TOKENIZE_WHITESPACE = r"""
SELECT line_no, unnest(regexp_extract_all(title, '[^ \t\n\r\f]+')) AS word FROM titles
"""

TOKENIZE_DELIMITERS = f"SELECT line_no, token AS word FROM {TITLE_TOKENS}"

TOKENIZE_REGEX = f"SELECT line_no, token AS word FROM {STRICT_TITLE_TOKENS}"

NORMALIZE_TOKENS = f"SELECT line_no, word FROM {TITLE_TOKENS}"

DROP_STOP_WORDS = (
    f"SELECT line_no, word FROM {TITLE_TOKENS} WHERE word NOT IN {STOP_WORDS}"
)

DROP_STOP_WORDS_CASED = f"""
SELECT line_no, token AS word FROM {TITLE_TOKENS} tokens WHERE tokens.word NOT IN {COMMON_WORDS}
"""

EXCLUDE_WORDS = f"SELECT line_no, word FROM {TITLE_WORDS}"

COUNT_TOKENS = f"SELECT word, count(*) AS cnt FROM {TITLE_TOKENS} GROUP BY word"

TOP_N = f"{COUNT_TOKENS} ORDER BY cnt DESC, word DESC LIMIT 10"

SORT_BY_FREQUENCY = f"SELECT * FROM {TITLE_COUNTS} ORDER BY cnt DESC, word"

COUNT_STATISTICS = f"SELECT stat, value FROM {statistic_rows_sql(TITLE_COUNTS)}"

EXPLODE_LINKS = f"SELECT * FROM {DUMP_EDGES}"

PAGE_MENTIONS = f"""
SELECT src AS page_id, 0 AS is_link FROM {ADJACENCY} UNION ALL SELECT dst, 1 FROM {DUMP_EDGES}
"""

FILTER_UNLINKED = (
    f"SELECT src AS page_id FROM {ADJACENCY} EXCEPT SELECT dst FROM {DUMP_EDGES}"
)

LEAGUE_LINKS = f"SELECT * FROM {DUMP_EDGES} WHERE dst IN (SELECT page_id FROM league)"

IN_DEGREE = f"SELECT * FROM {CRAWL_COUNTS}"

SORT_BY_KEY = f"{IN_DEGREE} ORDER BY page_id"

RANK_BY_COUNT = f"SELECT *, rank() OVER (ORDER BY cnt) - 1 AS rank FROM {CRAWL_COUNTS}"

SAMPLE_POSITIONS = (
    f"SELECT position AS line_no, weight FROM {sample_positions_sql('population')}"
)

TAKE_ROWS = """
SELECT line_no, title AS text, count(*) AS weight
FROM titles JOIN drawn_lines USING (line_no) GROUP BY ALL
"""
