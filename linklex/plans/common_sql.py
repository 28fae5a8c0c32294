"""DuckDB subqueries shared by the reports' reference queries."""


def trim_sql(token: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters from a token."""
    return rf"regexp_replace({token}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def pieces(text_col: str) -> str:
    """Return SQL that splits a text column into a list of tokens on the default delimiters."""
    return rf"regexp_extract_all({text_col}, '[^ \t\r\n,;.?!\-:@\[\](){{}}_*/]+')"


def tokenize_sql(table: str, text_col: str) -> str:
    """Return SQL that explodes a text column into ``pos``, ``token`` and ``word`` rows."""
    return f"""(
        SELECT *, lower({trim_sql("token")}) AS word
        FROM (
            SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS pos,
                unnest(pieces) AS token
            FROM (SELECT * EXCLUDE ({text_col}), {pieces(text_col)} AS pieces FROM {table})
        )
    )"""


def count_statistics_sql(counts_table: str, by: str) -> str:
    """Return SQL that computes integer summary statistics of ``cnt`` for each group."""
    return f"""(
        SELECT {by}, count(*) AS n_keys, count(*) FILTER (cnt = 0) AS n_zeros,
            any_value(mean)::BIGINT AS mean_cnt, sum(cnt)::BIGINT AS sum_cnt,
            min(cnt)::BIGINT AS min_cnt, max(cnt)::BIGINT AS max_cnt,
            (sum((cnt - mean) * (cnt - mean)) // count(*))::DECIMAL(38, 0) AS var_cnt
        FROM (
            SELECT *, sum(cnt) OVER whole // count(*) OVER whole AS mean
            FROM {counts_table} WINDOW whole AS (PARTITION BY {by})
        )
        GROUP BY {by}
    )"""


def statistic_rows_sql(counts_table: str) -> str:
    """Return SQL that unpivots five global statistics into ``stat``, ``value``, ``pos`` rows."""
    return f"""(
        SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
            unnest([mean_cnt, sum_cnt, min_cnt, max_cnt, var_cnt]) AS value,
            unnest([1, 2, 3, 4, 5]) AS pos
        FROM {count_statistics_sql(f"(SELECT cnt, 0 AS everything FROM {counts_table})", "everything")}
    )"""


NOT_STOP_WORD = "word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"

TITLE_TOKENS = tokenize_sql("titles", "title")
TITLE_WORDS = f"(SELECT * FROM {TITLE_TOKENS} WHERE {NOT_STOP_WORD})"
TITLE_COUNTS = f"(SELECT word, count(*) AS cnt FROM {TITLE_WORDS} GROUP BY word)"
DAILY_COUNTS = f"""(
    SELECT make_timestamp(epoch_us(seen_at))::DATE AS day, word, count(*) AS cnt
    FROM {TITLE_WORDS} WHERE seen_at IS NOT NULL GROUP BY ALL
)"""

STRICT_TITLE_TOKENS = rf"""(
    SELECT *, lower({trim_sql("token")}) AS word
    FROM (
        SELECT line_no, unnest(regexp_split_to_array(title, '[\t\n\r -;?@\[\]{{}}_]')) AS token
        FROM titles
    )
    WHERE word <> ''
)"""
STRICT_TITLE_WORDS = f"(SELECT * FROM {STRICT_TITLE_TOKENS} WHERE {NOT_STOP_WORD})"

CURRENT_TITLES = """(
    SELECT page_id, arg_max(title, line_no) FILTER (title IS NOT NULL) AS title
    FROM titles WHERE page_id IS NOT NULL GROUP BY page_id
)"""

_ID_PATTERN = "'[+-]?[0-9]{1,18}'"
VALIDATED_LINK_LINES = rf"""(
    SELECT line_no, source, targets, CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t-\r]*') THEN 'blank'
        WHEN NOT contains(line, ':') THEN 'no_colon'
        WHEN len(source) <> 1 OR NOT regexp_full_match(source[1], {_ID_PATTERN}) THEN 'bad_source'
        WHEN len([t FOR t IN targets IF NOT regexp_full_match(t, {_ID_PATTERN})]) > 0 THEN 'bad_target'
        ELSE 'ok' END AS status
    FROM (
        SELECT *,
            regexp_extract_all(split_part(line, ':', 1), '[^ \t-\r]+') AS source,
            regexp_extract_all(split_part(line, ':', 2), '[^ \t-\r]+') AS targets
        FROM link_lines
    )
)"""
ADJACENCY = f"""(
    SELECT line_no, TRY_CAST(source[1] AS BIGINT) AS src, TRY_CAST(targets AS BIGINT[]) AS dsts
    FROM {VALIDATED_LINK_LINES} WHERE status = 'ok'
)"""
DUMP_EDGES = f"(SELECT src, unnest(dsts) AS dst FROM {ADJACENCY})"
DUMP_PAGES = (
    f"(SELECT src AS page_id FROM {ADJACENCY} UNION SELECT dst FROM {DUMP_EDGES})"
)
DUMP_COUNTS = f"(SELECT dst AS page_id, count(*) AS cnt FROM {DUMP_EDGES} GROUP BY dst)"

CRAWL_EDGES = "(SELECT * FROM crawl_links WHERE dst IS NOT NULL)"
CRAWL_PAGES = (
    f"(SELECT src AS page_id FROM crawl_links UNION SELECT dst FROM {CRAWL_EDGES})"
)
CRAWL_COUNTS = (
    f"(SELECT dst AS page_id, count(*) AS cnt FROM {CRAWL_EDGES} GROUP BY dst)"
)
UNDIRECTED_EDGES = """(
    SELECT src, dst FROM crawl_links WHERE src <> dst
    UNION SELECT dst, src FROM crawl_links WHERE src <> dst
)"""

LATEST_UPDATES = """(
    SELECT * FROM page_updates
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY edited_at DESC, update_id DESC) = 1
)"""

SAVED_TOTALS = r"""(
    SELECT run_no, kind, split_part(line, chr(9), 1) AS key,
        sum(TRY_CAST(split_part(line, chr(9), 2) AS BIGINT))::BIGINT AS cnt
    FROM saved_counts WHERE regexp_full_match(line, '[^\t]*\t[0-9]{1,12}') GROUP BY ALL
)"""
