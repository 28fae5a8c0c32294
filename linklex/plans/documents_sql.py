"""Reference SQL for the document reports."""

from linklex.plans.common_sql import NOT_STOP_WORD, tokenize_sql

_WORDS = f"(SELECT * FROM {tokenize_sql('documents', 'text')} WHERE {NOT_STOP_WORD})"
_COUNTS_BY_LANGUAGE = f"""(
    SELECT coalesce(lang, 'unknown') AS lang, word, count(*) AS cnt FROM {_WORDS} GROUP BY ALL
)"""

NUMBER_LINES = r"""
WITH files AS (
    SELECT doc_id, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
    FROM documents
)
SELECT row_number() OVER (ORDER BY doc_id, place) - 1 AS line_no, doc_id,
    rtrim(line, chr(13) || chr(10)) AS text
FROM (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files)
"""

DOCUMENT_KEYWORDS = f"""
WITH counts AS (
    SELECT doc_id, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_docs
    FROM {_WORDS} GROUP BY doc_id, word
), scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_docs) AS score FROM counts
)
SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, word)::INT AS pos
FROM scored QUALIFY pos <= 5
"""

TOP_WORDS_BY_LANGUAGE = f"""
WITH kept AS (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY lang) AS share FROM {_COUNTS_BY_LANGUAGE}
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word DESC) <= 10
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY cnt, word)::INT AS pos FROM kept
"""

WORD_FREQUENCY_LAW_FIT = f"""
WITH points AS (
    SELECT lang, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC)) AS x
    FROM {_COUNTS_BY_LANGUAGE}
)
SELECT lang, count(*) AS n_words, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r_squared
FROM points GROUP BY lang HAVING count(DISTINCT y) > 1
"""
