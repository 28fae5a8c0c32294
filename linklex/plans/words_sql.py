"""SQL queries that define the expected results of the vocabulary reports."""

from linklex.plans.common_sql import (
    DAILY_COUNTS,
    NOT_STOP_WORD,
    STRICT_TITLE_WORDS,
    TITLE_COUNTS,
    TITLE_TOKENS,
    TITLE_WORDS,
    trim_sql,
)

TOKENIZE_TITLES = f"""
SELECT line_no, pos::INT AS pos, token, word, NOT ({NOT_STOP_WORD}) AS is_stop FROM {TITLE_TOKENS}
"""

FREQUENCY_DICTIONARY = f"""
SELECT word, cnt, row_number() OVER by_frequency AS pos,
    sum(cnt) OVER by_frequency / sum(cnt) OVER () AS coverage
FROM {TITLE_COUNTS} WINDOW by_frequency AS (ORDER BY cnt DESC, word)
"""

TOKENIZER_COMPARISON = f"""
WITH strict_counts AS (SELECT word, count(*) AS cnt FROM {STRICT_TITLE_WORDS} GROUP BY word)
SELECT word, coalesce(p.cnt, 0) AS plain_cnt, coalesce(s.cnt, 0) AS strict_cnt
FROM {TITLE_COUNTS} p FULL JOIN strict_counts s USING (word)
WHERE p.cnt IS DISTINCT FROM s.cnt
"""

WORD_CASE_VARIANTS = f"""
WITH forms AS (
    SELECT word, {trim_sql("token")} AS form, count(*) AS n FROM {TITLE_WORDS} GROUP BY ALL
)
SELECT word, sum(n)::BIGINT AS cnt, count(*) AS forms,
    first(form ORDER BY n DESC, form) AS usual_form, max(n) AS usual_cnt
FROM forms GROUP BY word HAVING count(*) > 1
"""

STOP_LIST_REVIEW = f"""
WITH seen AS (
    SELECT word, count(*) AS cnt, count(DISTINCT line_no) AS n_titles
    FROM {TITLE_TOKENS} GROUP BY word
)
SELECT word, entry.word IS NOT NULL AS listed,
    coalesce(cnt, 0) AS cnt, coalesce(n_titles, 0) AS n_titles
FROM seen FULL JOIN (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL) entry USING (word)
WHERE listed OR seen.n_titles * 100 >= (SELECT count(title) FROM titles)
"""

TITLE_PHRASES = f"""
WITH steps AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY line_no ORDER BY pos) AS second_word
    FROM {TITLE_WORDS}
), pairs AS (SELECT *, count(*) AS cnt FROM steps WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER ()
    / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY cnt >= 5
"""

WORD_COOCCURRENCE = f"""
WITH held AS (SELECT DISTINCT line_no, word FROM {TITLE_WORDS}), pairs AS (
    SELECT a.word, b.word AS companion, count(*) AS together
    FROM held a JOIN held b ON a.line_no = b.line_no AND a.word <> b.word
    GROUP BY ALL HAVING together >= 2
)
SELECT word, companion, together, together / n_rows AS share,
    row_number() OVER (PARTITION BY word ORDER BY together DESC, companion)::INT AS pos
FROM pairs JOIN (SELECT word, count(*) AS n_rows FROM held GROUP BY word) USING (word)
QUALIFY pos <= 5
"""

VOCABULARY_GROWTH = f"""
WITH counts AS {DAILY_COUNTS}, debuts AS (SELECT word, min(day) AS debut FROM counts GROUP BY word)
SELECT day, sum(cnt)::BIGINT AS cnt, count(*) AS distinct_words,
    (SELECT count(*) FROM debuts WHERE debut = day) AS new_words,
    (SELECT count(*) FROM debuts WHERE debut <= day) AS vocabulary
FROM counts GROUP BY day
"""

TRENDING_WORDS = f"""
WITH counts AS {DAILY_COUNTS}, compared AS (
    SELECT a.day, a.word, a.cnt, coalesce(sum(b.cnt), 0)::BIGINT AS prior_cnt
    FROM counts a LEFT JOIN counts b ON a.word = b.word AND a.day - b.day BETWEEN 1 AND 7
    WHERE a.cnt >= 3 AND a.day - (SELECT min(day) FROM counts) >= 7
    GROUP BY ALL
)
SELECT *, cnt / (prior_cnt + 1) AS rise,
    row_number() OVER (PARTITION BY day ORDER BY rise DESC, word)::INT AS pos
FROM compared QUALIFY pos <= 10
"""

SPELLING_SUGGESTIONS = f"""
WITH counts AS (FROM {TITLE_COUNTS} WHERE word <> ''),
cuts AS (SELECT *, unnest(range(length(word) + 1)) AS kept FROM counts),
patterns AS (
    SELECT word, cnt, left(word, kept) AS head, substr(word, kept + 1) AS tail FROM cuts
    UNION ALL
    SELECT word, cnt, left(word, kept), substr(word, kept + 2) FROM cuts WHERE kept < length(word)
)
SELECT rare.word, rare.cnt, usual.word AS suggestion, usual.cnt AS suggestion_cnt
FROM patterns rare JOIN patterns usual USING (head, tail) WHERE usual.cnt >= 10 * rare.cnt
QUALIFY row_number() OVER (PARTITION BY rare.word ORDER BY usual.cnt DESC, usual.word) = 1
"""
