"""DuckDB SQL equivalents of the document and web crawl queries."""

from gleanery.plans.common_sql import terms_after, words
from gleanery.plans.sentiment_sql import LEXICON_CTES

FEELINGS = terms_after("'i feel'")

TERM_FREQUENCIES = f"""
SELECT doc_id, term, count(*) AS n
FROM (SELECT doc_id, unnest({words("lower(text)")}) AS term FROM documents) GROUP BY ALL
"""

WORD_COUNTS = (
    f"SELECT term, sum(n)::BIGINT AS n FROM ({TERM_FREQUENCIES}) GROUP BY term"
)

SORTED_CRAWL_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) AS position, count(*) AS n
FROM (SELECT unnest({words("lower(line)")}) AS term FROM crawl_lines) GROUP BY term
"""

_PREFIX_MATCHES = " UNION ALL ".join(
    f"SELECT {prefix} AS lead_in, unnest({terms_after(prefix)}) AS term FROM crawl_lines"
    for prefix in ("'i feel'", "'we feel'", "'i am'", "'makes me'")
)

PHRASE_PATTERN_COUNTS = f"""
SELECT lead_in, term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lead_in) AS share,
       count(*) > 30 AS is_frequent
FROM ({_PREFIX_MATCHES}) GROUP BY lead_in, term
"""

FEELINGS_BY_HOST = f"""
WITH numbered AS (
    SELECT *,
           count(*) FILTER (line = 'WARC/1.0') OVER (PARTITION BY path ORDER BY line_no) AS record
    FROM crawl_lines
),
parts AS MATERIALIZED (
    SELECT *, bool_or(line = '') OVER (PARTITION BY path, record ORDER BY line_no) AS in_body
    FROM numbered WHERE record > 0
),
hosts AS (
    SELECT path, record, lower(regexp_extract(arg_min(line, line_no), '://([^/:?#]*)', 1)) AS host
    FROM parts WHERE NOT in_body AND starts_with(line, 'WARC-Target-URI: ') GROUP BY path, record
)
SELECT host, term, count(*) AS n, count(DISTINCT (path, record)) AS page_count
FROM (SELECT path, record, unnest({FEELINGS}) AS term FROM parts WHERE in_body)
JOIN hosts USING (path, record)
WHERE host <> '' GROUP BY host, term
"""

FEELING_EMOTIONS = f"""
WITH {LEXICON_CTES},
counts AS (
    SELECT regexp_replace(found, '^[^a-z]+|[^a-z]+$', '', 'g') AS term, count(*) AS matches
    FROM (SELECT unnest({FEELINGS}) AS found FROM crawl_lines) GROUP BY 1
)
SELECT coalesce(emotion, 'unknown') AS emotion, sum(matches)::BIGINT AS n, count(*) AS word_count,
       first(term ORDER BY matches DESC, term) AS top_word
FROM counts LEFT JOIN term_emotions USING (term) GROUP BY 1
"""
