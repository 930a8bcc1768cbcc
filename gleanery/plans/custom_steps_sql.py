"""DuckDB SQL equivalents of the Python MapReduce queries."""

from gleanery.plans.common_sql import words
from gleanery.plans.text_sql import TERM_FREQUENCIES

WORD_PAIRS = f"""
SELECT doc_id, first_word, second_word, count(*) AS n
FROM (
    SELECT doc_id, unnest(pieces) AS first_word, unnest(pieces[2:]) AS second_word
    FROM (SELECT doc_id, {words("lower(text)")} AS pieces FROM documents)
)
WHERE second_word IS NOT NULL GROUP BY ALL
"""

ITEM_MEDIANS = """
SELECT item_id, count(*) AS n, median(rating) AS median,
       first(rating ORDER BY copies DESC, rating) AS mode
FROM (
    SELECT item_id, rating, count(*) OVER (PARTITION BY item_id, rating) AS copies
    FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating)
)
GROUP BY item_id
"""

TERM_STATS = f"""
SELECT term, sum(counted.n)::BIGINT AS n, count(*) AS doc_count, max(counted.n) AS top_count,
       first(doc_id ORDER BY counted.n DESC, doc_id) AS top_doc_id
FROM ({TERM_FREQUENCIES}) AS counted GROUP BY term
"""
