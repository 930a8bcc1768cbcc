"""DuckDB SQL equivalents of the rule-based tagging queries."""

from gleanery.plans.common_sql import words
from gleanery.plans.sentiment_sql import LEXICON_CTES

_TAGS = """
tags AS (
    SELECT token,
           coalesce(first(tag ORDER BY pattern = lower(token) DESC, length(pattern) DESC), 'NN')
               AS tag
    FROM (SELECT DISTINCT token FROM tokens)
    LEFT JOIN tag_rules
      ON pattern = lower(token) OR (pattern[1] = '*' AND ends_with(lower(token), pattern[2:]))
    GROUP BY token
)"""

TAGGED_REVIEW_TOKENS = f"""
WITH tokens AS MATERIALIZED (
    SELECT line_id, generate_subscripts(pieces, 1)::INTEGER AS position, unnest(pieces) AS token
    FROM (SELECT line_id, {words("text")} AS pieces FROM review_lines)
),
{_TAGS}
SELECT line_id, position, token, tag FROM tokens JOIN tags USING (token)
"""

RULE_TAGGER_ACCURACY = f"""
WITH tokens AS MATERIALIZED (
    SELECT entry.word AS token, entry.tag AS by_hand
    FROM (SELECT unnest(tokens) AS entry FROM tagged_sentences)
    WHERE token IS NOT NULL AND by_hand IS NOT NULL
),
{_TAGS},
compared AS (SELECT by_hand, tag AS by_rule FROM tokens JOIN tags USING (token))
SELECT tag, count(*) FILTER (by_hand = tag) AS expected,
       count(*) FILTER (by_rule = tag) AS predicted, count(*) FILTER (by_hand = by_rule) AS correct,
       correct / nullif(predicted, 0) AS precision, correct / nullif(expected, 0) AS recall
FROM (SELECT *, unnest(list_distinct([by_hand, by_rule])) AS tag FROM compared)
GROUP BY tag
"""

OPINION_PHRASES = f"""
WITH {LEXICON_CTES},
tagged AS MATERIALIZED ({TAGGED_REVIEW_TOKENS}),
phrases AS (
    SELECT lower(a.token) AS adjective, lower(b.token) AS noun, count(*) AS n,
           count(*) FILTER (label = 'pos') AS n_pos, count(*) FILTER (label = 'neg') AS n_neg
    FROM tagged a
    JOIN tagged b ON a.line_id = b.line_id AND a.position + 1 = b.position
    JOIN review_lines ON review_lines.line_id = a.line_id
    WHERE a.tag = 'JJ' AND b.tag IN ('NN', 'NNS')
    GROUP BY 1, 2 HAVING n >= 2
)
SELECT phrases.*, score AS polarity
FROM phrases LEFT JOIN term_scores ON term = adjective AND lexicon = 'polarity'
"""
