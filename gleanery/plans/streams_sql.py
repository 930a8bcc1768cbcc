"""DuckDB SQL equivalents of the streaming jobs' output after a full table replay."""

from gleanery.plans.common_sql import floor_time
from gleanery.plans.sentiment_sql import (
    HASHTAG_VOTE,
    IS_ON_TOPIC,
    MAJORITY_VOTE,
    LOCATION,
    build_scoring_ctes,
    build_token_ctes,
)
from gleanery.plans.text_sql import FEELINGS

_BATCH_START = floor_time("received_at", 10)
_TOPIC_TEXTS = f"(SELECT DISTINCT text AS id, text FROM posts WHERE {IS_ON_TOPIC})"


def _build_scored_deliveries_sql(vote_expr: str) -> str:
    return f"""
    {build_scoring_ctes(_TOPIC_TEXTS)}
    SELECT {_BATCH_START} AS batch_start, text AS tweet, {LOCATION} AS place, {vote_expr} AS ratings
    FROM posts JOIN scored USING (text) WHERE {IS_ON_TOPIC}"""


SCORED_DELIVERIES = _build_scored_deliveries_sql(MAJORITY_VOTE)

TOPIC_HISTORY = f"SELECT DISTINCT * FROM ({SCORED_DELIVERIES})"

TOPIC_HISTORY_BY_HASHTAG_VOTE = (
    f"SELECT DISTINCT * FROM ({_build_scored_deliveries_sql(HASHTAG_VOTE)})"
)

BATCH_COUNTS = f"""
SELECT {_BATCH_START} AS batch_start, count(*) AS received, count(*) FILTER ({IS_ON_TOPIC}) AS kept,
       count(DISTINCT (text, {LOCATION})) FILTER ({IS_ON_TOPIC}) AS kept_distinct
FROM posts GROUP BY 1
"""

SENTIMENT_WINDOWS = f"""
{build_scoring_ctes()},
placed AS (
    SELECT {floor_time("created_at", 300)} - to_minutes(unnest([0, 5])) AS window_start, vote,
           epoch_us(received_at) - epoch_us(created_at) > 600000000 AS is_late
    FROM scored WHERE {IS_ON_TOPIC} AND created_at IS NOT NULL
)
SELECT window_start, count(*) FILTER (NOT is_late AND vote = 1) AS positive,
       count(*) FILTER (NOT is_late AND vote = 0) AS neutral,
       count(*) FILTER (NOT is_late AND vote = -1) AS negative, count(*) FILTER (is_late) AS late
FROM placed GROUP BY window_start
"""

TRENDING_TERMS = f"""
WITH {build_token_ctes()},
counts AS (
    SELECT {floor_time("created_at", 3600)} AS hour_start, term, count(DISTINCT id) AS post_count
    FROM tokens JOIN texts USING (id) WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY post_count DESC, term)::INTEGER AS rank,
       term, post_count
FROM counts QUALIFY rank <= 10
"""

FEELING_COUNTS = f"""
SELECT term, count(*) AS n, count(DISTINCT path) AS file_count
FROM (SELECT path, unnest({FEELINGS}) AS term FROM crawl_lines) GROUP BY term HAVING n > 30
"""

PAIR_SUPPORT = """
WITH held AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM ratings)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support
FROM held a JOIN held b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING support >= 10
"""
