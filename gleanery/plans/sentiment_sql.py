"""DuckDB SQL equivalents of the sentiment queries."""

from gleanery.plans.baskets_sql import build_mining_ctes
from gleanery.plans.common_sql import parse_decimal, floor_time, to_utc

_LEXICONS = ("emotion", "hashtag", "polarity", "affect")
_POSITIVE_SEEDS = "'#anticipation', '#joy', '#surprise', '#trust'"
_NEGATIVE_SEEDS = "'#anger', '#disgust', '#fear', '#sadness'"

IS_ORIGINAL = "lang = 'en' AND NOT starts_with(text, 'RT')"
IS_ON_TOPIC = f"{IS_ORIGINAL} AND contains(lower(text), 'crystal palace')"

MAJORITY_VOTE = (
    f"sign({' + '.join(f'sign({name}_score)' for name in _LEXICONS)})::DOUBLE"
)
_HASHTAG_VOTE_EXPRS = [
    f"CASE WHEN {name}_score > 0 THEN 1 WHEN hashtag_score < 0 THEN -1 ELSE 0 END"
    for name in _LEXICONS
]
HASHTAG_VOTE = f"sign({' + '.join(_HASHTAG_VOTE_EXPRS)})::DOUBLE"


def _format_shortest_decimal(column: str) -> str:
    digits = f"trim(regexp_replace({column}::VARCHAR, '^-|[.]|e.*', '', 'g'), '0')"
    return f"""
        CASE WHEN {column} = 0 OR abs({column}) >= 0.001 AND abs({column}) < 1e7
             THEN {column}::VARCHAR
             ELSE if({column} < 0, '-', '') || {digits}[1] || '.'
                  || coalesce(nullif({digits}[2:], ''), '0')
                  || 'E' || floor(log10(abs({column})))::INTEGER END"""


LOCATION = f"""coalesce(
    {_format_shortest_decimal("latitude")} || ' ' || {_format_shortest_decimal("longitude")}, 'NONE'
)"""

LEXICON_CTES = f"""
    fields AS (
        SELECT lexicon, line_no, string_split(line, if(lexicon = 'affect', ',', chr(9))) AS field
        FROM lexicon_lines
    ),
    raw_entries AS (
        SELECT lexicon, line_no, field[1] AS term, field[2] AS emotion, field[3] AS written
        FROM fields WHERE lexicon = 'emotion'
        UNION ALL
        SELECT lexicon, line_no, field[2], field[1], field[3] FROM fields WHERE lexicon = 'hashtag'
        UNION ALL
        SELECT lexicon, line_no, replace(field[1], '#', ''), NULL, field[2]
        FROM fields WHERE lexicon = 'polarity'
        UNION ALL
        SELECT lexicon, line_no, field[1], NULL, field[4] FROM fields WHERE lexicon = 'affect'
    ),
    entries AS MATERIALIZED (
        SELECT lexicon, line_no, term, emotion,
               if(number > 0 AND emotion IN ('anger', 'disgust', 'fear', 'negative', 'sadness'),
                  -number, number) AS score
        FROM (SELECT *, {parse_decimal("written")} AS number FROM raw_entries)
        WHERE term <> '' AND number IS NOT NULL AND (lexicon <> 'emotion' OR number = 1)
    ),
    term_scores AS MATERIALIZED (
        SELECT lexicon, term,
               round(if(lexicon IN ('emotion', 'hashtag'), sum(score), arg_max(score, line_no)), 9)
                   + 0.0::DOUBLE AS score
        FROM entries GROUP BY lexicon, term
    ),
    term_emotions AS (SELECT DISTINCT term, emotion FROM entries WHERE lexicon = 'emotion')"""

ORIGINAL_POSTS = f"""(
    SELECT post_id AS id, * FROM (
        SELECT * FROM posts
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
    )
    WHERE {IS_ORIGINAL}
)"""


def build_token_ctes(source: str = ORIGINAL_POSTS) -> str:
    """Build the ``texts`` and ``tokens`` CTEs from a source with ``id`` and ``text`` columns."""
    return rf"""
    texts AS MATERIALIZED (SELECT *, string_split(lower(text), ' ') AS pieces FROM {source}),
    tokens AS MATERIALIZED (
        SELECT * FROM (
            SELECT id, unnest(pieces) AS term, generate_subscripts(pieces, 1) AS piece FROM texts
        )
        WHERE NOT regexp_matches(term, '^($|t\.|http|@|#)')
          AND term NOT IN (SELECT unnest(string_split(line, ',')) FROM stopword_lines)
    )"""


def build_scoring_ctes(source: str = ORIGINAL_POSTS) -> str:
    """Build a WITH clause ending in ``scored``: the source rows with lexicon scores and ``vote``."""
    score_exprs = [
        f"""round(coalesce(sum(score) FILTER (lexicon = '{name}'), 0), 9) + 0.0::DOUBLE
                AS {name}_score""" for name in _LEXICONS
    ]
    return f"""
    WITH {LEXICON_CTES}, {build_token_ctes(source)},
    sums AS (
        SELECT id, count(DISTINCT piece)::INTEGER AS token_count, {", ".join(score_exprs)}
        FROM texts LEFT JOIN tokens USING (id) LEFT JOIN term_scores USING (term) GROUP BY id
    ),
    scored AS (SELECT *, {MAJORITY_VOTE} AS vote FROM texts JOIN sums USING (id))"""


_VOTE_AGGREGATES = """count(*) AS post_count, count(*) FILTER (vote = 1) AS positive,
       count(*) FILTER (vote = 0) AS neutral, count(*) FILTER (vote = -1) AS negative,
       avg(vote) AS mean_vote"""
_HASHTAGS = "list_distinct([piece FOR piece IN pieces IF piece LIKE '#_%'])"
_CREATED_DATE = f"{to_utc('created_at')}::DATE"

LEXICON_NET_POLARITY = f"""
WITH {LEXICON_CTES}
SELECT lexicon, term, count(*) AS entries, net.score,
       if(net.score < 0, 'negative', 'positive') AS sentiment,
       bool_or(entry.score > 0) AND bool_or(entry.score < 0) AS is_mixed
FROM entries AS entry JOIN term_scores AS net USING (lexicon, term)
WHERE lexicon IN ('emotion', 'hashtag')
GROUP BY lexicon, term, net.score
"""

TOPIC_POSTS = f"""
SELECT post_id, {to_utc("received_at")} AS received_at, text, {LOCATION} AS place
FROM posts WHERE {IS_ON_TOPIC}
"""

POST_TOKENS = f"""
WITH {build_token_ctes()}
SELECT id AS post_id, row_number() OVER (PARTITION BY id ORDER BY piece)::INTEGER AS position,
       term AS token
FROM tokens
"""

POST_LEXICON_SCORES = f"""
{build_scoring_ctes()}
SELECT post_id, token_count, emotion_score, hashtag_score, polarity_score, affect_score, vote
FROM scored
"""

POST_SENTIMENT_BACKFILL = f"""
{build_scoring_ctes()}
SELECT post_id, {to_utc("received_at")}::DATE AS day, text AS tweet, vote AS ratings, {LOCATION} AS place
FROM scored WHERE {IS_ON_TOPIC}
"""

VOTE_PATTERN_COUNTS = f"""
{build_scoring_ctes()}
SELECT {", ".join(f"sign({name}_score)::INTEGER AS {name}_sign" for name in _LEXICONS)},
       count(*) AS post_count, count(*) / (SELECT count(*) FROM texts) AS share,
       min(vote) AS majority_vote, min({HASHTAG_VOTE}) AS hashtag_vote
FROM scored GROUP BY 1, 2, 3, 4
"""

LEXICON_COVERAGE = f"""
WITH {LEXICON_CTES}, {build_token_ctes()}
SELECT lexicon, count(DISTINCT term_scores.term) AS term_count,
       count(DISTINCT tokens.term) AS terms_used, count(id) AS tokens_matched,
       count(DISTINCT id) AS posts_matched,
       count(id) / (SELECT nullif(count(*), 0) FROM tokens) AS token_share
FROM (SELECT unnest({list(_LEXICONS)}) AS lexicon)
LEFT JOIN term_scores USING (lexicon)
LEFT JOIN tokens ON tokens.term = term_scores.term
GROUP BY lexicon
"""

UNSCORED_TERMS = f"""
{build_scoring_ctes()}
SELECT term, count(*) AS post_count, avg(vote) AS mean_vote
FROM (SELECT DISTINCT id, term FROM tokens ANTI JOIN term_scores USING (term))
JOIN scored USING (id)
GROUP BY term HAVING post_count >= 5
"""

TOPIC_SENTIMENT_BY_HOUR = f"""
{build_scoring_ctes()}
SELECT topic, {floor_time("created_at", 3600)} AS hour_start, {_VOTE_AGGREGATES}
FROM scored, (VALUES ('crystal palace'), ('velmora rovers'), ('drusket town')) AS topics(topic)
WHERE contains(lower(text), topic) AND created_at IS NOT NULL
GROUP BY 1, 2
"""

TOPIC_MOOD_SHIFTS = f"""
WITH hourly AS MATERIALIZED ({TOPIC_SENTIMENT_BY_HOUR}),
compared AS (
    SELECT this.topic, this.hour_start, this.post_count, this.mean_vote,
           sum(past.post_count) AS posts, sum(past.positive - past.negative) / posts AS usual_vote,
           (sum(past.positive) + max(this.positive)) / (posts + this.post_count) AS up,
           (sum(past.negative) + max(this.negative)) / (posts + this.post_count) AS down,
           up + down - pow(up - down, 2) + 1 / least(posts, this.post_count) AS variance
    FROM hourly AS this JOIN hourly AS past
      ON past.topic = this.topic AND past.hour_start < this.hour_start
     AND past.hour_start >= this.hour_start - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3, 4
)
SELECT topic, hour_start, post_count, mean_vote, usual_vote,
       (mean_vote - usual_vote) / sqrt(variance * (1 / post_count + 1 / posts)) AS z_score,
       abs(z_score) >= 3 AS is_shift
FROM compared
"""

SENTIMENT_BY_MAP_CELL = f"""
{build_scoring_ctes()}
SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, {_VOTE_AGGREGATES}
FROM scored WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY 1, 2
"""

HASHTAG_SENTIMENT = f"""
{build_scoring_ctes()}
SELECT hashtag, {_VOTE_AGGREGATES}
FROM (SELECT unnest({_HASHTAGS}) AS hashtag, vote FROM scored) GROUP BY hashtag
"""

INFLUENTIAL_TERMS = f"""
WITH {LEXICON_CTES}, {build_token_ctes()},
moved AS (
    SELECT {_CREATED_DATE} AS day, lexicon, term, count(*) AS occurrences,
           round(count(*) * score, 6) AS contribution
    FROM tokens JOIN texts USING (id) JOIN term_scores USING (term)
    WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, score
)
SELECT day, lexicon,
       row_number() OVER (
           PARTITION BY day, lexicon ORDER BY abs(contribution) DESC, term
       )::INTEGER AS rank,
       term, occurrences, contribution
FROM moved WHERE contribution <> 0
QUALIFY rank <= 10
"""

DAILY_EMOTION_PROFILE = f"""
WITH {LEXICON_CTES}, {build_token_ctes()}
SELECT {_CREATED_DATE} AS day, emotion, count(*) AS token_count, count(DISTINCT id) AS post_count
FROM tokens JOIN texts USING (id) JOIN term_emotions USING (term)
WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

HASHTAG_POLARITY_SPREAD = f"""
WITH RECURSIVE {build_token_ctes()},
uses AS MATERIALIZED (SELECT id, unnest({_HASHTAGS}) AS hashtag FROM texts),
shared AS (
    SELECT a.hashtag, b.hashtag AS neighbor, count(*) AS weight
    FROM uses a JOIN uses b ON a.id = b.id AND a.hashtag <> b.hashtag
    WHERE a.hashtag NOT IN ({_POSITIVE_SEEDS}, {_NEGATIVE_SEEDS}) GROUP BY ALL
),
-- A seed, and a hashtag without neighbors, listens to itself alone.
listens AS MATERIALIZED (
    SELECT hashtag, coalesce(neighbor, hashtag) AS neighbor, coalesce(weight, 1) AS weight
    FROM (SELECT DISTINCT hashtag FROM uses) LEFT JOIN shared USING (hashtag)
),
spread AS (
    SELECT DISTINCT 0 AS step, hashtag, (hashtag IN ({_POSITIVE_SEEDS}))::DOUBLE AS positive,
           (hashtag IN ({_NEGATIVE_SEEDS}))::DOUBLE AS negative
    FROM uses
    UNION ALL
    SELECT step + 1, listens.hashtag, sum(weight * positive) / sum(weight),
           sum(weight * negative) / sum(weight)
    FROM listens JOIN spread ON spread.hashtag = neighbor WHERE step < 20 GROUP BY 1, 2
)
SELECT hashtag, positive, negative FROM spread WHERE step = 20
"""

_TERM_BASKETS = (
    "(SELECT id AS user_id, term AS item_id FROM tokens SEMI JOIN common USING (term))"
)
_TERM_SUPPORT = "(SELECT greatest(10, count(*) / 500) FROM texts)"

POST_TERM_ITEMSETS = f"""
WITH RECURSIVE {build_token_ctes()},
common AS (SELECT term FROM tokens GROUP BY term HAVING count(DISTINCT id) >= {_TERM_SUPPORT}),
{build_mining_ctes(_TERM_BASKETS, max_size=3, min_support=_TERM_SUPPORT)}
SELECT items AS terms, k, support FROM itemsets WHERE k > 1
"""

LABELLED_REVIEWS = """(
    SELECT line_id AS id, * FROM review_lines WHERE text IS NOT NULL AND label IN ('pos', 'neg')
)"""

REVIEW_VOTE_ACCURACY = f"""
{build_scoring_ctes(LABELLED_REVIEWS)},
votes AS (
    SELECT 'majority' AS rule, label, vote FROM scored
    UNION ALL
    SELECT 'hashtag', label, {HASHTAG_VOTE} FROM scored
)
SELECT rule, label, vote, count(*) AS line_count,
       count(*) / (SELECT count(*) FROM texts WHERE texts.label = votes.label) AS share
FROM votes GROUP BY rule, label, vote
"""

LEARNED_EMOTION_LEXICON = f"""
WITH {build_token_ctes()},
training AS (
    SELECT id, seed[2:] AS emotion, list_contains(pieces, seed) AS has_it
    FROM texts, (SELECT unnest([{_POSITIVE_SEEDS}, {_NEGATIVE_SEEDS}]) AS seed)
    QUALIFY bool_or(has_it) OVER (PARTITION BY id)
),
totals AS (
    SELECT emotion, count(*) FILTER (has_it) AS inside, count(*) FILTER (NOT has_it) AS outside
    FROM training GROUP BY emotion
),
uses AS (
    SELECT emotion, term, count(*) FILTER (has_it) AS a, count(*) FILTER (NOT has_it) AS b
    FROM (SELECT DISTINCT id, term FROM tokens) JOIN training USING (id) GROUP BY ALL
)
SELECT emotion, term, log2((a + 1) * (outside + 2) / ((b + 1) * (inside + 2))) AS score,
       a AS post_count
FROM uses JOIN totals USING (emotion)
WHERE a >= 1 AND a + b >= 5 AND (a + 1) * (outside + 2) > (b + 1) * (inside + 2)
"""
