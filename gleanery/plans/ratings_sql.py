"""DuckDB SQL equivalents of the ratings preparation queries."""

from gleanery.plans.common_sql import parse_decimal, parse_unix_seconds

FINITE_RATINGS = "(SELECT * FROM ratings WHERE isfinite(rating))"


def build_pruning_ctes(
    source: str = "ratings", min_item_rows: int = 10, min_user_rows: int = 5
) -> str:
    """Build the ``popular`` and ``kept`` CTEs, which prune rare items and then inactive users."""
    return f"""
    popular AS (
        SELECT * FROM {source} WHERE item_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY item_id) >= {min_item_rows}
    ),
    kept AS MATERIALIZED (
        SELECT * FROM popular WHERE user_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_user_rows}
    )"""


PRUNED_INTERACTIONS = (
    f"WITH {build_pruning_ctes()} SELECT user_id, item_id, rating FROM kept"
)


def _build_funnel_sql(
    profile: str, source: str, min_item_rows: int, min_user_rows: int
) -> str:
    stages = {"input": source, "popular_items": "popular", "active_users": "kept"}
    count_queries = [
        f"""SELECT '{profile}' AS profile, '{stage}' AS stage, count(*) AS row_count,
                   count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count
            FROM {relation}""" for stage, relation in stages.items()
    ]
    return f"(WITH {build_pruning_ctes(source, min_item_rows, min_user_rows)} {' UNION ALL '.join(count_queries)})"


PRUNING_FUNNEL = f"""
SELECT * FROM {_build_funnel_sql("baskets", "ratings", 10, 5)}
UNION ALL
SELECT * FROM {_build_funnel_sql("recommender", FINITE_RATINGS, 25, 10)}
"""

INTERACTION_CORE = """
WITH RECURSIVE peeled AS (
    SELECT user_id, item_id, count(*) AS row_count, false AS is_stable
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, item_id, row_count, bool_and(stays) OVER ()
    FROM (
        SELECT *, sum(row_count) OVER (PARTITION BY item_id) >= 10
                  AND sum(row_count) OVER (PARTITION BY user_id) >= 5 AS stays
        FROM peeled WHERE NOT is_stable
    )
    QUALIFY stays
)
SELECT user_id, item_id, row_count FROM peeled WHERE is_stable
"""

ACTIVITY_QUANTILES = """
WITH activity AS (
    SELECT 'user' AS side, count(*) AS row_count
    FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'item', count(*) FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY row_count) AS place,
           count(*) OVER (PARTITION BY side) AS ids
    FROM activity
)
SELECT side, permille, row_count
FROM ranked, (VALUES (250), (500), (750), (900), (990), (999)) AS wanted(permille)
WHERE place = (ids * permille + 999) // 1000
"""

PARSED_RATING_LINES = f"""
WITH split AS (
    SELECT file_name, line_no,
           [nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM rating_lines WHERE trim(line, ' ') <> ''
)
SELECT file_name, line_no, fields[1] AS user_id, fields[2] AS item_id,
       {parse_decimal("fields[3]")} AS rating, fields[4] AS ts,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'no_id'
            WHEN rating IS NULL THEN 'no_rating'
            ELSE 'ok' END AS status
FROM split
"""

DELIVERED_RATINGS = f"(SELECT * FROM ({PARSED_RATING_LINES}) WHERE status = 'ok')"

RATINGS_AND_DELIVERIES = f"""(
    SELECT user_id, item_id, rating, ts FROM ratings
    UNION ALL
    SELECT user_id, item_id, rating, ts FROM {DELIVERED_RATINGS}
)"""

DELIVERY_QUALITY = f"""
WITH stored AS (
    SELECT user_id, item_id,
           first(rating ORDER BY {parse_unix_seconds("ts")} DESC NULLS LAST, rating DESC) AS known
    FROM {FINITE_RATINGS} GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(rating) OVER pair, known) AS previous
    FROM ({PARSED_RATING_LINES}) LEFT JOIN stored USING (user_id, item_id)
    WINDOW pair AS (PARTITION BY user_id, item_id, status ORDER BY file_name, line_no)
)
SELECT file_name, count(status) AS line_count,
       count(*) FILTER (status = 'field_count') AS field_count,
       count(*) FILTER (status = 'no_id') AS no_id,
       count(*) FILTER (status = 'no_rating') AS no_rating,
       count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status = 'ok' AND {parse_unix_seconds("ts")} IS NULL) AS undated,
       count(*) FILTER (status = 'ok' AND rating <> previous) AS revisions,
       count(*) FILTER (status = 'ok' AND rating = previous) AS resends
FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN compared USING (file_name)
GROUP BY file_name
"""

MERGED_RATINGS = f"""
WITH versions AS (
    SELECT *, false AS is_delivered FROM {FINITE_RATINGS}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delivered FROM {DELIVERED_RATINGS}
)
SELECT user_id, item_id, rating, make_timestamp({parse_unix_seconds("ts")} * 1000000) AS rated_at,
       CASE WHEN bool_and(is_delivered) OVER pair THEN 'inserted'
            WHEN is_delivered THEN 'updated'
            ELSE 'kept' END AS outcome
FROM versions
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY 1 = row_number() OVER (
    pair ORDER BY rated_at DESC NULLS LAST, is_delivered DESC, file_name DESC, line_no DESC,
                  rating DESC
)
"""
