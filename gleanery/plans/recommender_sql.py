"""DuckDB SQL equivalents of the recommender queries."""

from gleanery.plans.common_sql import parse_unix_seconds
from gleanery.plans.ratings_sql import RATINGS_AND_DELIVERIES, build_pruning_ctes


def _build_average_rating_ctes(source: str = "ratings") -> str:
    return f"""
    {build_pruning_ctes(f"(SELECT * FROM {source} WHERE isfinite(rating))", 25, 10)},
    averaged AS (
        SELECT user_id, item_id, avg(rating) AS rating, max({parse_unix_seconds("ts")}) AS rated
        FROM kept GROUP BY ALL
    )"""


def _build_similarity_ctes(source: str = "averaged") -> str:
    return f"""
    cells AS MATERIALIZED (
        SELECT *, sqrt(sum(centered * centered) OVER (PARTITION BY item_id)) AS norm
        FROM (
            SELECT user_id, item_id, rating, avg(rating) OVER item AS mean_rating,
                   CASE WHEN min(rating) OVER item = max(rating) OVER item THEN 0
                        ELSE rating - avg(rating) OVER item END AS centered
            FROM {source} WINDOW item AS (PARTITION BY item_id)
        )
    ),
    similarities AS (
        SELECT a.item_id AS target_id, b.item_id, count(*) AS shared_users,
               coalesce(round(sum(a.centered * b.centered) / nullif(a.norm * b.norm, 0), 12), 0)
                   + 0.0::DOUBLE AS similarity
        FROM cells a JOIN cells b USING (user_id)
        GROUP BY a.item_id, b.item_id, a.norm, b.norm
    )"""


def _build_targets_cte(target_count: int) -> str:
    return f"""
    targets AS (
        SELECT item_id AS target_id FROM kept
        GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT {target_count}
    )"""


def _build_neighbor_ctes(max_neighbors: int = 50, sort_order: str = "DESC") -> str:
    return f"""
    neighbors AS (
        SELECT target_id, user_id,
               row_number() OVER (
                   PARTITION BY target_id, user_id ORDER BY similarity {sort_order}, item_id
               )::INTEGER AS rank,
               item_id, similarity, rating
        FROM wanted JOIN cells USING (user_id) JOIN similarities USING (target_id, item_id)
        WHERE similarity > 0
        QUALIFY rank <= {max_neighbors}
    ),
    predictions AS (
        SELECT target_id, user_id, sum(similarity * rating) / sum(similarity) AS predicted,
               count(rank)::INTEGER AS neighbors
        FROM wanted LEFT JOIN neighbors USING (target_id, user_id) GROUP BY ALL
    )"""


def build_prediction_ctes(
    target_count: int = 1, max_neighbors: int = 50, sort_order: str = "DESC"
) -> str:
    """Build a WITH clause ending in ``neighbors`` and ``predictions`` for the most-rated items."""
    return f"""
    WITH {_build_average_rating_ctes()}, {_build_similarity_ctes()}, {_build_targets_cte(target_count)},
    wanted AS (
        SELECT target_id, user_id FROM targets, (SELECT DISTINCT user_id FROM cells)
        EXCEPT
        SELECT item_id, user_id FROM cells
    ),
    {_build_neighbor_ctes(max_neighbors, sort_order)}"""


_TOP_NEIGHBORS = """
    SELECT target_id AS item_id,
           row_number() OVER (
               PARTITION BY target_id ORDER BY similarity DESC, pair.item_id
           )::INTEGER AS rank,
           pair.item_id AS neighbor_id, similarity, shared_users
    FROM similarities AS pair WHERE similarity > 0 AND pair.item_id <> target_id
    QUALIFY rank <= 50"""

_TOP_RECOMMENDATIONS = f"""
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(rating, 9) DESC, round(weight, 9) DESC, item_id
           )::INTEGER AS rank,
           item_id, rating, weight
    FROM (
        SELECT user_id, neighbor_id AS item_id, sum(similarity) AS weight,
               sum(similarity * rating) / sum(similarity) AS rating
        FROM cells JOIN ({_TOP_NEIGHBORS}) USING (item_id)
        GROUP BY user_id, neighbor_id
    )
    ANTI JOIN cells USING (user_id, item_id)
    QUALIFY rank <= 10"""

_HOLDOUT = f"""
    WITH {_build_average_rating_ctes()},
    split AS MATERIALIZED (
        SELECT *, 1 = row_number() OVER (
            PARTITION BY user_id ORDER BY rated DESC NULLS LAST, item_id DESC
        ) AS is_held_out
        FROM averaged
    ),
    {_build_similarity_ctes("(SELECT * FROM split WHERE NOT is_held_out)")}"""

_MATRIX = f"WITH {_build_average_rating_ctes()}, {_build_similarity_ctes()}"

ITEM_RATING_VECTORS = f"""
{_MATRIX}
SELECT item_id, count(*) AS raters, mean_rating, round(norm, 9) AS norm FROM cells GROUP BY ALL
"""

CENTERED_RATINGS = f"""
{_MATRIX}
SELECT item_id, user_id, rating, round(cells.centered, 12) + 0.0::DOUBLE AS centered,
       coalesce(round(cells.centered / nullif(norm, 0), 12), 0) + 0.0::DOUBLE AS scaled
FROM cells
"""

UTILITY_MATRIX_COORDINATES = f"""
WITH {_build_average_rating_ctes()}
SELECT 'ratings' AS label, dense_rank() OVER (ORDER BY item_id) - 1 AS row_idx,
       dense_rank() OVER (ORDER BY user_id) - 1 AS col_idx, rating AS value, item_id, user_id
FROM averaged QUALIFY value <> 0
"""

TARGET_ITEM_SIMILARITY = f"""
{_MATRIX}, {_build_targets_cte(1)}
SELECT item_id, target_id, coalesce(shared_users, 0) AS shared_users,
       coalesce(similarity, 0) AS similarity
FROM (SELECT DISTINCT item_id, target_id FROM cells, targets)
LEFT JOIN similarities USING (item_id, target_id)
"""

UNRATED_TARGET_USERS = f"{build_prediction_ctes(target_count=20)} SELECT * FROM wanted"

PREDICTION_NEIGHBORS = (
    f"{build_prediction_ctes()} SELECT * EXCLUDE (target_id) FROM neighbors"
)

MULTI_TARGET_PREDICTIONS = f"""
{build_prediction_ctes(target_count=20)}
SELECT target_id AS item_id, user_id, coalesce(predicted, 0) AS rating, neighbors FROM predictions
"""

ITEM_NEIGHBOR_TABLE = _MATRIX + _TOP_NEIGHBORS

ITEM_NEIGHBORS_AFTER_DELIVERY = f"""
WITH earlier AS MATERIALIZED ({ITEM_NEIGHBOR_TABLE}),
later AS MATERIALIZED (
    WITH {_build_average_rating_ctes(RATINGS_AND_DELIVERIES)}, {_build_similarity_ctes()} {_TOP_NEIGHBORS}
)
SELECT item_id, later.rank, neighbor_id, later.similarity, earlier.rank AS rank_before
FROM later LEFT JOIN earlier USING (item_id, neighbor_id)
"""

SIMILAR_ITEMS = f"""
{_MATRIX}
SELECT target_id AS item_a, item_id AS item_b, similarity
FROM similarities WHERE target_id < item_id AND similarity >= 0.5
"""

USER_TOP_RECOMMENDATIONS = _MATRIX + _TOP_RECOMMENDATIONS

RECOMMENDER_HIT_RATE = f"""
{_HOLDOUT},
offers AS (
    SELECT * FROM (SELECT user_id FROM split WHERE is_held_out),
                  (SELECT item_id, count(*) AS raters FROM cells GROUP BY item_id)
),
lists AS (
    SELECT 'neighbors' AS method, user_id, item_id, rank FROM ({_TOP_RECOMMENDATIONS})
    UNION ALL
    SELECT 'best_sellers', user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, item_id) AS rank
    FROM offers ANTI JOIN cells USING (user_id, item_id) QUALIFY rank <= 10
)
SELECT method, count(user_id) AS users, count(rank) AS hits, hits / nullif(users, 0) AS hit_rate,
       coalesce(sum(1 / rank), 0) / nullif(users, 0) AS mrr
FROM (VALUES ('neighbors'), ('best_sellers')) AS methods(method)
LEFT JOIN split ON is_held_out
LEFT JOIN lists USING (method, user_id, item_id)
GROUP BY method
"""

RECOMMENDER_HOLDOUT_ERROR = f"""
{_HOLDOUT},
wanted AS (SELECT item_id AS target_id, user_id, rating AS truth FROM split WHERE is_held_out),
{_build_neighbor_ctes()},
guesses AS (
    SELECT 'neighbors' AS method, truth, predicted AS guess
    FROM wanted JOIN predictions USING (target_id, user_id)
    UNION ALL
    SELECT 'item_mean', truth, (SELECT avg(rating) FROM cells WHERE item_id = target_id) FROM wanted
    UNION ALL
    SELECT 'global_mean', truth, (SELECT avg(rating) FROM cells) FROM wanted
)
SELECT method, count(truth) AS held_out, count(guess) AS predicted,
       sqrt(avg((guess - truth) ** 2)) AS rmse, avg(abs(guess - truth)) AS mae
FROM (VALUES ('neighbors'), ('item_mean'), ('global_mean')) AS methods(method)
LEFT JOIN guesses USING (method)
GROUP BY method
"""
