"""DuckDB reference SQL for the market basket analysis queries."""

from gleanery.plans.common_sql import parse_unix_seconds
from gleanery.plans.ratings_sql import RATINGS_AND_DELIVERIES, build_pruning_ctes


def build_mining_ctes(
    source: str = "kept", weight: str = "1", max_size: int = 4, min_support: str = "10"
) -> str:
    """Build recursive CTEs that extend itemsets in item ID order.

    ``matches`` pairs each candidate with its supporting users, ``candidates`` contains the support
    counts, and ``itemsets`` contains all 1-itemsets and the larger frequent itemsets.
    """
    return f"""
    held AS MATERIALIZED (SELECT user_id, item_id, count(*) AS copies FROM {source} GROUP BY ALL),
    matches AS (
        SELECT user_id, [item_id] AS items, copies AS product, copies, true AS extends FROM held
        UNION ALL
        SELECT *, sum({weight}) OVER (PARTITION BY items) >= {min_support}
        FROM (
            SELECT a.user_id, list_append(a.items, b.items[-1]) AS items,
                   a.product * b.copies AS product, b.copies
            FROM matches a JOIN matches b
              ON a.user_id = b.user_id AND array_pop_back(a.items) = array_pop_back(b.items)
            WHERE a.extends AND b.extends AND a.items[-1] < b.items[-1]
              AND len(a.items) < {max_size}
        )
    ),
    candidates AS MATERIALIZED (
        SELECT items, len(items)::INTEGER AS k, sum({weight})::BIGINT AS support, extends
        FROM matches GROUP BY ALL
    ),
    itemsets AS (SELECT items, k, support FROM candidates WHERE extends)"""


SCORED_RULES = """
    scored_rules AS (
        SELECT lhs.items AS antecedent, consequent, whole.support,
               whole.support / lhs.support AS confidence,
               confidence - rhs.support / (SELECT count(DISTINCT user_id) FROM held) AS interest
        FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE k > 1) AS whole
        JOIN itemsets lhs ON lhs.items = [item FOR item IN whole.items IF item <> consequent]
        JOIN itemsets rhs ON rhs.items = [consequent]
    ),
    rules AS (
        SELECT * FROM scored_rules WHERE round(confidence, 12) > 0.05 AND round(interest, 12) > 0.02
    )"""

MINED = f"WITH RECURSIVE {build_pruning_ctes()}, {build_mining_ctes()}"
MINED_WITH_REPEATS = (
    f"WITH RECURSIVE {build_pruning_ctes()}, {build_mining_ctes(weight='product')}"
)

ITEM_SUPPORT = f"""
WITH {build_pruning_ctes()}
SELECT item_id, count(DISTINCT user_id) AS support, count(*) AS row_count,
       support / (SELECT count(DISTINCT user_id) FROM kept) AS share
FROM kept GROUP BY item_id
"""

FREQUENT_ITEMSETS = f"{MINED} SELECT * FROM itemsets WHERE k > 1"

PREVIEWED_ITEMSETS = f"""
{FREQUENT_ITEMSETS} AND support * 1000 >= (SELECT count(DISTINCT user_id) FROM kept)
"""

FREQUENT_ITEMSETS_WITH_REPEATS = (
    f"{MINED_WITH_REPEATS} SELECT * FROM itemsets WHERE k > 1"
)

FREQUENT_ITEMSETS_ANY_SIZE = f"""
WITH RECURSIVE {build_pruning_ctes()}, {build_mining_ctes(max_size=2**31)}
SELECT * FROM itemsets WHERE k > 1
"""

ITEMSET_CANDIDATES = f"""
{MINED} SELECT items, k, support, support >= 10 AS is_frequent FROM candidates WHERE k > 2
"""

ITEMSET_HOLDERS = f"""
{MINED} SELECT items, user_id, product AS matches FROM matches WHERE extends AND len(items) = 4
"""

MINING_SUMMARY = f"""
{MINED}
SELECT size::INTEGER AS k,
       (SELECT count(DISTINCT user_id) FROM kept) AS baskets,
       CASE WHEN size = 2 THEN (SELECT count(*) * (count(*) - 1) // 2 FROM itemsets WHERE k = 1)
            ELSE (SELECT count(*) FROM itemsets a JOIN itemsets b
                    ON array_pop_back(a.items) = array_pop_back(b.items)
                  WHERE a.k > 1 AND b.k > 1 AND a.items[-1] < b.items[-1] AND a.k = size - 1)
       END AS candidates,
       (SELECT count(*) FROM itemsets WHERE itemsets.k = size) AS frequent
FROM range(2, 5) AS sizes(size)
"""

CLOSED_AND_MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {build_pruning_ctes()}, {build_mining_ctes(max_size=5)},
extensions AS (
    SELECT [item FOR item IN items IF item <> added] AS items, max(support) AS best
    FROM (SELECT *, unnest(items) AS added FROM itemsets) GROUP BY 1
)
SELECT items, k, support, best IS NULL AS is_maximal
FROM itemsets LEFT JOIN extensions USING (items)
WHERE k BETWEEN 2 AND 4 AND best IS DISTINCT FROM support
"""

ALSO_RATED_ITEMS = f"""
WITH {build_pruning_ctes()},
held AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS support
    FROM (SELECT DISTINCT user_id, item_id FROM kept)
)
SELECT a.item_id,
       row_number() OVER (
           PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id
       )::INTEGER AS rank,
       b.item_id AS other_item_id, count(*) AS together, count(*) / a.support AS confidence
FROM held a JOIN held b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, a.support, b.item_id
QUALIFY rank <= 10
"""

ITEM_FAMILIES = f"""
WITH RECURSIVE {build_pruning_ctes()}, {build_mining_ctes(max_size=2)},
links AS MATERIALIZED (
    SELECT unnest(pair.items) AS item_id, unnest(list_reverse(pair.items)) AS other
    FROM itemsets pair
    JOIN itemsets a ON a.items = [pair.items[1]]
    JOIN itemsets b ON b.items = [pair.items[2]]
    WHERE pair.k = 2 AND 5 * pair.support >= greatest(a.support, b.support)
),
reached AS (
    SELECT item_id, item_id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (item_id) WHERE origin < other
)
SELECT item_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY item_id
"""

ASSOCIATION_RULES = f"{MINED}, {SCORED_RULES} SELECT * FROM rules"

PRODUCTIVE_RULES = f"""
{MINED}, {SCORED_RULES}
SELECT rules.*, least(rules.interest, rules.confidence - max(simpler.confidence)) AS improvement,
       rules.confidence / (rules.confidence - rules.interest) AS lift
FROM rules LEFT JOIN scored_rules AS simpler
  ON simpler.consequent = rules.consequent AND simpler.antecedent <> rules.antecedent
 AND list_has_all(rules.antecedent, simpler.antecedent)
GROUP BY 1, 2, 3, 4, 5 HAVING round(improvement, 12) > 0
"""

PAIR_RATING_ORDER = f"""
WITH {build_pruning_ctes()},
held AS (SELECT user_id, item_id, min({parse_unix_seconds("ts")}) AS rated FROM kept GROUP BY ALL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support,
       count(*) FILTER (a.rated < b.rated) AS a_first,
       count(*) FILTER (b.rated < a.rated) AS b_first,
       avg(b.rated - a.rated) / 86400 AS mean_gap_days
FROM held a JOIN held b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING support >= 10
"""

RULE_RECOMMENDATIONS = f"""
{MINED}, {SCORED_RULES},
fired AS (
    SELECT user_id, consequent AS item_id, max(confidence) AS confidence, count(*) AS rule_count
    FROM rules JOIN matches ON items = antecedent GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(confidence, 12) DESC, item_id
       )::INTEGER AS rank,
       item_id, confidence, rule_count
FROM fired ANTI JOIN held USING (user_id, item_id)
QUALIFY rank <= 5
"""

RULE_THRESHOLD_SWEEP = f"""
{MINED}, {SCORED_RULES}
SELECT min_support, min_confidence_pct,
       (SELECT count(*) FROM itemsets WHERE k = 4 AND support >= min_support) AS itemset_count,
       (SELECT count(*) FROM scored_rules
        WHERE len(antecedent) = 3 AND support >= min_support AND round(interest, 12) > 0.02
          AND round(confidence, 12) > min_confidence_pct / 100) AS rule_count
FROM (VALUES (10), (15), (20), (40)) AS supports(min_support),
     (VALUES (5), (25), (50), (75), (90)) AS confidences(min_confidence_pct)
"""

RULE_HOLDOUT_CHECK = f"""
WITH RECURSIVE {build_pruning_ctes()},
dated AS (
    SELECT *, min({parse_unix_seconds("ts")}) OVER (PARTITION BY user_id) < 1704067200 AS is_early
    FROM kept
),
{build_mining_ctes("(SELECT * FROM dated WHERE is_early)")}, {SCORED_RULES},
late AS (
    SELECT user_id, item_id, list(item_id) OVER (PARTITION BY user_id) AS basket
    FROM (SELECT DISTINCT user_id, item_id FROM dated WHERE NOT is_early)
)
SELECT antecedent, consequent, support AS early_support, confidence AS early_confidence,
       count(user_id) AS late_matches,
       count(user_id) FILTER (list_contains(basket, consequent)) AS late_support,
       late_support / nullif(late_matches, 0) AS late_confidence
FROM rules LEFT JOIN late ON item_id = antecedent[1] AND list_has_all(basket, antecedent)
GROUP BY antecedent, consequent, support, confidence
"""

ITEMSETS_AFTER_DELIVERY = f"""
SELECT items, later.k, earlier.support AS support_before, later.support AS support_after
FROM (
    WITH RECURSIVE {build_pruning_ctes(RATINGS_AND_DELIVERIES)}, {build_mining_ctes()}
    SELECT * FROM itemsets WHERE k > 1
) AS later
LEFT JOIN ({FREQUENT_ITEMSETS}) AS earlier USING (items)
WHERE earlier.support IS DISTINCT FROM later.support
"""
