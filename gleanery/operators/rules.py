"""Generate, evaluate and apply association rules from frequent itemsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import DAY_SECONDS, parse_unix_seconds, round_ratio
from gleanery.functions.rules import confidence, interest
from gleanery.operators.balance import (
    expand_by_key,
    lookup_join,
    estimate_partition_count,
    union_all,
)
from gleanery.operators.interactions import Interactions
from gleanery.operators.mining import MAX_SIZE, MIN_SUPPORT, Itemsets, mine_itemsets
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.places import build_item_index, with_item_ids
from gleanery.operators.summaries import compute_summary_rows
from gleanery.sources.scratch import store, materialize_with_metrics

MIN_CONFIDENCE = 0.05
MIN_INTEREST = 0.02


def _loads(itemsets: DataFrame, key: str) -> DataFrame:
    return itemsets.selectExpr(f"items AS {key}", "support AS row_count")


def _exceeds(metric: str, threshold: float) -> Column:
    return round_ratio(F.col(metric)) > threshold


def expand_rules(itemsets: DataFrame, sizes: Sequence[int] = (MAX_SIZE,)) -> DataFrame:
    """Explode itemsets of the given sizes into one rule per item.

    Returns ``antecedent``, ``consequent`` and ``support``.
    """
    return (
        itemsets.where(F.col("k").isin(list(sizes)))
        .withColumn("consequent", F.explode("items"))
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "support"
        )
    )


def attach_supports(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add antecedent and consequent support, dropping rules with an infrequent antecedent."""
    antecedents = itemsets.selectExpr(
        "items AS antecedent", "support AS antecedent_support"
    )
    item_counts = itemsets.where("k = 1").selectExpr(
        "items[0] AS consequent", "support AS row_count"
    )
    consequents = item_counts.withColumnRenamed("row_count", "consequent_support")
    rules = lookup_join(
        rules, antecedents, "antecedent", loads=_loads(itemsets, "antecedent")
    )
    return lookup_join(rules, consequents, "consequent", loads=item_counts)


def score_rules(
    itemsets: DataFrame, basket_count: int, sizes: Sequence[int] = (MAX_SIZE,)
) -> DataFrame:
    """Compute ``confidence`` and ``interest`` for all rules from itemsets of the given sizes.

    Args:
        itemsets: a materialized table of ``items``, ``k`` and ``support``, including 1-itemsets.
    """
    rule_confidence = confidence("support", "antecedent_support")
    return attach_supports(expand_rules(itemsets, sizes), itemsets).select(
        "antecedent",
        "consequent",
        "support",
        rule_confidence.alias("confidence"),
        interest(rule_confidence, "consequent_support", basket_count).alias("interest"),
    )


def filter_rules(
    rules: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    min_interest: float = MIN_INTEREST,
) -> DataFrame:
    """Keep rules whose confidence and interest both strictly exceed their thresholds."""
    return rules.where(
        _exceeds("confidence", min_confidence) & _exceeds("interest", min_interest)
    )


def generate_association_rules(
    mining_result: Itemsets,
    sizes: Sequence[int] = (MAX_SIZE,),
    min_confidence: float = MIN_CONFIDENCE,
    min_interest: float = MIN_INTEREST,
) -> DataFrame:
    """Generate rules that exceed both thresholds from frequent itemsets of the given sizes."""
    rules = score_rules(
        mining_result.with_singles(), mining_result.baskets.user_count, sizes
    )
    return filter_rules(rules, min_confidence, min_interest)


def find_productive_rules(mining_result: Itemsets) -> DataFrame:
    """Find strong rules with higher confidence than every sub-rule for the same consequent.

    ``improvement`` is the confidence gain over the best sub-rule (Bayardo, Agrawal and Gunopulos,
    1999). ``lift`` is the confidence divided by the consequent's relative support.
    """
    rules, metrics = materialize_with_metrics(
        score_rules(
            mining_result.with_singles(),
            mining_result.baskets.user_count,
            mining_result.sizes,
        ),
        parts=F.expr("sum(pow(2, size(antecedent)) - 1)"),
    )
    proper_subsets = """transform(
        sequence(0, shiftleft(1, size(antecedent)) - 2),
        chosen -> filter(antecedent, (item, at) -> bit_get(chosen, at) = 1)
    )"""
    antecedent_subsets = filter_rules(rules).selectExpr(
        "*", f"explode({proper_subsets}) AS part"
    )
    sub_rules = rules.selectExpr(
        "antecedent AS part", "consequent", "confidence AS rival"
    )
    # The join spreads a rule's subsets across partitions, so partial aggregation would use memory
    # without reducing the shuffle.
    return (
        lookup_join(antecedent_subsets, sub_rules, ["part", "consequent"], "left")
        .repartition(
            estimate_partition_count(rules, metrics["parts"] or 0),
            "antecedent",
            "consequent",
        )
        .groupBy(*rules.columns)
        .agg(F.expr("least(interest, confidence - max(rival)) AS improvement"))
        .where(_exceeds("improvement", 0))
        .withColumn("lift", F.expr("confidence / (confidence - interest)"))
    )


def sweep_thresholds(
    baskets: Interactions,
    supports: Sequence[int],
    confidence_percents: Sequence[int],
    size: int = MAX_SIZE,
    min_interest: float = MIN_INTEREST,
) -> DataFrame:
    """Count itemsets of ``size`` and their rules for each threshold pair in one mining run."""
    mining_result = mine_itemsets(baskets, min(supports), size)
    exceeds_min_interest = _exceeds("interest", min_interest)
    rules = score_rules(
        mining_result.with_singles(), baskets.user_count, [size]
    ).select(
        "support",
        F.when(exceeds_min_interest, round_ratio(F.col("confidence"))).alias(
            "confidence"
        ),
        # Count each itemset once: exactly one of its rules has the smallest item as consequent.
        F.expr("consequent < antecedent[0] AS stands_for_set"),
    )
    summaries = [
        {
            "min_support": f"{support:d}",
            "min_confidence_pct": f"{percent:d}",
            "itemset_count": f"count_if(support >= {support} AND stands_for_set)",
            "rule_count": f"count_if(support >= {support} AND confidence > {percent} / 100)",
        }
        for support in supports
        for percent in confidence_percents
    ]
    return compute_summary_rows(rules, summaries)


def _build_consequent_lists(
    rules: DataFrame, itemsets: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Return each antecedent's ``codes``, support (``row_count``) and rules as two parallel arrays.

    Each item also gets a zero-support sentinel rule pointing to itself, used to exclude items
    already in a basket.
    """
    rules = rules.selectExpr("antecedent", "consequent AS item_id", "support")
    rules = lookup_join(
        rules, item_index.select("item_id", "place"), "item_id", loads=item_index
    )
    exclusion_rules = item_index.selectExpr(
        "array(item_id) AS antecedent", "0L AS support", "place"
    )
    return (
        union_all([rules.drop("item_id"), exclusion_rules])
        .repartition("antecedent")
        .groupBy("antecedent")
        .agg(F.expr("sort_array(collect_list(struct(support, place))) AS rules"))
        .join(itemsets.withColumnRenamed("items", "antecedent"), "antecedent")
        .selectExpr(
            "codes", "support row_count", "rules.place places", "rules.support supports"
        )
    )


def recommend_by_rules(mining_result: Itemsets, limit: int = 5) -> DataFrame:
    """Recommend the top items not already in each basket, ranked by rule confidence.

    ``confidence`` is the maximum over the ``rule_count`` matching rules that recommend the item.
    """
    itemsets = mining_result.with_singles()
    rules = filter_rules(
        score_rules(itemsets, mining_result.baskets.user_count, mining_result.sizes)
    )
    item_counts = itemsets.where("k = 1").selectExpr(
        "items[0] AS item_id", "support AS row_count"
    )
    item_index = build_item_index(item_counts)
    match_count = F.expr(
        f"sum(least(row_count, {mining_result.baskets.user_count}) * size(places))"
    )
    consequent_lists, metrics = materialize_with_metrics(
        _build_consequent_lists(rules, itemsets, item_index), firings=match_count
    )

    def select_top_items(user_itemsets: DataFrame) -> DataFrame:
        explode_rules_expr = "inline(arrays_zip(places, supports)) AS (place, support)"
        candidates = (
            user_itemsets.selectExpr("user_id", "row_count", explode_rules_expr)
            .groupBy("user_id", "place")
            .agg(
                F.max(confidence("support", "row_count")).alias("confidence"),
                F.count("*").alias("rule_count"),
                F.expr("bool_or(support = 0) AS is_held"),
            )
            .where("NOT is_held")
        )
        order = [round_ratio(F.col("confidence")).desc(), "place"]
        return top_n_per_group(candidates, ["user_id"], order, limit)

    user_itemsets = mining_result.holders([size - 1 for size in mining_result.sizes])
    user_itemsets = lookup_join(
        user_itemsets, consequent_lists, "codes", loads=consequent_lists
    )
    is_hot = mining_result.baskets.is_hot_user()
    top_items = expand_by_key(
        user_itemsets, ["user_id"], is_hot, select_top_items, metrics["firings"] or 0
    )
    top_items = with_item_ids(top_items, item_index)
    return top_items.select("user_id", "rank", "item_id", "confidence", "rule_count")


def evaluate_rules_on_holdout(
    baskets: Interactions, cutoff_seconds: int, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Mine rules on users first seen before the cutoff and evaluate them on later users.

    Users without a valid ``ts`` are excluded. An itemset that is frequent in the early cohort is
    also frequent overall, so one mining run finds the supporting users in both cohorts.
    """
    first_seen = F.min(parse_unix_seconds(F.col("ts")))
    cohorts = baskets.rows.groupBy("user_id").agg(
        (first_seen < cutoff_seconds).alias("is_early")
    )
    cohorts, metrics = materialize_with_metrics(
        cohorts.dropna(), early=F.count_if("is_early")
    )

    def count_by_cohort(user_itemsets: DataFrame) -> DataFrame:
        return user_itemsets.groupBy("codes").agg(
            F.expr("count_if(is_early) AS support"),
            F.expr("count_if(NOT is_early) AS late"),
        )

    mining_result = mine_itemsets(baskets, min_support)
    user_itemsets = lookup_join(
        mining_result.holders(mining_result.levels),
        cohorts,
        "user_id",
        loads=baskets.user_loads,
    )
    user_itemsets = user_itemsets.selectExpr(
        "codes", "codes[0] AS first_code", "is_early"
    )
    # A typical itemset has few rows per partition, so partial aggregation would only waste memory.
    is_hot = baskets.all_hot("first_code")
    row_count = mining_result.holder_count(mining_result.levels)
    counts = expand_by_key(user_itemsets, ["codes"], is_hot, count_by_cohort, row_count)
    itemsets = store(
        mining_result.with_items(counts.where(f"support >= {min_support}"))
    )

    rules = filter_rules(score_rules(itemsets, metrics["early"], mining_result.sizes))
    rules = rules.withColumn(
        "items", F.expr("sort_array(array_append(antecedent, consequent))")
    )
    for join_key, alias in [("antecedent", "late_matches"), ("items", "late_support")]:
        holdout_counts = itemsets.selectExpr(f"items AS {join_key}", f"late AS {alias}")
        rules = lookup_join(
            rules, holdout_counts, join_key, loads=_loads(itemsets, join_key)
        )
    return rules.select(
        "antecedent",
        "consequent",
        F.col("support").alias("early_support"),
        F.col("confidence").alias("early_confidence"),
        "late_matches",
        "late_support",
        confidence("late_support", "late_matches").alias("late_confidence"),
    )


def count_pair_rating_order(
    baskets: Interactions, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count the users who rated ``item_a`` or ``item_b`` first for each frequent pair.

    Rules capture co-occurrence, while rating order suggests what to recommend next. Uses the
    earliest valid ``ts`` per user and item. ``mean_gap_days`` is negative if ``item_b`` is rated
    earlier on average.
    """
    baskets.require_id_order("ordering pairs")
    first_rated_at = F.min(parse_unix_seconds(F.col("ts"))).alias("rated")
    rating_times = store(
        baskets.rows.groupBy("user_id", "item_code", "item_id").agg(first_rated_at)
    )
    user_pairs = mine_itemsets(baskets, min_support, max_size=2).holders()
    user_pairs = user_pairs.selectExpr("user_id", "codes[0] AS a", "codes[1] AS b")
    for side in ("a", "b"):
        side_times = rating_times.toDF("user_id", side, f"item_{side}", f"rated_{side}")
        user_pairs = user_pairs.join(side_times, ["user_id", side])
    return user_pairs.groupBy("item_a", "item_b").agg(
        F.expr("count(*) AS support"),
        F.expr("count_if(rated_a < rated_b) AS a_first"),
        F.expr("count_if(rated_b < rated_a) AS b_first"),
        F.expr(f"avg(rated_b - rated_a) / {DAY_SECONDS} AS mean_gap_days"),
    )
