"""Market basket analysis queries that treat each user's rated items as a basket."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.baskets import refresh_itemsets
from gleanery.operators import graph, itemsets, rules
from gleanery.operators.interactions import Interactions
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.partners import find_cooccurring_items
from gleanery.operators.pruning import prune
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import read_table

SWEPT_SUPPORTS = (10, 15, 20, 40)
SWEPT_CONFIDENCE_PERCENTS = (5, 25, 50, 75, 90)
HOLDOUT_START = datetime(2024, 1, 1, tzinfo=UTC)


def _load_baskets(
    spark: SparkSession, data_dir: str, in_id_order: bool = False
) -> Interactions:
    user_items = read_table(spark, data_dir, "ratings").select("user_id", "item_id")
    return prune(user_items, in_id_order=in_id_order)


def _load_timestamped_baskets(
    spark: SparkSession, data_dir: str, in_id_order: bool = False
) -> Interactions:
    return prune(
        read_table(spark, data_dir, "ratings").drop("rating"), in_id_order=in_id_order
    )


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's basket support and row count after pruning."""
    return itemsets.compute_item_support(_load_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of size 2 to 4 that appear in at least ten baskets."""
    return itemsets.find_frequent_itemsets(_load_baskets(spark, data_dir))


def frequent_itemsets_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, weighting support by the product of a user's per-item row counts."""
    baskets = _load_baskets(spark, data_dir, in_id_order=True)
    return itemsets.find_frequent_itemsets(baskets, count_repeats=True)


def frequent_itemsets_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of size 2 or more, with no size limit."""
    return itemsets.find_frequent_itemsets(
        _load_baskets(spark, data_dir), max_size=None
    )


def previewed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that appear in at least 0.1% of baskets."""
    return itemsets.find_itemsets_by_relative_support(_load_baskets(spark, data_dir))


def itemset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate itemsets of size 3 and 4, including those below the minimum support."""
    return itemsets.find_candidate_itemsets(
        _load_baskets(spark, data_dir, in_id_order=True)
    )


def itemset_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users whose baskets contain each frequent 4-itemset."""
    return itemsets.find_supporting_users(mine_itemsets(_load_baskets(spark, data_dir)))


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets, candidates and frequent itemsets for each itemset size."""
    return itemsets.summarize_mining(mine_itemsets(_load_baskets(spark, data_dir)))


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed frequent itemsets and flag those that are also maximal."""
    return itemsets.find_closed_itemsets(_load_baskets(spark, data_dir))


def also_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten co-occurring items for each item."""
    return find_cooccurring_items(_load_baskets(spark, data_dir, in_id_order=True))


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into connected components of strong mutual associations, such as series."""
    return graph.cluster_items(_load_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate strong association rules with one to three antecedent items."""
    return rules.generate_association_rules(
        mine_itemsets(_load_baskets(spark, data_dir)), sizes=(2, 3, 4)
    )


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strong rules with higher confidence than all of their sub-rules."""
    return rules.find_productive_rules(mine_itemsets(_load_baskets(spark, data_dir)))


def pair_rating_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each item in a frequent pair is rated first."""
    return rules.count_pair_rating_order(
        _load_timestamped_baskets(spark, data_dir, in_id_order=True)
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unrated items per user based on association rules."""
    return rules.recommend_by_rules(mine_itemsets(_load_baskets(spark, data_dir)))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 4-itemsets and their rules for each pair of support and confidence thresholds."""
    baskets = _load_baskets(spark, data_dir)
    return rules.sweep_thresholds(baskets, SWEPT_SUPPORTS, SWEPT_CONFIDENCE_PERCENTS)


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on users first seen before 2024 and evaluate them on later users."""
    return rules.evaluate_rules_on_holdout(
        _load_timestamped_baskets(spark, data_dir), int(HOLDOUT_START.timestamp())
    )


def itemsets_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that are new or gained support after an incremental ratings load."""
    ratings = read_table(spark, data_dir, "ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    return refresh_itemsets(ratings, lines, scratch_path(spark, "itemsets"))
