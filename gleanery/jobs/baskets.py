"""Jobs for mining association rules from rating files and refreshing frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import formats
from gleanery.jobs.deliveries import RefreshedTable
from gleanery.operators.balance import union_all
from gleanery.operators.itemsets import find_frequent_itemsets
from gleanery.operators.mining import MAX_SIZE, MIN_SUPPORT, mine_itemsets
from gleanery.operators.pruning import BASKET_THRESHOLDS, Thresholds, prune
from gleanery.operators.rules import (
    MIN_CONFIDENCE,
    MIN_INTEREST,
    filter_rules,
    score_rules,
)
from gleanery.sources.ratings import read_ratings
from gleanery.sources.scratch import store
from gleanery.sources.sinks import write_lines


def write_rule_report(
    itemsets: DataFrame,
    rules: DataFrame,
    path: str,
    max_size: int = MAX_SIZE,
    single_file: bool = False,
) -> None:
    """Write the frequent itemset count for each size, followed by the rules sorted by itemset."""
    items = F.sort_array(F.array_append("antecedent", F.col("consequent"))).alias(
        "items"
    )
    all_sizes = rules.sparkSession.range(2, max_size + 1, numPartitions=1).selectExpr(
        "int(id) k"
    )
    totals = union_all([itemsets.where("k > 1").select("k", "support"), all_sizes])
    totals = totals.groupBy("k").agg(F.count("support").alias("frequent"))
    report = union_all(
        [
            totals.select("k", formats.format_itemset_total().alias("line")),
            rules.select(items, "consequent", formats.format_rule().alias("line")),
        ]
    )
    # The totals rows have null items, so they sort first.
    write_lines(report, F.col("line"), path, ["items", "consequent", "k"], single_file)


def mine_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    count_repeats: bool = False,
    thresholds: Thresholds = BASKET_THRESHOLDS,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_interest: float = MIN_INTEREST,
    single_file: bool = False,
    **csv_options: str,
) -> DataFrame:
    """Mine, write and return association rules with three-item antecedents from user baskets.

    Args:
        count_repeats: let duplicate rows multiply support instead of counting each basket once.
        single_file: write the report as one file; suitable for small reports.
    """
    ratings = store(
        read_ratings(spark, input_path, **csv_options).select("user_id", "item_id")
    )
    baskets = prune(ratings, thresholds, in_id_order=count_repeats)
    itemsets = mine_itemsets(
        baskets, min_support, count_repeats=count_repeats
    ).with_singles()
    rules = score_rules(itemsets, baskets.user_count)
    rules = store(filter_rules(rules, min_confidence, min_interest))
    write_rule_report(itemsets, rules, output_path, single_file=single_file)
    return rules


def itemset_table(spark: SparkSession, path: str) -> RefreshedTable:
    """Return the refreshable table of frequent itemsets at ``path``."""

    def build_itemsets(ratings: DataFrame) -> DataFrame:
        # Select only the required columns, since pruning materializes and shuffles all it receives.
        return find_frequent_itemsets(prune(ratings.select("user_id", "item_id")))

    return RefreshedTable(spark, path, build_itemsets)


def refresh_itemsets(ratings: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Ingest new rating lines and return the itemsets added or updated in the latest snapshot."""
    previous, current = itemset_table(ratings.sparkSession, path).refresh(
        ratings, lines
    )
    return (
        current.withColumnRenamed("support", "support_after")
        .join(
            previous.selectExpr("items", "support AS support_before"), "items", "left"
        )
        .where("support_before IS DISTINCT FROM support_after")
        .select("items", "k", "support_before", "support_after")
    )
