"""Queries that prepare and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs.deliveries import CurrentRatings
from gleanery.operators import deliveries, profiling, pruning
from gleanery.operators.balance import union_all
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import read_table

ACTIVITY_PERMILLES = (250, 500, 750, 900, 990, 999)


def pruned_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter rare items and inactive users out of the ratings to build the base table for mining."""
    return pruning.prune_interactions(read_table(spark, data_dir, "ratings").drop("ts"))


def pruning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and items at each pruning stage, for basket mining and the recommender."""
    ratings = read_table(spark, data_dir, "ratings")
    profiles = {
        "baskets": (ratings, pruning.BASKET_THRESHOLDS),
        "recommender": (
            pruning.filter_finite_ratings(ratings),
            pruning.RECOMMENDER_THRESHOLDS,
        ),
    }
    return union_all(
        [
            pruning.summarize_pruning_stages(df, thresholds).select(
                F.lit(name).alias("profile"), "*"
            )
            for name, (df, thresholds) in profiles.items()
        ]
    )


def interaction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core of the user-item interactions by pruning until convergence."""
    return pruning.compute_k_core(read_table(spark, data_dir, "ratings"))


def estimated_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's row count with its estimated distinct raters to measure duplication."""
    return profiling.estimate_distinct_raters(read_table(spark, data_dir, "ratings"))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the row counts per user and per item."""
    return profiling.compute_activity_quantiles(
        read_table(spark, data_dir, "ratings"), ACTIVITY_PERMILLES
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per delivered file: errors by type, undated lines, revisions and resends."""
    lines = read_table(spark, data_dir, "rating_lines")
    return deliveries.summarize_file_quality(
        lines, read_table(spark, data_dir, "ratings")
    )


def merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings and return the latest rating for each user-item pair."""
    current_ratings = CurrentRatings(spark, scratch_path(spark, "current-ratings"))
    current_ratings.merge_ratings(read_table(spark, data_dir, "ratings"))
    current_ratings.merge_delivery(read_table(spark, data_dir, "rating_lines"))
    return current_ratings.table()
