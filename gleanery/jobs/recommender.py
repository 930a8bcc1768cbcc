"""Jobs for predicting ratings, exporting item vectors and persisting recommender models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import formats
from gleanery.jobs.deliveries import RefreshedTable
from gleanery.operators.factors import FactorModel
from gleanery.operators.pruning import RECOMMENDER_THRESHOLDS, Thresholds
from gleanery.operators.rating_matrix import build_item_vectors, build_rating_matrix
from gleanery.operators.recommend import MOST_SIMILAR, Neighborhood, complete_ratings
from gleanery.operators.similarity import build_neighbor_table
from gleanery.sources import filesystem
from gleanery.sources.ratings import read_ratings
from gleanery.sources.scratch import store
from gleanery.sources.sinks import publishing, write_lines, write_table


def write_predictions(ratings: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one line per observed or predicted rating, predictions first if ``single_file``."""
    sort_cols = [F.desc("is_predicted"), "user_id"] if single_file else []
    write_lines(ratings, formats.format_prediction(), path, sort_cols, single_file)


def predict_item(
    spark: SparkSession,
    input_path: str,
    target: str | None,
    output_path: str,
    neighborhood: Neighborhood = MOST_SIMILAR,
    thresholds: Thresholds = RECOMMENDER_THRESHOLDS,
    single_file: bool = False,
    **csv_options: str,
) -> DataFrame:
    """Write and return each active user's observed or predicted rating for a target item.

    Args:
        target: the item ID, or None for the most rated item. A pruned item yields no rows.
        single_file: write the ratings as one file; suitable for a small number of users.
    """
    ratings = store(read_ratings(spark, input_path, **csv_options).drop("ts"))
    matrix = build_rating_matrix(ratings, thresholds)
    targets = matrix.most_rated() if target is None else [target]
    completed_ratings = store(complete_ratings(matrix, targets, neighborhood))
    write_predictions(completed_ratings, output_path, single_file)
    return completed_ratings


def export_item_vectors(ratings: DataFrame, output_path: str) -> DataFrame:
    """Write every item's user-to-rating vector; return its ``raters``, mean and ``norm``."""
    matrix = build_rating_matrix(ratings)
    write_table(build_item_vectors(matrix), output_path)
    return matrix.items.select(
        "item_id", "raters", "mean_rating", F.round("norm", 9).alias("norm")
    )


def build_neighbors(ratings: DataFrame, output_path: str) -> DataFrame:
    """Build, write and return the item-to-item model."""
    return write_table(build_neighbor_table(build_rating_matrix(ratings)), output_path)


def neighbor_model(spark: SparkSession, path: str) -> RefreshedTable:
    """Return the refreshable item-to-item model at ``path``."""
    return RefreshedTable(
        spark, path, lambda ratings: build_neighbor_table(build_rating_matrix(ratings))
    )


def refresh_neighbors(ratings: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Ingest new rating lines and return the refreshed model with each row's ``rank_before``."""
    previous, current = neighbor_model(ratings.sparkSession, path).refresh(
        ratings, lines
    )
    previous_ranks = previous.selectExpr(
        "item_id", "neighbor_id", "rank AS rank_before"
    )
    ranked = current.join(previous_ranks, ["item_id", "neighbor_id"], "left")
    return ranked.select("item_id", "rank", "neighbor_id", "similarity", "rank_before")


def save_factors(model: FactorModel, path: str) -> None:
    """Save a factor model as ``users``, ``items`` and ``mean`` tables under ``path``."""
    spark = model.users.sparkSession
    mean = spark.range(1, numPartitions=1).select(F.lit(model.mean).alias("mean"))
    with publishing(spark, path) as staging_dir:
        for name, table in {
            "users": model.users,
            "items": model.items,
            "mean": mean,
        }.items():
            table.write.parquet(filesystem.join(staging_dir, name))


def load_factors(spark: SparkSession, path: str) -> FactorModel:
    """Load a factor model saved by ``save_factors``."""
    model_dir = filesystem.escape_glob(path)
    mean, users, items = (
        spark.read.parquet(filesystem.join(model_dir, name))
        for name in ("mean", "users", "items")
    )
    return FactorModel(mean.first()["mean"], users, items)
