"""Rating prediction and item recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import recommender as jobs
from gleanery.operators import evaluation, factors, recommend, similarity
from gleanery.operators.rating_matrix import (
    RatingMatrix,
    hold_out_latest,
    build_rating_matrix,
    to_utility_coordinates,
)
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import read_table

TARGET_COUNT = 20


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return build_rating_matrix(_load_ratings(spark, data_dir))


def item_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each item's rating vector and return its mean and mean-centered L2 norm."""
    return jobs.export_item_vectors(
        _load_ratings(spark, data_dir), scratch_path(spark, "vectors")
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix with each item vector mean-centered and L2-normalized."""
    return _load_rating_matrix(spark, data_dir).centered.selectExpr(
        "item_id",
        "user_id",
        "rating",
        "round(centered, 12) centered",
        "round(scaled, 12) scaled",
    )


def utility_matrix_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings as a sparse item-by-user matrix with contiguous row and column indices."""
    return to_utility_coordinates(_load_rating_matrix(spark, data_dir))


def target_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every item's similarity to the most-rated item."""
    matrix = _load_rating_matrix(spark, data_dir)
    return similarity.compute_item_similarity(
        matrix, matrix.most_rated(), every_item=True
    )


def unrated_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 20 most-rated items, find the users who have not rated it."""
    matrix = _load_rating_matrix(spark, data_dir)
    return recommend.find_non_raters(matrix, matrix.most_rated(TARGET_COUNT))


def prediction_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors used to predict each user's rating of the most-rated item."""
    matrix = _load_rating_matrix(spark, data_dir)
    return recommend.find_rated_neighbors(matrix, matrix.most_rated()).drop("target_id")


def multi_target_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings of the 20 most-rated items for users who have not rated them."""
    matrix = _load_rating_matrix(spark, data_dir)
    return recommend.predict_ratings(matrix, matrix.most_rated(TARGET_COUNT))


def item_neighbor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the item-to-item model: the 50 nearest neighbors of each item."""
    return jobs.build_neighbors(
        _load_ratings(spark, data_dir), scratch_path(spark, "neighbors")
    )


def item_neighbors_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the item-to-item model with delivered ratings, reporting each neighbor's previous rank."""
    lines = read_table(spark, data_dir, "rating_lines")
    return jobs.refresh_neighbors(
        _load_ratings(spark, data_dir), lines, scratch_path(spark, "model")
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a similarity of at least 0.5."""
    return similarity.find_similar_item_pairs(_load_rating_matrix(spark, data_dir))


def user_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated items per active user using the item-to-item model."""
    matrix = _load_rating_matrix(spark, data_dir)
    return recommend.recommend_top_items(
        matrix, similarity.build_neighbor_table(matrix)
    )


def recommender_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the neighbor model's error with two baselines, holding out each user's latest rating."""
    return evaluation.compute_holdout_error(
        *hold_out_latest(_load_ratings(spark, data_dir))
    )


def recommender_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate@10, holding out each user's most recently rated item."""
    return evaluation.compute_hit_rates(
        *hold_out_latest(_load_ratings(spark, data_dir))
    )


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a latent factor model, then predict each user's held-out latest rating."""
    training, held_out = hold_out_latest(_load_ratings(spark, data_dir))
    model = factors.fit_factors(training)
    jobs.save_factors(model, scratch_path(spark, "factors"))
    return model.predict(held_out.select("user_id", "item_id", "rating"))


def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated items per active user using a latent factor model."""
    matrix = _load_rating_matrix(spark, data_dir)
    rated_pairs = matrix.cells.select("user_id", "item_id")
    return factors.recommend_by_factors(factors.fit_factors(matrix), rated_pairs)
