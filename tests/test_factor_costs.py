"""Tests that a factorization iteration shuffles ratings and factors, not partial normal equations."""

from gleanery.operators.factors import FactorSettings, fit_factors
from gleanery.operators.pruning import Thresholds
from gleanery.operators.rating_matrix import build_rating_matrix
from gleanery.sources.scratch import store
from tests.costs import measured
from tests.support import settings

RATING_COUNT = 20_000


def test_iteration_shuffles_less_than_two_vectors_per_rating(spark):
    ratings_df = spark.range(RATING_COUNT).selectExpr(
        "string(id % 1500) AS user_id",
        "string(pmod(hash(id), 1500)) AS item_id",
        "double(pmod(xxhash64(id), 5) + 1) AS rating",
    )
    matrix = build_rating_matrix(store(ratings_df), Thresholds(1, 1))
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def measure_shuffle_bytes(iterations: int) -> int:
        with settings(spark, large_input_conf), measured(spark) as costs:
            fit_factors(matrix, FactorSettings(iterations=iterations))
        return costs.shuffled_bytes

    vector_bytes = 8 * (FactorSettings.rank + 2)
    assert (
        0
        < measure_shuffle_bytes(2) - measure_shuffle_bytes(1)
        < 2 * RATING_COUNT * vector_bytes
    )


def test_iteration_does_not_reshuffle_ratings(spark):
    ratings_df = spark.range(RATING_COUNT).selectExpr(
        "string(id % 200) AS user_id",
        "string(id DIV 200) AS item_id",
        "double(pmod(xxhash64(id), 5) + 1) AS rating",
    )
    matrix = build_rating_matrix(store(ratings_df), Thresholds(1, 1))

    def measure_shuffle_bytes(iterations: int) -> int:
        with measured(spark) as costs:
            fit_factors(matrix, FactorSettings(iterations=iterations))
        return costs.shuffled_bytes

    residual_bytes = 8 * RATING_COUNT
    assert 0 < measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < residual_bytes
