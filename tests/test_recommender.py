"""Test similarities and predictions against dense reference calculations and hand-computed cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.operators import partners
from gleanery.operators import rating_matrix as matrices
from gleanery.operators.pruning import Thresholds
from gleanery.operators.recommend import Neighborhood, complete_ratings, predict_ratings
from gleanery.operators.similarity import (
    compute_item_similarity,
    build_neighbor_table,
    compute_pair_similarity,
    find_similar_item_pairs,
)
from tests.support import assert_rows_equal

SMALL_RATINGS = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "A": {"u1": 5, "u2": 3, "u3": 1, "u4": 3},
    "B": {"u1": 4, "u3": 2, "u4": 5, "u6": 1},
    "C": {"u1": 1, "u3": 5, "u4": 2, "u5": 4},
    "D": {"u1": 3, "u5": 3},
}
B_T_SIMILARITY = 1 / math.sqrt(5)


def matrix_of(
    spark, ratings_by_item: dict[str, dict[str, float]]
) -> matrices.RatingMatrix:
    rows = [
        (user, item, float(x))
        for item, item_ratings in ratings_by_item.items()
        for user, x in item_ratings.items()
    ]
    ratings = spark.createDataFrame(
        rows, "user_id string, item_id string, rating double"
    )
    return matrices.build_rating_matrix(
        ratings.coalesce(2).checkpoint(), Thresholds(1, 1)
    )


def make_skewed_ratings(with_collector: bool = True) -> dict[str, dict[str, float]]:
    """Generate random ratings with a hot item, duplicate item vectors and, optionally, a user who rated every item."""
    rng = random.Random(6)
    items = [f"i{n:02d}" for n in range(40)]
    baskets = {f"u{n}": [items[0], *rng.sample(items, n % 8 + 1)] for n in range(30)}
    ratings_by_item = defaultdict(dict)
    for user, basket in (
        baskets | ({"collector": items} if with_collector else {})
    ).items():
        for item in basket:
            ratings_by_item[item][user] = rng.randint(1, 5)
    return ratings_by_item | {
        f"{item} twin": ratings_by_item[item] for item in items[1:5]
    }


def dense_similarities(ratings_by_item) -> dict[tuple[str, str], float]:
    users = sorted(
        {user for item_ratings in ratings_by_item.values() for user in item_ratings}
    )
    vectors = {}
    for item, item_ratings in ratings_by_item.items():
        mean = np.mean(list(item_ratings.values()))
        centered = np.array([item_ratings.get(user, mean) - mean for user in users])
        vectors[item] = centered / (np.linalg.norm(centered) or 1)
    return {
        (a, b): round(float(vectors[a] @ vectors[b]), 12)
        for a in vectors
        for b in vectors
    }


@pytest.fixture(scope="module")
def small(spark):
    return matrix_of(spark, SMALL_RATINGS)


def test_norms_include_all_raters_not_only_co_raters(small):
    actual = compute_item_similarity(small, ["T"]).select("item_id", "similarity")
    assert_rows_equal(
        actual,
        {
            "T": 1.0,
            "A": 1.0,
            "B": B_T_SIMILARITY,
            "C": -2 * B_T_SIMILARITY,
            "D": 0.0,
        }.items(),
    )


def test_every_user_gets_a_known_or_predicted_rating(small):
    predicted = {
        "u4": (3 + 5 * B_T_SIMILARITY) / (1 + B_T_SIMILARITY),
        "u5": 0.0,
        "u6": 1.0,
    }
    expected = [("T", user, rating, True) for user, rating in predicted.items()]
    expected += [
        ("T", user, float(rating), False) for user, rating in SMALL_RATINGS["T"].items()
    ]
    assert_rows_equal(complete_ratings(small, ["T", "absent"]), expected)


@pytest.mark.parametrize(("most_similar", "rating"), [(True, 3.0), (False, 5.0)])
def test_prediction_uses_configured_neighborhood(small, most_similar, rating):
    actual = predict_ratings(small, ["T"], Neighborhood(1, most_similar)).where(
        "user_id = 'u4'"
    )
    assert_rows_equal(actual, [("T", "u4", rating, 1)])


def test_neighbor_table_excludes_item_with_overflowing_ratings(spark):
    ratings_by_item = {
        "T": SMALL_RATINGS["T"],
        "A": SMALL_RATINGS["A"],
        "wild": {"u1": 1e300, "u2": 1, "u3": 1e299},
    }
    actual = build_neighbor_table(matrix_of(spark, ratings_by_item)).select(
        "item_id", "neighbor_id", "similarity"
    )
    assert_rows_equal(actual, [("A", "T", 1.0), ("T", "A", 1.0)])


@pytest.mark.parametrize("unpaired", [1, 3, 63])
def test_neighbors_are_exact_with_three_dominant_users(
    spark, at_scale, monkeypatch, unpaired
):
    monkeypatch.setattr(partners, "MAX_UNPAIRED_USERS", unpaired)
    ratings_by_item = make_skewed_ratings()
    rng = random.Random(7)
    for user, count in [("rival", 35), ("third", 30)]:
        for item in rng.sample([*ratings_by_item, *map(str, range(15))], count):
            ratings_by_item.setdefault(item, {})[user] = rng.randint(1, 5)
    similarities = dense_similarities(ratings_by_item)
    expected = []
    for item, item_ratings in ratings_by_item.items():
        ranked = sorted(
            (-similarities[item, neighbor], neighbor)
            for neighbor in ratings_by_item
            if neighbor != item
        )
        for rank, (neg_similarity, neighbor) in enumerate(ranked[:4], start=1):
            if neg_similarity < 0:
                expected.append(
                    (
                        item,
                        rank,
                        neighbor,
                        -neg_similarity,
                        len(item_ratings.keys() & ratings_by_item[neighbor]),
                    )
                )
    matrix = matrix_of(spark, ratings_by_item)
    assert set(matrix.source.dominant_users(3)) == {"collector", "rival", "third"}
    assert_rows_equal(build_neighbor_table(matrix, neighbors=4), expected)


@pytest.mark.parametrize("with_collector", [False, True])
def test_finds_all_pairs_meeting_similarity_threshold(spark, skewed, with_collector):
    ratings_by_item = make_skewed_ratings(with_collector)
    similarities = dense_similarities(ratings_by_item)
    expected = [(a, b, x) for (a, b), x in similarities.items() if a < b and x >= 0.5]
    assert len(expected) > 10
    assert_rows_equal(
        find_similar_item_pairs(matrix_of(spark, ratings_by_item), heavy_user_rows=7),
        expected,
    )


def test_pair_similarity_includes_user_who_rated_every_item(spark, skewed):
    ratings_by_item = make_skewed_ratings()
    matrix = matrix_of(spark, ratings_by_item)
    item_codes = dict(matrix.items.select("item_id", "item_code").collect())
    item_pairs = [("i00", "i01"), ("i03", "i30"), ("i17", "i18")]
    pairs_df = spark.createDataFrame(
        [(item_codes[a], item_codes[b]) for a, b in item_pairs], "left long, right long"
    )
    similarities = dense_similarities(ratings_by_item)
    expected = [
        (item_codes[a], item_codes[b], similarities[a, b]) for a, b in item_pairs
    ]
    assert_rows_equal(compute_pair_similarity(matrix, pairs_df), expected)


def test_segmented_item_vectors_contain_all_ratings(small, monkeypatch):
    monkeypatch.setattr(matrices, "SEGMENT_RATERS", 2)
    vectors = matrices.build_item_vectors(small)
    assert vectors.count() > len(SMALL_RATINGS)
    expected = small.cells.select("item_id", "user_id", "rating")
    assert_rows_equal(vectors.select("item_id", F.explode("ratings")), expected)
