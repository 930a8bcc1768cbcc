"""Test reports against hand-computed results on small inputs. All inputs are synthetic."""

import math
from datetime import UTC, datetime

import pytest

from gleanery.operators import deliveries, evaluation, moods, recommend, rules, tagging
from gleanery.operators.lexicons import build_lexicon
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import Thresholds, prune
from gleanery.operators.rating_matrix import hold_out_latest, build_rating_matrix
from gleanery.operators.similarity import build_neighbor_table
from gleanery.sources.scratch import store
from gleanery.sources.tables import SCHEMAS
from tests.support import assert_rows_equal

KEEP_ALL = Thresholds(item_rows=1, user_rows=1)


def table(spark, table_name: str, rows: list[tuple]):
    return store(spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1))


def build_baskets(spark, times_by_user: dict[str, dict[str, object]]):
    rows = [
        (user, item, 5.0, str(ts))
        for user, item_times in times_by_user.items()
        for item, ts in item_times.items()
    ]
    return prune(table(spark, "ratings", rows), KEEP_ALL, in_id_order=True)


def test_parses_all_four_lexicon_formats(spark):
    lexicon_lines = {
        "emotion": [
            "a\tjoy\t1",
            "a\ttrust\t1",
            "a\tfear\t0",
            "b\tanger\t1",
            "c1\tjoy\t0",
            "a\t1",
        ],
        "hashtag": [
            "joy\t#a\t0.5",
            "sadness\ta\t2",
            "joy\ta\t0.25",
            "fear\tb\t-1",
            "joy\tb\tn/a",
        ],
        "polarity": ["#a\t-1", "a\t+0.5\textra", "#\t1", "term\tscore"],
        "affect": [
            "term,x,y,weight",
            "overweight,1,2,-2.5e-1",
            "b,,,3",
            "b,,,4",
            "b,5",
        ],
    }
    rows = [
        (name, *line)
        for name, lines in lexicon_lines.items()
        for line in enumerate(lines, start=1)
    ]
    expected = [
        ("a", 2.0, -1.75, 0.5, None),
        ("#a", None, 0.5, None, None),
        ("b", -1.0, -1.0, None, 4.0),
        ("overweight", None, None, None, -0.25),
    ]
    assert_rows_equal(build_lexicon(table(spark, "lexicon_lines", rows)), expected)


def test_detects_sentiment_shift_for_reversal_but_not_single_post(spark):
    votes_by_topic = {
        "flip": ([1] * 500, [-1] * 500),
        "lone": ([1] * 499 + [0], [0]),
        "calm": ([1], [1]),
    }
    rows = [
        (topic, datetime(2025, 3, 1, hour, tzinfo=UTC), vote)
        for topic, hourly_votes in votes_by_topic.items()
        for hour, votes in enumerate(hourly_votes)
        for vote in votes
    ]
    posts = spark.createDataFrame(rows, "topic string, hour_start timestamp, vote int")
    actual = moods.detect_sentiment_shifts(
        moods.aggregate_votes(posts, "topic", "hour_start")
    )
    expected = [
        ("flip", 1.0, -2 / math.sqrt(1.002 * 0.004), True),
        ("lone", 0.998, -0.998 / math.sqrt((499 * 2 / 501**2 + 1) * 1.002), False),
        ("calm", 1.0, 0.0, False),
    ]
    assert_rows_equal(
        actual.select("topic", "usual_vote", "z_score", "is_shift"), expected
    )


def test_file_quality_distinguishes_updates_from_duplicates(spark, skewed):
    existing_ratings = table(
        spark, "ratings", [("u", "a", 2.0, "1"), ("u", "a", 4.0, "2")]
    )
    files = {
        "1.csv": [
            "u,a,4,3",
            "u,a,4,3",
            "u,b,1,3",
            "u,b",
            ",b,1,3",
            "u,b,x,3",
            "u,a,3,soon",
        ],
        "2.csv": ["u,b,5,4", "u,a,3,4"],
        "3.csv": ["", " "],
    }
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    expected = [
        ("1.csv", 7, 1, 1, 1, 4, 1, 1, 2),
        ("2.csv", 2, 0, 0, 0, 2, 0, 1, 1),
        ("3.csv", 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        deliveries.summarize_file_quality(
            table(spark, "rating_lines", rows), existing_ratings
        ),
        expected,
    )


def test_productive_rules_exclude_redundant_rules(spark):
    transactions = ["abc", "abc", "ac", "bd", "bd"]
    baskets = build_baskets(
        spark,
        {f"u{n}": dict.fromkeys(items, 1) for n, items in enumerate(transactions)},
    )
    actual = rules.find_productive_rules(mine_itemsets(baskets, min_support=2)).where(
        "consequent = 'c'"
    )
    assert_rows_equal(actual, [(("a",), "c", 3, 1.0, 0.4, 0.4, 5 / 3)])


def test_counts_rating_order_of_item_pairs(spark):
    day_seconds = 86_400
    timestamp_pairs = [
        (0, 3 * day_seconds),
        (0, 2 * day_seconds),
        (day_seconds, 0),
        (5, 5),
        (1, "unknown"),
    ]
    baskets = build_baskets(
        spark,
        {f"u{n}": dict(zip("ab", pair)) for n, pair in enumerate(timestamp_pairs)},
    )
    assert_rows_equal(
        rules.count_pair_rating_order(baskets, min_support=2),
        [("a", "b", 5, 2, 1, 1.0)],
    )


def test_rules_are_evaluated_on_temporal_user_holdout(spark):
    train_baskets = ["ab", "ab", "a", "c"]
    holdout_baskets = ["ab", "a", "a", "c"]
    times_by_user = {
        f"e{n}": dict.fromkeys(items, 1) for n, items in enumerate(train_baskets)
    }
    times_by_user |= {
        f"l{n}": dict.fromkeys(items, 100) for n, items in enumerate(holdout_baskets)
    }
    baskets = build_baskets(
        spark, times_by_user | {"undated": dict.fromkeys("ab", "?")}
    )
    expected = [(("a",), "b", 2, 2 / 3, 3, 1, 1 / 3), (("b",), "a", 2, 1.0, 1, 1, 1.0)]
    assert_rows_equal(
        rules.evaluate_rules_on_holdout(baskets, 100, min_support=2), expected
    )


@pytest.fixture(scope="module")
def split(spark):
    """Return a train/holdout split that holds out each user's rating at timestamp 9.

    Items A and B are perfectly correlated, and C is negatively correlated with both.
    """
    ratings_by_user = {
        "u": [("A", 5, 1), ("B", 4, 1), ("C", 1, 1), ("new", 3, 9)],
        "v": [("A", 1, 1), ("B", 2, 1), ("C", 5, 1), ("new", 3, 9)],
        "w": [("A", 3, 1), ("B", 5, 9)],
        "x": [("C", 3, 1), ("B", 2, 9)],
    }
    rows = [
        (user, item, float(x), str(ts))
        for user, ratings in ratings_by_user.items()
        for item, x, ts in ratings
    ]
    return hold_out_latest(table(spark, "ratings", rows), KEEP_ALL)


def test_holdout_error_metrics(split):
    expected = [
        ("neighbors", 4, 1, 2.0, 2.0),
        ("item_mean", 4, 2, math.sqrt(2.5), 1.5),
        ("global_mean", 4, 4, math.sqrt(1.25), 0.75),
    ]
    assert_rows_equal(evaluation.compute_holdout_error(*split), expected)


def test_recommendation_hit_rates(split):
    expected = [("neighbors", 4, 1, 0.25, 0.25), ("best_sellers", 4, 2, 0.5, 0.25)]
    assert_rows_equal(evaluation.compute_hit_rates(*split), expected)


def test_only_unrated_neighbors_are_recommended(split):
    train_matrix, _ = split
    actual = recommend.recommend_top_items(
        train_matrix, build_neighbor_table(train_matrix)
    )
    assert_rows_equal(actual, [("w", 1, "B", 3.0, 1.0)])
    assert_rows_equal(
        recommend.find_non_raters(train_matrix, ["A", "B"]),
        [("A", "x"), ("B", "w"), ("B", "x")],
    )


def test_prediction_uses_50_most_or_51_least_similar_neighbors(spark):
    # The user gives item n a rating of n, and its similarity to the target decreases as n increases.
    rows = [("p", "T", 1.0, "1"), ("q", "T", -1.0, "1")]
    for n in range(60):
        rating_offsets = {"p": 1, "q": -1, "r": n, "s": -n, "user": 0}
        rows += [
            (user, f"i{n}", float(n + offset), "1")
            for user, offset in rating_offsets.items()
        ]
    matrix = build_rating_matrix(table(spark, "ratings", rows), KEEP_ALL)
    items_by_neighborhood = {
        recommend.MOST_SIMILAR: range(50),
        recommend.LEAST_SIMILAR: range(9, 60),
    }
    for neighborhood, items in items_by_neighborhood.items():
        weights = [1 / math.hypot(1, n) for n in items]
        expected = (
            "T",
            "user",
            math.sumprod(weights, items) / sum(weights),
            len(items),
        )
        actual = recommend.predict_ratings(matrix, ["T"], neighborhood)
        assert_rows_equal(actual.where("user_id = 'user'"), [expected])


def test_rule_tagger_precision_and_recall(spark):
    tagger = tagging.RuleTagger(
        table(spark, "tag_rules", [("the", "DT"), ("*s", "NNS")])
    )
    tokens = [
        ("The", "DT"),
        ("cats", "NNS"),
        ("runs", "VBZ"),
        ("dog", None),
        (None, "NN"),
    ]
    retagged = tagging.retag_sentences(
        table(spark, "tagged_sentences", [(1, tokens)]), tagger
    )
    expected = [
        ("DT", 1, 1, 1, 1.0, 1.0),
        ("NNS", 1, 2, 1, 0.5, 1.0),
        ("VBZ", 1, 0, 0, None, 0.0),
    ]
    assert_rows_equal(tagging.compute_tag_metrics(retagged), expected)
