"""Tests for trained models: holdout accuracy, exact results where possible, and edge cases."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.jobs.recommender import load_factors, save_factors
from gleanery.jobs.sentiment import (
    compile_lexicon,
    learn_word_list,
    load_polarity,
    train_polarity,
)
from gleanery.operators import factors, products
from gleanery.operators.markov_tagger import MarkovTagger, count_tags
from gleanery.operators.rating_matrix import hold_out_latest
from gleanery.operators.tagging import RuleTagger, retag_sentences, tag_lines
from gleanery.plans import recommender, sentiment, sentiment_sql, tagging
from gleanery.plans.inputs import load_stop_words
from gleanery.sources.scratch import store
from gleanery.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, data_folder, collect_rows, run_sql


def rmse(pairs) -> float:
    return math.sqrt(fmean((predicted - actual) ** 2 for predicted, actual in pairs))


def test_factor_model_beats_item_mean_baseline_on_held_out_ratings(spark):
    folder = data_folder("sf0.01")
    training, holdout_df = hold_out_latest(read_table(spark, folder, "ratings"))
    item_means = dict(collect_rows(training.items.select("item_id", "mean_rating")))
    predictions = collect_rows(recommender.factor_predictions(spark, folder))

    assert_rows_equal(
        [row[:3] for row in predictions],
        holdout_df.select("user_id", "item_id", "rating"),
    )
    baseline_rmse = rmse(
        (item_means[item], rating) for _, item, rating, _ in predictions
    )
    assert (
        rmse((predicted, rating) for *_, rating, predicted in predictions)
        <= 0.95 * baseline_rmse
    )


def test_factor_predictions_are_unaffected_by_hot_key_handling(
    spark, odd_folder, request
):
    def fit_and_predict() -> list[tuple]:
        training, holdout_df = hold_out_latest(read_table(spark, odd_folder, "ratings"))
        model = factors.fit_factors(training, factors.FactorSettings(iterations=2))
        return collect_rows(model.predict(holdout_df.select("user_id", "item_id")))

    baseline = fit_and_predict()
    assert len({predicted for *_, predicted in baseline if 1 < predicted < 5}) > 10
    request.getfixturevalue("at_scale")
    assert_rows_equal(fit_and_predict(), baseline)


def test_factor_recommendations_are_unrated_items_sorted_by_score(spark, odd_folder):
    rated = {
        row[:2] for row in collect_rows(recommender.centered_ratings(spark, odd_folder))
    }
    scores_by_user = defaultdict(list)
    recommendations = collect_rows(
        recommender.factor_recommendations(spark, odd_folder)
    )
    for user, _, item, score in sorted(recommendations):
        assert (item, user) not in rated
        scores_by_user[user].append(score)
    item_count = len({item for item, _ in rated})
    for user, rated_count in Counter(user for _, user in rated).items():
        assert len(scores_by_user[user]) == min(10, item_count - rated_count)
        assert scores_by_user[user] == sorted(scores_by_user[user], reverse=True)


def test_saved_model_top_k_is_exact_with_block_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(products, "SLAB_ENTRIES", 4)
    monkeypatch.setattr(products, "LANE_QUERIES", 8)
    rng = np.random.default_rng(8)

    def make_random_factors(id_col: str, count: int):
        rows = [
            (f"{n:03d}", rng.normal(), rng.normal(size=3).tolist())
            for n in range(count)
        ]
        schema = f"{id_col} string, bias double, factors array<double>"
        return rows, store(spark.createDataFrame(rows, schema))

    (users, users_df), (items, items_df) = make_random_factors(
        "user_id", 20
    ), make_random_factors("item_id", 90)
    rated = [
        (user[0], item[0]) for user in users for item in items if rng.random() < 0.3
    ]
    expected = []
    for user, _, user_factors in users:
        scores = {
            item: bias + np.dot(user_factors, item_factors)
            for item, bias, item_factors in items
        }
        unrated = sorted(
            (item for item in scores if (user, item) not in rated), key=scores.get
        )
        expected += [(user, rank, unrated[-rank]) for rank in range(1, 4)]

    save_factors(factors.FactorModel(3.0, users_df, items_df), str(tmp_path / "model"))
    model = load_factors(spark, str(tmp_path / "model"))
    rated = store(spark.createDataFrame(rated, "user_id string, item_id string"))
    assert_rows_equal(
        factors.recommend_by_factors(model, rated, limit=3).drop("predicted"), expected
    )
    cold_start_df = spark.createDataFrame(
        [("new", None)], "user_id string, item_id string"
    )
    assert_rows_equal(model.predict(cold_start_df), [("new", None, 3.0)])


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.90), ("sf0.1", 0.94)])
def test_tagger_accuracy_on_held_out_sentences(spark, size, least):
    predictions_df = tagging.held_out_tags(spark, data_folder(size))
    assert (
        predictions_df.agg(F.expr("avg(int(tag = predicted_tag))")).first()[0] >= least
    )


def test_tagger_uses_context_and_suffixes(spark):
    sentences = [
        [("the", "DT"), ("play", "NN")],
        [("we", "PRP"), ("play", "VB"), ("slowly", "RB")],
        [("we", "PRP"), ("play", "VB"), ("games", "NNS")],
    ] * 5 + [None, [], [(None, "XX"), ("play", None)]]
    sentences_df = spark.createDataFrame(
        list(enumerate(sentences)), SCHEMAS["tagged_sentences"]
    )
    lines_df = spark.createDataFrame(
        [("The play",), ("We play oddly",), ("",)], "text string"
    )
    actual_df = tag_lines(lines_df, MarkovTagger(count_tags(sentences_df))).select(
        "tagged"
    )
    assert_rows_equal(
        actual_df, [("The_DT play_NN",), ("We_PRP play_VB oddly_RB",), ("",)]
    )


def test_word_seen_once_keeps_its_tag_in_million_row_model(spark):
    token_expr = (
        "named_struct('word', concat(id, 'quickly'), 'tag', IF(id = 7, 'JJ', 'RB'))"
    )
    counts_df = store(
        count_tags(spark.range(1_000_100).selectExpr(f"array({token_expr}) AS tokens"))
    )
    lines_df = spark.createDataFrame([("7quickly",), ("8quickly",)], "text string")
    actual_df = tag_lines(lines_df, MarkovTagger(counts_df)).select("tagged")
    assert_rows_equal(actual_df, [("7quickly_JJ",), ("8quickly_RB",)])


def test_tagger_handles_300_tags_in_100k_token_sentence(spark):
    token_expr = (
        "named_struct('word', concat('w', at % 300), 'tag', concat('T', at % 300))"
    )
    tokens_expr = f"transform(sequence(1, 100000), at -> {token_expr}) AS tokens"
    sentences_df = store(spark.range(1).selectExpr("id AS sentence_id", tokens_expr))
    predictions_df = retag_sentences(
        sentences_df, MarkovTagger(count_tags(sentences_df))
    )
    assert predictions_df.where("tag = predicted_tag").count() == 100_000


def test_rule_tagger_handles_8000_rules(spark):
    rules = [(f"w{n}", f"T{n}") for n in range(8_000)]
    rules += [("w1", "T1"), ("w2", "A"), ("*9", "SHORT"), ("*x99", "LONG")]
    tagger = RuleTagger(spark.createDataFrame(rules, SCHEMAS["tag_rules"]))
    lines_df = spark.createDataFrame([("W7999 w1 w2 x99 y99 z",)], "text string")
    expected = "W7999_T7999 w1_T1 w2_A x99_LONG y99_SHORT z_NN"
    assert_rows_equal(tag_lines(lines_df, tagger).select("tagged"), [(expected,)])


def test_low_ambiguity_words_get_their_dominant_tag(spark):
    folder = data_folder("sf0.01")
    dominant_tags_sql = """
        SELECT lower(token.word) AS word, token.tag
        FROM (SELECT unnest(tokens) AS token FROM tagged_sentences)
        WHERE token.tag IS NOT NULL GROUP BY 1, 2
        WINDOW alike AS (PARTITION BY word)
        QUALIFY sum(count(*)) OVER alike BETWEEN 20 AND count(*) / 0.9"""
    dominant_tags = dict(run_sql(dominant_tags_sql, folder))
    lines = collect_rows(tagging.learned_tagged_line_counts(spark, folder))
    tokens = (
        token.rpartition("_") for _, tagged, _ in lines for token in tagged.split(" ")
    )
    matches = [
        dominant_tags[word.lower()] == tag
        for word, _, tag in tokens
        if word.lower() in dominant_tags
    ]
    assert len(matches) > 1000 and fmean(matches) >= 0.95


def test_tagging_preserves_token_positions_in_edge_case_sentences(spark, odd_folder):
    holdout_sql = """
        SELECT sentence_id, position::INTEGER, token.word, token.tag FROM (
            SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
            FROM tagged_sentences
        )
        WHERE token.word IS NOT NULL
        QUALIFY sum(length(token.word)) OVER (PARTITION BY sentence_id) % 5 = 0"""
    actual = collect_rows(tagging.held_out_tags(spark, odd_folder))
    assert_rows_equal([row[:-1] for row in actual], run_sql(holdout_sql, odd_folder))
    assert {row[-1] for row in actual} <= {"DT", "JJ", "NN", "VBZ"}


def test_tagging_preserves_text_of_edge_case_lines(spark, odd_folder):
    actual = collect_rows(tagging.learned_tagged_line_counts(spark, odd_folder))
    ((line_count,),) = run_sql("SELECT count(text) FROM review_lines", odd_folder)
    assert sum(n for *_, n in actual) == line_count and len(
        {row[0] for row in actual}
    ) == len(actual)
    for line, tagged, _ in actual:
        assert " ".join(token.rpartition("_")[0] for token in tagged.split(" ")) == line
    assert ("good film", "good_JJ film_NN", 2) in actual


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.70), ("sf0.1", 0.80)])
def test_polarity_accuracy_on_held_out_reviews(spark, size, least):
    predictions_df = sentiment.learned_review_polarity(spark, data_folder(size))
    labeled_df = predictions_df.where("label IN ('pos', 'neg')")
    assert labeled_df.agg(F.expr("avg(int(label = predicted))")).first()[0] >= least


def test_saved_polarity_model_scores_arbitrary_text(spark, tmp_path):
    # These reviews are synthetic test data.
    reviews = [
        (1, "fine film", "pos"),
        (2, "poor film", "neg"),
        (3, None, "pos"),
        (4, "x", "POS"),
    ]
    train_polarity(
        spark.createDataFrame(reviews, SCHEMAS["review_lines"]), str(tmp_path / "model")
    )
    texts_df = spark.createDataFrame(
        list(enumerate(["FINE", "poor", "", "x"])), "id int, text string"
    )
    predictions_df = load_polarity(spark, str(tmp_path / "model")).predict(
        texts_df, "id"
    )
    expected = [
        (0, 0.6667, "pos"),
        (1, 0.3333, "neg"),
        (2, 0.5, "pos"),
        (3, 0.5, "pos"),
    ]
    assert_rows_equal(
        predictions_df.withColumn("p_positive", F.round("p_positive", 4)), expected
    )


def test_vote_weights_minimize_regularized_logistic_loss(spark, odd_folder):
    training_sql = f"""{sentiment_sql.build_scoring_ctes(sentiment_sql.LABELLED_REVIEWS)}
        SELECT if(label = 'pos', 1, -1), 1, sign(emotion_score), sign(hashtag_score),
               sign(polarity_score), sign(affect_score)
        FROM scored"""
    training_data = np.array(run_sql(training_sql, odd_folder), dtype=float)
    names, weights, counts = zip(
        *collect_rows(sentiment.learned_vote_weights(spark, odd_folder))
    )

    assert names == ("intercept", "emotion", "hashtag", "polarity", "affect")
    assert set(counts) == {len(training_data)}
    signed_features = training_data[:, :1] * training_data[:, 1:]
    negative_gradient = (
        signed_features / (1 + np.exp(signed_features @ weights))[:, None]
    ).mean(axis=0)
    assert np.allclose(negative_gradient, 0.01 * np.array(weights), atol=1e-8)


def test_learned_word_list_compiles_to_lexicon(spark, odd_folder, tmp_path):
    posts_df = read_table(spark, odd_folder, "posts")
    stop_words = load_stop_words(spark, odd_folder)
    entries = collect_rows(
        learn_word_list(posts_df, stop_words, str(tmp_path / "list"))
    )
    lexicon_df = compile_lexicon(
        spark, {"hashtag": str(tmp_path / "list")}, str(tmp_path / "table")
    )
    net_scores = Counter()
    for emotion, term, score, _ in entries:
        if not {"\t", "\n"} & set(term):
            net_scores[term] += (
                -score if emotion in ("anger", "disgust", "fear", "sadness") else score
            )
    expected = [(term, round(score, 9)) for term, score in net_scores.items()]
    assert_rows_equal(lexicon_df.select("term", "hashtag_score"), expected)
