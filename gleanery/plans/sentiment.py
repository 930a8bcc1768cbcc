"""Text and sentiment analysis queries for posts and reviews."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.posts import TRACKED_PHRASES, place_label
from gleanery.jobs import sentiment as jobs
from gleanery.operators import lexicons, moods, polarity_models
from gleanery.operators.balance import repartition_small_scan
from gleanery.operators.hashtags import propagate_hashtag_polarity
from gleanery.operators.itemsets import find_frequent_itemsets
from gleanery.operators.mining import MIN_SUPPORT
from gleanery.operators.posts import (
    deduplicate_posts,
    filter_posts,
    add_token_positions,
    score_texts,
    extract_valid_tokens,
)
from gleanery.operators.pruning import Thresholds, prune
from gleanery.plans.inputs import (
    is_held_out,
    load_emotions,
    load_lexicon,
    load_stop_words,
    load_vocabulary,
)
from gleanery.sources.scratch import scratch_path, store, materialize_with_count
from gleanery.sources.tables import read_table

TOPICS = ("crystal palace", "velmora rovers", "drusket town")
# Relative minimum support: a frequent term set must appear in at least one in this many posts.
POSTS_PER_TERM_SET = 500


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_posts(read_table(spark, data_dir, "posts"))


def _load_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_tokens(
        _load_posts(spark, data_dir), load_stop_words(spark, data_dir)
    )


def _score(posts: DataFrame, data_dir: str) -> DataFrame:
    return score_texts(
        posts, load_vocabulary(posts.sparkSession, data_dir), ["post_id"]
    )


def _load_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = polarity_models.labelled(read_table(spark, data_dir, "review_lines"))
    return score_texts(
        repartition_small_scan(reviews),
        load_vocabulary(spark, data_dir),
        ["line_id", "label"],
    )


def lexicon_net_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's net polarity in the two emotion lexicons and flag mixed-polarity terms."""
    return lexicons.compute_net_polarity(read_table(spark, data_dir, "lexicon_lines"))


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original English posts on the tracked topic with their location, keeping duplicates."""
    matching_posts = filter_posts(read_table(spark, data_dir, "posts"), TRACKED_PHRASES)
    return matching_posts.select(
        "post_id", "received_at", "text", place_label().alias("place")
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used for scoring, numbered within each original English post."""
    return add_token_positions(_load_tokens(spark, data_dir))


def post_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four lexicon scores and their majority vote for each original English post."""
    return _score(
        _load_posts(spark, data_dir).select("post_id", "text"), data_dir
    ).drop("text")


def post_sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sentiment scores for archived posts on the tracked topic, partitioned by day."""
    raw_posts = read_table(spark, data_dir, "posts")
    return jobs.backfill(
        raw_posts, load_vocabulary(spark, data_dir), scratch_path(spark, "days")
    )


def vote_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreement patterns across the four lexicons and compare the two voting rules."""
    return moods.count_vote_patterns(post_lexicon_scores(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon's coverage of the post tokens."""
    return moods.compute_lexicon_coverage(
        _load_tokens(spark, data_dir), load_lexicon(spark, data_dir)
    )


def unscored_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate lexicon entries: frequent out-of-vocabulary terms with their mean post sentiment."""
    return moods.find_unscored_terms(
        _load_posts(spark, data_dir), load_vocabulary(spark, data_dir)
    )


def topic_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative posts per topic and hour."""
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"), TOPICS)
    return moods.aggregate_sentiment_by_topic_and_hour(_score(posts, data_dir), TOPICS)


def topic_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shifts in each topic's hourly sentiment relative to the preceding 24 hours."""
    return moods.detect_sentiment_shifts(topic_sentiment_by_hour(spark, data_dir))


def sentiment_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of geotagged posts on a one-degree grid."""
    scored_posts = _score(
        moods.assign_grid_cells(_load_posts(spark, data_dir)), data_dir
    )
    return moods.aggregate_votes(scored_posts, "cell_lat", "cell_lon")


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by hashtag."""
    posts = _load_posts(spark, data_dir).where(F.col("text").contains("#"))
    return moods.aggregate_sentiment_by_hashtag(_score(posts, data_dir))


def influential_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms by absolute score contribution for each day and lexicon."""
    return moods.rank_influential_terms(
        _load_tokens(spark, data_dir), load_lexicon(spark, data_dir)
    )


def daily_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and posts that match each emotion per day."""
    return moods.aggregate_daily_emotions(
        _load_tokens(spark, data_dir), load_emotions(spark, data_dir)
    )


def hashtag_polarity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hashtag's polarity by label propagation from seed emotion hashtags."""
    return propagate_hashtag_polarity(_load_posts(spark, data_dir))


def post_term_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent term pairs and triples, treating each post as a basket."""
    posts, post_count = materialize_with_count(
        _load_posts(spark, data_dir).select("post_id", "text")
    )
    min_support = max(MIN_SUPPORT, math.ceil(post_count / POSTS_PER_TERM_SET))
    tokens = extract_valid_tokens(posts, load_stop_words(spark, data_dir), once=True)
    interactions = store(tokens.selectExpr("post_id AS user_id", "token AS item_id"))
    baskets = prune(interactions, Thresholds(item_rows=min_support, user_rows=2))
    return find_frequent_itemsets(baskets, min_support, max_size=3).withColumnRenamed(
        "items", "terms"
    )


def review_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both voting rules against the labelled reviews."""
    return moods.compute_vote_accuracy(_load_scored_reviews(spark, data_dir))


def learned_vote_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a vote weight for each lexicon from the labelled reviews."""
    return polarity_models.train_vote_weights(_load_scored_reviews(spark, data_dir))


def learned_review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a polarity model, then classify the unlabelled and held-out reviews."""
    reviews = read_table(spark, data_dir, "review_lines").where("text IS NOT NULL")
    has_label = F.coalesce(F.col("label").isin(*polarity_models.LABELS), F.lit(False))
    is_training_row = has_label & ~is_held_out("text")
    model = jobs.train_polarity(
        reviews.where(is_training_row), scratch_path(spark, "polarity")
    )
    return model.predict(reviews.where(~is_training_row), "line_id", "label")


def learned_emotion_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an emotion lexicon from posts, using their emotion hashtags as labels."""
    raw_posts = read_table(spark, data_dir, "posts")
    stop_words = load_stop_words(spark, data_dir)
    return jobs.learn_word_list(raw_posts, stop_words, scratch_path(spark, "word-list"))
