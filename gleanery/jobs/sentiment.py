"""Jobs for building lexicons, scoring streamed or archived posts, and training sentiment models."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.numbers import utc_date
from gleanery.functions.posts import TRACKED_PHRASES, place_label
from gleanery.functions.sentiment import Vote, majority_vote
from gleanery.operators.lexicons import build_lexicon, build_vocabulary
from gleanery.operators.polarity_models import (
    PolarityModel,
    learn_emotion_lexicon,
    train_polarity_weights,
)
from gleanery.operators.posts import deduplicate_posts, score_texts
from gleanery.sources import filesystem
from gleanery.sources.posts import (
    UNREADABLE,
    read_post_stream,
    read_stop_words,
    read_word_lists,
    split_invalid_records,
)
from gleanery.sources.scratch import store, materialize_with_metrics
from gleanery.sources.sinks import write_lines, write_partitions, write_table
from gleanery.streaming.increments import DEFAULT_INTERVAL
from gleanery.streaming.sentiment import TopicHistory

_log = logging.getLogger(__name__)


def compile_lexicon(
    spark: SparkSession, word_list_paths: Mapping[str, str], output_path: str
) -> DataFrame:
    """Compile raw word lists, given as a name-to-path map, into a table for ``read_vocabulary``."""
    return write_table(
        build_lexicon(read_word_lists(spark, word_list_paths)), output_path
    )


def start_topic_stream(
    spark: SparkSession,
    source_path: str,
    word_list_paths: Mapping[str, str],
    stop_words_path: str,
    output_path: str,
    phrases: Sequence[str] = TRACKED_PHRASES,
    vote: Vote = majority_vote,
    trigger_interval: str | None = DEFAULT_INTERVAL,
    file_format: str = "json",
) -> StreamingQuery:
    """Build the vocabulary once, then start or resume a ``TopicHistory`` on incoming posts."""
    lexicon = build_lexicon(read_word_lists(spark, word_list_paths))
    vocabulary = build_vocabulary(lexicon, read_stop_words(spark, stop_words_path))
    post_stream = read_post_stream(spark, source_path, file_format)
    job = TopicHistory(spark, output_path, trigger_interval)
    return job.start(post_stream, vocabulary, phrases, vote)


def backfill(
    raw_posts: DataFrame,
    vocabulary: DataFrame,
    output_path: str,
    days: Sequence[date] = (),
    phrases: Sequence[str] = TRACKED_PHRASES,
    vote: Vote = majority_vote,
) -> DataFrame:
    """Score archived posts and write JSON Lines partitioned by the UTC day first received.

    Records from ``read_posts`` that are corrupt or have no ID are counted and written to
    ``_quarantine/records`` alongside the daily partitions.

    Args:
        days: the days to write; defaults to all days in the data. Other partitions are unchanged.
    """
    if UNREADABLE in raw_posts.columns:
        raw_posts, invalid_records = split_invalid_records(raw_posts, needs_ids=True)
        quarantine_path = filesystem.join(output_path, "_quarantine", "records")
        if invalid_count := write_table(invalid_records, quarantine_path).count():
            _log.warning("quarantined %d records in %s", invalid_count, quarantine_path)
    if days:
        # Keep earlier days so that deduplication can detect posts that were already received.
        end_time = datetime.combine(max(days) + timedelta(days=1), time(), UTC)
        raw_posts = raw_posts.where(F.col("received_at") < end_time)
    posts = deduplicate_posts(raw_posts, phrases).select(
        "post_id",
        utc_date("received_at").alias("day"),
        "text",
        place_label().alias("place"),
    )
    if days:
        posts = posts.where(F.col("day").isin(list(days)))
    scored = score_texts(posts, vocabulary, ["post_id"], vote)
    scored = store(
        scored.selectExpr("post_id", "day", "text AS tweet", "vote AS ratings", "place")
    )
    output_df = scored.withColumnRenamed("tweet", "Tweet")
    write_partitions(
        output_df, output_path, "day", "json", expected=[str(day) for day in days]
    )
    return scored


def train_polarity(reviews: DataFrame, model_path: str) -> PolarityModel:
    """Train on ``text`` and ``label``, save the model and return the saved copy."""
    return PolarityModel(write_table(train_polarity_weights(reviews), model_path))


def load_polarity(spark: SparkSession, model_path: str) -> PolarityModel:
    """Load a polarity model saved by ``train_polarity``."""
    return PolarityModel(spark.read.parquet(model_path))


def learn_word_list(
    raw_posts: DataFrame, stop_words: DataFrame, output_path: str
) -> DataFrame:
    """Learn an emotion lexicon from posts and write it in the hashtag word list format.

    Terms containing a tab or line break are returned but not written, as they would break the TSV.
    """
    has_delimiter = F.col("term").rlike(r"[\t\n\r]")
    entries, metrics = materialize_with_metrics(
        learn_emotion_lexicon(deduplicate_posts(raw_posts), stop_words),
        broken=F.count_if(has_delimiter),
    )
    if metrics["broken"]:
        _log.warning(
            "%(broken)d entries have a tab or a line break and are not written", metrics
        )
    valid_entries = entries.where(~has_delimiter)
    write_lines(
        valid_entries, F.concat_ws("\t", "emotion", "term", "score"), output_path
    )
    return entries
