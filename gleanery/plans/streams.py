"""Queries that replay a table through a streaming job and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.sentiment import Vote, hashtag_vote, majority_vote
from gleanery.plans.inputs import load_stop_words, load_vocabulary
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import stream_table
from gleanery.streaming.crawl import PhraseCounts
from gleanery.streaming.pairs import PairSupport
from gleanery.streaming.posts import BatchMetrics, TrendingTerms
from gleanery.streaming.sentiment import SentimentWindows, TopicHistory

# Large tables are replayed in micro-batches of this many bytes per core.
REPLAY_BYTES_PER_CORE = 256 << 20


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    bytes_per_trigger = REPLAY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_table(
        spark, data_dir, table_name, maxBytesPerTrigger=str(bytes_per_trigger)
    )


def _run_topic_history(spark: SparkSession, data_dir: str, vote: Vote) -> TopicHistory:
    job = TopicHistory(spark, scratch_path(spark, "topic"), interval=None)
    vocabulary = load_vocabulary(spark, data_dir)
    job.start(
        _replay_table(spark, data_dir, "posts"), vocabulary, vote=vote
    ).awaitTermination()
    return job


def topic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's distinct on-topic posts, scored by a majority vote of the lexicons."""
    return _run_topic_history(spark, data_dir, majority_vote).history()


def topic_history_by_hashtag_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic history, allowing only the hashtag lexicon to score a post as negative."""
    return _run_topic_history(spark, data_dir, hashtag_vote).history()


def scored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic history's underlying log of scored deliveries, including duplicates."""
    return _run_topic_history(spark, data_dir, majority_vote).scored()


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per ten-second batch: received, after filtering and after deduplication."""
    job = BatchMetrics(spark, scratch_path(spark, "metrics"), interval=None)
    job.start(_replay_table(spark, data_dir, "posts")).awaitTermination()
    return job.table()


def sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic sentiment over sliding event-time windows, counting late posts separately."""
    job = SentimentWindows(spark, scratch_path(spark, "windows"), interval=None)
    vocabulary = load_vocabulary(spark, data_dir)
    job.start(_replay_table(spark, data_dir, "posts"), vocabulary).awaitTermination()
    return job.table()


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms for each hour."""
    job = TrendingTerms(spark, scratch_path(spark, "trends"), interval=None)
    stop_words = load_stop_words(spark, data_dir)
    job.start(_replay_table(spark, data_dir, "posts"), stop_words).awaitTermination()
    return job.table()


def feeling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent terms following "i feel", with the number of crawl files containing each."""
    job = PhraseCounts(spark, scratch_path(spark, "feelings"), interval=None)
    job.start(_replay_table(spark, data_dir, "crawl_lines")).awaitTermination()
    return job.table()


def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with a support of at least ten users, computed without pruning."""
    job = PairSupport(spark, scratch_path(spark, "pairs"), interval=None)
    job.start(_replay_table(spark, data_dir, "ratings")).awaitTermination()
    return job.table()
