"""Word and phrase queries over documents and a web crawl."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import text as jobs
from gleanery.operators import crawl, words
from gleanery.plans.inputs import load_emotions
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import read_table, table_path

LEAD_INS = ("i feel", "we feel", "i am", "makes me")


def _load_crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_lines")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts across all documents, also writing them as text lines sorted by key."""
    documents_path = table_path(data_dir, "documents")
    return jobs.count_words(
        spark, documents_path, scratch_path(spark, "word-counts"), "parquet"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each document."""
    return words.compute_term_frequencies(read_table(spark, data_dir, "documents"))


def sorted_crawl_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full crawl vocabulary sorted by key, and index the terms in that order."""
    return jobs.index_vocabulary(
        _load_crawl_lines(spark, data_dir), scratch_path(spark, "vocabulary"), "line"
    )


def frequent_crawl_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that each make up at least 0.1% of the crawl, with estimated counts."""
    return words.estimate_frequent_words(_load_crawl_lines(spark, data_dir), "line")


def phrase_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms following each prefix in ``LEAD_INS`` across the crawl."""
    return crawl.count_phrases_by_prefix(_load_crawl_lines(spark, data_dir), LEAD_INS)


def feelings_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms following "i feel" for each web host."""
    return crawl.count_phrases_by_host(_load_crawl_lines(spark, data_dir))


def feeling_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the terms following "i feel" by emotion."""
    counts = crawl.count_phrase_matches(_load_crawl_lines(spark, data_dir))
    return crawl.classify_phrase_emotions(counts, load_emotions(spark, data_dir))
