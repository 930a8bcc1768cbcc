"""Part-of-speech tagging queries over the reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import split_words
from gleanery.jobs.text import load_tagger, train_tagger
from gleanery.operators import tagging
from gleanery.operators.markov_tagger import MarkovTagger
from gleanery.plans.inputs import is_held_out, load_lexicon, load_rule_tagger
from gleanery.sources.scratch import scratch_path, store
from gleanery.sources.sinks import write_counts, write_table
from gleanery.sources.tables import read_table


def _train_tagger(sentences: DataFrame) -> MarkovTagger:
    model_path = scratch_path(sentences.sparkSession, "tagger")
    train_tagger(sentences, model_path)
    return load_tagger(sentences.sparkSession, model_path)


def tagged_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each review token with its part of speech and return the materialized table."""
    reviews = read_table(spark, data_dir, "review_lines").select("line_id", "text")
    tokens = tagging.tag_tokens(reviews, load_rule_tagger(spark, data_dir))
    return write_table(tokens, scratch_path(spark, "tokens"))


def opinion_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract adjective-noun opinion phrases from the reviews."""
    reviews = read_table(spark, data_dir, "review_lines").select("text", "label")
    tagger = load_rule_tagger(spark, data_dir)
    return tagging.extract_opinion_phrases(
        reviews, tagger, load_lexicon(spark, data_dir)
    )


def rule_tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tag metrics for the rule-based tagger against the hand-tagged sentences."""
    sentences = read_table(spark, data_dir, "tagged_sentences")
    predictions = tagging.retag_sentences(sentences, load_rule_tagger(spark, data_dir))
    return tagging.compute_tag_metrics(predictions)


def held_out_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold and predicted tags for the held-out sentences, after training on the rest."""
    sentences = read_table(spark, data_dir, "tagged_sentences")
    in_test_set = is_held_out(F.array_join("tokens.word", ""))
    tagger = _train_tagger(sentences.where(~in_test_set))
    return tagging.retag_sentences(sentences.where(in_test_set), tagger)


def learned_tagged_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical review lines and tag them with a tagger trained on all tagged sentences."""
    tagger = _train_tagger(read_table(spark, data_dir, "tagged_sentences"))
    reviews = read_table(spark, data_dir, "review_lines").select("text")
    normalized_line = F.array_join(split_words("text"), " ").alias("line")
    counts = store(tagging.tagged_line_counts(reviews, tagger, normalized_line))
    write_counts(counts, scratch_path(spark, "tagged-lines"), "tagged")
    return counts
