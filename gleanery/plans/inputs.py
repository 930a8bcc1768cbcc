"""Loaders for the lexicons, stop words and tagging rules shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import lexicons
from gleanery.operators.balance import prepare_lookup_table
from gleanery.operators.tagging import RuleTagger
from gleanery.sources.tables import read_table

HOLDOUT_FOLDS = 5


def is_held_out(text: Column | str) -> Column:
    """Flag about one in ``HOLDOUT_FOLDS`` texts, using length so duplicates share a split."""
    return F.length(text) % HOLDOUT_FOLDS == 0


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop words as a lookup table."""
    return prepare_lookup_table(
        lexicons.stop_words(read_table(spark, data_dir, "stopword_lines"))
    )


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lexicon term scores as a lookup table."""
    return prepare_lookup_table(
        lexicons.build_lexicon(read_table(spark, data_dir, "lexicon_lines"))
    )


def load_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the term-to-emotion mapping as a lookup table."""
    return prepare_lookup_table(
        lexicons.term_emotions(read_table(spark, data_dir, "lexicon_lines"))
    )


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring vocabulary from the lexicons and stop words in ``data_dir``."""
    return lexicons.build_vocabulary(
        lexicons.build_lexicon(read_table(spark, data_dir, "lexicon_lines")),
        lexicons.stop_words(read_table(spark, data_dir, "stopword_lines")),
    )


def load_rule_tagger(spark: SparkSession, data_dir: str) -> RuleTagger:
    """Build a tagger from the rules in ``data_dir``."""
    return RuleTagger(read_table(spark, data_dir, "tag_rules"))
