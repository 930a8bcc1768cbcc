"""Jobs that count words, crawl phrases and tagged lines in files and write ``(key,n)`` lines."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.text import FEELING_PATTERN
from gleanery.operators.crawl import (
    FREQUENCY_THRESHOLD,
    filter_counts,
    select_manifest_paths,
    count_phrase_matches,
)
from gleanery.operators.markov_tagger import MarkovTagger, count_tags
from gleanery.operators.ordering import add_global_row_number
from gleanery.operators.tagging import AnyTagger, tagged_line_counts
from gleanery.operators.words import word_count
from gleanery.sources.lines import read_lines
from gleanery.sources.manifest import read_listed_files, read_manifest
from gleanery.sources.scratch import store
from gleanery.sources.sinks import write_counts, write_table


def count_words(
    spark: SparkSession, input_path: str, output_path: str, file_format: str = "text"
) -> DataFrame:
    """Write word counts sorted by key and return them.

    Args:
        file_format: ``text``, or a table format whose rows have a ``text`` column.
    """
    if file_format == "text":
        documents = read_lines(spark, input_path, "text")
    else:
        documents = (
            spark.read.schema("text string").format(file_format).load(input_path)
        )
    counts = store(word_count(documents))
    write_counts(counts, output_path, ordered=True)
    return counts


def index_vocabulary(
    texts: DataFrame, output_path: str, column: str = "text"
) -> DataFrame:
    """Write word counts sorted by key and return them with a 1-based ``position``."""
    counts = store(word_count(texts, column))
    write_counts(counts, output_path, ordered=True)
    return add_global_row_number(counts, ["term"], "position", start=1).select(
        "term", "position", "n"
    )


def count_phrases(
    spark: SparkSession,
    manifest_path: str,
    prefix: str,
    file_count: int | None,
    output_path: str,
    pattern: str = FEELING_PATTERN,
    threshold: int = FREQUENCY_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Write and return counts of frequent terms captured by ``pattern`` in a crawl's first files.

    Args:
        prefix: prepended to each path in the manifest.
        file_count: number of manifest entries to read, or None for all.
    """
    paths = select_manifest_paths(
        read_manifest(spark, manifest_path), file_count, prefix
    )
    counts = store(
        filter_counts(
            count_phrase_matches(read_listed_files(paths), pattern), threshold
        )
    )
    write_counts(counts, output_path, single_file=single_file)
    return counts


def count_tagged_lines(
    spark: SparkSession,
    input_path: str,
    tagger: AnyTagger,
    output_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Tag every line of a corpus, then write and return the count of each distinct tagged line."""
    counts = store(tagged_line_counts(read_lines(spark, input_path, "text"), tagger))
    write_counts(counts, output_path, "tagged", single_file=single_file)
    return counts


def train_tagger(sentences: DataFrame, model_path: str) -> None:
    """Train a tagger on hand-tagged sentences and save it."""
    write_table(count_tags(sentences), model_path)


def load_tagger(spark: SparkSession, model_path: str) -> MarkovTagger:
    """Load a tagger saved by ``train_tagger``."""
    return MarkovTagger(spark.read.parquet(model_path))
