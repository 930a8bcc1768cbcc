"""Part-of-speech tagging with pluggable taggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import split_words, tokenize_words
from gleanery.operators.balance import (
    lookup_join,
    count_rows_by_key,
    repartition_small_scan,
)
from gleanery.session import register_pickle_by_value
from gleanery.sources.scratch import store, materialize_with_metrics

DEFAULT_TAG = "NN"
ADJECTIVE_TAG = "JJ"
NOUN_TAGS = ("NN", "NNS")


class Tagger(ABC):
    """Base class for tagging the ``text`` column of a DataFrame."""

    @abstractmethod
    def with_tagged(self, lines: DataFrame) -> DataFrame:
        """Add a ``tagged`` column formatted as ``token_TAG token_TAG ...``."""

    @abstractmethod
    def with_tokens(self, lines: DataFrame) -> DataFrame:
        """Add a ``tokens`` column containing an array of (``token``, ``tag``) structs."""


class LineTagger(Tagger):
    """Adapter for a Python function that maps a line to a tagged line.

    Args:
        load_tagger: returns the tagging function. Called once per task, so it can load a large
            model.
    """

    def __init__(self, load_tagger: Callable[[], Callable[[str], str]]):
        self._load = load_tagger

    def _tagged(self) -> Column:
        load_tagger = self._load

        @F.arrow_udf("string")
        def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tag_line = load_tagger()
            for batch in batches:
                lines = batch.to_pylist()
                yield pa.array(
                    [None if line is None else tag_line(line) for line in lines], "str"
                )

        register_pickle_by_value()
        return tag("text")

    def with_tagged(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("tagged", self._tagged())

    def with_tokens(self, lines: DataFrame) -> DataFrame:
        def parse_token(tagged_token: Column) -> Column:
            tag = F.substring_index(tagged_token, "_", -1)
            token = F.left(tagged_token, F.length(tagged_token) - F.length(tag) - 1)
            return F.struct(token.alias("token"), tag.alias("tag"))

        return lines.withColumn(
            "tokens", F.transform(split_words(self._tagged()), parse_token)
        )


class WordTagger(Tagger):
    """A case-insensitive tagger that assigns one tag to each whitespace-delimited word.

    The model is a table of any size. Each distinct word is looked up once, and the result is
    joined back to all of its occurrences.
    """

    @abstractmethod
    def describe(self, words: DataFrame) -> DataFrame:
        """Look up the model entry (``fact``), if any, for each distinct lowercase ``word``."""

    @abstractmethod
    def choose(self, model_entries: Column) -> Column:
        """Select a line's tags from an array of per-word model entries (null for unknown words)."""

    def with_tags(self, df: DataFrame, lowercase_words: Column) -> DataFrame:
        """Add a ``tags`` column for an array of lowercase words."""
        lines = store(df.withColumn("_line", F.monotonically_increasing_id()))
        tokens = repartition_small_scan(lines).select(
            "_line", F.posexplode(lowercase_words).alias("place", "word")
        )
        word_counts = store(count_rows_by_key(tokens, "word"))
        model_entries = store(self.describe(word_counts.select("word")))
        entries_by_line = (
            lookup_join(tokens, model_entries, "word", "left", loads=word_counts)
            .groupBy("_line")
            .agg(F.expr("sort_array(collect_list(struct(place, fact))).fact AS _facts"))
        )
        tags = self.choose(F.coalesce("_facts", F.array()))
        return (
            lines.join(entries_by_line, "_line", "left")
            .withColumn("tags", tags)
            .drop("_line", "_facts")
        )

    def with_tagged(self, lines: DataFrame) -> DataFrame:
        tagged_tokens = F.zip_with(
            split_words("text"), "tags", lambda token, tag: F.concat_ws("_", token, tag)
        )
        return self._with(lines, "tagged", F.array_join(tagged_tokens, " "))

    def with_tokens(self, lines: DataFrame) -> DataFrame:
        def to_struct(token: Column, tag: Column) -> Column:
            return F.struct(token.alias("token"), tag.alias("tag"))

        return self._with(
            lines, "tokens", F.zip_with(split_words("text"), "tags", to_struct)
        )

    def _with(self, lines: DataFrame, name: str, value: Column) -> DataFrame:
        return (
            self.with_tags(lines, tokenize_words("text"))
            .withColumn(name, value)
            .drop("tags")
        )


class RuleTagger(WordTagger):
    """Tag words by exact match, then by the longest matching ``*suffix``, defaulting to noun.

    Args:
        rules: a table of ``pattern`` and ``tag``, of any size. If a pattern has multiple tags,
            the first in alphabetical order is used.
    """

    def __init__(self, rules: DataFrame):
        self._rules, metrics = materialize_with_metrics(
            rules.select("pattern", "tag").dropna(),
            lengths=F.expr(
                "collect_set(IF(startswith(pattern, '*'), length(pattern) - 1, NULL))"
            ),
        )
        self._ending_lengths = list(metrics["lengths"])

    def describe(self, words: DataFrame) -> DataFrame:
        suffix_lengths = F.lit([None, *self._ending_lengths]).cast("array<int>")
        patterns = (
            words.withColumn("letters", F.explode(suffix_lengths))
            .where("letters IS NULL OR letters <= length(word)")
            .withColumn(
                "pattern", F.expr("nvl2(letters, '*' || right(word, letters), word)")
            )
        )
        # Exact matches take precedence because their suffix length is null and nulls sort first.
        matches = lookup_join(patterns, self._rules, "pattern")
        return matches.groupBy("word").agg(
            F.expr("min(struct(-letters, tag)).tag AS fact")
        )

    def choose(self, model_entries: Column) -> Column:
        return F.transform(
            model_entries, lambda tag: F.coalesce(tag, F.lit(DEFAULT_TAG))
        )


AnyTagger = Tagger | Callable[[str], str]


def as_tagger(tagger: AnyTagger) -> Tagger:
    """Wrap a line-tagging function in a ``LineTagger``, or return a ``Tagger`` unchanged."""
    return tagger if isinstance(tagger, Tagger) else LineTagger(lambda: tagger)


def _texts(lines: DataFrame) -> DataFrame:
    return repartition_small_scan(lines.where("text IS NOT NULL"))


def tag_lines(lines: DataFrame, tagger: AnyTagger) -> DataFrame:
    """Add a ``tagged`` column, dropping rows with null ``text``."""
    return as_tagger(tagger).with_tagged(_texts(lines))


def tagged_line_counts(
    lines: DataFrame, tagger: AnyTagger, *group_cols: Column
) -> DataFrame:
    """Count the occurrences (``n``) of each distinct ``tagged`` line.

    Duplicate lines are aggregated first so that each is tagged only once. ``group_cols`` are
    additional grouping expressions over ``text``.
    """
    line_counts = count_rows_by_key(lines.where("text IS NOT NULL"), "text")
    tagged = as_tagger(tagger).with_tagged(line_counts)
    return tagged.groupBy(*group_cols, "tagged").agg(F.sum("row_count").alias("n"))


def tag_tokens(lines: DataFrame, tagger: AnyTagger) -> DataFrame:
    """Explode ``text`` into 1-based ``position``, ``token`` and ``tag``, keeping other columns."""
    other_cols = [name for name in lines.columns if name != "text"]
    tagged = as_tagger(tagger).with_tokens(_texts(lines))
    exploded = tagged.select(
        *other_cols, F.posexplode("tokens").alias("place", "entry")
    )
    return exploded.select(
        *other_cols, (F.col("place") + 1).alias("position"), "entry.*"
    )


def retag_sentences(sentences: DataFrame, tagger: WordTagger) -> DataFrame:
    """Return each annotated ``word`` with its ``position``, gold ``tag`` and ``predicted_tag``."""
    indexed_tokens = "transform(tokens, (token, at) -> struct(at + 1 AS position, token.word, token.tag))"
    non_null_tokens = (
        f"filter({indexed_tokens}, token -> token.word IS NOT NULL) AS tokens"
    )
    words = F.transform("tokens.word", lambda word: F.lower(word))
    return (
        tagger.with_tags(
            repartition_small_scan(sentences).selectExpr(
                "sentence_id", non_null_tokens
            ),
            words,
        )
        .selectExpr("sentence_id", "inline(arrays_zip(tokens, tags))")
        .selectExpr("sentence_id", "tokens.*", "tags AS predicted_tag")
    )


def compute_tag_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` per ``tag`` from labeled ``retag_sentences`` rows."""
    stacked_tags = predictions.where("tag IS NOT NULL").selectExpr(
        "stack(2, tag, true, predicted_tag, false) AS (tag, is_by_hand)",
        "tag = predicted_tag AS agrees",
    )
    counts = stacked_tags.groupBy("tag").agg(
        F.expr("count_if(is_by_hand) AS expected"),
        F.expr("count_if(NOT is_by_hand) AS predicted"),
        F.expr("count_if(is_by_hand AND agrees) AS correct"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision",
        "try_divide(correct, expected) recall",
    )


def extract_opinion_phrases(
    reviews: DataFrame, tagger: AnyTagger, lexicon: DataFrame, min_count: int = 2
) -> DataFrame:
    """Extract (``adjective``, ``noun``) bigrams with their counts and the adjective's ``polarity``.

    Args:
        reviews: a DataFrame with ``text`` and ``label`` columns.
        lexicon: the result of ``build_lexicon``, passed through ``prepare_lookup_table``.
    """
    bigrams = (
        "transform(tokens, (word, at) -> struct(word, get(tokens, at + 1) AS after))"
    )
    counts = (
        as_tagger(tagger)
        .with_tokens(_texts(reviews))
        .selectExpr("label", f"inline({bigrams}) AS (word, after)")
        .where(
            (F.col("word.tag") == ADJECTIVE_TAG) & F.col("after.tag").isin(*NOUN_TAGS)
        )
        .groupBy(
            F.lower("word.token").alias("adjective"),
            F.lower("after.token").alias("noun"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(label = 'pos') AS n_pos"),
            F.expr("count_if(label = 'neg') AS n_neg"),
        )
        .where(F.col("n") >= min_count)
    )
    polarities = lexicon.selectExpr("term AS adjective", "polarity_score AS polarity")
    return lookup_join(counts, polarities, "adjective", "left")
