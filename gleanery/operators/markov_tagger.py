"""A hidden Markov model part-of-speech tagger trained from frequency counts.

Rare and unseen words are tagged by suffix, following Brants, "TnT: A Statistical
Part-of-Speech Tagger" (2000). Word and suffix counts stay in a DataFrame of any size and are
joined to the text; only the tag frequencies and transition counts are broadcast.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join, repartition_small_scan, union_all
from gleanery.operators.tagging import DEFAULT_TAG, WordTagger
from gleanery.session import register_pickle_by_value
from gleanery.sources.scratch import store

MAX_SUFFIX_LENGTH = 5
# Minimum probability of a candidate tag, relative to the word's most likely tag.
MIN_CANDIDATE_RATIO = 0.005

# Pseudocounts for backing off from a word to its suffix, and from a suffix to a shorter one.
_SUFFIX_WEIGHT = 0.5
_SUFFIX_BACKOFF_WEIGHT = 2.0

TagCandidates = list[tuple[str, float]]


def count_tags(sentences: DataFrame) -> DataFrame:
    """Train on ``tokens`` of ``word`` and ``tag``, ignoring tokens where either is null.

    Returns:
        The model, as a count ``n`` per ``kind``, ``key`` and ``tag``. ``kind`` is ``word``,
        ``ending`` (suffix), ``previous`` (preceding tag) or ``start`` (start of sentence).
    """
    struct_sql = "struct(token.word, token.tag, get(tokens, at - 1).tag AS previous, at = 0 AS opens)"
    tokens = (
        repartition_small_scan(sentences.select("tokens"))
        .selectExpr(f"inline(transform(tokens, (token, at) -> {struct_sql}))")
        .where("word IS NOT NULL AND tag IS NOT NULL")
    )
    features = tokens.selectExpr(
        """stack(3, 'word', lower(word),
                    'previous', previous,
                    'start', IF(opens, '', NULL)) AS (kind, key)""",
        "tag",
    )
    counts = store(
        features.dropna().groupBy("kind", "key", "tag").agg(F.count("*").alias("n"))
    )
    # Count distinct words rather than occurrences, since unseen words resemble the many rare ones.
    suffix_counts = (
        counts.where("kind = 'word'")
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length(key), {MAX_SUFFIX_LENGTH}))) AS letters",
        )
        .groupBy(
            F.lit("ending").alias("kind"), F.expr("right(key, letters) AS key"), "tag"
        )
        .agg(F.count("*").alias("n"))
    )
    return union_all([counts, suffix_counts])


def _split_by_offsets(values: list, lists: pa.ListArray) -> list[list]:
    offsets = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()]).tolist()
    return [values[start:end] for start, end in pairwise(offsets)]


class _ViterbiDecoder:
    """Viterbi decoder over each word's candidate tags."""

    def __init__(self, counts: pa.Table):
        self._steps: dict[tuple[str | None, str], int] = {}
        self._leaving: dict[str | None, int] = {}
        tag_counts = {DEFAULT_TAG: 1}
        for kind, prev_tag, tag, n in zip(*counts.to_pydict().values()):
            if kind == "word":
                tag_counts[tag] = n + 1
            else:
                self._steps[prev_tag, tag] = n
                self._leaving[prev_tag] = self._leaving.get(prev_tag, 0) + n
        total = sum(tag_counts.values())
        self._rarity = {tag: total / n for tag, n in tag_counts.items()}

    def _step(self, prev_tag: str | None, tag: str) -> float:
        """Return the smoothed transition score ``log(P(tag | prev_tag) / P(tag))``."""
        count = self._steps.get((prev_tag, tag), 0)
        return math.log(
            (count * self._rarity[tag] + 1) / (self._leaving.get(prev_tag, 0) + 1)
        )

    def _best_tags(self, sentence: list[TagCandidates]) -> list[str]:
        scores, backpointers = {None: 0.0}, []
        for candidates in sentence:
            next_scores, best_prev = {}, {}
            for tag, log_prob in candidates or [(DEFAULT_TAG, 0.0)]:
                paths = [
                    (score + self._step(prev, tag), prev)
                    for prev, score in scores.items()
                ]
                score, best_prev[tag] = max(paths)
                next_scores[tag] = score + log_prob
            scores = next_scores
            backpointers.append(best_prev)
        tags = [max(scores, key=scores.get)]
        for best_prev in reversed(backpointers):
            tags.append(best_prev[tags[-1]])
        return tags[-2::-1]

    def decode(self, sentences: pa.ListArray) -> pa.ListArray:
        words = sentences.flatten()
        fields = words.flatten().flatten()
        columns = (field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        candidates = _split_by_offsets(
            _split_by_offsets(list(zip(*columns)), words), sentences
        )
        return pa.array(map(self._best_tags, candidates), pa.list_(pa.string()))


class MarkovTagger(WordTagger):
    """HMM tagger backed by a ``count_tags`` model with any number of words and tags."""

    def __init__(self, counts: DataFrame):
        self._counts = counts
        prev_tag = F.expr("IF(kind = 'previous', key, NULL)")
        transitions = (
            counts.where("kind <> 'ending'")
            .groupBy("kind", prev_tag, "tag")
            .agg(F.sum("n"))
        )
        self._steps = counts.sparkSession.sparkContext.broadcast(transitions.toArrow())

    def describe(self, words: DataFrame) -> DataFrame:
        """Return each word's candidate tags with their log probabilities.

        The word's counts are interpolated with those of successively shorter suffixes. Each
        backoff level takes a share of the remaining weight that grows with its total count.
        """
        lexical_counts = self._counts.where("kind IN ('word', 'ending')")
        totals = store(
            lexical_counts.groupBy("kind", "key").agg(F.sum("n").alias("total"))
        )
        word_level = MAX_SUFFIX_LENGTH + 1
        levels = f"array_append(sequence(0, least(length(word), {MAX_SUFFIX_LENGTH})), {word_level})"
        features = words.selectExpr("word", f"explode({levels}) AS letters").selectExpr(
            "*",
            f"IF(letters = {word_level}, 'word', 'ending') AS kind",
            f"IF(letters = {word_level}, word, right(word, letters)) AS key",
            f"IF(letters = {word_level}, {_SUFFIX_WEIGHT}D, {_SUFFIX_BACKOFF_WEIGHT}D) AS doubt",
        )
        longest_first = Window.partitionBy("word").orderBy(F.desc("letters"))
        preceding = longest_first.rowsBetween(Window.unboundedPreceding, -1)
        weight = F.coalesce(
            F.product(F.expr("doubt / (total + doubt)")).over(preceding), F.lit(1.0)
        )
        weighted = lookup_join(features, totals, ["kind", "key"]).withColumn(
            "trust", weight
        )
        weighted = weighted.where(F.col("trust") >= MIN_CANDIDATE_RATIO)

        max_prob = F.max("chance").over(Window.partitionBy("word"))
        return (
            lookup_join(weighted, lexical_counts, ["kind", "key"])
            .groupBy("word", "tag")
            .agg(F.expr("sum(trust * n / (total + doubt)) AS chance"))
            .withColumn("likeliest", max_prob)
            .where(F.col("chance") >= MIN_CANDIDATE_RATIO * F.col("likeliest"))
            .groupBy("word")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(tag, ln(chance) AS fit))) AS fact"
                )
            )
        )

    def choose(self, candidates: Column) -> Column:
        transitions = self._steps

        @F.arrow_udf("array<string>")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_ViterbiDecoder(transitions.value).decode, batches)

        register_pickle_by_value()
        return decode(candidates)
