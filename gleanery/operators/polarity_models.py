"""Sentiment models trained on labelled texts. Each needs only counts, aggregated in one pass."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.posts import extract_hashtags
from gleanery.functions.sentiment import EMOTIONS, LEXICONS
from gleanery.functions.text import tokenize_words
from gleanery.operators.balance import lookup_join, repartition_small_scan
from gleanery.operators.moods import SIGN_COLUMNS, count_sign_patterns
from gleanery.operators.posts import extract_valid_tokens
from gleanery.sources.scratch import materialize_with_metrics

LABELS = ("pos", "neg")

# Sentinel token added once to every text, so its counts are the document counts per label.
_WHOLE_TEXT = ""


def labelled(reviews: DataFrame) -> DataFrame:
    """Return the reviews with non-null text and a recognized label."""
    return reviews.where(F.col("text").isNotNull() & F.col("label").isin(*LABELS))


@dataclass(frozen=True)
class PolarityModel:
    """A naive Bayes classifier.

    Attributes:
        weights: a materialized table of ``word`` and the ``log_odds`` of ``pos`` that each
            occurrence adds. The row for the empty string holds the prior.
    """

    weights: DataFrame

    def predict(self, texts: DataFrame, *key_cols: str) -> DataFrame:
        """Return ``p_positive`` and ``predicted`` for each ``text``, identified by ``key_cols``."""
        words = lookup_join(_words(texts, *key_cols), self.weights, "word", "left")
        # Fixed-point sums are exact, so identical texts score the same regardless of row order.
        log_odds = F.expr("coalesce(sum(bigint(log_odds * 1e6)), 0) / 1e6")
        scored = words.groupBy(*key_cols).agg(
            (1 / (1 + F.exp(-log_odds))).alias("p_positive")
        )
        return scored.withColumn(
            "predicted", F.expr("IF(p_positive >= 0.5, 'pos', 'neg')")
        )


def _words(texts: DataFrame, *keep_cols: str) -> DataFrame:
    words = F.concat(F.array(F.lit(_WHOLE_TEXT)), tokenize_words("text"))
    return repartition_small_scan(texts).select(
        *keep_cols, F.explode(words).alias("word")
    )


def train_polarity_weights(reviews: DataFrame) -> DataFrame:
    """Train ``PolarityModel`` weights from ``text`` and ``label``, with add-one smoothing."""
    label_counts = [
        F.count_if(F.col("label") == label).alias(label) for label in LABELS
    ]
    is_word = F.col("word") != _WHOLE_TEXT
    counts, totals = materialize_with_metrics(
        _words(labelled(reviews), "label").groupBy("word").agg(*label_counts),
        **{label: F.sum(F.when(is_word, F.col(label) + 1)) for label in LABELS},
    )
    length_bias = math.log((totals["pos"] or 1) / (totals["neg"] or 1))
    log_odds = (
        F.log1p("pos") - F.log1p("neg") - F.when(is_word, length_bias).otherwise(0.0)
    )
    return counts.select("word", log_odds.alias("log_odds"))


def train_vote_weights(scored: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression of ``label`` on an intercept and the four lexicon scores' signs.

    Minimizes the mean loss plus ``l2_penalty`` times the sum of all squared weights. Spark
    aggregates the texts into at most 162 pattern counts, so the driver-side fit is exact and fast.

    Returns:
        ``feature``, ``weight`` and ``training_rows``.
    """
    features = ("intercept", *LEXICONS)
    patterns = count_sign_patterns(scored, "label").selectExpr(
        "row_count", "IF(label = 'pos', 1, -1)", "1", *SIGN_COLUMNS
    )
    table = np.array(patterns.collect(), dtype=float).reshape(-1, 2 + len(features))
    counts = table[:, 0]
    signed_features = table[:, [1]] * table[:, 2:]
    weights = _minimize_logistic_loss(
        signed_features, counts / max(counts.sum(), 1), l2_penalty
    )
    weight_map = F.map_from_arrays(F.lit(list(features)), F.lit(weights.tolist()))
    return scored.sparkSession.range(1, numPartitions=1).select(
        F.explode(weight_map).alias("feature", "weight"),
        F.lit(int(counts.sum())).cast("bigint").alias("training_rows"),
    )


def _minimize_logistic_loss(
    signed_features: np.ndarray, sample_weights: np.ndarray, l2_penalty: float
):
    """Run Newton steps with a fixed upper bound on the Hessian, ensuring descent from any start."""
    ridge = 2 * l2_penalty * np.eye(signed_features.shape[1])
    inverse_hessian = np.linalg.inv(
        signed_features.T @ (signed_features * sample_weights[:, None]) / 4 + ridge
    )
    weights = np.zeros(signed_features.shape[1])
    while True:
        residuals = sample_weights / (1 + np.exp(signed_features @ weights))
        step = inverse_hessian @ (signed_features.T @ residuals - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-10:
            return weights


def learn_emotion_lexicon(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Score the terms associated with each emotion, using emotion hashtags as labels.

    ``score`` is the base-2 log ratio of the term's smoothed frequency in posts tagged with the
    emotion to its smoothed frequency in the other emotion-tagged posts.

    Returns:
        ``emotion``, ``term``, the positive ``score`` and the supporting ``post_count``.
    """
    emotion_flags = [
        F.array_contains("tags", f"#{emotion}").alias(emotion) for emotion in EMOTIONS
    ]
    training = (
        posts.where(F.col("text").contains("#"))
        .withColumn("tags", extract_hashtags("text"))
        .where(F.arrays_overlap("tags", F.lit([f"#{emotion}" for emotion in EMOTIONS])))
        .select("post_id", "text", *emotion_flags)
    )
    count_exprs = {
        "posts": F.count("*"),
        **{emotion: F.count_if(emotion) for emotion in EMOTIONS},
    }
    training, totals = materialize_with_metrics(training, **count_exprs)

    tokens = extract_valid_tokens(training, stop_words).drop("piece").distinct()
    terms = tokens.groupBy("token").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    stack_args = ", ".join(
        f"'{emotion}', {emotion}, {totals[emotion]}L, {totals['posts'] - totals[emotion]}L"
        for emotion in EMOTIONS
    )
    return (
        terms.where(F.col("posts") >= min_posts)
        .selectExpr(
            "token AS term",
            "posts",
            f"stack({len(EMOTIONS)}, {stack_args}) AS (emotion, post_count, inside, outside)",
        )
        .withColumn(
            "favor", F.expr("CAST(post_count + 1 AS decimal(17)) * (outside + 2)")
        )
        .withColumn(
            "doubt",
            F.expr("CAST(posts - post_count + 1 AS decimal(17)) * (inside + 2)"),
        )
        .where("post_count > 0 AND favor > doubt")
        .selectExpr(
            "emotion",
            "term",
            "log2(double(favor) / double(doubt)) AS score",
            "post_count",
        )
    )
