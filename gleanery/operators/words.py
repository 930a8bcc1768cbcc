"""Exact and approximate word counts over a text column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import tokenize_words
from gleanery.operators.balance import repartition_small_scan

# Task-level sketches are merged in this many groups before the final merge.
SKETCH_GROUPS = 256


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Count the occurrences (``n``) of each distinct word (``term``)."""
    words = repartition_small_scan(df.select(column)).select(
        F.explode(tokenize_words(column)).alias("term")
    )
    return words.groupBy("term").agg(F.count("*").alias("n"))


def compute_term_frequencies(documents: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``term`` in ``text`` per unique ``doc_id``.

    Each document's words are sorted and run-length encoded within its row to avoid a shuffle.
    """
    run_ends = "array_compact(transform(words, (word, at) -> IF(word = get(words, at + 1), NULL, at)))"
    term_counts = """transform(ends, (last, run) -> named_struct(
        'term', words[last], 'n', bigint(last - coalesce(get(ends, run - 1), -1))
    ))"""
    return (
        repartition_small_scan(documents)
        .select("doc_id", F.sort_array(tokenize_words("text")).alias("words"))
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr("doc_id", f"inline({term_counts})")
    )


def estimate_frequent_words(
    df: DataFrame, column: str = "text", min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Estimate which words account for at least ``min_share`` of the ``total`` word count.

    Each task keeps a fixed-size frequent-items sketch to avoid shuffling the vocabulary. ``n`` is
    within ``error * total`` of the true count. Words with a true share below
    ``min_share - 2 * error`` are never reported.
    """
    # The sketch overcounts by at most 3.5 times the total, divided by its number of counters.
    num_counters = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    # The assignment of sketches to merge groups does not affect the error bound.
    text_df = repartition_small_scan(df.select(column))
    sketch_group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias(
        "sketch_group"
    )
    words = text_df.select(sketch_group, column).withColumn(
        "term", F.explode(tokenize_words(column))
    )
    return (
        words.groupBy("sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {num_counters}) AS sketch"),
            F.expr("count(*) n"),
        )
        # Group by a constant: a global aggregate would try to combine zero sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(n) total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (term, n)", "total"
        )
        .where(F.col("n") >= (min_share - error) * F.col("total"))
    )
