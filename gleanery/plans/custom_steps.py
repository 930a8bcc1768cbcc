"""Queries built from plain Python mappers and reducers, which also serve as usage examples."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.text import WORD_PATTERN
from gleanery.operators.mapreduce import (
    GroupedValues,
    flat_map,
    map_reduce,
    reduce_groups,
)
from gleanery.operators.pruning import filter_finite_ratings
from gleanery.sources.tables import read_table

WORD_PAIR_SCHEMA = "doc_id bigint, first_word string, second_word string, n bigint"
MEDIAN_SCHEMA = "item_id string, n bigint, median double, mode double"
TERM_STATS_SCHEMA = (
    "term string, n bigint, doc_count bigint, top_count bigint, top_doc_id bigint"
)


def _words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower()) if text else []


def emit_word_pairs(doc_id: int, text: str | None) -> Iterator[tuple]:
    """Mapper: emit each distinct bigram in a document with its count."""
    for (first, second), count in Counter(pairwise(_words(text))).items():
        yield doc_id, first, second, count


def summarize_ratings(item_id: str, ratings: GroupedValues) -> tuple:
    """Reducer: compute the exact median and mode in a single pass over sorted runs."""
    lower_idx = (len(ratings) - 1) // 2
    upper_idx = len(ratings) // 2
    median, mode, mode_count, offset = 0.0, None, 0, 0
    for rating, count in ratings.runs():
        middle_count = (offset <= lower_idx < offset + count) + (
            offset <= upper_idx < offset + count
        )
        median += rating * (middle_count / 2)
        if count > mode_count:
            mode, mode_count = rating, count
        offset += count
    return item_id, len(ratings), median, mode


def emit_term_stats(doc_id: int, text: str | None) -> Iterator[tuple]:
    """Mapper: emit partial statistics for each term in a single document."""
    for term, count in Counter(_words(text)).items():
        yield term, count, 1, count, doc_id


def merge_term_stats(one: tuple, other: tuple) -> tuple:
    """Combiner: merge a term's partial statistics from two sets of documents."""
    term_count, doc_count, top_count, top_doc_id = one
    other_term_count, other_doc_count, other_top_count, other_top_doc_id = other
    if (other_top_count, top_doc_id) > (top_count, other_top_doc_id):
        top_count = other_top_count
        top_doc_id = other_top_doc_id
    return (
        term_count + other_term_count,
        doc_count + other_doc_count,
        top_count,
        top_doc_id,
    )


def total_term_stats(term: str, parts: GroupedValues) -> tuple:
    """Reducer: aggregate a term's statistics across all documents."""
    return term, *reduce(merge_term_stats, parts)


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in each document."""
    return flat_map(
        read_table(spark, data_dir, "documents"), emit_word_pairs, WORD_PAIR_SCHEMA
    )


def item_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and mode of each item's ratings."""
    ratings = filter_finite_ratings(read_table(spark, data_dir, "ratings")).where(
        "item_id IS NOT NULL"
    )
    return reduce_groups(
        ratings.select("item_id", "rating"), summarize_ratings, MEDIAN_SCHEMA
    )


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's total count, document frequency and the document that uses it most."""
    return map_reduce(
        read_table(spark, data_dir, "documents"),
        mapper=emit_term_stats,
        mapped_schema=TERM_STATS_SCHEMA,
        reducer=total_term_stats,
        schema=TERM_STATS_SCHEMA,
        combiner=merge_term_stats,
    )
