"""Tests for user-defined mappers, reducers and taggers."""

from operator import add

import pytest

from gleanery.operators import mapreduce
from gleanery.operators.mapreduce import flat_map, map_reduce, reduce_groups
from gleanery.operators.tagging import (
    RuleTagger,
    tag_lines,
    tag_tokens,
    tagged_line_counts,
)
from gleanery.operators.words import word_count
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, "to be or not to be"), (2, "be a_b"), (3, "be a_b"), (4, ""), (5, None)]
    return (
        spark.createDataFrame(rows, "id bigint, text string").coalesce(2).checkpoint()
    )


@pytest.mark.parametrize("combiner", [None, add])
def test_map_reduce_matches_word_count(lines, combiner, monkeypatch):
    monkeypatch.setattr(mapreduce, "COMBINER_KEYS", 2)
    counts_df = map_reduce(
        lines,
        lambda _, text: [(word, 1) for word in (text or "").split()],
        "term string, n bigint",
        lambda word, counts: (word, sum(counts)),
        "term string, n bigint",
        combiner,
    )
    assert_rows_equal(counts_df, word_count(lines))


def test_reducer_receives_sorted_values_and_can_stop_early(spark):
    def get_count_and_first(key, values) -> tuple:
        return key, len(values), next(iter(values))

    records_df = spark.range(30_000).selectExpr(
        "nullif(least(id % 10, 2), 1) key", "id DIV 20 value"
    )
    reduced_df = reduce_groups(
        records_df, get_count_and_first, "key long, n long, first long"
    )
    assert_rows_equal(reduced_df, [(0, 3_000, 0), (None, 3_000, 0), (2, 24_000, 0)])


def test_combiner_preaggregates_hot_key(spark):
    records_df = spark.range(10_000, numPartitions=4).selectExpr("'hot' AS key", "id")
    totals_df = reduce_groups(
        records_df,
        lambda key, values: (len(values), sum(values)),
        "parts long, total long",
        add,
    )
    assert_rows_equal(totals_df, [(4, sum(range(10_000)))])


def test_flat_map_requires_value_column(spark):
    with pytest.raises(ValueError, match="value column"):
        flat_map(spark.range(1), lambda key, value: [], "key long, value long")


def test_accepts_callable_as_tagger(lines):
    def tag_by_length(line: str) -> str:
        return " ".join(f"{word}_L{len(word)}" for word in line.split())

    short_lines_df = lines.where("id > 1")
    assert_rows_equal(
        tagged_line_counts(short_lines_df, tag_by_length),
        [("be_L2 a_b_L3", 2), ("", 1)],
    )
    expected_tokens = [
        (line_id, *token)
        for line_id in (2, 3)
        for token in [(1, "be", "L2"), (2, "a_b", "L3")]
    ]
    assert_rows_equal(tag_tokens(short_lines_df, tag_by_length), expected_tokens)


def test_whole_word_rule_takes_precedence_over_longest_suffix(spark):
    rules = [("is", "VBZ"), ("*s", "NNS"), ("*ous", "JJ")]
    tagger = RuleTagger(spark.createDataFrame(rules, ["pattern", "tag"]))
    line_df = spark.createDataFrame([("Is\tFamous  ous films ok",)], "text string")
    expected = "Is_VBZ Famous_JJ ous_JJ films_NNS ok_NN"
    assert_rows_equal(tag_lines(line_df, tagger).select("tagged"), [(expected,)])
