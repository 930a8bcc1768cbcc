"""Tests that approximate counts stay within their documented error bounds."""

from collections import Counter

from gleanery.operators.itemsets import (
    find_frequent_itemsets,
    find_itemsets_by_relative_support,
)
from gleanery.operators.profiling import estimate_distinct_raters
from gleanery.operators.pruning import prune
from gleanery.operators.words import estimate_frequent_words
from gleanery.plans import ratings, text, text_sql
from tests.support import assert_rows_equal, collect_rows, run_sql


def test_distinct_rater_estimate_is_exact_on_small_edge_case_data(spark, odd_folder):
    exact_sql = """SELECT item_id, count(*), count(DISTINCT user_id) FROM ratings
               WHERE item_id IS NOT NULL GROUP BY item_id"""
    assert_rows_equal(
        ratings.estimated_item_raters(spark, odd_folder), run_sql(exact_sql, odd_folder)
    )


def test_distinct_rater_estimate_handles_popular_and_unrated_items(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "IF(id < 5, 'unrated', 'hit') AS item_id",
        "IF(id < 5, NULL, string(id DIV 2)) AS user_id",
    )
    rater_counts = {
        item: estimate
        for item, _, estimate in collect_rows(estimate_distinct_raters(ratings_df))
    }
    assert rater_counts["unrated"] == 0 and abs(rater_counts["hit"] - 100_000) < 5_000


def test_relative_support_mining_is_exact_when_threshold_excludes_most_items(spark):
    item_expr = "string(int(300 * pow(pmod(xxhash64(id), 1000) / 1000, 6))) AS item_id"
    pruned = prune(
        spark.range(120_000).selectExpr("string(id DIV 6) AS user_id", item_expr)
    )
    expected = collect_rows(find_frequent_itemsets(pruned, 20).where("support >= 300"))
    assert {size for _, size, _ in expected} == {2, 3}
    assert_rows_equal(
        find_itemsets_by_relative_support(pruned, min_share=300 / pruned.user_count),
        expected,
    )


def test_frequent_word_error_is_bounded_when_vocabulary_exceeds_sketch_capacity(spark):
    word = "IF(id % 2 = 0, concat('rare', id), string(int(1000 / (1 + pmod(xxhash64(id), 1000)))))"
    lines_df = spark.range(400_000, numPartitions=2).selectExpr(f"{word} AS text")
    exact_counts = Counter(word for (word,) in collect_rows(lines_df))
    actual = collect_rows(estimate_frequent_words(lines_df))

    assert {word for word, n in exact_counts.items() if n >= 400} <= {
        word for word, _, _ in actual
    }
    for word, n, total in actual:
        assert (
            total == 400_000
            and exact_counts[word] >= 320
            and abs(n - exact_counts[word]) <= 40
        )


def test_frequent_words_handle_edge_cases_and_empty_input(spark, odd_folder):
    exact_sql = f"SELECT term, n, (sum(n) OVER ())::BIGINT FROM ({text_sql.SORTED_CRAWL_VOCABULARY})"
    assert_rows_equal(
        text.frequent_crawl_words(spark, odd_folder), run_sql(exact_sql, odd_folder)
    )
    assert estimate_frequent_words(
        spark.createDataFrame([("",), (None,)], "text string")
    ).isEmpty()
