"""Tests for the physical plan properties that matter most at scale."""

import re

from gleanery.plans import matrix, sentiment, tagging, text
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_topic_posts_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    plan = get_physical_plan(sentiment.topic_posts(spark, odd_folder))
    assert (
        "EqualTo(lang,en)" in plan
        and "created_at" not in plan
        and count_shuffles(plan) == 0
    )


def test_scoring_shuffles_posts_once_without_shuffling_tokens(spark, odd_folder):
    plan = get_physical_plan(sentiment.post_lexicon_scores(spark, odd_folder))
    post_shuffles = re.findall(r"\) Exchange\nInput .*post_id", plan)
    assert len(post_shuffles) == 1 and "latitude" not in plan and "Python" not in plan


def test_term_frequencies_sort_each_document_once_without_shuffling(spark, odd_folder):
    plan = get_physical_plan(text.term_frequencies(spark, odd_folder))
    assert count_shuffles(plan) == 0 and plan.count("sort_array") == 1


def test_matrix_product_pushes_down_label_filters(spark, odd_folder):
    plan = get_physical_plan(matrix.usage_spend_product(spark, odd_folder))
    assert "EqualTo(label,usage)" in plan and "EqualTo(label,spend)" in plan


def test_rule_tagging_uses_no_python_udfs(spark, odd_folder):
    assert "Python" not in get_physical_plan(tagging.opinion_phrases(spark, odd_folder))
