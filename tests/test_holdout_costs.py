"""Tests that holdout task count scales with user-itemset rows, bounding the itemsets per task."""

from math import comb

from gleanery.operators import balance
from gleanery.operators.pruning import Thresholds, prune
from gleanery.operators.rules import evaluate_rules_on_holdout
from gleanery.sources.scratch import store
from tests.costs import measured
from tests.support import collect_rows


def test_holdout_task_count_scales_with_user_itemset_rows(spark, monkeypatch):
    monkeypatch.setattr(balance, "TASK_ROWS", 60)
    # Two groups of 15 users share six items each. Ten users per group fall before the cutoff.
    interactions_df = spark.range(30 * 6).selectExpr(
        "string(id DIV 6) AS user_id",
        "concat(id DIV 90, '-', id % 6) AS item_id",
        "string(id DIV 6 % 15) AS ts",
    )
    baskets = prune(store(interactions_df), Thresholds(1, 1))
    with measured(spark) as costs:
        evaluation_df = evaluate_rules_on_holdout(baskets, cutoff_seconds=10)
    actual = collect_rows(
        evaluation_df.select("early_support", "late_matches", "late_support")
    )
    assert actual == [(10, 5, 5)] * 2 * sum(k * comb(6, k) for k in (2, 3, 4))
    assert costs.most_tasks >= 30 * sum(comb(6, k) for k in (1, 2, 3, 4)) / 60
