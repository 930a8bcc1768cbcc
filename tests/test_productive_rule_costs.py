"""Tests that task count scales with rule count, bounding the rules compared per task."""

from collections import Counter

from pyspark.sql import functions as F

from gleanery.operators import balance
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import Thresholds, prune
from gleanery.operators.rules import find_productive_rules
from gleanery.sources.scratch import store
from tests.support import collect_rows


def test_rules_compared_per_task_are_bounded(spark, monkeypatch):
    # Each of the 30 groups has ten users who share the same five items.
    interactions_df = spark.range(30 * 10 * 5).selectExpr(
        "string(id DIV 5) AS user_id", "concat(id DIV 50, '-', id % 5) AS item_id"
    )
    mined = mine_itemsets(prune(store(interactions_df), Thresholds(1, 1)), max_size=2)
    monkeypatch.setattr(balance, "TASK_ROWS", 40)
    partition_sizes = Counter(
        collect_rows(find_productive_rules(mined).select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 30 * 5 * 4
    assert max(partition_sizes.values()) <= 2 * 40
