"""Tests that task count scales with user-itemset rows when frequent itemsets must be shuffled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanery.operators import balance
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import prune
from tests.support import collect_rows, settings


@pytest.mark.parametrize(("count_repeats", "tasks"), [(False, 20), (True, 25)])
def test_user_itemset_rows_per_task_are_bounded(
    spark, monkeypatch, count_repeats, tasks
):
    """Check partition sizes when each group of ten users has the same five items, each twice.

    Counting duplicates raises the total support to 40,000, so the row estimate is capped at
    half the sum of squared basket sizes (12,500).
    """
    monkeypatch.setattr(balance, "TASK_ROWS", 500)
    interactions_df = spark.range(5_000).selectExpr(
        "string(id DIV 5) AS user_id", "string(id DIV 50 * 5 + id % 5) AS item_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baskets = prune(interactions_df.union(interactions_df), in_id_order=True)
        user_itemsets_df = mine_itemsets(
            baskets, max_size=2, count_repeats=count_repeats
        ).holders()
        actual = collect_rows(
            user_itemsets_df.select(F.spark_partition_id(), "user_id")
        )
    assert Counter(user for _, user in actual) == {
        str(user): 10 for user in range(1_000)
    }
    partition_sizes = Counter(partition_id for partition_id, _ in actual)
    assert len(partition_sizes) == tasks and max(partition_sizes.values()) <= 2 * 500
