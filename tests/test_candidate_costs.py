"""Tests that item id lookup parallelism scales with candidate count when the item table is shuffled."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from gleanery.operators import balance
from gleanery.operators.itemsets import find_candidate_itemsets
from gleanery.operators.pruning import Thresholds, prune
from tests.support import assert_rows_equal, collect_rows, settings

ITEMS = "abcdefghijklmnop"


def test_item_id_lookup_bounds_candidates_per_task(spark, monkeypatch):
    monkeypatch.setattr(balance, "TASK_ROWS", 3_000)
    baskets = [[f"{user}{item}" for item in ITEMS] for user in range(25)]
    rows = [(str(user), item) for user, basket in enumerate(baskets) for item in basket]
    user_items_df = spark.createDataFrame(rows, "user_id string, item_id string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = find_candidate_itemsets(
            prune(user_items_df, Thresholds(1, 1), in_id_order=True), min_support=1
        )
        candidate_rows = collect_rows(candidates_df.select(F.spark_partition_id(), "*"))
    subsets = (
        items for basket in baskets for k in (3, 4) for items in combinations(basket, k)
    )
    assert_rows_equal(
        [row[1:] for row in candidate_rows],
        [(items, len(items), 1, True) for items in subsets],
    )
    assert max(Counter(row[0] for row in candidate_rows).values()) <= 2 * 3_000
