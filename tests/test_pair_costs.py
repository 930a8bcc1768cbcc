"""Tests that task count scales with pair count, bounding the aggregation state per task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanery.operators import balance, pairs
from tests.support import collect_rows


@pytest.mark.parametrize("both_ways", [False, True])
@pytest.mark.parametrize("baskets", [50, 400])
def test_pairs_aggregated_per_task_are_bounded(spark, monkeypatch, baskets, both_ways):
    monkeypatch.setattr(balance, "TASK_ROWS", 2_000, raising=False)
    members_df = spark.range(20 * baskets).selectExpr(
        "id DIV 20 AS basket", "id AS member"
    )
    tiles = pairs.tile_groups(members_df, ["basket"], "member", [], None)
    pair_counts_df = tiles.totals(F.count("*").alias("n"), both_ways=both_ways)
    partition_sizes = Counter(
        collect_rows(pair_counts_df.where("n = 1").select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == baskets * (380 if both_ways else 190)
    assert max(partition_sizes.values()) <= 2 * 2_000
