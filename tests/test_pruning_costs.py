"""Tests that pruning task count scales with input size, even with few shuffle partitions set."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanery.operators import balance
from gleanery.operators.pruning import prune
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.mark.parametrize(("users", "hot_key_rows"), [(1_000, 250_000), (4_000, 100)])
def test_ratings_joined_per_task_are_bounded(spark, monkeypatch, users, hot_key_rows):
    monkeypatch.setattr(balance, "TASK_ROWS", 500)
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", hot_key_rows)
    retained_df = spark.range(5 * users).selectExpr(
        "string(id DIV 5) AS user_id", "string(IF(id % 5 = 0, 0, id % 250)) AS item_id"
    )
    dropped_df = spark.createDataFrame(
        [("0", "x"), ("x", "0"), (None, "0"), ("0", None)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = prune(retained_df.union(dropped_df)).rows
    assert_rows_equal(actual_df.select("user_id", "item_id"), retained_df)
    assert (
        max(Counter(collect_rows(actual_df.select(F.input_file_name()))).values())
        <= 2 * 500
    )
