"""Tests that hot keys, large groups and long files give complete results without task skew."""

from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from gleanery.operators import balance, pairs
from gleanery.operators.balance import fits_broadcast, lookup_join
from gleanery.operators.ordering import (
    add_global_row_number,
    running_max,
    top_n_per_group,
)
from gleanery.sources.scratch import store
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, at_scale, how):
    keys = ["hot"] * 50 + [None] * 30 + ["unmatched"] * 30 + ["cool", "other"]
    facts_df = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    rows = [("hot", 1), ("hot", 2), ("cool", 3), (None, 4)]
    lookup_df = store(spark.createDataFrame(rows, "key string, value int"))
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, at_scale):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "string(id DIV 1000) AS key"
    )
    with settings(spark, NO_COALESCE_CONFIG):
        joined_df = lookup_join(duplicates_df, store(duplicates_df.distinct()), "key")
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) <= 400


def test_large_compressible_table_does_not_fit_broadcast(spark, monkeypatch):
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 50_000)
    assert fits_broadcast(store(spark.range(100).select(F.lit("same"))))
    assert not fits_broadcast(store(spark.range(1_000_000).select(F.lit("same"))))


def test_tiling_large_group_bounds_tile_size_and_preserves_pairs(spark, at_scale):
    groups = {"wide": range(40), "narrow": [1, 2, 3], "single": [1]}
    rows = [
        (name, member) for name, members in groups.items() for member in members
    ] * 2
    rows = spark.createDataFrame(rows, "name string, member bigint")
    tiles = pairs.tile_groups(
        rows, ["name"], "member", [], F.col("name") == "wide"
    ).stored()
    expected_counts = Counter(
        pair for members in groups.values() for pair in combinations(members, 2)
    )

    assert tiles.rows.agg(F.max(F.size("lefts"))).first()[0] <= 2 * pairs.BLOCK_SIZE
    totals_df = tiles.totals(F.count("*").alias("n"), is_hot=F.col("left") == 1)
    assert_rows_equal(totals_df, [(*pair, n) for pair, n in expected_counts.items()])
    candidates_df = store(
        spark.createDataFrame([(1, 2), (5, 39), (7, 99)], "left bigint, right bigint")
    )
    expected_pairs = [("wide", 1, 2), ("narrow", 1, 2), ("wide", 5, 39)]
    assert_rows_equal(
        tiles.pairs_among(candidates_df).select("name", "left", "right"), expected_pairs
    )


def test_rows_are_numbered_across_partitions(spark):
    words = [str(n * 7 % 100) for n in range(100)]
    with settings(spark, NO_COALESCE_CONFIG):
        numbered_df = add_global_row_number(
            spark.createDataFrame(words, "string"), ["value"], "at", start=1
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df,
        [(word, row_number) for row_number, word in enumerate(sorted(words), start=1)],
    )


def test_running_max_propagates_across_chunks(spark, skewed):
    values = [None, 3, *[None] * 9, 2, 8, None, None]
    rows = [
        (file, 3 * index, value) for file in "ab" for index, value in enumerate(values)
    ]
    cumulative_max = list(accumulate(values, lambda acc, x: max(acc or 0, x or 0)))
    df = spark.createDataFrame(rows, "file string, at bigint, mark int")
    expected = [
        (file, position, cumulative_max[position // 3]) for file, position, _ in rows
    ]
    assert_rows_equal(running_max(df, "file", "at", ["mark"]), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(10).selectExpr("id % 2 AS parity", "id")
    top_df = top_n_per_group(df, ["parity"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_rows_equal(top_df, [(0, 8, 1), (0, 6, 2), (1, 9, 1), (1, 7, 2)])
