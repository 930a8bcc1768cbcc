"""Test that association rules are shuffled as lists and the pre-shuffle Bloom filter drops no matching rows."""

from gleanery.operators import balance
from gleanery.operators.balance import lookup_join, get_table_size_bytes
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import prune
from gleanery.operators.rules import recommend_by_rules
from gleanery.operators.sieve import apply_bloom_filter
from gleanery.sources.scratch import store
from tests.costs import measured
from tests.support import assert_rows_equal, collect_rows, settings

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_rule_candidates_are_not_shuffled_individually(spark):
    items = [f"i{n:02d}" for n in range(40)]
    rows = [(f"fan{n}", item) for n in range(40) for item in items]
    rows += [(f"casual{n}", item) for n in range(300) for item in items[:5]]
    rows += [(f"other{n}", item) for n in range(200) for item in "abcde"]
    baskets = prune(
        store(spark.createDataFrame(rows, "user_id string, item_id string"))
    )
    itemsets = mine_itemsets(baskets, max_size=2)
    with settings(spark, NO_BROADCAST_CONFIG), measured(spark) as metrics:
        actual = collect_rows(recommend_by_rules(itemsets, limit=2))

    top_recommendations = [(1, "i05", 40 / 340, 5), (2, "i06", 40 / 340, 5)]
    assert_rows_equal(
        actual,
        [(f"casual{n}", *entry) for n in range(300) for entry in top_recommendations],
    )
    assert metrics.most_shuffled_rows <= len(rows)


def test_bloom_filter_keeps_all_matches_and_reduces_shuffle(spark, monkeypatch):
    fact_df = store(spark.range(50_000).selectExpr("nullif(string(id), '1') AS key"))
    lookup_df = store(
        fact_df.where("int(key) % 50 = 0").selectExpr("key", "1 AS row_count")
    )
    monkeypatch.setattr(
        balance, "BROADCAST_BYTES", get_table_size_bytes(lookup_df) // 2
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), measured(
        spark
    ) as metrics:
        actual = collect_rows(
            lookup_join(
                apply_bloom_filter(fact_df, lookup_df, ["key"]),
                lookup_df,
                "key",
                "left_semi",
                lookup_df,
            )
        )
    assert_rows_equal(actual, lookup_df.select("key"))
    assert metrics.most_shuffled_rows < 5_000


def test_bloom_filter_keeps_rows_when_key_types_differ(spark, monkeypatch):
    lookup_df = store(spark.range(100))
    monkeypatch.setattr(
        balance, "BROADCAST_BYTES", get_table_size_bytes(lookup_df) // 2
    )
    assert (
        apply_bloom_filter(
            lookup_df.selectExpr("int(id) AS id"), lookup_df, ["id"]
        ).count()
        == 100
    )
