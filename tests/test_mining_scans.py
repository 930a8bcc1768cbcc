"""Tests that itemset mining skips unnecessary scans and still detects hot items."""

from itertools import combinations

from gleanery.operators import balance, interactions
from gleanery.operators.itemsets import find_frequent_itemsets
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import Thresholds, prune
from gleanery.sources.scratch import store
from tests.costs import measured
from tests.support import assert_rows_equal


def build_baskets(spark, rows):
    interactions_df = store(
        spark.createDataFrame(rows, "user_id string, item_id string")
    )
    return prune(interactions_df, Thresholds(1, 1))


def test_single_heavy_user_does_not_trigger_extra_input_scan(spark, monkeypatch):
    monkeypatch.setattr(interactions, "HOT_ITEM_PAIRS", 2_000)
    rows = [(f"u{n}", item) for n in range(100) for item in "ab"] + [
        ("heavy", "c")
    ] * 50
    baskets = build_baskets(spark, rows)
    with measured(spark) as costs:
        assert_rows_equal(find_frequent_itemsets(baskets), [(("a", "b"), 2, 100)])
    assert costs.scans.count(len(rows)) == 1


def test_items_exceeding_row_or_pair_threshold_are_hot(spark, monkeypatch):
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(interactions, "HOT_ITEM_PAIRS", 39)
    rows = [(f"u{n}", item) for n in range(20) for item in ("busy", f"own{n}")]
    baskets = build_baskets(spark, rows + [(f"v{n}", "common") for n in range(31)])
    hot_items_df = baskets.items.where(baskets.all_hot("item_code"))
    assert_rows_equal(hot_items_df.select("item_id"), [("busy",), ("common",)])
    assert baskets.all_hot("c1", "c2") is not None
    assert baskets.all_hot("c1", "c2", "c3") is None


def test_reads_only_extendable_user_itemsets_in_single_scan(spark, monkeypatch):
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", 30)
    rows = [(f"u{n}", item) for n in range(35) for item in ("abc" if n < 20 else "c")]
    baskets = build_baskets(
        spark, [*rows, *rows[:3], (None, "a"), ("u0", None), (None, None)]
    )
    with measured(spark) as costs:
        actual_df = find_frequent_itemsets(baskets)
    assert_rows_equal(
        actual_df, [(items, k, 20) for k in (2, 3) for items in combinations("abc", k)]
    )
    # Each full basket has pairs under two prefix items, but only one prefix extends to a triple.
    assert (costs.scans.count(2 * 20), costs.scans.count(20)) == (0, 1)


def test_user_itemsets_are_available_when_not_persisted_or_extendable(spark):
    rows = [(user, item) for user in ("ab", "cd") for item in user]
    mined = mine_itemsets(build_baskets(spark, rows), min_support=1, keep_holders=False)
    user_itemsets_df = (
        mined.holders().join(mined.table(), "codes").select("user_id", "items")
    )
    assert_rows_equal(user_itemsets_df, [("ab", ("a", "b")), ("cd", ("c", "d"))])
