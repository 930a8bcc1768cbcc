"""Tests that decoding item IDs for longer itemsets needs no extra item table copies per task."""

from itertools import combinations

import pytest

from gleanery.operators.itemsets import find_closed_itemsets
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.pruning import Thresholds, prune
from gleanery.sources.scratch import store
from tests.support import assert_rows_equal, get_physical_plan

ITEMS = "abcdefg"


@pytest.fixture(scope="module")
def baskets(spark):
    """Build baskets for ten users with every item and one user with only the last five."""
    rows = [(f"u{user}", item) for user in range(10) for item in ITEMS]
    rows += [("u10", item) for item in ITEMS[2:]]
    interactions_df = spark.createDataFrame(rows, "user_id string, item_id string")
    return prune(store(interactions_df), Thresholds(1, 1))


def test_long_itemsets_do_not_require_one_join_per_item(baskets):
    itemsets_df = (
        mine_itemsets(baskets, max_size=None).table().select("items", "k", "support")
    )
    expected = [
        (items, k, 10 + (items[0] >= "c"))
        for k in range(2, 8)
        for items in combinations(ITEMS, k)
    ]
    assert 0 < get_physical_plan(itemsets_df).count("Join type") <= 5
    assert_rows_equal(itemsets_df, expected)


def test_closed_itemsets_do_not_require_fifth_lookup_join(baskets):
    plan = get_physical_plan(mine_itemsets(baskets, max_size=5).table())
    assert "item4" in plan and "item5" not in plan
    assert_rows_equal(
        find_closed_itemsets(baskets, max_size=5), [(tuple("cdefg"), 5, 11, False)]
    )
