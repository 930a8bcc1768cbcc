"""Tests for pruning, mining and association rules against brute-force and hand-computed results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from gleanery.operators import itemsets, rules
from gleanery.operators.mining import mine_itemsets
from gleanery.operators.partners import find_cooccurring_items
from gleanery.operators.pruning import (
    Thresholds,
    compute_k_core,
    prune,
    prune_interactions,
)
from tests.support import assert_rows_equal, collect_rows

KEEP_ALL = Thresholds(item_rows=1, user_rows=1)
TWO_CLUSTER_ROWS = [
    (f"u{n:02d}", item) for n in range(20) for item in ("abcde" if n < 10 else "vwxyz")
]


def holdings(spark, rows):
    return (
        spark.createDataFrame(rows, "user_id string, item_id string")
        .coalesce(2)
        .checkpoint()
    )


def make_skewed_rows() -> list[tuple[str, str]]:
    """Generate random baskets with a hot item, correlated items, duplicates and two heavy users."""
    rng = random.Random(5)
    items = [f"i{n}" for n in range(26)]
    rows = [
        (f"u{n}", item)
        for n in range(30)
        for item in rng.choices(items[:11], k=n % 8 + 1)
    ]
    rows += [(f"u{n}", "best seller") for n in range(22)]
    rows += [(f"u{n}", item) for n in range(3) for item in items[12:16]]
    rows += [
        ("collector", item)
        for item in [*items, "best seller", "i1", "i20", "i21", "i21"]
    ]
    return rows + [("rival", item) for item in [*items[2:], "i20", "i25", "i25"]]


def brute_force_support(
    rows, min_support: int, count_repeats: bool = False
) -> dict[tuple, int]:
    """Return the support of every observed pair and every observed larger candidate itemset."""
    baskets = defaultdict(Counter)
    for user, item in rows:
        baskets[user][item] += 1
    supports = Counter()
    for size in (2, 3, 4):
        for basket in baskets.values():
            for itemset in combinations(sorted(basket), size):
                supports[itemset] += (
                    math.prod(map(basket.get, itemset)) if count_repeats else 1
                )
    candidates = {}
    for itemset, support in supports.items():
        parents = [itemset[:-1], (*itemset[:-2], itemset[-1])]
        if len(itemset) == 2 or all(
            candidates.get(parent, 0) >= min_support for parent in parents
        ):
            candidates[itemset] = support
    return candidates


def test_pruning_is_single_pass_and_k_core_iterates_to_convergence(spark):
    core_rows = [(user, item) for user in ("p", "q") for item in ("x", "y")]
    chain_rows = [(f"c{n}", f"link{n + step}") for n in range(4) for step in (0, 1)]
    interactions_df = holdings(
        spark, [*core_rows, *chain_rows, (None, "link0"), ("p", None)]
    )
    thresholds = Thresholds(item_rows=2, user_rows=2)

    assert_rows_equal(
        prune_interactions(interactions_df, Thresholds(2, 1)),
        [*core_rows, *chain_rows[:-1]],
    )
    assert_rows_equal(
        prune_interactions(interactions_df, thresholds), [*core_rows, *chain_rows[:-2]]
    )
    assert_rows_equal(
        compute_k_core(interactions_df, thresholds), [(*row, 1) for row in core_rows]
    )


@pytest.mark.parametrize("count_repeats", [False, True])
def test_skewed_baskets_match_brute_force(spark, skewed, count_repeats):
    rows = make_skewed_rows()
    baskets = prune(holdings(spark, rows), KEEP_ALL, in_id_order=count_repeats)
    assert baskets.dominant_users(2) == ["collector", "rival"]

    supports = brute_force_support(rows, 5, count_repeats)
    expected = [(itemset, len(itemset), n) for itemset, n in supports.items() if n >= 5]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert_rows_equal(
        itemsets.find_frequent_itemsets(baskets, 5, count_repeats=count_repeats),
        expected,
    )


def test_candidates_include_itemsets_found_only_in_oversized_baskets(spark, at_scale):
    rows = make_skewed_rows()
    baskets = prune(holdings(spark, rows), KEEP_ALL, in_id_order=True)
    supports = {
        itemset: n
        for itemset, n in brute_force_support(rows, 5).items()
        if len(itemset) > 2
    }
    expected = [(itemset, len(itemset), n, n >= 5) for itemset, n in supports.items()]
    assert_rows_equal(itemsets.find_candidate_itemsets(baskets, 5), expected)


def test_top_cooccurring_items_are_exact_with_three_oversized_baskets(spark, skewed):
    rows = make_skewed_rows() + [("third", f"i{n}") for n in range(1, 60, 2)]
    supports = Counter(item for _, item in set(rows))
    cooccurrences = defaultdict(list)
    for (a, b, *rest), support in brute_force_support(rows, 1).items():
        if not rest:
            cooccurrences[a].append((-support, b))
            cooccurrences[b].append((-support, a))
    expected = [
        (item, rank, neighbor, -negated_support, -negated_support / supports[item])
        for item, neighbors in cooccurrences.items()
        for rank, (negated_support, neighbor) in enumerate(
            sorted(neighbors)[:3], start=1
        )
    ]
    baskets = prune(holdings(spark, rows), KEEP_ALL, in_id_order=True)
    assert_rows_equal(find_cooccurring_items(baskets, limit=3), expected)


def test_itemsets_of_any_size_match_fp_growth(spark):
    interactions_df = holdings(spark, make_skewed_rows())
    baskets_df = interactions_df.groupBy("user_id").agg(
        F.collect_set("item_id").alias("items")
    )
    fp_growth_df = (
        FPGrowth(minSupport=3.5 / baskets_df.count()).fit(baskets_df).freqItemsets
    )
    expected_df = fp_growth_df.selectExpr(
        "sort_array(items)", "size(items) AS k", "freq"
    ).where("k > 1")
    assert_rows_equal(
        itemsets.find_frequent_itemsets(
            prune(interactions_df, KEEP_ALL), 4, max_size=None
        ),
        expected_df,
    )


def test_counting_duplicates_can_raise_confidence_above_one(spark):
    baskets = prune(
        holdings(spark, [*TWO_CLUSTER_ROWS, ("u00", "a")]), in_id_order=True
    )
    actual = collect_rows(
        rules.generate_association_rules(mine_itemsets(baskets, count_repeats=True))
    )
    assert len(actual) == 40
    matching_rules = [rule for rule in actual if rule[:2] == (("b", "c", "d"), "a")]
    assert_rows_equal(matching_rules, [(("b", "c", "d"), "a", 11, 1.1, 0.55)])


def test_drops_rules_with_infrequent_antecedents(spark):
    rows = [row for row in TWO_CLUSTER_ROWS if row != ("u09", "e")] + [
        ("u99", "e"),
        ("u00", "a"),
    ]
    mined = mine_itemsets(
        prune(holdings(spark, rows), in_id_order=True), count_repeats=True
    )
    actual = collect_rows(rules.generate_association_rules(mined))
    assert len(actual) == 32 and all(consequent != "a" for _, consequent, *_ in actual)


def test_fully_pruned_input_yields_no_itemsets_or_rules(spark):
    mined = mine_itemsets(prune(holdings(spark, [("u", "a"), (None, None)])))
    assert_rows_equal(
        itemsets.summarize_mining(mined), [(size, 0, 0, 0) for size in (2, 3, 4)]
    )
    assert rules.generate_association_rules(mined).isEmpty()


def test_invalid_settings_raise_value_error(spark):
    baskets = prune(holdings(spark, TWO_CLUSTER_ROWS))
    with pytest.raises(ValueError, match="in_id_order"):
        mine_itemsets(baskets, count_repeats=True)
    with pytest.raises(ValueError, match="min_support"):
        mine_itemsets(baskets, min_support=0)
