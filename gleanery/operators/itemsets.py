"""Frequent itemset mining and the reports derived from it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join, count_rows_by_key, union_all
from gleanery.operators.interactions import Interactions
from gleanery.operators.mining import MAX_SIZE, MIN_SUPPORT, Itemsets, mine_itemsets
from gleanery.sources.scratch import store


def find_frequent_itemsets(
    baskets: Interactions,
    min_support: int = MIN_SUPPORT,
    max_size: int | None = MAX_SIZE,
    count_repeats: bool = False,
) -> DataFrame:
    """Return ``items``, ``k`` and ``support`` for each itemset found by ``mine_itemsets``."""
    mined = mine_itemsets(
        baskets, min_support, max_size, count_repeats, keep_holders=False
    )
    return mined.table().select("items", "k", "support")


def compute_item_support(baskets: Interactions) -> DataFrame:
    """Return each retained item's basket count (``support``), ``row_count`` and basket ``share``."""
    return (
        count_rows_by_key(baskets.rows, "item_id", "user_id")
        .groupBy("item_id")
        .agg(F.count("*").alias("support"), F.sum("row_count").alias("row_count"))
        .withColumn("share", F.try_divide("support", F.lit(baskets.user_count)))
    )


def find_candidate_itemsets(
    baskets: Interactions, min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return candidate itemsets of three or more items, with ``support`` and ``is_frequent``.

    An itemset is a candidate if removing either of its two largest ids leaves a frequent itemset.
    Only candidates that occur in at least one basket are returned.
    """
    baskets.require_id_order("listing candidates")
    candidates = mine_itemsets(baskets, min_support, max_size).candidates(
        range(3, max_size + 1)
    )
    return candidates.selectExpr(
        "items", "k", "support", f"support >= {min_support} AS is_frequent"
    )


def find_supporting_users(mined: Itemsets, size: int = MAX_SIZE) -> DataFrame:
    """Return each frequent itemset of ``size`` items with every ``user_id`` that supports it.

    ``matches`` is the product of the user's row counts for those ``items``.
    """
    baskets = mined.baskets
    itemsets = store(mined.table([size]))
    key_counts = itemsets.withColumnRenamed("support", "row_count")
    users = lookup_join(
        mined.holders([size]),
        itemsets.select("codes", "items"),
        "codes",
        loads=key_counts,
    )
    duplicates = store(
        count_rows_by_key(baskets.rows, "user_id", "item_code").where("row_count > 1")
    )
    user_items = users.select(
        "items", "user_id", F.posexplode("codes").alias("place", "item_code")
    )
    count_exprs = [
        f"coalesce(max(IF(place = {pos}, row_count, NULL)), 1)" for pos in range(size)
    ]
    return (
        lookup_join(user_items, duplicates, ["user_id", "item_code"], "left")
        .groupBy("items", "user_id")
        .agg(F.expr(" * ".join(count_exprs)).alias("matches"))
    )


def summarize_mining(mined: Itemsets, max_size: int = MAX_SIZE) -> DataFrame:
    """Count ``baskets``, ``candidates`` and ``frequent`` itemsets for each size ``k``.

    Sizes with no itemsets are included. Candidates are counted without being enumerated:
    ``n`` itemsets with the same prefix generate ``n (n - 1) / 2`` candidates.
    """
    itemsets = mined.table(mined.levels)
    prefix_counts = count_rows_by_key(
        itemsets.selectExpr("k", "slice(items, 1, k - 1) AS prefix"), "k", "prefix"
    )
    counts = prefix_counts.selectExpr(
        "stack(2, k, 0L, row_count, k + 1, row_count * (row_count - 1) DIV 2, 0L)"
        " AS (k, candidates, frequent)"
    )
    all_sizes = itemsets.sparkSession.range(2, max_size + 1, numPartitions=1)
    return (
        counts.union(all_sizes.selectExpr("int(id)", "0L", "0L"))
        .where(F.col("k").between(2, max_size))
        .groupBy("k")
        .agg(
            F.lit(mined.baskets.user_count).cast("bigint").alias("baskets"),
            F.sum("candidates").alias("candidates"),
            F.sum("frequent").alias("frequent"),
        )
    )


def find_closed_itemsets(
    baskets: Interactions, min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return the closed frequent itemsets: those with no superset of equal support.

    ``is_maximal`` flags those with no frequent superset. Both checks require mining up to
    ``max_size + 1``.
    """
    itemsets = store(find_frequent_itemsets(baskets, min_support, max_size + 1))
    exploded = itemsets.where("k > 2").select(
        "items", "support", F.explode("items").alias("item_id")
    )
    supports = union_all(
        [
            itemsets.where(f"k <= {max_size}").select("items", "support"),
            exploded.selectExpr(
                "array_remove(items, item_id) AS items", "support AS extended"
            ),
        ]
    )
    return (
        supports.groupBy("items")
        .agg(F.max("support").alias("support"), F.max("extended").alias("extended"))
        .where("extended IS NULL OR extended < support")
        .selectExpr(
            "items", "size(items) AS k", "support", "extended IS NULL AS is_maximal"
        )
    )


def find_itemsets_by_relative_support(
    baskets: Interactions,
    min_share: float = 0.001,
    min_support: int = MIN_SUPPORT,
    max_size: int = MAX_SIZE,
) -> DataFrame:
    """Return itemsets that meet both ``min_share`` (relative) and ``min_support`` (absolute).

    All baskets are mined, so support counts are exact. The threshold scales with the data, so the
    number of frequent items stays bounded, and only those items are paired.
    """
    threshold = max(min_support, math.ceil(round(min_share * baskets.user_count, 9)))
    return find_frequent_itemsets(baskets, threshold, max_size)
