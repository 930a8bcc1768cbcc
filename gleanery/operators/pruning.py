"""Prune rare items and inactive users from a table of ``user_id`` and ``item_id``."""

import logging
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import is_finite
from gleanery.operators import balance
from gleanery.operators.balance import lookup_join, count_rows_by_key, union_all
from gleanery.operators.interactions import Interactions
from gleanery.operators.sieve import apply_bloom_filter
from gleanery.operators.summaries import compute_summary_rows
from gleanery.sources.scratch import (
    IterationCheckpointer,
    store,
    materialize_with_count,
    materialize_with_metrics,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Thresholds:
    """Minimum row counts required to keep an item or a user. Items are filtered first."""

    item_rows: int
    user_rows: int


BASKET_THRESHOLDS = Thresholds(item_rows=10, user_rows=5)
RECOMMENDER_THRESHOLDS = Thresholds(item_rows=25, user_rows=10)


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows whose rating is a finite number."""
    return ratings.where(is_finite("rating"))


def _filter_ids_by_count(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    counts = count_rows_by_key(df.where(F.col(key).isNotNull()), key)
    return counts.where(F.col("row_count") >= min_rows)


def popular_items(df: DataFrame, min_rows: int) -> DataFrame:
    """Return each ``item_id`` with a ``row_count`` of at least ``min_rows``, counting duplicates."""
    return _filter_ids_by_count(df, "item_id", min_rows)


def active_users(df: DataFrame, min_rows: int) -> DataFrame:
    """Return each ``user_id`` with a ``row_count`` of at least ``min_rows``, counting duplicates."""
    return _filter_ids_by_count(df, "user_id", min_rows)


def _add_item_codes(items: DataFrame, in_id_order: bool) -> DataFrame:
    """Add a unique ``item_code``. Hot keys get odd codes, so any task can identify them."""
    code = 2 * F.monotonically_increasing_id()
    code += (F.col("row_count") > balance.HOT_KEY_ROWS).cast("int")
    if in_id_order:
        return items.orderBy("item_id").withColumn("item_code", code)
    frequency_bucket = F.floor(2 * F.log2("row_count"))
    return items.withColumn("item_code", F.shiftleft(frequency_bucket, 56) + code)


def _filter_by_ids(
    df: DataFrame,
    ids: DataFrame,
    key: str,
    extra_expr: str,
    kept_rows: int,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Join ``df`` to the id counts. If that needs a shuffle, the result replaces the checkpoint."""
    candidates = apply_bloom_filter(df, ids, [key])
    matched = lookup_join(
        candidates, ids.selectExpr(key, extra_expr), key, loads=ids, fact_rows=kept_rows
    )
    return matched if balance.fits_broadcast(ids) else checkpointer.store(matched)


def prune(
    df: DataFrame, thresholds: Thresholds = BASKET_THRESHOLDS, in_id_order: bool = False
) -> Interactions:
    """Keep popular items, then the users with enough remaining rows, in a single pass.

    An item may end up below its threshold; ``compute_k_core`` iterates until none does.

    Args:
        in_id_order: assign item codes in id order. By default rarer items get lower codes, which
            limits the work on very popular items when itemsets are extended in code order.
    """
    max_rows = F.coalesce(F.max("row_count"), F.lit(0))
    kept_rows = F.coalesce(F.sum("row_count"), F.lit(0))
    items, item_stats = materialize_with_metrics(
        _add_item_codes(popular_items(df, thresholds.item_rows), in_id_order),
        fewest_rows=F.coalesce(F.min("row_count"), F.lit(0)),
        most_rows=max_rows,
        kept_rows=kept_rows,
    )
    checkpointer = IterationCheckpointer()
    popular = _filter_by_ids(
        df, items, "item_id", "item_code", item_stats["kept_rows"], checkpointer
    )
    users, user_stats = materialize_with_metrics(
        active_users(popular, thresholds.user_rows),
        user_count=F.count("*"),
        most_rows=max_rows,
        kept_rows=kept_rows,
        squares=F.coalesce(F.sum(F.pow("row_count", 2)), F.lit(0.0)),
    )
    _log.info(
        "kept %(user_count)d users, the largest with %(most_rows)d rows", user_stats
    )
    return Interactions(
        rows=_filter_by_ids(
            popular,
            users,
            "user_id",
            "row_count AS user_rows",
            user_stats["kept_rows"],
            checkpointer,
        ),
        items=items,
        users=users,
        user_count=user_stats["user_count"],
        fewest_item_rows=item_stats["fewest_rows"],
        most_item_rows=item_stats["most_rows"],
        most_user_rows=user_stats["most_rows"],
        squared_user_rows=user_stats["squares"],
        in_id_order=in_id_order,
    )


def prune_interactions(
    df: DataFrame, thresholds: Thresholds = BASKET_THRESHOLDS
) -> DataFrame:
    """Return the rows that ``prune`` keeps, with their original columns."""
    return prune(df, thresholds).rows.select(*df.columns)


def summarize_pruning_stages(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count rows, users and items per stage: ``input``, ``popular_items`` and ``active_users``."""
    df = df.select("user_id", "item_id")
    is_popular = F.expr(f"item_id IS NOT NULL AND row_count >= {thresholds.item_rows}")
    is_active = f"user_id IS NOT NULL AND popular_rows >= {thresholds.user_rows}"
    items, item_counts = materialize_with_metrics(
        count_rows_by_key(df, "item_id"),
        input=F.count("item_id"),
        popular=F.count_if(is_popular),
    )
    popular = items.where(is_popular).selectExpr("item_id", "true AS is_popular")
    flagged = lookup_join(df, popular, "item_id", "left", loads=items)
    users = store(
        flagged.groupBy("user_id").agg(
            F.expr("count(*) AS row_count"), F.expr("count(is_popular) AS popular_rows")
        )
    )
    active = users.where(is_active).select("user_id")
    retained = lookup_join(
        flagged.where("is_popular"), active, "user_id", "left_semi", loads=users
    )

    stages = [
        {
            "stage": f"'{stage}'",
            "row_count": f"coalesce(sum({user_rows}), 0)",
            "user_count": f"count(user_id) FILTER (WHERE {user_rows} > 0)",
            "item_count": item_count,
        }
        for stage, user_rows, item_count in [
            ("input", "row_count", f"{item_counts['input']}L"),
            ("popular_items", "popular_rows", f"{item_counts['popular']}L"),
            ("active_users", f"IF({is_active}, popular_rows, 0)", "count(item_id)"),
        ]
    ]
    return compute_summary_rows(
        union_all([users, retained.select("item_id").distinct()]), stages
    )


def compute_k_core(
    df: DataFrame, thresholds: Thresholds = BASKET_THRESHOLDS
) -> DataFrame:
    """Return ``row_count`` per user and item in the largest subgraph that meets both thresholds.

    Prunes items and users alternately until an iteration removes nothing, with no iteration limit.
    """
    checkpointer = IterationCheckpointer()
    core = df.select("user_id", "item_id").dropna()
    steps = cycle(
        [("item_id", thresholds.item_rows), ("user_id", thresholds.user_rows)]
    )
    for iteration, (key, min_rows) in enumerate(steps, start=1):
        key_counts = count_rows_by_key(core, key)
        rare_ids, rare_count = materialize_with_count(
            key_counts.where(F.col("row_count") < min_rows).select(key)
        )
        _log.info(
            "turn %d of peeling drops %d values of %s", iteration, rare_count, key
        )
        if iteration > 1 and not rare_count:
            return count_rows_by_key(core, "user_id", "item_id")
        core = lookup_join(core, rare_ids, key, "left_anti", loads=key_counts)
        # Later iterations remove few rows, and a few broadcast joins cost less than a checkpoint.
        if iteration % 4 == 2 or not balance.fits_broadcast(rare_ids):
            core = checkpointer.store(core)
