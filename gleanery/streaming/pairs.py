"""Frequent item pairs, updated incrementally as items are added to baskets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators import pairs
from gleanery.operators.balance import (
    repartition_for_expansion,
    expand_by_key,
    get_full_parallelism,
    get_hot_key_salt_counts,
    lookup_join,
    count_rows_by_key,
    union_all,
)
from gleanery.operators.mining import MAX_FILTER_DEPTH, MIN_SUPPORT
from gleanery.operators.ordering import top_n_per_group
from gleanery.sources.keyed_table import KeyedTable, by_hash
from gleanery.sources.scratch import (
    store,
    materialize_with_count,
    materialize_with_metrics,
)
from gleanery.streaming.increments import StreamJob, add_to_totals

_USER_ITEM_KEY = ["user_id", "item_id"]
_PAIR_KEY = ["item_a", "item_b"]
_PAIR_SCHEMA = "item_a string, item_b string"


@dataclass(frozen=True)
class PairSupport(StreamJob):
    """Tracks the pairs ``item_a < item_b`` that occur in at least ``min_support`` users' baskets.

    Each micro-batch pairs only the new items in a basket, with each other and with the basket's
    existing items, and adds those pairs to the stored counts.

    The first few times an item is added to a large basket, it is deferred instead of paired. Most
    items in such a basket are rare, so the basket generates few pairs. The resulting undercount is
    below the support threshold, and only candidate pairs within that margin of the threshold are
    looked up in those baskets.
    """

    min_support: int = MIN_SUPPORT

    def start(self, ratings: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of ``user_id`` and ``item_id``."""
        user_items = ratings.select(*_USER_ITEM_KEY).dropna()
        return self._run(user_items, self._add, prepare=lambda df: df.distinct())

    def table(self) -> DataFrame:
        """Return the current frequent pairs with their ``support``."""
        return self._hopeful().read().where("is_frequent").select(*_PAIR_KEY, "support")

    @property
    def _depth(self) -> int:
        """The maximum number of baskets in which an item can be deferred."""
        return min(self.min_support // 3, MAX_FILTER_DEPTH)

    def _holdings(self) -> KeyedTable:
        key_schema = "user_id string, item_id string"
        return self._table("holdings", key_schema, "is_aside boolean", bucket=by_hash)

    def _aside(self) -> KeyedTable:
        return self._table("aside", "item_id string, user_id string", bucket=by_hash)

    def _hopeful(self) -> KeyedTable:
        value_schema = "paired bigint, support bigint, is_frequent boolean"
        return self._table("pairs", _PAIR_SCHEMA, value_schema)

    def _add(self, incoming: DataFrame, batch_id: int) -> None:
        user_items = self._holdings()
        new = incoming
        existing = user_items.read(before=0)
        if batch_id:
            new = store(
                incoming.join(
                    user_items.read(batch_id, among=incoming),
                    _USER_ITEM_KEY,
                    "left_anti",
                )
            )
            existing = store(
                user_items.read(batch_id, among=store(new.select("user_id").distinct()))
            )
        sizes = count_rows_by_key(union_all([new, existing]), "user_id")
        large_baskets, num_large = materialize_with_count(
            sizes.where(F.col("row_count") > pairs.BLOCK_SIZE)
        )

        new_in_large = lookup_join(
            new, large_baskets, "user_id", "left_semi", loads=large_baskets
        )
        deferred = (
            self._set_aside(new_in_large, batch_id) if num_large else new.limit(0)
        )
        new = new.join(
            deferred.withColumn("is_aside", F.lit(True)), _USER_ITEM_KEY, "left"
        ).fillna(False)
        user_items.upsert(new, batch_id)

        counts_table = self._table(
            "counts", _PAIR_SCHEMA, "paired bigint", bucket=by_hash
        )
        deltas = _count_pairs(
            _build_pair_blocks(new, existing, large_baskets, num_large), counts_table
        )
        # Parquet predicate pushdown only applies to a comparison on the bare column.
        is_candidate = F.col("paired") >= self.min_support - 2 * self._depth
        if batch_id:
            totals = add_to_totals(counts_table, deltas.drop("_bucket"), batch_id)
        else:
            counts_table.upsert(deltas, batch_id, leading=is_candidate)
            totals = counts_table.read(before=1)
        changed = totals.where(is_candidate)
        if num_large and batch_id:
            items = store(new_in_large.select("item_id").distinct())
            candidates = self._hopeful().read(batch_id)
            affected = [
                lookup_join(candidates, items.toDF(key), key, "left_semi")
                for key in _PAIR_KEY
            ]
            by_pair = union_all([changed, *affected]).groupBy(*_PAIR_KEY)
            changed = by_pair.agg(F.max("paired").alias("paired"))
        self._hopeful().upsert(self._with_support(changed, batch_id), batch_id)

    def _set_aside(self, new_in_large: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the new large-basket entries to defer, up to each item's limit."""
        existing = self._aside().read(
            batch_id, among=store(new_in_large.select("item_id").distinct())
        )
        deferred = store(
            top_n_per_group(new_in_large, ["item_id"], ["user_id"], self._depth)
            .join(count_rows_by_key(existing, "item_id"), "item_id", "left")
            .where(f"rank + coalesce(row_count, 0) <= {self._depth}")
            .select("item_id", "user_id")
        )
        self._aside().upsert(deferred, batch_id)
        return deferred

    def _with_support(self, pair_counts: DataFrame, batch_id: int) -> DataFrame:
        """Compute exact support by adding the users who have the pair with either item deferred."""
        support = F.col("paired")
        if self._aside().next_version():
            pair_counts = store(pair_counts)
            stack_expr = (
                "stack(2, item_a, item_b, item_b, item_a) AS (item_id, partner)"
            )
            pair_items = pair_counts.selectExpr(*_PAIR_KEY, stack_expr)
            items = store(pair_items.select("item_id").distinct())
            lookups = lookup_join(
                pair_items,
                store(self._aside().read(batch_id + 1, among=items)),
                "item_id",
            )
            lookups = store(
                lookups.selectExpr(*_PAIR_KEY, "user_id", "partner AS item_id")
            )
            user_items = self._holdings().read(
                batch_id + 1, among=store(lookups[_USER_ITEM_KEY].distinct())
            )
            matches = (
                lookup_join(lookups, store(user_items), _USER_ITEM_KEY, "left_semi")
                .drop("item_id")
                .distinct()
            )
            pair_counts = pair_counts.join(
                count_rows_by_key(matches, *_PAIR_KEY), _PAIR_KEY, "left"
            )
            support += F.coalesce("row_count", F.lit(0))
        is_frequent = (support >= self.min_support).alias("is_frequent")
        return pair_counts.select(
            *_PAIR_KEY, "paired", support.alias("support"), is_frequent
        )


def _build_pair_blocks(
    new: DataFrame, existing: DataFrame, large_baskets: DataFrame, num_large: int
) -> DataFrame:
    """Build ``lefts`` and ``rights`` arrays that yield each user's new pairs once, in ID order.

    Large baskets are split into blocks, and each block's new items (``gained``) are replicated to
    every block of the basket.
    """
    large_baskets = large_baskets if num_large else large_baskets.limit(0)
    entries = union_all([new.withColumn("is_new", F.lit(True)), existing]).where(
        "NOT is_aside"
    )
    block_key = ["user_id", "block"]
    baskets = store(
        lookup_join(entries, large_baskets, "user_id", "left", loads=large_baskets)
        .withColumn("blocks", F.ceil(F.col("row_count") / pairs.BLOCK_SIZE))
        .withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
        .repartition(*block_key)
        .groupBy(*block_key, "blocks")
        .agg(
            F.expr("collect_list(IF(is_new, item_id, NULL)) AS fresh"),
            F.expr("collect_list(IF(is_new, NULL, item_id)) AS older"),
        )
    )
    small_baskets = baskets.where("blocks IS NULL").withColumn("gained", F.col("fresh"))
    blocks = baskets.where("blocks IS NOT NULL") if num_large else baskets.limit(0)
    replicated = blocks.where("size(fresh) > 0").selectExpr(
        "user_id", "explode(sequence(0, blocks - 1)) AS block", "fresh AS gained"
    )
    joined = blocks.repartition(get_full_parallelism(blocks), *block_key).join(
        replicated.hint("merge"), block_key
    )
    return small_baskets.unionByName(joined).selectExpr(
        "stack(2, gained, concat(fresh, older), older, gained) AS (lefts, rights)"
    )


def _count_pairs(pair_blocks: DataFrame, counts_table: KeyedTable) -> DataFrame:
    """Count each pair's co-occurrences as ``paired``, partitioned by ``counts_table`` bucket.

    Uses the stripes pattern to avoid shuffling individual pairs: each item is shuffled with an
    array of the co-occurring items that have a greater ID.
    """
    estimates = pair_blocks.selectExpr(
        "explode(lefts) AS item_a", "size(rights) / 2 AS row_count"
    )
    loads = estimates.groupBy("item_a").agg(F.sum("row_count").alias("row_count"))
    loads, metrics = materialize_with_metrics(loads, pairs=F.sum("row_count"))
    pair_count = metrics["pairs"] or 0
    hot_keys = list(get_hot_key_salt_counts(loads, "item_a"))
    stripes = (
        repartition_for_expansion(pair_blocks, pair_count)
        .selectExpr("explode(lefts) AS item_a", "rights")
        .where("item_a < array_max(rights)")
        .selectExpr("item_a", "filter(rights, item -> item > item_a) AS partners")
    )

    def aggregate_stripes(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("_bucket", "item_a", "explode(partners) AS item_b")
        return exploded.groupBy(*_PAIR_KEY, "_bucket").agg(F.count("*").alias("paired"))

    is_hot = F.col("item_a").isin(hot_keys) if hot_keys else None
    return expand_by_key(
        counts_table.with_bucket(stripes),
        ["_bucket"],
        is_hot,
        aggregate_stripes,
        pair_count,
    )
