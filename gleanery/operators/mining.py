"""Level-wise frequent itemset mining, with candidates generated within each basket.

An itemset is a tuple of ascending item codes ``c1, c2, ...``. Two frequent itemsets that differ
only in their last item form a candidate, which can only occur in baskets that contain both. Every
level therefore runs the same job: count the pairs of last items per basket and shared prefix.
Candidates that occur in no basket are never generated.

``prefix_filter`` keeps large baskets out of the first and most expensive step.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join, count_rows_by_key, union_all
from gleanery.operators.interactions import USER_COLUMNS, Interactions
from gleanery.operators.pairs import Tiles
from gleanery.operators.prefix_filter import LargeBaskets
from gleanery.sources.scratch import (
    store,
    materialize_with_count,
    materialize_with_metrics,
)

MIN_SUPPORT = 10
MAX_SIZE = 4
# If any basket exceeds one tile, all baskets with more rows than this are prefix-filtered.
LARGE_BASKET_ROWS = 100
MAX_FILTER_DEPTH = 64
# Itemsets up to this size resolve their item ids with one lookup join per position.
CHAINED_LOOKUPS = 4

_PAIR_WEIGHT = "left_weight * right_copies"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ItemsetLevel:
    """Candidates, frequent itemsets and supporting baskets for one size, keyed by code columns.

    ``most_counted`` is an upper bound on the number of candidates, or 0 if unknown.
    """

    counted: DataFrame
    frequent: DataFrame
    holders: Callable[[], DataFrame]
    can_grow: bool = True
    most_counted: int = 0


def _code_columns(size: int) -> list[str]:
    return [f"c{position}" for position in range(1, size + 1)]


@dataclass(frozen=True)
class Itemsets:
    """The result of ``mine_itemsets``.

    Itemsets are keyed by ``codes``. Level 1 is included, with the support of every retained item.
    """

    baskets: Interactions
    levels: dict[int, _ItemsetLevel]

    @property
    def sizes(self) -> list[int]:
        """The mined itemset sizes, starting at 2."""
        return [size for size in self.levels if size > 1]

    def table(self, sizes: Iterable[int] | None = None) -> DataFrame:
        """Return ``codes``, sorted ``items``, ``k`` and ``support`` for each frequent itemset."""
        return self.with_items(
            self._gather(lambda level: level.frequent, sizes, "support")
        )

    def with_singles(self) -> DataFrame:
        """Materialize ``table`` for all sizes including 1, as needed for association rules."""
        return store(self.table(self.levels))

    def candidates(self, sizes: Iterable[int]) -> DataFrame:
        """Return all counted candidates, with the same schema as ``table``."""
        sizes = [size for size in sizes if size in self.levels]
        counted = self._gather(lambda level: level.counted, sizes, "support")
        return self.with_items(
            counted, sum(self.levels[size].most_counted for size in sizes)
        )

    def holders(self, sizes: Iterable[int] | None = None) -> DataFrame:
        """Return ``codes`` and ``USER_COLUMNS`` per frequent itemset and supporting basket."""
        return self._gather(lambda level: level.holders(), sizes, *USER_COLUMNS)

    def holder_count(self, sizes: Iterable[int] | None = None) -> int:
        """Return an upper bound on the row count of ``holders`` without computing it."""
        itemsets = self._gather(lambda level: level.frequent, sizes, "support")
        return itemsets.agg(F.sum("support")).first()[0] or 0

    def with_items(self, itemsets: DataFrame, at_most: int = 0) -> DataFrame:
        """Add sorted ``items`` and the itemset size ``k`` to rows with distinct ``codes``.

        Args:
            at_most: see ``Interactions.with_item_id``.
        """
        if max(self.levels) <= CHAINED_LOOKUPS:
            return self._named_by_place(itemsets, at_most)
        is_short = F.size("codes") <= CHAINED_LOOKUPS
        short_df = itemsets.where(is_short)
        long_df = itemsets.where(~is_short)
        return self._named_by_place(short_df, at_most).unionByName(
            self._named_by_member(long_df)
        )

    def _named_by_member(self, itemsets: DataFrame) -> DataFrame:
        """Explode and regroup distinct itemsets to resolve item ids in one join at any size."""
        exploded = itemsets.withColumn("code", F.explode("codes"))
        return (
            self.baskets.with_item_id(exploded, "code", "item")
            .groupBy(*itemsets.columns)
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
            .withColumn("k", F.size("codes"))
        )

    def _named_by_place(self, itemsets: DataFrame, at_most: int) -> DataFrame:
        item_cols = [
            f"item{position}" for position in self.levels if position <= CHAINED_LOOKUPS
        ]
        decoded = itemsets
        for position, item_col in enumerate(item_cols):
            # Pad shorter itemsets with their last code to avoid skew from null join keys.
            keyed = decoded.selectExpr(
                "*", f"codes[least({position}, size(codes) - 1)] AS code"
            )
            decoded = self.baskets.with_item_id(keyed, "code", item_col, at_most)
        items_expr = (
            f"sort_array(array_distinct(array({', '.join(item_cols)}))) AS items"
        )
        return decoded.selectExpr(*itemsets.columns, items_expr, "size(codes) AS k")

    def _gather(
        self,
        get_df: Callable[[_ItemsetLevel], DataFrame],
        sizes: Iterable[int] | None,
        *cols: str,
    ) -> DataFrame:
        def level_df(size: int) -> DataFrame:
            codes_expr = f"array({', '.join(_code_columns(size))}) AS codes"
            return get_df(self.levels[size]).selectExpr(codes_expr, *cols)

        mined = [
            size
            for size in (self.sizes if sizes is None else sizes)
            if size in self.levels
        ]
        return union_all([level_df(size) for size in mined] or [level_df(1).limit(0)])


@dataclass(frozen=True)
class _ItemsetMiner:
    """Mines frequent itemsets level by level.

    With ``count_repeats``, each supporting basket row has a ``weight`` (its contribution to the
    itemset's support) and ``copies`` (its count of the itemset's last item).
    """

    baskets: Interactions
    min_support: int
    max_size: int | None
    count_repeats: bool
    keep_holders: bool

    def levels(self) -> Iterator[_ItemsetLevel]:
        singletons, level = self._singles_and_pairs()
        yield singletons
        for size in count(3):
            if size - 1 == self.max_size or not level.can_grow:
                break
            tiles = self._tiles(level.holders(), size)
            if self.keep_holders:
                # Reuse these tiles to avoid recomputing the previous level's supporting baskets.
                tiles = tiles.stored()
                yield replace(level, holders=partial(tiles.members, f"c{size - 1}"))
                level = self._tiled_level(tiles.with_pairs(), size)
            else:
                yield level
                level = self._tiled_level(tiles.stored_with_pairs(), size)
        yield level

    @property
    def _carry(self) -> list[str]:
        return ["weight", "copies"] if self.count_repeats else []

    @property
    def _pair_support(self) -> Column:
        return F.expr(
            f"sum({_PAIR_WEIGHT})" if self.count_repeats else "count(*)"
        ).alias("support")

    def _holdings(self) -> tuple[DataFrame, ...]:
        """Return the basket items eligible for pairing, followed by any pruned as infrequent."""
        items = self.baskets.rows.selectExpr(*USER_COLUMNS, "item_code AS c1")
        if self.count_repeats:
            items = count_rows_by_key(items, *items.columns).withColumnRenamed(
                "row_count", "copies"
            )
            return (items.withColumn("weight", F.col("copies")),)
        if self.baskets.fewest_item_rows >= self.min_support:
            return (items,)
        frequent = self.baskets.items.where(F.col("row_count") >= self.min_support)
        frequent = frequent.selectExpr("item_code AS c1", "row_count")
        rare = lookup_join(items, frequent, "c1", "left_anti", frequent).distinct()
        return lookup_join(items, frequent, "c1", "left_semi", frequent), rare

    def _singles_and_pairs(self) -> tuple[_ItemsetLevel, _ItemsetLevel]:
        items, *rare = self._holdings()
        if not self.baskets.has_wide_users() or self.min_support < 2:
            tiles = self._tiles(items, 2).stored()
            return self._singles(tiles.members("c1"), *rare), self._tiled_level(
                tiles, 2
            )

        is_large = F.col("user_rows") > LARGE_BASKET_ROWS
        depth, max_weight = self._unseen_limits()
        large = LargeBaskets.filtered(
            items.where(is_large).withColumnRenamed("c1", "member"), depth
        )
        remaining = large.remaining().withColumnRenamed("member", "c1")
        tiles = self._tiles(items.where(~is_large).unionByName(remaining), 2).stored()
        holders = tiles.members("c1").unionByName(
            large.aside.withColumnRenamed("member", "c1")
        )

        may_be_frequent = F.col("support") + depth * max_weight >= self.min_support
        candidates = (
            self._count(tiles, 2).where(may_be_frequent).select("left", "right")
        )
        if self.count_repeats:
            candidates = candidates.union(
                large.pairs_weighing_more(max_weight)
            ).distinct()
        return self._singles(holders, *rare), self._verified_level(
            store(candidates), tiles, large
        )

    def _unseen_limits(self) -> tuple[int, int]:
        """Return the number of baskets in which a pair may be missed, and the max weight in each.

        Their product is at most half of ``min_support``, so few pairs need verification.
        """
        max_undercount = self.min_support // 2
        depth = min(max_undercount, MAX_FILTER_DEPTH)
        if not self.count_repeats:
            return depth, 1
        depth = len(self.baskets.dominant_users(depth)) or 1
        return depth, max_undercount // depth

    def _singles(self, *parts: DataFrame) -> _ItemsetLevel:
        holders = union_all(parts)
        support = F.sum("weight") if self.count_repeats else F.count("*")
        singletons = holders.groupBy("c1").agg(support.alias("support"))
        return _ItemsetLevel(singletons, singletons, lambda: holders)

    def _verified_level(
        self, candidates: DataFrame, tiles: Tiles, large: LargeBaskets
    ) -> _ItemsetLevel:
        pairs, row_count = materialize_with_count(
            tiles.pairs_among(candidates).unionByName(large.uncounted(candidates))
        )

        def find_baskets(
            frequent: DataFrame, loads: DataFrame, at_most: int
        ) -> DataFrame:
            return lookup_join(
                pairs,
                frequent,
                ["left", "right"],
                "left_semi",
                loads,
                min(at_most, row_count),
            )

        return self._level(
            pairs.groupBy("left", "right").agg(self._pair_support), 2, find_baskets
        )

    def _tiles(self, holders: DataFrame, size: int) -> Tiles:
        *prefix_cols, last_col = _code_columns(size - 1)
        return self.baskets.tiles(holders, last_col, self._carry, by=prefix_cols)

    def _count(self, tiles: Tiles, size: int) -> DataFrame:
        prefix_cols = _code_columns(size - 2)
        is_hot = self.baskets.all_hot(*prefix_cols, "left")
        return tiles.totals(self._pair_support, by=prefix_cols, is_hot=is_hot)

    def _tiled_level(self, tiles: Tiles, size: int) -> _ItemsetLevel:
        find_baskets = partial(tiles.pairs_among, by=_code_columns(size - 2))
        level = self._level(self._count(tiles, size), size, find_baskets)
        return replace(level, most_counted=tiles.area // 2)

    def _level(
        self, candidates: DataFrame, size: int, find_baskets: Callable[..., DataFrame]
    ) -> _ItemsetLevel:
        rename_map = dict(zip(["left", "right"], _code_columns(size)[-2:]))
        frequent, metrics = materialize_with_metrics(
            candidates.where(f"support >= {self.min_support}"),
            found=F.count("*"),
            support=F.expr("sum(double(support))"),
        )
        frequent_count = metrics["found"]
        total_support = int(metrics["support"] or 0)
        _log.info("found %d frequent sets of %d items", frequent_count, size)

        @cache
        def get_supporting_baskets() -> DataFrame:
            key_counts = frequent.withColumnRenamed("support", "row_count")
            pairs = find_baskets(frequent, loads=key_counts, at_most=total_support)
            if self.count_repeats:
                pairs = pairs.selectExpr(
                    "*", f"{_PAIR_WEIGHT} AS weight", "right_copies AS copies"
                )
            return pairs.withColumnsRenamed(rename_map)

        renamed_dfs = (
            df.withColumnsRenamed(rename_map) for df in (candidates, frequent)
        )
        return _ItemsetLevel(
            *renamed_dfs, get_supporting_baskets, can_grow=frequent_count > 1
        )


def mine_itemsets(
    baskets: Interactions,
    min_support: int = MIN_SUPPORT,
    max_size: int | None = MAX_SIZE,
    count_repeats: bool = False,
    keep_holders: bool = True,
) -> Itemsets:
    """Find itemsets of size 2 to ``max_size`` (unbounded if None) that meet ``min_support``.

    Args:
        count_repeats: weight each basket by the product of its row counts for the itemset's items
            instead of counting it once. An itemset's support can then exceed that of its subsets;
            it is frequent only if both subsets that omit one of its two largest ids are frequent.
        keep_holders: materialize an itemset's supporting baskets even if they cannot extend it.
            Disabling this reduces I/O during mining, but ``Itemsets.holders`` must recompute them.
    """
    if min_support < 1 or (max_size is not None and max_size < 2):
        raise ValueError("min_support must be at least 1 and max_size at least 2")
    if count_repeats:
        baskets.require_id_order("counting repeats")
    levels = _ItemsetMiner(
        baskets, min_support, max_size, count_repeats, keep_holders
    ).levels()
    return Itemsets(baskets, dict(enumerate(levels, start=1)))
