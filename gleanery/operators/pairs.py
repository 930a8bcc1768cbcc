"""Aggregation over member pairs that co-occur in a group, as a blocked sparse matrix product.

Each group, such as a basket, is split into bounded-size tiles so that large groups are spread
across tasks. Pairs are shuffled as stripes rather than individually: one row per member and tile,
with an array of its partners. The task that receives a member aggregates and filters its pairs.
The task count scales with the pair count, so per-task memory does not grow with the input.

For groups too large to enumerate all pairs, ``probe_pairs`` looks up specific pairs instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gleanery.operators.balance import (
    repartition_for_expansion,
    expand_by_key,
    fits_broadcast,
    get_full_parallelism,
    lookup_join,
    count_rows_by_key,
)
from gleanery.operators.sieve import can_use_bloom_filter, apply_bloom_filter
from gleanery.sources.scratch import store, materialize_with_metrics

# Larger groups are split into blocks of about this many members; a tile pairs two blocks.
BLOCK_SIZE = 2_048

_AREA = "sum(bigint(size(lefts)) * size(coalesce(rights, lefts)))"
_SIEVE_BIT = "shiftleft(1L, pmod(hash(`right`), 64))"


@dataclass(frozen=True)
class Tiles:
    """Groups split into tiles. Create instances with ``tile_groups``.

    Attributes:
        rows: the ``group`` columns and the arrays ``lefts`` and ``rights``. ``rights`` is null
            when a block is paired with itself, as in every group that fits in one block.
        carry: the payload columns attached to each member. A payload column ``x`` appears in a
            pair as ``left_x`` and ``right_x``.
        area: the number of ordered pairs, available once the tiles are materialized.
    """

    rows: DataFrame
    group: tuple[str, ...]
    carry: tuple[str, ...]
    area: int | None = None

    def stored(self) -> "Tiles":
        """Materialize the tiles for reuse and compute their ``area``."""
        if self.area is not None:
            return self
        rows, metrics = materialize_with_metrics(self.rows, area=F.expr(_AREA))
        return replace(self, rows=rows, area=metrics["area"] or 0)

    def with_pairs(self) -> "Tiles":
        """Filter out single-member groups."""
        return replace(
            self, rows=self.rows.where("size(lefts) > 1 OR rights IS NOT NULL")
        )

    def stored_with_pairs(self) -> "Tiles":
        """Like ``stored().with_pairs()``, but filter before writing."""
        observation = Observation()
        observed = replace(
            self, rows=self.rows.observe(observation, F.expr(f"{_AREA} AS area"))
        )
        rows = store(observed.with_pairs().rows)
        return replace(self, rows=rows, area=observation.get["area"] or 0)

    def members(self, member_col: str) -> DataFrame:
        """Return one row per group and distinct member (as ``member_col``), with its payload."""
        blocks = self.rows.where("rights IS NULL")
        entries = F.inline("lefts") if self.carry else F.explode("lefts")
        return blocks.select(*self.group, entries.alias(member_col, *self.carry))

    def totals(
        self,
        *aggregates: Column,
        by: Sequence[str] = (),
        is_hot: Column | None = None,
        both_ways: bool = False,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Aggregate pairs across groups, keyed by the ``by`` columns, ``left`` and ``right``.

        Args:
            is_hot: true for a skewed ``left`` key that is in too many groups for one task. Its
                pairs are aggregated map-side and only the partial sums are shuffled, by pair.
            both_ways: emit each pair in both directions instead of only ``left < right``.
            finish: a transform applied per ``left``, such as a top-k. It runs in the same task as
                the aggregation.
        """
        left_keys = [*by, "left"]

        def aggregate_stripes(stripes: DataFrame) -> DataFrame:
            pairs = self._expand(stripes, both_ways)
            return finish(pairs.groupBy(*left_keys, "right").agg(*aggregates))

        tiles = self.stored()
        pair_count = tiles.area if both_ways else tiles.area / 2
        stripes = replace(
            tiles, rows=repartition_for_expansion(tiles.rows, pair_count)
        )._stripes(by, both_ways)
        return expand_by_key(stripes, left_keys, is_hot, aggregate_stripes, pair_count)

    def pairs_among(
        self,
        wanted: DataFrame,
        by: Sequence[str] = (),
        loads: DataFrame | None = None,
        at_most: int = 0,
    ) -> DataFrame:
        """Semi-join each group's pairs (``left < right``) with the materialized ``wanted`` table.

        If ``wanted`` is too large to broadcast, a Bloom filter drops most non-matching pairs before
        the shuffle. The filter is broadcast if possible; otherwise each ``left`` gets a 64-bit one.

        Args:
            loads: see ``lookup_join``.
            at_most: an upper bound on the output row count, if known, used to size shuffle tasks.
        """
        left_keys = [*by, "left"]
        join_keys = [*left_keys, "right"]
        stripes = self._stripes(self.group, both_ways=False)
        pairs = self._expand(stripes, both_ways=False)
        if not fits_broadcast(wanted):
            if can_use_bloom_filter(wanted):
                pairs = apply_bloom_filter(pairs, wanted, join_keys)
            else:
                masks = wanted.groupBy(*left_keys).agg(
                    F.expr(f"bit_or({_SIEVE_BIT}) AS sieve")
                )
                pairs = self._expand(
                    lookup_join(stripes, store(masks), left_keys), both_ways=False
                )
                pairs = pairs.where(f"(sieve & {_SIEVE_BIT}) <> 0").drop("sieve")
            # Materialize the pairs because lookup_join scans them twice when loads is None.
            pairs = store(pairs) if loads is None else pairs
        pair_count = at_most if self.area is None else min(at_most, self.area / 2)
        return lookup_join(
            pairs, wanted.select(*join_keys), join_keys, "left_semi", loads, pair_count
        )

    def _unpacked(self, side: str) -> list[str]:
        if not self.carry:
            return [f"`{side}`"]
        payload_exprs = [f"`{side}`.{name} AS {side}_{name}" for name in self.carry]
        return [f"`{side}`.member AS `{side}`", *payload_exprs]

    def _stripes(self, keep_cols: Sequence[str], both_ways: bool) -> DataFrame:
        diagonal_expr = "lefts" if both_ways else "slice(lefts, place + 2, size(lefts))"
        rights_expr = f"coalesce(rights, {diagonal_expr}) AS rights"
        exploded = self.rows.selectExpr("*", "posexplode(lefts) AS (place, `left`)")
        return exploded.selectExpr(*keep_cols, *self._unpacked("left"), rights_expr)

    def _expand(self, stripes: DataFrame, both_ways: bool) -> DataFrame:
        keep_cols = [f"`{name}`" for name in stripes.columns if name != "rights"]
        return (
            stripes.selectExpr(*keep_cols, "explode(rights) AS `right`")
            .selectExpr(*keep_cols, *self._unpacked("right"))
            .where("`left` <> `right`" if both_ways else "`left` < `right`")
        )


def tile_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    member: str,
    carry: Sequence[str],
    may_be_large: Column | None,
) -> Tiles:
    """Collect the distinct members of each group into tiles.

    Args:
        carry: payload columns that are functionally dependent on the group and member.
        may_be_large: true for all rows of every group that may exceed ``BLOCK_SIZE`` rows, or None
            if there is no such group. Sizes are computed only for those groups.
    """
    packed = F.struct(F.col(member).alias("member"), *carry) if carry else F.col(member)
    entry = packed.alias("entry")
    if may_be_large is None:
        tiles = _tile_small_groups(rows.select(*group_cols, entry), group_cols)
    else:
        small = rows.where(~may_be_large).select(*group_cols, entry)
        large = store(rows.where(may_be_large).select(*group_cols, entry).distinct())
        tiles = _tile_small_groups(small, group_cols).unionByName(
            _tile_large_groups(large, group_cols)
        )
    return Tiles(tiles, tuple(group_cols), tuple(carry))


def _tile_small_groups(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Map-side aggregation would not shrink the shuffle, so repartition first and aggregate once.
    grouped = entries.repartition(*group_cols).groupBy(*group_cols)
    tiles = grouped.agg(F.expr("sort_array(collect_set(entry)) AS lefts"))
    return tiles.withColumn("rights", F.lit(None).cast(tiles.schema["lefts"].dataType))


def _tile_large_groups(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a square tile grid per group, replicating each member across its row and column."""
    group_sizes = store(count_rows_by_key(entries, *group_cols))
    block_count = F.ceil(F.col("row_count") / BLOCK_SIZE)
    entry_block = F.pmod(F.xxhash64("entry"), block_count)
    paired_block = F.pmod(entry_block + F.col("step"), block_count)
    is_left = F.col("step") >= 0
    tile_keys = [*group_cols, "left_block", "right_block"]
    return (
        lookup_join(entries, group_sizes, group_cols, loads=group_sizes)
        .withColumn("step", F.explode(F.sequence(1 - block_count, block_count - 1)))
        .withColumn("left_block", F.when(is_left, entry_block).otherwise(paired_block))
        .withColumn("right_block", F.when(is_left, paired_block).otherwise(entry_block))
        .repartition(get_full_parallelism(entries), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.sort_array(F.collect_list(F.when(is_left, F.col("entry")))).alias(
                "lefts"
            ),
            F.collect_list(F.when(~is_left, F.col("entry"))).alias("rights"),
        )
        .selectExpr(
            *group_cols, "lefts", "IF(left_block = right_block, NULL, rights) AS rights"
        )
    )


def probe_pairs(
    wanted: DataFrame,
    group_cols: Sequence[str],
    start_df: DataFrame,
    end_df: DataFrame,
    start: str = "left",
) -> DataFrame:
    """Like ``Tiles.pairs_among``, but join on each side of the ``wanted`` pairs in turn.

    The cost scales with the number of requested pairs rather than with group size.

    Args:
        start_df: materialized lookup table for the ``start`` side, with the group columns,
            ``member`` and its payload. Each member should belong to only a few groups.
        end_df: a table of the same form, used to match the other side within the same group.
    """

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        rename_map = {
            name: f"{side}_{name}" for name in df.columns if name not in group_cols
        }
        return df.withColumnsRenamed({**rename_map, "member": side})

    end = "right" if start == "left" else "left"
    matched = lookup_join(
        wanted.select("left", "right"), rename_for_side(start_df, start), start
    )
    return lookup_join(matched, rename_for_side(end_df, end), [*group_cols, end])
