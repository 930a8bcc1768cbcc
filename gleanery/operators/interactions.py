"""Pruned interactions and their skew statistics, the input to mining and recommendation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators import balance, pairs
from gleanery.operators.balance import get_hot_key_salt_counts, lookup_join

# Exclude a user from pair counting if their item pairs exceed this fraction of ordinary users'.
DOMINANT_SHARE = 0.05
# An item that appears in more pairs than this is a hot key, even if it has few rows.
HOT_ITEM_PAIRS = 50_000_000
# Columns holding each row's user and that user's row count after pruning.
USER_COLUMNS = ("user_id", "user_rows")


@dataclass(frozen=True)
class Interactions:
    """Pruned interactions and the statistics collected during pruning.

    Attributes:
        rows: the retained rows, with ``item_id`` encoded as an integer ``item_code`` and the
            user's retained row count as ``user_rows``.
        items: ``item_id``, ``item_code`` and ``row_count`` before users were pruned.
        users: ``user_id`` and ``row_count`` of the retained users.
        squared_user_rows: the sum of squared per-user row counts, an estimate of pairing cost.
        in_id_order: whether item codes preserve the sort order of the item ids.
    """

    rows: DataFrame
    items: DataFrame
    users: DataFrame
    user_count: int
    fewest_item_rows: int
    most_item_rows: int
    most_user_rows: int
    squared_user_rows: float
    in_id_order: bool

    @property
    def item_loads(self) -> DataFrame:
        """Item row counts for ``lookup_join``'s ``loads``; empty (no scan) if no item is hot."""
        return (
            self.items
            if self.most_item_rows > balance.HOT_KEY_ROWS
            else self.items.limit(0)
        )

    @property
    def user_loads(self) -> DataFrame:
        """Like ``item_loads``, for ``users``."""
        return (
            self.users
            if self.most_user_rows > balance.HOT_KEY_ROWS
            else self.users.limit(0)
        )

    @cached_property
    def _busy_codes(self) -> list[int]:
        """Codes of items with too many pairs for one task; empty if none could be a new hot key."""
        # An item with more users than this is already hot by row count.
        n_users = min(self.most_item_rows, balance.HOT_KEY_ROWS)
        sum_sq = self.squared_user_rows
        # An item's pair count is at most its users' total row count. The square root bounds that
        # total (Cauchy-Schwarz), so a few heavy users do not force another scan of the input.
        if (
            min(n_users * self.most_user_rows, math.sqrt(n_users * sum_sq), sum_sq)
            <= HOT_ITEM_PAIRS
        ):
            return []
        pair_counts = self.rows.groupBy("item_code").agg(
            F.sum("user_rows").alias("pairs")
        )
        hot_items = pair_counts.where(F.col("pairs") > HOT_ITEM_PAIRS).orderBy(
            F.desc("pairs")
        )
        return [
            row.item_code for row in hot_items.limit(balance.MAX_HOT_KEYS).collect()
        ]

    @cached_property
    def _hot_item_count(self) -> int:
        return len(
            {*get_hot_key_salt_counts(self.item_loads, "item_code"), *self._busy_codes}
        )

    def all_hot(self, *code_columns: str) -> Column | None:
        """Return a predicate that is true when every column holds a hot item code.

        The columns must hold distinct codes. Returns None if too few items are hot to match.
        """
        if self.most_item_rows <= balance.HOT_KEY_ROWS and not self._busy_codes:
            return None
        if len(code_columns) > 1 and len(code_columns) > self._hot_item_count:
            return None
        codes = map(F.col, code_columns)
        return reduce(
            and_, [(code % 2 == 1) | code.isin(self._busy_codes) for code in codes]
        )

    def is_hot_user(self) -> Column | None:
        """Return a predicate for users above the hot-key threshold, or None if there are none."""
        return self._has_more_rows(balance.HOT_KEY_ROWS)

    def has_wide_users(self) -> bool:
        """Return whether any user has more rows than fit in one tile."""
        return self.most_user_rows > pairs.BLOCK_SIZE

    def tiles(
        self,
        rows: DataFrame,
        member: str,
        carry: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> pairs.Tiles:
        """Tile a DataFrame derived from ``self.rows``, grouped by user and the ``by`` columns."""
        may_be_wide = self._has_more_rows(pairs.BLOCK_SIZE)
        return pairs.tile_groups(rows, [*USER_COLUMNS, *by], member, carry, may_be_wide)

    def dominant_users(self, limit: int) -> list:
        """Return the ids of up to ``limit`` users with a disproportionate share of item pairs."""
        if limit < 1 or not self.has_wide_users():
            return []
        wide_users = self.users.where(F.col("row_count") > pairs.BLOCK_SIZE)
        top_users = (
            wide_users.orderBy(F.desc("row_count"), "user_id").limit(limit).collect()
        )
        baseline = self.squared_user_rows - sum(user.row_count**2 for user in top_users)
        return [
            user.user_id
            for user in top_users
            if user.row_count**2 > DOMINANT_SHARE * baseline
        ]

    def require_id_order(self, operation: str) -> None:
        """Raise ``ValueError`` unless item codes preserve the id order that ``operation`` needs."""
        if not self.in_id_order:
            raise ValueError(
                f"{operation} needs rows that were pruned with in_id_order=True"
            )

    def with_item_id(
        self, rows: DataFrame, code_col: str, id_col: str, at_most: int = 0
    ) -> DataFrame:
        """Replace the item codes in ``code_col`` with their item ids in ``id_col``.

        Args:
            at_most: an upper bound on the row count, if known, used to size the join's tasks.
        """
        ids = self.items.select(
            F.col("item_code").alias(code_col), F.col("item_id").alias(id_col)
        )
        counts = self.item_loads.withColumnRenamed("item_code", code_col)
        return lookup_join(rows, ids, code_col, loads=counts, fact_rows=at_most).drop(
            code_col
        )

    def _has_more_rows(self, limit: int) -> Column | None:
        return F.col("user_rows") > limit if self.most_user_rows > limit else None
