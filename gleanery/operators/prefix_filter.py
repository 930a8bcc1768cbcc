"""Prefix filtering to keep large baskets out of pair counting without losing frequent pairs.

Based on Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning"
(2006). Each item is excluded from the ``depth`` largest baskets that contain it. Because all items
use the same basket ordering, a pair is undercounted by at most ``depth``, and only pairs within
that margin of the support threshold need to be verified against those baskets.

Most items in a large basket are rare, so nearly all of them are excluded. An item that appears in
more than ``depth`` large baskets is still paired in the remaining ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join
from gleanery.operators.interactions import USER_COLUMNS
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.pairs import probe_pairs
from gleanery.sources.scratch import store


@dataclass(frozen=True)
class LargeBaskets:
    """One row per large basket and ``member``, with the ``USER_COLUMNS`` and any payload columns.

    Attributes:
        entries: all rows.
        aside: the rows excluded from pair generation.
    """

    entries: DataFrame
    aside: DataFrame

    @classmethod
    def filtered(cls, df: DataFrame, depth: int) -> "LargeBaskets":
        """Exclude each member from the ``depth`` largest baskets that contain it."""
        entries = store(df.distinct())
        excluded = top_n_per_group(
            entries, ["member"], [F.desc("user_rows"), "user_id"], depth
        )
        return cls(entries, store(excluded.select(*entries.columns)))

    def remaining(self) -> DataFrame:
        """Return the entries that still need to be paired."""
        return self.entries.join(self.aside, ["user_id", "member"], "left_anti")

    def uncounted(self, candidates: DataFrame) -> DataFrame:
        """Return each basket's candidate pairs that have at least one excluded member."""
        from_left = probe_pairs(candidates, USER_COLUMNS, self.aside, self.entries)
        from_right = probe_pairs(
            candidates, USER_COLUMNS, self.aside, self.entries, start="right"
        )
        return from_left.unionByName(from_right).distinct()

    def pairs_weighing_more(self, threshold: int) -> DataFrame:
        """Return the pairs within a basket whose product of ``copies`` exceeds ``threshold``.

        Uses an equi-join: the left side computes the minimum copies a partner needs, and the right
        side is exploded to every such minimum that it satisfies.
        """
        required_copies = f"{threshold} DIV copies + 1 AS copies"
        exploded_copies = (
            f"explode(sequence(1, least(copies, {threshold + 1}))) AS copies"
        )
        left_df = self.entries.selectExpr("user_id", "member AS left", required_copies)
        right_df = store(
            self.entries.selectExpr("user_id", "member AS right", exploded_copies)
        )
        matches = lookup_join(left_df, right_df, ["user_id", "copies"])
        return matches.where("`left` < `right`").select("left", "right")
