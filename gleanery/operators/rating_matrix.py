"""The pruned item-by-user rating matrix used by all recommenders, stored in long format."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_unix_seconds
from gleanery.operators.balance import prepare_lookup_table, lookup_join
from gleanery.operators.interactions import USER_COLUMNS, Interactions
from gleanery.operators.ordering import add_global_row_number
from gleanery.operators.pruning import (
    RECOMMENDER_THRESHOLDS,
    Thresholds,
    prune,
    filter_finite_ratings,
)
from gleanery.sources.scratch import store

# Exported vectors are split into segments of about this many raters.
SEGMENT_RATERS = 50_000

# The mean of identical ratings must be exact, or rounding error would be scaled to a unit vector.
_MEAN_RATING = "IF(min(rating) = max(rating), min(rating), avg(rating))"
_ALL_AGREE = "max(rating) - min(rating) <= 1e-14 * abs(max(rating))"


@dataclass(frozen=True)
class RatingMatrix:
    """One ``rating`` per retained user-item pair. Create it with ``build_rating_matrix``.

    Attributes:
        source: the pruned interactions, before duplicates were averaged.
        cells: the ``USER_COLUMNS``, ``item_id``, ``item_code``, ``rating`` and the number of rows
            averaged (``row_count``).
    """

    source: Interactions
    cells: DataFrame

    @cached_property
    def items(self) -> DataFrame:
        """Per-item ``raters``, ``row_count``, ``mean_rating`` and mean-centered L2 ``norm``.

        The norm uses a second pass: a running variance has enough rounding error to make equal
        similarities differ.
        """
        means = self.cells.groupBy("item_code").agg(
            F.expr(f"{_MEAN_RATING} AS mean_rating")
        )
        cells = lookup_join(
            self.cells,
            prepare_lookup_table(means),
            "item_code",
            loads=self.source.item_loads,
        )
        return store(
            cells.groupBy("item_id", "item_code", "mean_rating").agg(
                F.expr("count(*) AS raters"),
                F.expr("sum(row_count) AS row_count"),
                F.expr(
                    f"IF({_ALL_AGREE}, 0D, sqrt(sum(pow(rating - mean_rating, 2)))) AS norm"
                ),
            )
        )

    @cached_property
    def centered(self) -> DataFrame:
        """Ratings centered on the item mean (``centered``) and then L2-normalized (``scaled``)."""
        item_stats = self.items.select("item_code", "mean_rating", "norm")
        return lookup_join(
            self.cells, item_stats, "item_code", loads=self.items
        ).selectExpr(
            "item_id",
            "item_code",
            *USER_COLUMNS,
            "rating",
            "rating - mean_rating AS centered",
            "IF(norm > 0, nanvl((rating - mean_rating) / norm, 0D), 0D) AS scaled",
        )

    def most_rated(self, limit: int = 1) -> list[str]:
        """Return the ids of the items with the most retained rows, breaking ties by lowest id."""
        top_items = self.items.orderBy(F.desc("row_count"), "item_id").limit(limit)
        return [row.item_id for row in top_items.select("item_id").collect()]

    def present(self, item_ids: Iterable[str]) -> list[str]:
        """Return the given ids that remain after pruning, in sorted order."""
        matched = self.items.where(F.col("item_id").isin(list(item_ids)))
        return sorted(row.item_id for row in matched.select("item_id").collect())


def _average_repeats(source: Interactions, *extra_aggs: Column) -> DataFrame:
    aggregates = [
        F.expr(f"{_MEAN_RATING} AS rating"),
        F.expr("count(*) AS row_count"),
        *extra_aggs,
    ]
    grouped = source.rows.groupBy(*USER_COLUMNS, "item_id", "item_code")
    return store(grouped.agg(*aggregates))


def build_rating_matrix(
    ratings: DataFrame, thresholds: Thresholds = RECOMMENDER_THRESHOLDS
) -> RatingMatrix:
    """Keep finite ratings, apply pruning, then average duplicates of each user-item pair."""
    valid_ratings = filter_finite_ratings(ratings).select(
        "user_id", "item_id", "rating"
    )
    source = prune(valid_ratings, thresholds, in_id_order=True)
    return RatingMatrix(source, _average_repeats(source))


def hold_out_latest(
    ratings: DataFrame, thresholds: Thresholds = RECOMMENDER_THRESHOLDS
) -> tuple[RatingMatrix, DataFrame]:
    """Split the matrix into a training set and a holdout of each user's most recently rated item.

    An unparseable ``ts`` is treated as the oldest, and ties are broken by highest item id.
    """
    source = prune(filter_finite_ratings(ratings), thresholds, in_id_order=True)
    cells = _average_repeats(source, F.max(parse_unix_seconds(F.col("ts"))).alias("ts"))
    latest = F.max(F.struct("ts", "item_code", "item_id", "rating")).alias("latest")
    held_out = store(
        cells.groupBy("user_id").agg(latest).select("user_id", "latest.*").drop("ts")
    )
    join_keys = ["user_id", "item_code"]
    training = store(
        cells.drop("ts").join(held_out.select(*join_keys), join_keys, "left_anti")
    )
    return RatingMatrix(source, training), held_out


def build_item_vectors(matrix: RatingMatrix) -> DataFrame:
    """Build each item's user-to-rating map, split into ``segments`` rows indexed by ``segment``.

    Most items fit in one row. Very popular items are hash-partitioned by user so that no single
    row or task holds all of their raters.
    """
    segments = F.ceil(F.col("raters") / SEGMENT_RATERS).alias("segments")
    segment_counts = matrix.items.select("item_code", segments)
    entries = F.sort_array(F.collect_list(F.struct("user_id", "rating")))
    return (
        lookup_join(
            matrix.cells, segment_counts, "item_code", loads=matrix.source.item_loads
        )
        .withColumn("segment", F.pmod(F.xxhash64("user_id"), F.col("segments")))
        .repartition("item_id", "segment")
        .groupBy("item_id", "segment", "segments")
        .agg(F.map_from_entries(entries).alias("ratings"))
    )


def to_utility_coordinates(matrix: RatingMatrix, label: str = "ratings") -> DataFrame:
    """Return the non-zero cells in coordinate (COO) format.

    ``row_idx`` indexes items and ``col_idx`` indexes users, both in id order.
    """
    source = matrix.source
    item_index = add_global_row_number(
        matrix.items.select("item_id"), ["item_id"], "row_idx"
    )
    user_index = add_global_row_number(
        source.users.select("user_id"), ["user_id"], "col_idx"
    )
    cells = lookup_join(
        matrix.cells.where("rating <> 0"),
        item_index,
        "item_id",
        loads=source.item_loads,
    )
    return lookup_join(cells, user_index, "user_id", loads=source.user_loads).select(
        F.lit(label).alias("label"),
        "row_idx",
        "col_idx",
        F.col("rating").alias("value"),
        "item_id",
        "user_id",
    )
