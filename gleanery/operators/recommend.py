"""Item-to-item collaborative filtering: predicted ratings and recommendations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import (
    expand_by_key,
    fits_broadcast,
    prepare_lookup_table,
    lookup_join,
    count_rows_by_key,
    union_all,
)
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.places import build_item_index, with_item_ids
from gleanery.operators.rating_matrix import RatingMatrix
from gleanery.operators.similarity import (
    NEIGHBOR_COUNT,
    compute_item_similarity,
    compute_pair_similarity,
)
from gleanery.sources.scratch import store, materialize_with_metrics

_WEIGHTED_MEAN = "sum(similarity * rating) / sum(similarity)"


@dataclass(frozen=True)
class Neighborhood:
    """Selects which of a user's rated items with positive similarity are used in a prediction."""

    size: int = NEIGHBOR_COUNT
    most_similar: bool = True

    def choose(self, candidates: DataFrame) -> DataFrame:
        """Select and ``rank`` the neighbors per target and user, breaking ties by lowest id."""
        similarity_order = (
            F.desc("similarity") if self.most_similar else F.asc("similarity")
        )
        group_cols = ["target_id", "user_id"]
        return top_n_per_group(
            candidates, group_cols, [similarity_order, "item_id"], self.size
        )


MOST_SIMILAR = Neighborhood()
# A less accurate configuration, kept so that results produced with it can be reproduced.
LEAST_SIMILAR = Neighborhood(size=51, most_similar=False)


def _get_target_ratings(matrix: RatingMatrix, targets: Sequence[str]) -> DataFrame:
    cells = matrix.cells.where(F.col("item_id").isin(list(targets)))
    return cells.selectExpr("item_id AS target_id", "user_id", "rating")


def _cross_users_with_targets(
    matrix: RatingMatrix, targets: Sequence[str]
) -> DataFrame:
    target_ids = F.lit(list(targets)).cast("array<string>")
    return matrix.source.users.withColumn("target_id", F.explode(target_ids))


def find_non_raters(matrix: RatingMatrix, targets: Sequence[str]) -> DataFrame:
    """Pair each ``target_id`` with every retained ``user_id`` who has not rated it."""
    join_keys = ["target_id", "user_id"]
    all_pairs = _cross_users_with_targets(matrix, targets)
    return all_pairs.join(
        _get_target_ratings(matrix, targets), join_keys, "left_anti"
    ).select(*join_keys)


def find_rated_neighbors(
    matrix: RatingMatrix,
    targets: Sequence[str],
    neighborhood: Neighborhood = MOST_SIMILAR,
) -> DataFrame:
    """For each target and user who has not rated it, find the rated items used to predict it.

    Returns:
        ``target_id``, ``user_id``, ``rank``, ``item_id``, ``similarity`` and the user's ``rating``.
    """
    join_keys = ["target_id", "user_id"]
    similarities = store(
        compute_item_similarity(matrix, targets)
        .where("similarity > 0")
        .drop("shared_users")
    )
    raters = prepare_lookup_table(
        _get_target_ratings(matrix, targets).select(*join_keys)
    )
    candidates = lookup_join(
        matrix.cells, similarities, "item_id", loads=matrix.source.item_loads
    )
    candidates = lookup_join(
        candidates,
        raters,
        join_keys,
        "left_anti",
        _cross_users_with_targets(matrix, targets),
    )
    return neighborhood.choose(candidates).select(
        *join_keys, "rank", "item_id", "similarity", "rating"
    )


def predict_ratings(
    matrix: RatingMatrix,
    targets: Sequence[str],
    neighborhood: Neighborhood = MOST_SIMILAR,
) -> DataFrame:
    """Predict each target's rating for users who have not rated it. Unknown targets yield no rows.

    ``rating`` is the similarity-weighted mean of the user's ratings of neighboring items, or 0 if
    there are none. ``neighbors`` is the number of items used.
    """
    targets = matrix.present(targets)
    inputs = [
        find_rated_neighbors(matrix, targets, neighborhood),
        find_non_raters(matrix, targets),
    ]
    return (
        union_all(inputs)
        .groupBy(F.col("target_id").alias("item_id"), "user_id")
        .agg(
            F.expr(f"coalesce({_WEIGHTED_MEAN}, 0D) AS rating"),
            F.expr("int(count(similarity)) AS neighbors"),
        )
    )


def complete_ratings(
    matrix: RatingMatrix,
    targets: Sequence[str],
    neighborhood: Neighborhood = MOST_SIMILAR,
) -> DataFrame:
    """Return a ``rating`` per target and retained user; ``is_predicted`` flags imputed values."""
    predicted = predict_ratings(matrix, targets, neighborhood).drop("neighbors")
    observed = _get_target_ratings(matrix, targets).withColumnRenamed(
        "target_id", "item_id"
    )
    return predicted.withColumn("is_predicted", F.lit(True)).unionByName(
        observed.withColumn("is_predicted", F.lit(False))
    )


@dataclass(frozen=True)
class NeighborLists:
    """An item-to-item model that is cheap to shuffle. Create it with ``build_neighbor_lists``.

    Attributes:
        rows: per ``item_id``, its neighbors' indices (``places``) and their ``similarities``. Each
            item also lists itself with a null similarity, which excludes it for users who rated it.
        places: the result of ``build_item_index`` for all items in the model.
        longest: the maximum list length.
    """

    rows: DataFrame
    places: DataFrame
    longest: int


def build_neighbor_lists(model: DataFrame) -> NeighborLists:
    """Group a materialized ``build_neighbor_table`` result into one materialized list per item."""
    item_ids = model.selectExpr("explode(array(item_id, neighbor_id)) AS item_id")
    item_index = build_item_index(count_rows_by_key(item_ids, "item_id"))
    neighbor_index = item_index.withColumnRenamed("item_id", "neighbor_id")
    edges = lookup_join(
        model, neighbor_index.drop("row_count"), "neighbor_id", loads=neighbor_index
    )
    entries = union_all(
        [edges.select("item_id", "place", "similarity"), item_index.drop("row_count")]
    )
    lists_df, metrics = materialize_with_metrics(
        entries.repartition("item_id")
        .groupBy("item_id")
        .agg(F.expr("collect_list(struct(place, similarity)) AS entries"))
        .selectExpr(
            "item_id", "entries.place AS places", "entries.similarity AS similarities"
        ),
        longest=F.max(F.size("places")),
    )
    return NeighborLists(lists_df, item_index, metrics["longest"] or 0)


def recommend_top_items(
    matrix: RatingMatrix, model: DataFrame, limit: int = 10
) -> DataFrame:
    """Run ``rank_candidate_items`` for every user, given a ``build_neighbor_table`` result."""
    source = matrix.source
    neighbor_lists = build_neighbor_lists(store(model))
    return rank_candidate_items(
        matrix.cells, neighbor_lists, limit, source.is_hot_user(), source.item_loads
    )


def rank_candidate_items(
    ratings: DataFrame,
    neighbor_lists: NeighborLists,
    limit: int,
    is_hot_user: Column | None,
    item_counts: DataFrame | None = None,
    rating_count: int | None = None,
) -> DataFrame:
    """Return each user's top unrated items among the neighbors of the items they rated.

    Args:
        ratings: a materialized table with one ``rating`` per ``user_id`` and ``item_id``.
        item_counts: row counts per item in ``ratings``, passed to ``lookup_join`` as ``loads``.
        rating_count: the number of rows in ``ratings``, if known. Avoids an extra scan.

    Returns:
        ``user_id``, ``rank``, ``item_id``, its predicted ``rating``, and the sum of the
        contributing similarities as ``weight``.
    """
    # Join broadcastable lists after the shuffle by user, to keep that shuffle small.
    can_broadcast = fits_broadcast(neighbor_lists.rows)

    def join_neighbor_lists(df: DataFrame) -> DataFrame:
        return lookup_join(df, neighbor_lists.rows, "item_id", loads=item_counts)

    def select_top_items(df: DataFrame) -> DataFrame:
        df = join_neighbor_lists(df) if can_broadcast else df
        neighbors_expr = (
            "inline(arrays_zip(places, similarities)) AS (place, similarity)"
        )
        candidates = (
            df.selectExpr("user_id", "rating", neighbors_expr)
            .groupBy("user_id", "place")
            .agg(
                F.expr(f"{_WEIGHTED_MEAN} AS rating"),
                F.expr("sum(similarity) AS weight"),
                F.expr("bool_or(similarity IS NULL) AS is_rated"),
            )
            .where("NOT is_rated")
        )
        order = [
            F.expr("rint(rating * 1e9)").desc(),
            F.expr("rint(weight * 1e9)").desc(),
        ]
        return top_n_per_group(candidates, ["user_id"], [*order, "place"], limit)

    max_candidates = (
        ratings.count() if rating_count is None else rating_count
    ) * neighbor_lists.longest
    ratings = ratings if can_broadcast else join_neighbor_lists(ratings)
    top_items = expand_by_key(
        ratings, ["user_id"], is_hot_user, select_top_items, max_candidates
    )
    top_items = with_item_ids(top_items, neighbor_lists.places)
    return top_items.select("user_id", "rank", "item_id", "rating", "weight")


def predict_held_out(
    training: RatingMatrix,
    held_out: DataFrame,
    neighborhood: Neighborhood = MOST_SIMILAR,
) -> DataFrame:
    """Return ``user_id`` and ``predicted`` for each user's held-out item, if it has neighbors."""
    targets = held_out.selectExpr(
        "user_id", "item_id AS target_id", "item_code AS target_code"
    )
    rated_items = lookup_join(
        training.cells, targets, "user_id", loads=training.source.user_loads
    )
    candidates = rated_items.selectExpr(
        "target_id",
        "user_id",
        "item_id",
        "rating",
        "least(item_code, target_code) AS left",
        "greatest(item_code, target_code) AS right",
    )
    similarities = store(
        compute_pair_similarity(training, candidates).where("similarity > 0")
    )
    neighbors = neighborhood.choose(
        lookup_join(candidates, similarities, ["left", "right"])
    )
    predicted = neighbors.groupBy("target_id", "user_id").agg(
        F.expr(f"{_WEIGHTED_MEAN} AS predicted")
    )
    return predicted.drop("target_id")
