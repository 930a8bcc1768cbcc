"""Mean-centered cosine similarity between items.

The dot product runs over the users who rated both items, while each item's mean and norm cover
all of its raters. This differs from the Pearson correlation of the shared ratings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_ratio
from gleanery.operators.balance import prepare_lookup_table, lookup_join, union_all
from gleanery.operators.interactions import USER_COLUMNS
from gleanery.operators.pairs import probe_pairs
from gleanery.operators.partners import find_top_neighbors
from gleanery.operators.rating_matrix import RatingMatrix
from gleanery.sources.scratch import store

NEIGHBOR_COUNT = 50
# Users with more rows than this are rare, but account for most item pairs.
HEAVY_USER_ROWS = 100
MAX_DOMINANT_USERS = 20

# Tolerance for comparing a bound with an unrounded similarity.
_TOLERANCE = 1e-9


def _get_normalized_cells(matrix: RatingMatrix) -> DataFrame:
    return matrix.centered.selectExpr(*USER_COLUMNS, "item_code", "scaled AS value")


def _terms(rating_pairs: DataFrame) -> DataFrame:
    return rating_pairs.selectExpr("left", "right", "left_value * right_value AS dot")


def _compute_dot_terms(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute one ``dot`` term per given pair and user with both items in materialized ``cells``."""
    user_items = cells.selectExpr("user_id", "item_code AS member", "value")
    return _terms(probe_pairs(pairs, ["user_id"], user_items, user_items))


def _sum_dot_terms(*terms: DataFrame) -> DataFrame:
    similarity = round_ratio(F.sum("dot")).alias("similarity")
    return union_all(terms).groupBy("left", "right").agg(similarity)


def get_target_vectors(matrix: RatingMatrix, targets: Sequence[str]) -> DataFrame:
    """Return the targets' normalized ratings as ``target_id``, ``user_id`` and ``target_value``."""
    cells = matrix.centered.where(F.col("item_id").isin(list(targets)))
    return cells.selectExpr("item_id AS target_id", "user_id", "scaled AS target_value")


def compute_item_similarity(
    matrix: RatingMatrix, targets: Sequence[str], every_item: bool = False
) -> DataFrame:
    """Compute ``similarity`` and ``shared_users`` for each ``target_id`` and ``item_id``.

    Each target is also compared with itself.

    Args:
        targets: IDs of items in the matrix.
        every_item: also include items that share no users with a target, with similarity 0.
    """
    vectors = prepare_lookup_table(get_target_vectors(matrix, targets))
    terms = lookup_join(
        matrix.centered, vectors, "user_id", loads=matrix.source.user_loads
    )
    terms = terms.selectExpr("item_id", "target_id", "scaled * target_value AS term")
    if every_item:
        target_ids = F.explode(F.lit(list(targets)).cast("array<string>")).alias(
            "target_id"
        )
        terms = union_all([terms, matrix.items.select("item_id", target_ids)])
    return terms.groupBy("item_id", "target_id").agg(
        F.count("term").alias("shared_users"),
        round_ratio(F.coalesce(F.sum("term"), F.lit(0.0))).alias("similarity"),
    )


def build_neighbor_table(
    matrix: RatingMatrix, neighbors: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Build the item-to-item model: each item's nearest neighbors with positive similarity."""
    top_neighbors = find_top_neighbors(
        _get_normalized_cells(matrix), matrix.source, neighbors
    )
    return top_neighbors.withColumnsRenamed(
        {"partner_id": "neighbor_id", "score": "similarity"}
    )


def compute_pair_similarity(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute ``similarity`` for the given item code pairs (``left < right``) that share a user."""
    interactions = matrix.source
    pairs = store(pairs.select("left", "right").distinct())
    cells = _get_normalized_cells(matrix)
    dominant_users = interactions.dominant_users(MAX_DOMINANT_USERS)
    is_dominant = F.col("user_id").isin(dominant_users)
    tiles = interactions.tiles(cells.where(~is_dominant), "item_code", ["value"])
    terms = [_terms(tiles.pairs_among(pairs))]
    if dominant_users:
        terms.append(_compute_dot_terms(pairs, store(cells.where(is_dominant))))
    return _sum_dot_terms(*terms)


def find_similar_item_pairs(
    matrix: RatingMatrix,
    min_similarity: float = 0.5,
    heavy_user_rows: int = HEAVY_USER_ROWS,
) -> DataFrame:
    """Find all pairs ``item_a < item_b`` with ``similarity`` of at least ``min_similarity``.

    Upper-bound pruning avoids most comparisons. By the Cauchy-Schwarz inequality, heavy users
    contribute at most the product of the two items' L2 norms over those users (``reach``). Items
    whose norm is below the threshold are excluded from pair generation for heavy users. The
    skipped terms are computed later, only for pairs that could still qualify. The result is exact.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be positive")
    interactions = matrix.source
    threshold = min_similarity - _TOLERANCE
    # If there are dominant users, treat only them as heavy to prune most items from their pairs.
    dominant_users = interactions.dominant_users(MAX_DOMINANT_USERS)
    is_heavy = (
        F.col("user_id").isin(dominant_users)
        if dominant_users
        else F.col("user_rows") > heavy_user_rows
    )
    cells = _get_normalized_cells(matrix)
    heavy_cells = store(cells.where(is_heavy))
    heavy_norms = store(
        heavy_cells.groupBy("item_code").agg(F.expr("sqrt(sum(value * value)) reach"))
    )

    cells_to_pair = lookup_join(
        cells, heavy_norms, "item_code", "left", interactions.item_loads
    ).fillna(0.0, "reach")
    cells_to_pair = cells_to_pair.where(~is_heavy | (F.col("reach") >= threshold))
    is_pruned = f"least(left_reach, right_reach) < {threshold}D"
    partial_scores = interactions.tiles(
        cells_to_pair, "item_code", ["value", "reach"]
    ).totals(
        F.expr("sum(left_value * right_value) AS dot"),
        F.expr(f"max(IF({is_pruned}, left_reach * right_reach, 0)) AS gap"),
        is_hot=interactions.all_hot("left"),
    )
    candidates = store(partial_scores.where(F.col("dot") + F.col("gap") >= threshold))
    scored_pairs = _sum_dot_terms(
        candidates, _compute_dot_terms(candidates.where("gap > 0"), heavy_cells)
    )
    scored_pairs = scored_pairs.where(F.col("similarity") >= min_similarity)
    pairs_with_ids = interactions.with_item_id(
        interactions.with_item_id(scored_pairs, "left", "item_a"), "right", "item_b"
    )
    return pairs_with_ids.select("item_a", "item_b", "similarity")
