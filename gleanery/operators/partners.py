"""Top-k neighbors per item, ranked by the dot product of item vectors over shared users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_ratio
from gleanery.operators.balance import lookup_join, count_rows_by_key, union_all
from gleanery.operators.interactions import USER_COLUMNS, Interactions
from gleanery.operators.itemsets import compute_item_support
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.pairs import Tiles
from gleanery.operators.products import find_top_inner_products
from gleanery.sources.scratch import store, materialize_with_metrics

# Max dominant users excluded from pair generation. Each takes one mask bit and vector dimension.
MAX_UNPAIRED_USERS = 63


def find_top_neighbors(cells: DataFrame, source: Interactions, limit: int) -> DataFrame:
    """Return each item's exact top neighbors with a positive ``score``, breaking ties by lowest id.

    Args:
        cells: user-item matrix entries with ``USER_COLUMNS``, ``item_code`` and an optional
            ``value`` (default 1).
        source: the pruned interactions that ``cells`` is derived from.

    Returns:
        ``item_id``, ``rank``, ``partner_id``, ``score`` and ``shared_users``.
    """
    source.require_id_order("ranking partners")
    search = _TopNeighborSearch(
        source, limit, carry=("value",) if "value" in cells.columns else ()
    )
    dominant_users = source.dominant_users(MAX_UNPAIRED_USERS)
    top_k = (
        search.beside(dominant_users, cells) if dominant_users else search.among(cells)
    )
    decoded = source.with_item_id(
        source.with_item_id(top_k, "left", "item_id"), "right", "partner_id"
    )
    return decoded.select("item_id", "rank", "partner_id", "score", "shared_users")


@dataclass(frozen=True)
class _TopNeighborSearch:
    """Finds the top ``limit`` ``right`` item codes for each ``left`` item code."""

    source: Interactions
    limit: int
    carry: tuple[str, ...]

    def among(self, cells: DataFrame) -> DataFrame:
        tiles = self.source.tiles(cells, "item_code", self.carry)
        return self._totals(tiles, finish=self._best)

    def beside(self, dominant_users: list, cells: DataFrame) -> DataFrame:
        """Find top neighbors, including dominant users' values without generating their pairs.

        Each item's vector of dominant-user values is joined onto the other users' entries, so every
        pair those users generate gets its full score. Few pairs that co-occur only for dominant
        users can reach the top k; an inner product search over the short item vectors finds them.
        """
        axis = F.array_position(F.lit(dominant_users), F.col("user_id")).cast("int") - 1
        axis_cols = [f"axis{i}" for i in range(len(dominant_users))]
        value = "value" if self.carry else "1D"
        axis_exprs = [
            f"coalesce(max(IF(axis = {i}, {value}, NULL)), 0D)"
            for i in range(len(axis_cols))
        ]
        vectors = store(
            cells.withColumn("axis", axis)
            .where("axis >= 0")
            .groupBy("item_code")
            .agg(F.expr("bit_or(shiftleft(1L, axis))"), *map(F.expr, axis_exprs))
            .toDF("item_code", "holders", *axis_cols)
        )
        enriched = lookup_join(
            cells.where(axis < 0), vectors, "item_code", "left", self.source.item_loads
        )
        payload_cols = ["value", "holders", *axis_cols] if self.carry else ["holders"]
        tiles = self.source.tiles(
            enriched.fillna(0, payload_cols), "item_code", payload_cols
        ).stored()

        overlap_expr = "bit_count(left_holders & right_holders)"
        dot_expr = (
            " + ".join(f"left_{c} * right_{c}" for c in axis_cols)
            if self.carry
            else overlap_expr
        )
        extra_exprs = {
            "extra": f"max({dot_expr})",
            "extra_users": f"max({overlap_expr})",
        }
        top_k = store(self._totals(tiles, **extra_exprs, finish=self._best))
        demoted_pairs = self._pulled_down(self._totals(tiles, **extra_exprs), top_k)

        scored_pairs = union_all([top_k, demoted_pairs]).select("left", "right")
        candidates = self._by_dominant_users(vectors, axis_cols, demoted_pairs)
        candidates = candidates.join(scored_pairs, ["left", "right"], "left_anti")
        return self._best(candidates.unionByName(top_k.select(*candidates.columns)))

    def _pulled_down(self, totals: DataFrame, top_k: DataFrame) -> DataFrame:
        """Return pairs whose dominant-user score reaches the top k but is lowered by other users."""
        if not self.carry:
            return top_k.limit(0)
        cutoffs = store(
            top_k.where(F.col("rank") == self.limit).selectExpr("left", "score AS bar")
        )
        key_counts = self.source.item_loads.withColumnRenamed("item_code", "left")
        demoted = lookup_join(
            totals.where("dot < extra AND extra > 0"),
            cutoffs,
            "left",
            "left",
            key_counts,
        )
        return store(
            demoted.where(round_ratio(F.col("extra")) >= F.coalesce("bar", F.lit(0)))
        )

    def _by_dominant_users(
        self, vectors: DataFrame, axis_cols: list[str], demoted_pairs: DataFrame
    ) -> DataFrame:
        """Return each item's top neighbors, scored on dominant users only.

        Each item fetches one extra result to allow for a self-match, plus one per demoted neighbor.
        Items with identical vectors share one query, and only the lowest codes among them can be
        returned as neighbors.
        """
        k_expr = f"{self.limit + 1} + coalesce(row_count, 0) AS wanted"
        left_df, metrics = materialize_with_metrics(
            vectors.withColumnRenamed("item_code", "left")
            .join(count_rows_by_key(demoted_pairs, "left"), "left", "left")
            .selectExpr(
                "left", "holders", f"array({', '.join(axis_cols)}) AS vector", k_expr
            ),
            most=F.max("wanted"),
        )
        max_k = metrics["most"] or self.limit
        queries = store(
            left_df.groupBy("vector").agg(
                F.min("left").alias("query"),
                F.max("wanted").alias("wanted"),
                F.count("*").alias("row_count"),
            )
        )
        right_df = left_df.selectExpr(
            "left AS entry", "vector", "holders AS right_holders"
        )
        candidates = top_n_per_group(right_df, ["vector"], ["entry"], max_k)
        matches = store(
            find_top_inner_products(queries, candidates, len(axis_cols), max_k)
        )
        matches = store(lookup_join(matches, right_df.drop("vector"), "entry"))
        query_items = lookup_join(
            left_df, queries.select("vector", "query"), "vector", loads=queries
        )
        shared_users_expr = "bigint(bit_count(holders & right_holders)) AS shared_users"
        return (
            lookup_join(query_items, matches, "query", loads=queries)
            .where("rank <= wanted AND `left` <> entry")
            .selectExpr("left", "entry AS right", "score AS dot", shared_users_expr)
        )

    def _totals(
        self, tiles: Tiles, extra: str = "0D", extra_users: str = "0", **options
    ) -> DataFrame:
        """Compute ``dot`` and ``shared_users`` per pair, adding the dominant users' ``extra``."""
        dot_expr = "sum(left_value * right_value)" if self.carry else "double(count(*))"
        aggregates = [
            f"{dot_expr} + {extra} AS dot",
            f"count(*) + {extra_users} AS shared_users",
            f"{extra} AS extra",
        ]
        is_hot = self.source.all_hot("left")
        return tiles.totals(
            *map(F.expr, aggregates), is_hot=is_hot, both_ways=True, **options
        )

    def _best(self, totals: DataFrame) -> DataFrame:
        scored = totals.withColumn("score", round_ratio(F.col("dot"))).where(
            "score > 0"
        )
        return top_n_per_group(scored, ["left"], [F.desc("score"), "right"], self.limit)


def find_cooccurring_items(baskets: Interactions, limit: int = 10) -> DataFrame:
    """Return each item's top co-occurring items, with ``confidence`` (shared baskets / support)."""
    neighbors = find_top_neighbors(
        baskets.rows.select(*USER_COLUMNS, "item_code"), baskets, limit
    )
    return neighbors.join(compute_item_support(baskets), "item_id").selectExpr(
        "item_id",
        "rank",
        "partner_id AS other_item_id",
        "shared_users AS together",
        "shared_users / support AS confidence",
    )
