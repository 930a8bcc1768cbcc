"""Matrix factorization model for ratings: mean + user bias + item bias + dot product of factors."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators import products
from gleanery.operators.balance import (
    get_hot_key_salt_counts,
    lookup_join,
    count_rows_by_key,
    estimate_partition_count,
    union_all,
)
from gleanery.operators.ordering import add_global_row_number, top_n_per_group
from gleanery.operators.products import as_matrix, dot
from gleanery.operators.rating_matrix import RatingMatrix
from gleanery.session import register_pickle_by_value
from gleanery.sources.scratch import (
    IterationCheckpointer,
    store,
    materialize_with_count,
    materialize_with_metrics,
)

MIN_RATING = 1.0
MAX_RATING = 5.0


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for model size, training and regularization.

    Each damping value is a pseudo-count of average ratings that shrinks a bias towards zero.
    """

    rank: int = 8
    iterations: int = 8
    regularization: float = 0.2
    item_damping: float = 5.0
    user_damping: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class FactorModel:
    """Materialized ``users`` and ``items``, each with an ID, a ``bias`` and a ``factors`` array."""

    mean: float
    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``user_id`` and ``item_id`` pairs. Terms for unknown IDs are zero."""
        joined = lookup_join(
            pairs, self.users.toDF("user_id", "user_bias", "taste"), "user_id", "left"
        )
        joined = lookup_join(
            joined, self.items.toDF("item_id", "item_bias", "traits"), "item_id", "left"
        )
        terms = [F.col("user_bias"), F.col("item_bias"), dot("taste", "traits")]
        score = sum((F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.mean))
        return joined.select(*pairs.columns, _clip_rating(score).alias("predicted"))


def _clip_rating(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def _subtract_bias(
    cells: DataFrame, key: str, damping: float, loads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subtract each ID's damped ``bias`` from ``residual``, and return the cells and the biases."""
    bias = F.sum("residual") / (F.count("*") + damping)
    biases = store(cells.groupBy(key).agg(bias.alias("bias")))
    residuals = lookup_join(cells, biases, key, loads=loads).withColumn(
        "residual", F.expr("residual - bias")
    )
    return residuals.drop("bias"), biases


def _build_normal_equations(rank: int) -> Column:
    """Build the aggregate for an ID's normal equations, given the other side's ``factors``."""
    agg_exprs = [
        *[
            f"sum(factors[{row}] * factors[{col}])"
            for row, col in zip(*np.triu_indices(rank))
        ],
        *[f"sum(factors[{row}] * residual)" for row in range(rank)],
        "double(count(*))",
    ]
    return F.expr(f"array({', '.join(agg_exprs)}) AS equations")


def _solve_least_squares(settings: FactorSettings) -> Column:
    """Solve each ID's normal ``equations`` for its ``factors``, with L2 regularization."""
    rank = settings.rank
    regularization = settings.regularization
    row_indices, col_indices = np.triu_indices(rank)

    @F.arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        upper_triangle, rhs, counts = np.split(
            as_matrix(equations), [len(row_indices), -1], axis=1
        )
        gram = np.empty((len(upper_triangle), rank, rank))
        gram[:, row_indices, col_indices] = gram[:, col_indices, row_indices] = (
            upper_triangle
        )
        gram += regularization * counts[:, None] * np.eye(rank)
        factors = np.linalg.solve(gram, rhs[:, :, None]).ravel()
        return pa.FixedSizeListArray.from_arrays(factors, rank).cast(
            pa.list_(pa.float64())
        )

    register_pickle_by_value()
    return solve("equations").alias("factors")


@dataclass(frozen=True)
class _BlockPartitioner:
    """Hash partitioner that assigns ratings to ``count`` blocks, by user or by item.

    Attributes:
        shares: maps each hot value of ``key`` to the number of blocks it is salted across.
    """

    key: str
    count: int
    shares: dict

    @property
    def home(self) -> Column:
        """The block assigned to an ID, or its first block if it is a hot key."""
        return F.pmod(F.hash(self.key), F.lit(self.count))

    @property
    def block(self) -> Column:
        """The block assigned to a rating, salted for hot keys."""
        if not self.shares:
            return self.home
        salt_counts_by_id = F.map_from_arrays(
            F.lit(list(self.shares)), F.lit(list(self.shares.values()))
        )
        salt_count = F.coalesce(
            F.try_element_at(salt_counts_by_id, F.col(self.key)), F.lit(1)
        )
        return (
            self.home + F.pmod(F.hash("user_id", "item_id"), salt_count)
        ) % self.count


@dataclass(frozen=True)
class _FactorBlocks:
    """The user or item side of the factorization, with one partition per ``block``.

    Attributes:
        readers: routing table from each ID to the other side's blocks that need its factors.
    """

    blocking: _BlockPartitioner
    other_key: str
    cells: DataFrame
    readers: DataFrame

    def solve(self, fixed_factors: DataFrame, settings: FactorSettings) -> DataFrame:
        """Return this side's IDs with ``factors`` and ``readers``, holding the other side fixed."""
        key = self.blocking.key
        num_blocks = self.blocking.count
        hot_keys = list(self.blocking.shares)
        replicated = fixed_factors.select(
            F.explode("readers").alias("block"), "factors", self.other_key
        )
        replicated = replicated.repartitionById(num_blocks, "block").hint(
            "shuffle_hash"
        )
        cells = self.cells.join(replicated, ["block", self.other_key])
        equations = _build_normal_equations(settings.rank)
        is_hot = F.col(key).isin(hot_keys)
        aggregates = (
            (cells.where(~is_hot) if hot_keys else cells)
            .groupBy("block", key)
            .agg(equations)
        )
        aggregates = aggregates.join(self.readers.hint("shuffle_hash"), ["block", key])
        if hot_keys:
            all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1)).alias("readers")
            hot_aggregates = cells.where(is_hot).groupBy(key).agg(equations, all_blocks)
            aggregates = union_all([aggregates, hot_aggregates])
        return aggregates.select(key, _solve_least_squares(settings), "readers")


@contextmanager
def _cache_blocks(
    cells: DataFrame, own: _BlockPartitioner, other: _BlockPartitioner
) -> Iterator[_FactorBlocks]:
    """Partition materialized ratings into one side's blocks, cached until the context exits."""
    partitioned = (
        cells.withColumn("block", own.block)
        .repartitionById(own.count, "block")
        .persist()
    )
    routing_table = partitioned.groupBy(own.key).agg(
        F.collect_set(other.block).alias("readers")
    )
    routing_table = (
        routing_table.withColumn("block", own.home)
        .repartitionById(own.count, "block")
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        routing_table.count()
        yield _FactorBlocks(own, other.key, partitioned, routing_table)
    finally:
        routing_table.unpersist()
        partitioned.unpersist()


def fit_factors(
    matrix: RatingMatrix, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Subtract damped biases, then factorize the residuals with alternating least squares (ALS).

    Ratings are partitioned once into user blocks and item blocks. Each step shuffles only factors,
    sending each ID's vector once to every block that needs it. Normal equations for hot keys use
    partial aggregation to avoid a single-task bottleneck. Out-of-range ratings are clipped to the
    rating scale.
    """
    midpoint = F.lit((MIN_RATING + MAX_RATING) / 2)
    rating = _clip_rating(F.col("rating"))
    (mean,) = matrix.cells.agg(F.coalesce(F.avg(rating), midpoint)).first()
    item_loads = matrix.source.item_loads
    user_loads = matrix.source.user_loads
    cells = matrix.cells.select("user_id", "item_id", (rating - mean).alias("residual"))
    cells, items = _subtract_bias(cells, "item_id", settings.item_damping, item_loads)
    cells, users = _subtract_bias(cells, "user_id", settings.user_damping, user_loads)
    cells, cell_count = materialize_with_count(cells)

    seeded_hashes = [
        F.xxhash64("item_id", F.lit(settings.seed), F.lit(i))
        for i in range(settings.rank)
    ]
    scale = math.sqrt(3 / settings.rank) / 2**63
    initial_factors = F.array(
        *[hash_value * scale for hash_value in seeded_hashes]
    ).alias("factors")
    num_blocks = estimate_partition_count(cells, cell_count)
    user_partitioner = _BlockPartitioner(
        "user_id", num_blocks, get_hot_key_salt_counts(user_loads, "user_id")
    )
    item_partitioner = _BlockPartitioner(
        "item_id", num_blocks, get_hot_key_salt_counts(item_loads, "item_id")
    )
    user_checkpointer = IterationCheckpointer()
    item_checkpointer = IterationCheckpointer()
    with (
        _cache_blocks(cells, user_partitioner, item_partitioner) as user_blocks,
        _cache_blocks(cells, item_partitioner, user_partitioner) as item_blocks,
    ):
        item_factors = item_checkpointer.store(
            item_blocks.readers.select("item_id", initial_factors, "readers")
        )
        for _ in range(settings.iterations):
            user_factors = user_checkpointer.store(
                user_blocks.solve(item_factors, settings)
            )
            item_factors = item_checkpointer.store(
                item_blocks.solve(user_factors, settings)
            )
    users = users.join(user_factors.drop("readers"), "user_id")
    items = items.join(item_factors.drop("readers"), "item_id")
    return FactorModel(mean, store(users), store(items))


def _score_candidate_buckets(
    candidates: DataFrame, bucketed_items: DataFrame
) -> DataFrame:
    """Return the top items per user and candidate bucket, by item bias plus factor dot product."""
    queries = candidates.selectExpr(
        "*", "user_id AS query", "array_append(factors, 1D) AS vector"
    )
    entries = bucketed_items.selectExpr(
        "slab", "item_id AS entry", "array_append(factors, bias) AS vector"
    )
    return products.score_query_blocks(queries, entries).toDF(
        "user_id", "item_id", "score"
    )


def recommend_by_factors(
    model: FactorModel, rated_pairs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each user's ``limit`` highest-scoring items, excluding those in ``rated_pairs``.

    The result is exact, but pruning avoids computing most scores. Items are sorted into buckets by
    their score upper bound for an average user: bias + mean user norm * item norm. All users are
    scored against the first bucket, and against a later one only if its upper bound shows that it
    could improve their recommendations.

    Returns:
        ``user_id``, ``rank``, ``item_id`` and the ``predicted`` rating.
    """
    norm = F.sqrt(dot("factors", "factors"))
    rated_counts = count_rows_by_key(rated_pairs, "user_id")
    fetch_count = limit + F.coalesce("row_count", F.lit(0))
    users = model.users.join(rated_counts, "user_id", "left")
    users = users.withColumns(
        {"length": norm, "wanted": fetch_count, "slab": F.expr("0L")}
    )
    users, metrics = materialize_with_metrics(users, typical=F.avg("length"))
    mean_user_norm = metrics["typical"] or 0.0
    items = model.items.withColumn("length", norm)
    items = items.withColumn(
        "promise", F.col("bias") + mean_user_norm * F.col("length")
    )
    bucketed_items = add_global_row_number(
        items, [F.desc("promise"), "item_id"], "place"
    )
    bucketed_items = bucketed_items.withColumn(
        "slab", F.floor(F.col("place") / products.SLAB_ENTRIES)
    )

    def select_top_unrated(scores: DataFrame) -> DataFrame:
        unrated = scores.join(rated_pairs, ["user_id", "item_id"], "left_anti")
        return top_n_per_group(
            unrated, ["user_id"], [F.desc("score"), "item_id"], limit
        )

    initial_candidates = users.withColumn("bar", F.lit(-math.inf))
    top_items = store(
        select_top_unrated(_score_candidate_buckets(initial_candidates, bucketed_items))
    )

    thresholds = top_items.where(F.col("rank") == limit).selectExpr(
        "user_id", "score AS bar"
    )
    users_with_thresholds = (
        users.drop("slab").join(thresholds, "user_id", "left").fillna(-math.inf, "bar")
    )
    candidates, candidate_count = materialize_with_count(
        _find_candidate_buckets(users_with_thresholds, bucketed_items, mean_user_norm)
    )
    if candidate_count:
        top_items = select_top_unrated(
            union_all(
                [
                    top_items.drop("rank"),
                    _score_candidate_buckets(candidates, bucketed_items),
                ]
            )
        )

    predicted = _clip_rating(model.mean + F.col("bias") + F.col("score")).alias(
        "predicted"
    )
    return top_items.join(model.users, "user_id").select(
        "user_id", "rank", "item_id", predicted
    )


def _find_candidate_buckets(
    users: DataFrame, bucketed_items: DataFrame, mean_user_norm: float
) -> DataFrame:
    """Pair each user with the later buckets (``slab``) that could reach their threshold (``bar``).

    Upper bounds are computed per tier of buckets. Tiers grow geometrically, so even a very large
    catalog has only a few.
    """
    tier = F.floor(products.TIERS_PER_DOUBLING * F.log2("slab")).alias("tier")
    tier_stats = (
        bucketed_items.where("slab > 0")
        .groupBy(tier)
        .agg(
            F.min("slab"),
            F.max("slab"),
            F.max("promise"),
            F.min("length"),
            F.max("length"),
        )
        .drop("tier")
        .collect()
    )
    if not tier_stats:
        return users.withColumn("slab", F.lit(0).cast("bigint")).limit(0)
    tier_structs = ", ".join(
        "struct({}L, {}L, {!r}D, {!r}D, {!r}D)".format(*row) for row in tier_stats
    )
    norm_delta = F.col("length") - mean_user_norm
    upper_bound = F.col("promise") + F.greatest(
        norm_delta * F.col("shortest"), norm_delta * F.col("longest")
    )
    return (
        users.selectExpr(
            "*",
            f"inline(array({tier_structs})) AS (low, high, promise, shortest, longest)",
        )
        .where(upper_bound + products.TOLERANCE >= F.col("bar"))
        .selectExpr(*users.columns, "explode(sequence(low, high)) AS slab")
    )
