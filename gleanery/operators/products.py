"""Finding the entries whose vectors have the greatest products with each query's, exactly.

Entries lie in slabs. A query is scored against a first set of them, which gives it a bar to beat,
and then visits only the slabs whose upper bound reaches that bar.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import RATIO_DECIMALS
from gleanery.operators.balance import (
    get_full_parallelism,
    lookup_join,
    count_rows_by_key,
)
from gleanery.operators.ordering import top_n_per_group
from gleanery.session import register_pickle_by_value
from gleanery.sources.scratch import (
    store,
    materialize_with_count,
    materialize_with_metrics,
)

# Products are computed in blocks of about this many entries and this many queries.
SLAB_ENTRIES = 2_048
LANE_QUERIES = 2_048
# Every query is first scored against this many entries from either end of each axis.
HEAD_ENTRIES = 256
TIERS_PER_DOUBLING = 4
# Slack for comparing a bound with a rounded score.
TOLERANCE = 1e-9

_LEAST_SCORE = 0.5 * 10.0**-RATIO_DECIMALS
_SIZES_PER_END = 10_000


def dot(left: str, right: str) -> Column:
    """The product of two arrays of numbers."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _score_block(queries: pa.Table, entries: pa.Table) -> pa.Table:
    query_at = entry_at = np.empty(0, dtype=np.int64)
    score = np.empty(0)
    if len(queries) and len(entries):
        entries = entries.sort_by("entry")
        scores = as_matrix(queries["vector"]) @ as_matrix(entries["vector"]).T
        scores.round(RATIO_DECIMALS, out=scores)
        wanted = np.minimum(queries["wanted"].to_numpy(), len(entries))
        best = np.sort(
            np.partition(scores, -wanted.max(), axis=1)[:, -wanted.max() :], axis=1
        )
        last = best[np.arange(len(queries)), -wanted]
        bar = np.maximum(last, queries["bar"].to_numpy())[:, None]
        above, level = scores > bar, scores == bar
        room = wanted - above.sum(axis=1)
        query_at, entry_at = np.nonzero(
            above | (level & (level.cumsum(axis=1) <= room[:, None]))
        )
        score = scores[query_at, entry_at]
    ids = {
        "query": queries["query"].take(query_at),
        "entry": entries["entry"].take(entry_at),
    }
    return pa.table({**ids, "score": score})


def score_query_blocks(visits: DataFrame, slabs: DataFrame) -> DataFrame:
    """Each visit's best entries that reach its bar, with their ``score``. Ties go to the lowest.

    Args:
        visits: a ``query``, its ``vector``, the ``slab`` to visit, a ``bar``, and the number of
            entries ``wanted``.
        slabs: an ``entry``, its ``vector`` and its ``slab``.
    """
    demand, measured = materialize_with_metrics(
        count_rows_by_key(visits, "slab").withColumn(
            "lanes", F.ceil(F.col("row_count") / LANE_QUERIES)
        ),
        blocks=F.sum("lanes"),
    )
    lanes = demand.select("slab", "lanes")
    queries = lookup_join(visits, lanes, "slab", loads=demand).selectExpr(
        "slab",
        "pmod(xxhash64(query), lanes) AS lane",
        "query",
        "vector",
        "wanted",
        "bar",
    )
    entries = lookup_join(slabs, lanes, "slab").selectExpr(
        "slab AS entry_slab",
        "explode(sequence(0, lanes - 1)) AS entry_lane",
        "entry",
        "vector",
    )
    partitions = min(get_full_parallelism(visits), measured["blocks"] or 1)
    queries = queries.repartition(partitions, "slab", "lane").groupBy("slab", "lane")
    block = ["entry_slab", "entry_lane"]
    entries = entries.repartition(partitions, *block).groupBy(*block)
    register_pickle_by_value()
    types = dict(visits.dtypes) | dict(slabs.dtypes)
    schema = f"query {types['query']}, entry {types['entry']}, score double"
    return queries.cogroup(entries).applyInArrow(_score_block, schema)


def _assign_tiers(entries: DataFrame) -> DataFrame:
    """Add each entry's ``length`` and its ``tier``.

    Tier 0 is the head. Any other holds vectors of similar length that lean on the same end of the
    same axis. Lengths shrink geometrically from tier to tier, so there are few of them.
    """
    ends = entries.selectExpr("entry", "posexplode(vector) AS (axis, value)").where(
        "value <> 0"
    )
    ends = ends.selectExpr(
        "entry", "2 * axis + int(value < 0) AS end", "abs(value) AS reach"
    )
    head = top_n_per_group(ends, ["end"], [F.desc("reach"), "entry"], HEAD_ENTRIES)
    head = head.selectExpr("entry", "0L AS tier").distinct()
    leaning = (
        "transform(vector, (x, axis) -> struct(abs(x), 2 * axis + int(x < 0) AS end))"
    )
    size = F.floor(TIERS_PER_DOUBLING * F.log2(F.col("length") + _LEAST_SCORE))
    tier = F.expr(f"array_max({leaning}).end + 1") * _SIZES_PER_END + size
    return (
        entries.join(F.broadcast(head), "entry", "left")
        .withColumn("length", F.sqrt(dot("vector", "vector")))
        .withColumn("tier", F.coalesce("tier", tier))
    )


def _select_candidate_blocks(tiers: pa.Table) -> Column:
    """The slabs of the tiers that might hold a score to reach a query's ``bar``."""
    highs = as_matrix(tiers["highs"]).T
    lows = as_matrix(tiers["lows"]).T
    longest = tiers["longest"].to_numpy()
    slabs = tiers["slabs"].combine_chunks()

    @F.arrow_udf("array<array<bigint>>")
    def promising(vectors: pa.Array, bars: pa.Array) -> pa.Array:
        rows = as_matrix(vectors)
        by_corner = rows.clip(min=0) @ highs + rows.clip(max=0) @ lows
        bounds = np.minimum(by_corner, np.outer(np.linalg.norm(rows, axis=1), longest))
        row, tier = np.nonzero(
            bounds * (1 + TOLERANCE) + _LEAST_SCORE > bars.to_numpy()[:, None]
        )
        offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, slabs.take(tier))

    register_pickle_by_value()
    return F.flatten(promising("vector", "bar"))


def find_top_inner_products(
    queries: DataFrame, entries: DataFrame, axes: int, limit: int
) -> DataFrame:
    """The best entries of positive ``score`` for each query, with their ``rank``.

    Args:
        queries: a stored table of ``query``, ``vector`` and the number of entries ``wanted``.
        entries: ``entry`` and ``vector``.
        axes: the length of the vectors.
        limit: the most that any query wants.
    """

    def best(scores: DataFrame) -> DataFrame:
        ranked = top_n_per_group(scores, ["query"], [F.desc("score"), "entry"], limit)
        return ranked.join(queries.select("query", "wanted"), "query").where(
            "rank <= wanted"
        )

    def corner(pick: str) -> Column:
        return F.array(*[F.expr(f"{pick}(vector[{axis}])") for axis in range(axes)])

    entries = store(_assign_tiers(entries.select("entry", "vector")))
    first_slab = F.shiftleft("tier", 32)
    last_slab = first_slab + F.floor(F.count("*") / SLAB_ENTRIES)
    tiers = store(
        entries.groupBy("tier").agg(
            F.sequence(first_slab, last_slab).alias("slabs"),
            corner("max").alias("highs"),
            corner("min").alias("lows"),
            F.max("length").alias("longest"),
        )
    )
    slabs = entries.join(F.broadcast(tiers.select("tier", "slabs")), "tier")
    slabs = slabs.selectExpr(
        "entry", "vector", "slabs[pmod(hash(entry), size(slabs))] AS slab"
    )

    summary = tiers.orderBy("tier").toArrow()
    head = F.lit(summary["slabs"][0].as_py() if len(summary) else []).cast(
        "array<bigint>"
    )
    visits = queries.withColumns({"bar": F.lit(_LEAST_SCORE), "slab": F.explode(head)})
    found = store(best(score_query_blocks(visits, slabs)))
    if len(summary) > 1:
        bars = found.where("rank = wanted").selectExpr("query", "score AS bar")
        hopeful = queries.join(bars, "query", "left").fillna(_LEAST_SCORE, "bar")
        visits = hopeful.withColumn(
            "slab", F.explode(_select_candidate_blocks(summary[1:]))
        )
        visits, visit_count = materialize_with_count(visits)
        if visit_count:
            found = best(
                found.select("query", "entry", "score").union(
                    score_query_blocks(visits, slabs)
                )
            )
    return found.select("query", "entry", "score", "rank")
