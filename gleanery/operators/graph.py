"""Iterative graph algorithms: connected components and score propagation."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import fits_broadcast, lookup_join, count_rows_by_key
from gleanery.operators.interactions import Interactions
from gleanery.operators.mining import MIN_SUPPORT, mine_itemsets
from gleanery.session import register_pickle_by_value
from gleanery.sources.scratch import (
    IterationCheckpointer,
    store,
    materialize_with_count,
    materialize_with_metrics,
)

# Once the contracted graph has at most this many edges, finish with union-find in a single task.
FINISHING_EDGES = 200_000
# Number of broadcast-join steps chained in one query plan between checkpoints.
_STEPS_PER_PLAN = 4


def _relabel(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    mapping = parents.selectExpr(f"node AS {column}", "parent AS moved_to")
    joined = lookup_join(rows, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum of itself and its neighbors, then compress paths to roots."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", "least(a, b) AS parent"
    )
    parents = store(endpoints.groupBy("node").agg(F.min("parent").alias("parent")))
    while True:
        one_hop = _relabel(parents, "parent", parents).withColumn(
            "before", F.col("parent")
        )
        two_hops = _relabel(one_hop, "parent", parents)
        parents, metrics = materialize_with_metrics(
            two_hops, moved=F.expr("count_if(parent <> before)")
        )
        parents = parents.select("node", "parent")
        if not metrics["moved"]:
            return parents


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on edge batches, mapping each node to the smallest node in its component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``component``.

    ``edges`` must be materialized, with endpoints in ``a`` and ``b``. Each iteration contracts
    trees of neighbors into single nodes, so even a long chain takes a logarithmic number of
    iterations. The first iteration is always distributed, regardless of edge count; the
    single-task union-find only runs on an already contracted graph.
    """
    edges = edges.select("a", "b")
    edge_count = None
    labels = None
    while True:
        if edge_count is not None and edge_count <= FINISHING_EDGES:
            register_pickle_by_value()
            components = edges.coalesce(1).mapInArrow(_union_find, edges.schema)
            roots = store(components.toDF("node", "parent"))
            edge_count = 0
        else:
            roots = _find_roots(edges)
            contracted = _relabel(_relabel(edges, "a", roots), "b", roots).where(
                "a <> b"
            )
            contracted = contracted.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
            edges, edge_count = materialize_with_count(contracted)
        labels = roots if labels is None else store(_relabel(labels, "parent", roots))
        if not edge_count:
            return labels.selectExpr("node", "parent AS component")


def cluster_items(
    baskets: Interactions, min_support: int = MIN_SUPPORT, min_share: float = 0.2
) -> DataFrame:
    """Cluster items into the connected components of their co-occurrence graph.

    A frequent pair forms an edge if it occurs in at least ``min_share`` of each item's baskets.

    Returns:
        ``item_id``, the cluster's smallest item id as ``family_id``, and ``family_size``.
    """
    itemsets = mine_itemsets(baskets, min_support, max_size=2).with_singles()
    edges = itemsets.where("k = 2").selectExpr(
        "items[0] AS a", "items[1] AS b", "support"
    )
    for side in ("a", "b"):
        supports = itemsets.where("k = 1").selectExpr(
            f"items[0] AS {side}", "support AS row_count"
        )
        edges = lookup_join(edges, supports, side, loads=supports)
        edges = edges.where(F.col("support") / F.col("row_count") >= min_share).drop(
            "row_count"
        )
    components = connected_components(store(edges.select("a", "b")))
    sizes = store(count_rows_by_key(components, "component"))
    return lookup_join(components, sizes, "component", loads=sizes).selectExpr(
        "node AS item_id", "component AS family_id", "row_count AS family_size"
    )


def propagate_scores(
    scores: DataFrame, hops: Sequence[DataFrame], steps: int
) -> DataFrame:
    """Set each node's scores to the weighted mean of its neighbors' for ``steps`` iterations.

    Args:
        scores: ``node`` and any number of score columns, for every node.
        hops: edge tables of ``node``, ``neighbor`` and ``weight``, applied in order in each
            iteration. A node without neighbors is dropped, and a node with only a self-loop
            keeps its scores.
    """
    score_columns = [name for name in scores.columns if name != "node"]
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in score_columns
    ]
    stored_hops = [store(hop) for hop in hops]
    key_counts = [
        None if fits_broadcast(hop) else store(count_rows_by_key(hop, "neighbor"))
        for hop in stored_hops
    ]

    checkpointer = IterationCheckpointer()
    for i, (hop, neighbor_counts) in enumerate(
        list(zip(stored_hops, key_counts)) * steps
    ):
        is_small = neighbor_counts is None
        messages = scores.withColumnRenamed("node", "neighbor")
        messages = (
            messages
            if is_small and i % _STEPS_PER_PLAN
            else checkpointer.store(messages)
        )
        fact_df, lookup_df = (messages, hop) if is_small else (hop, messages)
        joined = lookup_join(fact_df, lookup_df, "neighbor", loads=neighbor_counts)
        scores = joined.groupBy("node").agg(*means)
    return scores
