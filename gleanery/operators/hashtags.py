"""Sentiment propagation over the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.posts import extract_hashtags
from gleanery.functions.sentiment import EMOTIONS, NEGATIVE_EMOTIONS
from gleanery.operators.balance import count_rows_by_key, union_all
from gleanery.operators.graph import propagate_scores
from gleanery.sources.scratch import materialize_with_metrics

# Posts with more hashtags than this link them through one relay node instead of pairwise.
MAX_PAIRED_TAGS = 16

_SEED_HASHTAGS = [f"#{emotion}" for emotion in EMOTIONS]
_NEGATIVE_SEEDS = [
    f"#{emotion}" for emotion in EMOTIONS if emotion in NEGATIVE_EMOTIONS
]


def propagate_hashtag_polarity(posts: DataFrame, steps: int = 20) -> DataFrame:
    """Propagate ``positive`` and ``negative`` scores from seed hashtags to every ``hashtag``.

    Seeds are hashtags that name an emotion, and their scores stay fixed at 1 and 0. All other
    hashtags start at 0 and, in each iteration, take the mean of their neighbors' scores,
    weighted by the number of posts in which they co-occur.
    """
    post_tags = posts.select(F.sort_array(extract_hashtags("text")).alias("tags"))
    tag_sets, metrics = materialize_with_metrics(
        count_rows_by_key(post_tags, "tags").selectExpr(
            "*",
            "size(tags) AS tag_count",
            "string(monotonically_increasing_id()) AS relay",
        ),
        crowded=F.count_if(F.col("tag_count") > MAX_PAIRED_TAGS),
    )
    tags = tag_sets.withColumn("node", F.explode("tags"))
    nodes = tags.select("node").distinct()
    is_seed = F.col("node").isin(_SEED_HASHTAGS)
    is_negative = F.col("node").isin(_NEGATIVE_SEEDS)
    initial_scores = nodes.withColumn(
        "positive", (is_seed & ~is_negative).cast("double")
    )
    initial_scores = initial_scores.withColumn("negative", is_negative.cast("double"))

    propagated = propagate_scores(
        initial_scores,
        _build_propagation_edges(tags, nodes, metrics["crowded"] > 0),
        steps,
    )
    scores = [
        F.greatest(F.max(name), F.lit(0.0)).alias(name)
        for name in ("positive", "negative")
    ]
    return (
        union_all([nodes, propagated])
        .groupBy(F.col("node").alias("hashtag"))
        .agg(*scores)
    )


def _build_propagation_edges(
    tags: DataFrame, nodes: DataFrame, use_relays: bool
) -> list[DataFrame]:
    """Build the edge tables for ``propagate_scores``, linear in size in the hashtag occurrences.

    For a post above ``MAX_PAIRED_TAGS``, the first hop averages its hashtags' scores into a relay
    node. In the second hop, each hashtag receives that mean weighted by the post's hashtag count,
    and a negative self-loop subtracts its own contribution.
    """
    needs_relay = F.col("tag_count") > MAX_PAIRED_TAGS
    is_seed = F.col("node").isin(_SEED_HASHTAGS)
    self_loops = nodes.selectExpr("node", "node AS neighbor", "1L AS weight")
    pairs = tags.where(~needs_relay).withColumn("neighbor", F.explode("tags"))
    edges = [
        pairs.where("node <> neighbor").selectExpr(
            "node", "neighbor", "row_count AS weight"
        )
    ]
    hops = []
    if use_relays:
        relay_tags = tags.where(needs_relay)
        hops.append(self_loops.union(relay_tags.selectExpr("relay", "node", "1L")))
        edges += [
            relay_tags.selectExpr(
                "node", "relay AS neighbor", "row_count * tag_count AS weight"
            ),
            relay_tags.selectExpr("node", "node AS neighbor", "-row_count AS weight"),
        ]
    all_edges = union_all(edges).where(~is_seed).unionByName(self_loops.where(is_seed))
    return [
        *hops,
        all_edges.groupBy("node", "neighbor").agg(F.sum("weight").alias("weight")),
    ]
