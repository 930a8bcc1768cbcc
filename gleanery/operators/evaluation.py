"""Evaluate the recommender on the holdout set from ``hold_out_latest`` (one rating per user)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join
from gleanery.operators.ordering import add_global_row_number
from gleanery.operators.rating_matrix import RatingMatrix
from gleanery.operators.recommend import predict_held_out, recommend_top_items
from gleanery.operators.similarity import build_neighbor_table
from gleanery.operators.summaries import compute_summary_rows
from gleanery.sources.scratch import store


def compute_holdout_error(training: RatingMatrix, held_out: DataFrame) -> DataFrame:
    """Compute holdout ``rmse`` and ``mae`` for the neighbor model and two baselines."""
    global_mean = training.cells.agg(F.avg("rating")).first()[0]
    item_means = training.items.selectExpr("item_id", "mean_rating AS item_mean")
    neighbor_predictions = predict_held_out(training, held_out).withColumnRenamed(
        "predicted", "neighbors"
    )
    predictions = (
        lookup_join(
            held_out, item_means, "item_id", "left", loads=training.source.item_loads
        )
        .join(neighbor_predictions, "user_id", "left")
        .withColumn("global_mean", F.lit(global_mean).cast("double"))
    )
    metric_exprs = [
        {
            "method": f"'{method}'",
            "held_out": "count(*)",
            "predicted": f"count({method})",
            "rmse": f"sqrt(avg(pow({method} - rating, 2)))",
            "mae": f"avg(abs({method} - rating))",
        }
        for method in ("neighbors", "item_mean", "global_mean")
    ]
    return compute_summary_rows(predictions, metric_exprs)


def compute_hit_rates(
    training: RatingMatrix, held_out: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute how often a user's held-out item is in their top ``limit`` recommendations.

    The ``method`` is ``neighbors`` for the item-to-item model, or ``best_sellers`` for the most
    rated items the user has not rated. ``mrr`` is the mean reciprocal rank, with 0 for a miss.
    """
    recommendations = recommend_top_items(
        training, build_neighbor_table(training), limit
    )
    ranks = _compute_popularity_ranks(training, held_out).join(
        recommendations.selectExpr("user_id", "item_id", "rank AS neighbors"),
        ["user_id", "item_id"],
        "left",
    )
    metric_exprs = [
        {
            "method": f"'{method}'",
            "users": "count(*)",
            "hits": f"count_if({method} <= {limit})",
            "hit_rate": f"avg(IF({method} <= {limit}, 1, 0))",
            "mrr": f"avg(IF({method} <= {limit}, 1 / {method}, 0))",
        }
        for method in ("neighbors", "best_sellers")
    ]
    return compute_summary_rows(ranks, metric_exprs)


def _compute_popularity_ranks(training: RatingMatrix, held_out: DataFrame) -> DataFrame:
    """Rank each held-out item by global popularity, excluding items the user has already rated."""
    source = training.source
    rater_counts = training.items.select("item_id", "raters")
    item_ranks = add_global_row_number(
        rater_counts, [F.desc("raters"), "item_id"], "place", start=1
    ).drop("raters")
    held_out_ranks = lookup_join(
        held_out, item_ranks, "item_id", "left", loads=source.item_loads
    )
    held_out_ranks = store(
        held_out_ranks.selectExpr("user_id", "item_id", "place AS wanted_place")
    )
    rated_ranks = lookup_join(
        training.cells, item_ranks, "item_id", loads=source.item_loads
    )
    rank_offsets = (
        lookup_join(
            rated_ranks.select("user_id", "place"),
            held_out_ranks,
            "user_id",
            loads=source.user_loads,
        )
        .groupBy("user_id")
        .agg(F.expr("count_if(place < wanted_place) AS ahead"))
    )
    rank_expr = "wanted_place - coalesce(ahead, 0) AS best_sellers"
    return held_out_ranks.join(rank_offsets, "user_id", "left").selectExpr(
        "user_id", "item_id", rank_expr
    )
