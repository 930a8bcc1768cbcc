"""Lightweight profiling of a ``user_id`` and ``item_id`` table, for choosing pruning thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.balance import count_rows_by_key

# A sketch of 2^14 registers has a standard error under 1% and is nearly exact at low cardinality.
SKETCH_BITS = 14


def estimate_distinct_raters(df: DataFrame) -> DataFrame:
    """Return each item's exact ``row_count`` and a HyperLogLog estimate of distinct ``raters``."""
    # Hash the ids first, because the sketch ignores empty strings.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, SKETCH_BITS))
    return (
        df.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("row_count"),
            F.least(estimate, F.count("user_id")).alias("raters"),
        )
    )


def compute_activity_quantiles(df: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute quantiles of the ``row_count`` per id, for each ``side``: ``user`` and ``item``.

    The quantiles come from a histogram of the counts. Since n rows yield fewer than sqrt(2n)
    distinct counts, the histogram is as compact as a sketch while remaining exact.
    """
    ids = df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    ).dropna()
    histogram = (
        count_rows_by_key(ids, "side", "id").groupBy("side", "row_count").count()
    )
    side_window = Window.partitionBy("side")
    return (
        histogram.withColumn(
            "up_to", F.sum("count").over(side_window.orderBy("row_count"))
        )
        .withColumn("total", F.sum("count").over(side_window))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .where("up_to * 1000 >= total * permille")
        .groupBy("side", "permille")
        .agg(F.min("row_count").alias("row_count"))
    )
