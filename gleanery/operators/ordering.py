"""Sorting, ranking and row numbering without moving a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join
from gleanery.sources.scratch import store, materialize_with_metrics

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
PLACE_BITS = 33
# Maximum number of positions per chunk in a running aggregate.
STRETCH_LENGTH = 1 << 20


def sort_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort across range partitions: strings by code point, numbers by value."""
    return rows.orderBy(*keys)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the
    shuffle, so even a heavily skewed group shuffles only ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= limit)


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], col_name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given sort order.

    Each range partition numbers its own rows; only partition sizes are collected to the driver.
    """
    indexed = store(
        sort_by_key(rows, *order_by).withColumn(
            col_name, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(col_name, PLACE_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_index = F.col(col_name) % (1 << PLACE_BITS)
    return indexed.withColumn(
        col_name, F.get(F.expr(f"array({offsets})"), partition_id) + row_index
    )


def running_max(
    rows: DataFrame, group_col: str, order_col: str, cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``cols`` with its running maximum per group, ordered by ``order_col``.

    Large groups are split into chunks that are scanned independently. Each chunk is then combined
    with the maximum of the preceding chunks, computed from one summary row per chunk.
    """
    rows, chunk_range = materialize_with_metrics(
        rows.withColumn("_stretch", F.floor(F.col(order_col) / STRETCH_LENGTH)),
        first=F.min("_stretch"),
        last=F.max("_stretch"),
    )
    chunk_keys = [group_col, "_stretch"]
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_maxima = rows.withColumns(
        {name: F.max(name).over(running_window) for name in cols}
    )
    if chunk_range["first"] == chunk_range["last"]:
        return local_maxima.drop("_stretch")

    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = rows.groupBy(*chunk_keys).agg(
        F.count("*").alias("row_count"), *[F.max(name).alias(name) for name in cols]
    )
    prefix_max = F.struct(
        *[F.max(name).over(preceding_window).alias(name) for name in cols]
    )
    prefix_df = store(
        summaries.select(*chunk_keys, "row_count", prefix_max.alias("_before"))
    )
    return (
        lookup_join(
            local_maxima, prefix_df.drop("row_count"), chunk_keys, loads=prefix_df
        )
        .withColumns({name: F.greatest(name, f"_before.{name}") for name in cols})
        .drop("_stretch", "_before")
    )
