"""Compact, order-preserving integer indices that replace item ids in shuffled arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import fits_broadcast, lookup_join
from gleanery.operators.ordering import add_global_row_number
from gleanery.sources.scratch import store


def build_item_index(items: DataFrame) -> DataFrame:
    """Materialize rows with distinct ``item_id``, adding a 0-based ``place`` index in id order."""
    return add_global_row_number(items, ["item_id"], "place").withColumn(
        "place", F.col("place").cast("int")
    )


def with_item_ids(df: DataFrame, item_index: DataFrame) -> DataFrame:
    """Replace each ``place`` index with its ``item_id``."""
    # Materialize the input because a non-broadcast lookup join scans it twice.
    df = df if fits_broadcast(item_index) else store(df)
    return lookup_join(df, item_index.select("place", "item_id"), "place").drop("place")
