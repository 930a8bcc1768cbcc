"""Dense-to-sparse (COO) matrix conversion and matrix multiplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import is_finite

PRODUCT_DECIMALS = 6


def to_coordinates(matrix: DataFrame) -> DataFrame:
    """Return ``label``, ``row_idx``, ``col_idx`` and ``value`` for each non-null, nonzero cell."""
    cells = matrix.select(
        "label", "row_idx", F.posexplode("cells").alias("col_idx", "value")
    )
    return cells.where(F.col("value") != 0)


def _is_finite_nonzero(value: Column) -> Column:
    return (value != 0) & is_finite(value)


def transpose_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``left.T @ right`` for matrices stored as ``row_idx`` and dense ``cells``.

    Rows are joined before being exploded into cells. Each right row is scanned once per left
    cell, so it is converted to sparse form first. Non-finite cells are treated as 0.

    Returns:
        ``left_col``, ``right_col`` and ``value`` for each entry that does not round to 0.
    """
    indexed = F.transform(
        "cells", lambda x, i: F.struct(i.alias("right_col"), x.alias("b"))
    )
    sparse_cells = F.filter(indexed, lambda cell: _is_finite_nonzero(cell.b)).alias(
        "rights"
    )
    return (
        left.join(right.select("row_idx", sparse_cells), "row_idx")
        .selectExpr("posexplode(cells) AS (left_col, a)", "rights")
        .where(_is_finite_nonzero(F.col("a")))
        .select("left_col", "a", F.inline("rights"))
        .groupBy("left_col", "right_col")
        .agg(F.expr(f"round(sum(a * b), {PRODUCT_DECIMALS}) AS value"))
        .where(F.col("value") != 0)
    )
