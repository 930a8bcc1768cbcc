"""Queries on dense matrices."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.matrix import export_coordinates
from gleanery.operators.matrix import transpose_product
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import read_table, table_path


def matrix_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the non-zero entries of all matrices as coordinate (COO) text and return them."""
    input_path = table_path(data_dir, "matrix_rows")
    return export_coordinates(spark, input_path, scratch_path(spark, "coordinates"))


def usage_spend_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transpose of the ``usage`` matrix by the ``spend`` matrix."""
    matrix_rows = read_table(spark, data_dir, "matrix_rows")
    product = transpose_product(
        matrix_rows.where("label = 'usage'"), matrix_rows.where("label = 'spend'")
    )
    return product.toDF("usage_col", "spend_col", "value")
