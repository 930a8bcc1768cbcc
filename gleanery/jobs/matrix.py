"""Export dense matrix rows as text in sparse coordinate (COO) format."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions import formats
from gleanery.operators.balance import repartition_small_scan
from gleanery.operators.matrix import to_coordinates
from gleanery.sources.sinks import write_lines
from gleanery.sources.tables import SCHEMAS


def export_coordinates(
    spark: SparkSession, input_path: str, output_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``label``, ``row_idx`` and ``cells``; write and return one record per non-zero cell."""
    dense_rows = (
        spark.read.schema(SCHEMAS["matrix_rows"]).format(file_format).load(input_path)
    )
    coordinates = to_coordinates(repartition_small_scan(dense_rows))
    write_lines(coordinates, formats.format_coordinate(), output_path)
    return coordinates
