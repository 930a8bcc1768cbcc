"""Line-based readers for plain or compressed text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join
from gleanery.sources.scratch import store

_LINE_COLUMNS = (
    "_metadata.file_path AS path",
    # Spark reports file names URL-encoded.
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "_metadata.file_block_start AS split",
    "value AS line",
)


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], column: str = "line"
) -> DataFrame:
    """Read the given files, folders or glob patterns as one row per line."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).toDF(
        column
    )


def scan_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read each ``line`` with its source ``path``, ``file_name`` and input ``split`` offset.

    ``options`` are passed to Spark's text reader.
    """
    return spark.read.options(**options).text(path).selectExpr(*_LINE_COLUMNS)


def read_line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream a folder's files with the same columns as ``scan_lines``, reading each file once."""
    return spark.readStream.options(**options).text(path).selectExpr(*_LINE_COLUMNS)


def read_numbered_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a file, folder or glob as ``path``, ``file_name``, 1-based ``line_no`` and ``line``."""
    return number_lines(scan_lines(spark, path, **options))


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to ``scan_lines`` output or a ``read_line_stream`` micro-batch.

    Large files are read as multiple splits. Lines are numbered within each split and then offset
    by the line count of the preceding splits, which avoids processing a whole file in one task.
    """
    lines = store(raw_lines.withColumn("serial", F.monotonically_increasing_id()))
    split_stats = lines.groupBy("path", "split").agg(
        F.count("*").alias("row_count"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("row_count").over(Window.partitionBy("path").orderBy("split"))
    split_stats = store(
        split_stats.withColumn("shift", last_line_no - F.col("last_serial"))
    )
    lines_with_offsets = lookup_join(
        lines, split_stats, ["path", "split"], loads=split_stats
    )
    return lines_with_offsets.selectExpr(
        "path", "file_name", "serial + shift AS line_no", "line"
    )
