"""Readers for a directory of Parquet tables, each a file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources import filesystem

SCHEMAS = {
    "ratings": "user_id string, item_id string, rating double, ts string",
    "rating_lines": "file_name string, line_no bigint, line string",
    "posts": (
        "post_id bigint, text string, lang string, latitude double, longitude double, "
        "created_at timestamp, received_at timestamp"
    ),
    "lexicon_lines": "lexicon string, line_no bigint, line string",
    "stopword_lines": "line_no bigint, line string",
    "crawl_manifest": "line_no bigint, path string",
    "crawl_lines": "path string, line_no bigint, line string",
    "review_lines": "line_id bigint, text string, label string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<word: string, tag: string>>",
    "tag_rules": "pattern string, tag string",
    "matrix_rows": "label string, row_idx bigint, cells array<double>",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream; ``options`` are passed to Spark's file source."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source accepts a single file only as a glob pattern.
        path = filesystem.join(filesystem.escape_glob(data_dir), f"{{{name}}}.parquet")
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the given directories into one DataFrame, which is empty if ``paths`` is empty."""
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).load(
        list(map(filesystem.escape_glob, paths)), file_format
    )
