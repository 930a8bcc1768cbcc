"""Batch and streaming readers for posts, and readers for the lexicons used to score them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gleanery.functions.sentiment import LEXICONS
from gleanery.operators.balance import prepare_lookup_table, union_all
from gleanery.operators.lexicons import build_vocabulary, stop_words
from gleanery.sources.lines import number_lines, read_lines, scan_lines
from gleanery.sources.tables import SCHEMAS

# Corrupt record column: holds the raw text of a record that could not be parsed.
UNREADABLE = "unreadable"


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    schema = f"{SCHEMAS['posts']}, {UNREADABLE} string"
    records = reader.load(
        path, file_format, schema, columnNameOfCorruptRecord=UNREADABLE
    )
    received_at = F.coalesce("received_at", "_metadata.file_modification_time")
    return records.withColumn("received_at", received_at)


def read_posts(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read every record of a post archive, keeping corrupt records in ``unreadable``.

    A missing ``received_at`` defaults to the source file's modification time.
    """
    return _load(spark.read, path, file_format)


def read_post_stream(
    spark: SparkSession, path: str, file_format: str = "json", **options: str
) -> DataFrame:
    """Like ``read_posts``, but as a stream. ``options`` are passed to Spark's file source."""
    return _load(spark.readStream.options(**options), path, file_format)


def split_invalid_records(
    records: DataFrame, needs_ids: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the valid posts, and the invalid ones as ``received_at``, ``fault`` and ``record``."""
    reject_reason = F.when(F.isnotnull(UNREADABLE), "unreadable")
    if needs_ids:
        reject_reason = reject_reason.when(F.isnull("post_id"), "no_post_id")
    fields = [name for name in records.columns if name != UNREADABLE]
    payload = F.coalesce(UNREADABLE, F.to_json(F.struct(*fields), {"timeZone": "UTC"}))
    errors = records.select(
        "received_at", reject_reason.alias("fault"), payload.alias("record")
    )
    return records.where(reject_reason.isNull()).select(*fields), errors.where(
        "fault IS NOT NULL"
    )


def read_word_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one text file per lexicon as ``lexicon``, ``line_no`` and ``line``."""
    if not paths or not set(paths) <= set(LEXICONS):
        raise ValueError(f"name one or more word lists out of {', '.join(LEXICONS)}")
    scans = [
        scan_lines(spark, path).withColumn("path", F.lit(name))
        for name, path in paths.items()
    ]
    return number_lines(union_all(scans)).selectExpr(
        "path AS lexicon", "line_no", "line"
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of stop words as a lookup table."""
    return prepare_lookup_table(stop_words(read_lines(spark, path)))


def read_vocabulary(
    spark: SparkSession, lexicon_path: str, stop_words_path: str
) -> DataFrame:
    """Build the scoring vocabulary from the lexicon job's output and a text file of stop words."""
    lexicon = spark.read.parquet(lexicon_path)
    return build_vocabulary(lexicon, read_stop_words(spark, stop_words_path))
