"""Predefined queries that run each corpus operator on a full table in a data directory.

Every query takes ``(spark, data_dir)``. When an operator returns text or token ids, its query
returns their digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.decontamination import find_benchmark_overlaps
from gleanery.llm.exact_dedup import find_exact_duplicates
from gleanery.llm.language import fit_language_model, identify_languages
from gleanery.llm.line_dedup import remove_repeated_lines
from gleanery.llm.near_dedup import find_near_duplicates
from gleanery.llm.packing import pack_pieces, tokenize_pieces
from gleanery.llm.quality import fit_quality, score_quality
from gleanery.llm.substring_dedup import remove_repeated_substrings
from gleanery.llm.token_counts import count_tokens, read_vocabulary
from gleanery.llm.web_archive import archive_pages, restore_pages
from gleanery.operators.balance import repartition_small_scan
from gleanery.sources.scratch import scratch_path
from gleanery.sources.tables import table_path

# File names within the tokenizer directory.
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` env var."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    vocabulary = read_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(_load_documents(spark, data_dir), vocabulary)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(_load_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and return per-document statistics."""
    return remove_repeated_substrings(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on an 80% training split."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels = load(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(docs, labels.selectExpr("doc_id", "quality AS label"))
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that fall in a 10-gram shared with a benchmark item."""
    overlaps = find_benchmark_overlaps(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates and flag the document to keep in each cluster."""
    return find_near_duplicates(_load_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back."""
    archive_dir = scratch_path(spark, "archives")
    archive_pages(repartition_small_scan(load(spark, data_dir, "pages")), archive_dir)
    pages = restore_pages(
        spark,
        archive_dir,
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(_load_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its position in a packed sequence of at most 4,096 tokens."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_pieces(_load_documents(spark, data_dir), tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
