"""Clean a raw corpus and pack it into training sequences using the ``gleanery.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` Parquet tables. Every stage but the last filters ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.exact_dedup import drop_exact_duplicates
from gleanery.llm.language import drop_unknown_languages, fit_language_model
from gleanery.llm.near_dedup import drop_near_duplicates
from gleanery.llm.packing import pack_pieces, tokenize_pieces
from gleanery.llm.queries import PACKING_TOKENIZER, load, get_tokenizer_path
from gleanery.operators.balance import repartition_small_scan
from gleanery.session import build_session
from gleanery.sources.scratch import store
from gleanery.sources.sinks import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop documents that match no language."""
    return drop_unknown_languages(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark example."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document chunk and assign it a position in a packed sequence."""
    return pack_pieces(tokenize_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER)))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = repartition_small_scan(load(spark, sf_dir, "documents"))
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    write_table(run(build_session("corpus-pipeline"), args.tables), args.output)
