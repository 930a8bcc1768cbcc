"""Exact deduplication by sorting the corpus on normalized text.

The corpus is range-partitioned on sampled boundaries, each task sorts one partition on disk, and a
scan compares each full text with its neighbor. Equality is never inferred from hashes alone.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import arrow_schema, blocks, map_batches
from gleanery.llm.corpus import (
    deduplicate_by_id,
    cast_id_to_long,
    utf8_bytes,
    exclude_by_ids,
)
from gleanery.operators.balance import lookup_join
from gleanery.sources.scratch import store

# The range partition key is a prefix of this many bytes, then the digest and the id. This keeps the
# sample small and lets a boundary split texts with a common prefix or a large group of duplicates.
SPLITTER_BYTES = 64

_SCAN_SCHEMA = (
    "doc_id bigint, keep_id bigint, group_size bigint, text_sha256 string, "
    "shortness int, content binary"
)
_OUTPUT_ROWS = 10_000


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]+", "")


def _range_key(run: tuple) -> tuple[bytes, str]:
    *_, digest, _, content = run
    return content[:SPLITTER_BYTES], digest


def _scan_duplicate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Label each row of a sorted partition with the first id and size of its run of duplicates.

    Runs at the two partition boundaries may continue in other partitions. Each is also emitted as
    a summary row with its content and a null ``doc_id``.
    """
    rows = (
        row for block in blocks(batches) for row in zip(*block.to_pydict().values())
    )
    boundary_runs = []
    for content, run in groupby(rows, itemgetter(0)):
        _, neg_length, keep_id, digest = next(run)
        doc_ids = [keep_id, *map(itemgetter(2), run)]
        for doc_id in doc_ids:
            yield doc_id, keep_id, len(doc_ids), digest, None, None
        boundary_runs.append((None, keep_id, len(doc_ids), digest, neg_length, content))
        boundary_runs = [
            min(boundary_runs, key=_range_key),
            max(boundary_runs, key=_range_key),
        ]
    yield from dict.fromkeys(boundary_runs)


def _runs(texts: DataFrame) -> DataFrame:
    schema = arrow_schema(_SCAN_SCHEMA)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_scan_duplicate_runs(batches), _OUTPUT_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    sorted_texts = (
        texts.withColumn("digest", F.sha2("content", 256))
        .repartitionByRange(
            F.substring("content", 1, SPLITTER_BYTES), "digest", "doc_id"
        )
        .sortWithinPartitions("content", "shortness", "doc_id")
    )
    return map_batches(sorted_texts, scan_partition, _SCAN_SCHEMA)


def _group_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        utf8_bytes(normalize(text)).alias("content"),
        (-F.length(text)).alias("shortness"),
        cast_id_to_long(),
    )
    runs = store(_runs(texts))

    # Each partition contributes at most two runs to this merge, regardless of their size.
    merged_boundary_runs = (
        runs.where("doc_id IS NULL")
        .groupBy("content")
        .agg(
            F.collect_list("keep_id").alias("parts"),
            F.min(F.struct("shortness", "keep_id")).keep_id.alias("best_id"),
            F.sum("group_size").alias("whole_size"),
        )
        .select(F.explode("parts").alias("keep_id"), "best_id", "whole_size")
    )
    return lookup_join(
        runs.where("doc_id IS NOT NULL"), store(merged_boundary_runs), "keep_id", "left"
    ).select(
        "doc_id",
        F.coalesce("best_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("doc_id") == F.coalesce("best_id", "keep_id")).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Group documents by normalized text and select one to keep from each group.

    The document with the most code points before normalization is kept, with ties broken by the
    smallest id. Null and empty texts are equal. Null and duplicate ids are handled by
    ``deduplicate_by_id``.

    Returns:
        One row per document with ``doc_id``, the retained document's id as ``keep_id``,
        ``group_size``, ``kept``, and the normalized text's ``text_sha256``.
    """
    return _group_duplicates(deduplicate_by_id(docs), normalize)


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(docs, _group_duplicates(docs, normalize).where("NOT kept"))
