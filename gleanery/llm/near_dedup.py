"""Near-duplicate clustering: Order MinHash finds candidate pairs and banded alignment verifies them.

Texts that share a sketch form an LSH bucket. A bucket may contain a third of the corpus, so its
pairs are never fully enumerated. These steps still find every connection within it:

1. Deduplicate texts with identical shingle sequences.
2. Align each text with the text that most often has the smallest id in its buckets. This connects
   a cluster of any size with one alignment per member.
3. Some buckets still span several clusters, usually because their texts share a passage and little
   else. An exact prefix filter finds the pairs with enough overlap to be near duplicates. Pairs
   with a pivot text are aligned first, followed by all remaining cross-cluster pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.batches import lists, map_blocks
from gleanery.llm.corpus import (
    deduplicate_by_id,
    cast_id_to_long,
    filter_by_ids,
    sanitize_text,
    exclude_by_ids,
)
from gleanery.llm.order_minhash import TOLERANCE, OrderMinHash
from gleanery.llm.ragged import offsets_to_segment_ids
from gleanery.operators.balance import compute_key_loads, lookup_join, salted_join
from gleanery.operators.graph import connected_components
from gleanery.sources.scratch import shuffles_released, store, materialize_with_count
from gleanery.sources.tables import empty_table

# Each shingle that a text shares with another text flips one bit in these 64-bit columns.
_PARITY_COLUMNS = [f"parity{i}" for i in range(8)]
_POSTING_COLUMNS = ["doc_id", "class_id", "size", "own", "reach", *_PARITY_COLUMNS]


class _DuplicateClusters:
    """Clusters of materialized texts, built from the near-duplicate edges found so far."""

    def __init__(self, texts: DataFrame, method: OrderMinHash):
        self._texts, self._method = texts, method
        self.tried = self._links = empty_table(texts.sparkSession, "a bigint, b bigint")
        self._labels = empty_table(texts.sparkSession, "doc_id bigint, class_id bigint")

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``class_id`` column with the cluster id of each row's ``doc_id``."""
        labelled = df.join(self._labels, "doc_id", "left")
        return labelled.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def align(self, pairs: DataFrame) -> None:
        """Merge the clusters of pairs verified as near duplicates. Either id may be a hot key."""
        new_pairs = pairs.distinct().join(self.tried, ["a", "b"], "left_anti")
        pairs, pair_count = materialize_with_count(new_pairs)
        if not pair_count:
            return
        method = self._method

        def filter_similar_pairs(batch: pa.RecordBatch) -> list:
            is_similar = method.are_similar(batch["text_a"], batch["text_b"])
            return batch.select(["a", "b"]).filter(is_similar).columns

        text_pairs = pairs
        for join_key in ("a", "b"):
            texts = self._texts.toDF(join_key, f"text_{join_key}")
            text_pairs = salted_join(
                text_pairs,
                texts,
                join_key,
                loads=compute_key_loads(pairs, pair_count, join_key),
            )
        edges, edge_count = materialize_with_count(
            map_blocks(text_pairs, filter_similar_pairs, "a bigint, b bigint")
        )
        self.tried = self.tried.union(pairs)
        if edge_count:
            self._links = self._links.union(edges)
            self._labels = connected_components(self._links).toDF("doc_id", "class_id")


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles = method.shingles(batch["text"])
        offsets = np.arange(len(batch) + 1) * method.sketch_count
        sketches = lists(method.sketches(shingles).ravel(), offsets)
        return [batch["doc_id"], shingles.digests(), sketches]

    return map_blocks(
        texts, sketch_batch, "doc_id bigint, digest binary, sketches array<bigint>"
    )


def _get_bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return the ids in each shared ``bucket``, with its ``row_count`` and minimum id (``first``)."""
    entries = distinct_sketches.select("doc_id", F.explode("sketches").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("row_count"), F.min("doc_id").alias("first")
    )
    shared_buckets = store(bucket_stats.where("row_count > 1"))
    return salted_join(entries, shared_buckets, "bucket", loads=shared_buckets)


def _find_unresolved_ids(members: DataFrame, clusters: _DuplicateClusters) -> DataFrame:
    """Return the ids in multi-cluster buckets, skipping buckets that are a single rejected pair."""
    checked_pairs = clusters.tried.toDF("doc_id", "first").withColumn(
        "row_count", F.lit(2)
    )
    remaining_members = members.join(
        checked_pairs, ["doc_id", "first", "row_count"], "left_anti"
    )
    mixed_buckets = store(
        clusters.label(remaining_members)
        .groupBy("bucket", "row_count")
        .agg((F.min("class_id") < F.max("class_id")).alias("is_mixed"))
        .where("is_mixed")
    )
    unresolved_members = salted_join(
        members,
        mixed_buckets.select("bucket"),
        "bucket",
        "left_semi",
        loads=mixed_buckets,
    )
    return unresolved_members.select("doc_id").distinct()


def _build_prefix_index(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build a prefix-filter index in which any two near duplicates share at least one ``trait``.

    A trait identifies the shingles that occur in exactly the same set of texts. With a text's traits
    ordered from least to most frequent, ``reach`` counts its shingles from that trait onward. The
    overlap of two texts is bounded by their reach at their first common trait, so traits with too
    little reach are pruned. A text with enough unique content has no postings.

    ``own`` counts the shingles unique to the text; the parity columns are an XOR bitmap of the rest.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles = method.shingles(batch["text"])
        row_indices = offsets_to_segment_ids(shingles.bounds)
        sizes = np.diff(shingles.bounds)
        return [
            batch["doc_id"].take(row_indices),
            sizes[row_indices],
            shingles.labelled.view(np.int64),
        ]

    doc_shingles = map_blocks(
        texts, explode_shingles, "doc_id bigint, size int, shingle bigint"
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("row_count"), F.bit_xor(F.xxhash64("doc_id")).alias("trait")
    )
    shared_shingles = store(shingle_stats.where("row_count > 1"))
    bit_masks = [
        f"IF(pmod(shingle >> 6, {len(_PARITY_COLUMNS)}) = {i}, 1L << int(shingle & 63), 0)"
        for i in range(len(_PARITY_COLUMNS))
    ]
    parity_aggs = [
        F.bit_xor(F.expr(mask)).alias(name)
        for mask, name in zip(bit_masks, _PARITY_COLUMNS)
    ]
    doc_window = Window.partitionBy("doc_id")
    return (
        salted_join(doc_shingles, shared_shingles, "shingle", loads=shared_shingles)
        .groupBy("doc_id", "size", "row_count", "trait")
        .agg(F.count("*").alias("shingles"), *parity_aggs)
        .select(
            "doc_id",
            "size",
            "trait",
            F.sum("shingles")
            .over(doc_window.orderBy(F.desc("row_count"), "trait"))
            .alias("reach"),
            (F.col("size") - F.sum("shingles").over(doc_window)).alias("own"),
            *[F.bit_xor(name).over(doc_window).alias(name) for name in _PARITY_COLUMNS],
        )
        .where(F.col("reach") >= F.col("size") * method.min_similarity - TOLERANCE)
    )


def _select_pivot_postings(holders: DataFrame) -> DataFrame:
    """Select one pivot per trait: the posting with the fewest shingles rarer than that trait."""
    pivot_order = F.struct(F.col("size") - F.col("reach"), "doc_id")
    pivots = holders.groupBy("trait").agg(
        F.min_by(F.struct(*_POSTING_COLUMNS), pivot_order).alias("row")
    )
    return pivots.select("trait", "row.*")


def _find_minority_cluster_postings(
    holders: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the postings outside each trait's largest cluster that could still have a match.

    The shorter text of a matching pair has enough ``reach`` to match a text of its own size. A
    posting without enough reach for even the shortest such text cannot match and is pruned.
    """
    can_match_same_size = F.col("reach") >= method.matches_needed(2 * F.col("size"))
    cluster_stats = holders.groupBy("trait", "class_id").agg(
        F.count("*").alias("row_count"),
        F.min(F.when(can_match_same_size, F.col("size"))).alias("shortest"),
    )
    trait_stats = store(
        cluster_stats.groupBy("trait").agg(
            F.max(F.struct("row_count", "class_id")).class_id.alias("largest"),
            F.min("shortest").alias("shortest"),
            F.sum("row_count").alias("row_count"),
        )
    )
    return (
        salted_join(holders, trait_stats, "trait", loads=trait_stats)
        .where("class_id <> largest")
        .where(
            F.col("reach") >= method.matches_needed(F.col("size") + F.col("shortest"))
        )
    )


def _find_cross_cluster_candidates(
    holders: DataFrame, partners: DataFrame, key_loads: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Join two sets of postings on ``trait`` and return the cross-cluster pairs that could match.

    Two texts differ by at least their unique shingles plus one shingle per differing parity bit.
    """
    total_size = F.col("size") + F.col("other.size")
    hamming_distance_sql = " + ".join(
        f"bit_count({name} ^ other.{name})" for name in _PARITY_COLUMNS
    )
    min_distance = F.expr(f"own + other.own + {hamming_distance_sql}")
    max_overlap = F.least("reach", "other.reach", (total_size - min_distance) / 2)
    partner_lookup = store(
        partners.select("trait", F.struct(*_POSTING_COLUMNS).alias("other"))
    )
    return (
        lookup_join(holders, partner_lookup, "trait", loads=key_loads)
        .where("class_id <> other.class_id")
        .where(max_overlap >= method.matches_needed(total_size))
        .selectExpr(
            "greatest(doc_id, other.doc_id) AS a", "least(doc_id, other.doc_id) AS b"
        )
    )


def _link_near_duplicates(
    texts: DataFrame, distinct_sketches: DataFrame, method: OrderMinHash
) -> _DuplicateClusters:
    members = store(_get_bucket_members(distinct_sketches))
    candidates = store(filter_by_ids(texts, members.select("doc_id").distinct()))
    clusters = _DuplicateClusters(candidates, method)
    members_by_doc = members.where("doc_id <> first").groupBy(
        F.col("doc_id").alias("a")
    )
    clusters.align(members_by_doc.agg(F.mode("first", deterministic=True).alias("b")))

    unresolved_texts = filter_by_ids(
        candidates, _find_unresolved_ids(members, clusters)
    )
    prefix_index, posting_count = materialize_with_count(
        _build_prefix_index(unresolved_texts, method)
    )
    key_loads = compute_key_loads(prefix_index, posting_count, "trait")
    for select_partners in (
        (
            _select_pivot_postings,
            partial(_find_minority_cluster_postings, method=method),
        )
        if posting_count
        else ()
    ):
        postings = store(clusters.label(prefix_index))
        clusters.align(
            _find_cross_cluster_candidates(
                postings, select_partners(postings), key_loads, method
            )
        )
    return clusters


def _assign_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    texts = docs.select(cast_id_to_long(), sanitize_text())
    with shuffles_released(docs.sparkSession):
        sketches = store(_compute_sketches(texts, method))
        distinct_sketches = store(
            sketches.groupBy("digest", "sketches").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("row_count")
            )
        )
        clusters = _link_near_duplicates(texts, distinct_sketches, method)
        labelled, text_count = materialize_with_count(
            clusters.label(distinct_sketches.drop("sketches"))
        )
    cluster_sizes = labelled.groupBy("class_id").agg(
        F.sum("row_count").alias("class_size")
    )
    key_loads = compute_key_loads(labelled, text_count, "class_id")
    clusters_by_digest = salted_join(
        labelled.select("digest", "class_id"),
        cluster_sizes,
        "class_id",
        loads=key_loads,
    )
    return salted_join(
        sketches, clusters_by_digest, "digest", loads=labelled
    ).selectExpr("doc_id", "class_id", "class_size", "doc_id = class_id AS kept")


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Case, punctuation and whitespace are ignored. A text with no words matches only identical text,
    and null is treated as empty. Null and duplicate ids are handled by ``deduplicate_by_id``.

    Returns:
        One row per document with ``doc_id``, ``class_id`` (the smallest id in its cluster),
        ``class_size``, and ``kept``, which is true for the document with that smallest id.
    """
    return _assign_clusters(deduplicate_by_id(docs), method)


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all input columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(docs, _assign_clusters(docs, method).where("NOT kept"))
