"""Language identification by nearest-centroid classification of character n-gram vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import map_blocks
from gleanery.llm.corpus import (
    deduplicate_by_id,
    cast_id_to_long,
    sanitize_text,
    exclude_by_ids,
)
from gleanery.llm.fingerprints import MULTIPLIER
from gleanery.llm.ragged import lengths_to_offsets, offsets_to_segment_ids
from gleanery.llm.shipping import broadcast_model
from gleanery.llm.term_vectors import (
    DENSE_ROWS,
    TrainingSample,
    hash_to_buckets,
    count_terms,
    sampling_key,
    is_sample_candidate,
    tf_idf,
    normalize_rows,
)
from gleanery.operators.balance import lookup_join, count_rows_by_key
from gleanery.operators.ordering import top_n_per_group
from gleanery.sources.scratch import store

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 800
MAX_EXAMPLES = 10_000
CENTROIDS_PER_LANGUAGE = 4
# Minimum cosine similarity to the nearest centroid. The threshold is relaxed for short texts.
MIN_SIMILARITY = 0.5

_NUM_FEATURES = 8192
_MAX_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_CLUSTERING_STEPS = 10
_BLOCK_BYTES = 128 << 10


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count lowercased letter n-grams of size 1 to 3 per text, with word boundaries as spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    row_ids = offsets_to_segment_ids(lengths_to_offsets([len(text) for text in padded]))

    # Collapse each run of non-letters into a single code point 0.
    keep_mask = is_letter | np.roll(is_letter, 1) | (np.diff(row_ids, prepend=-1) > 0)
    code_points = (code_points * is_letter)[keep_mask].astype(np.uint64)
    row_ids = row_ids[keep_mask]

    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    ngrams = code_points
    for size in range(1, _MAX_NGRAM_SIZE + 1):
        is_valid = (ngrams > 0) & (row_ids[: len(ngrams)] == row_ids[size - 1 :])
        terms = hash_to_buckets(ngrams[is_valid] * MULTIPLIER, _NUM_FEATURES)
        counts += count_terms(row_ids[size - 1 :][is_valid], terms, counts.shape)
        ngrams = (ngrams[:-1] + 1) << _CODE_POINT_BITS | code_points[size:]
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids, each with its language label and that language's ``scatter``.

    Sampling noise alone puts a text with few distinct n-grams far from every centroid. With ``n``
    distinct n-grams, the language explains about ``n / (n + scatter)`` of the text's vector, so the
    rejection threshold is scaled by that factor.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    scatter: np.ndarray

    def classify(self, texts: pa.Array, min_similarity: float) -> list[np.ndarray]:
        """Return each text's language, nearest-centroid cosine similarity and rejection flag."""
        counts = _count_ngrams(texts)
        num_terms = np.count_nonzero(counts, axis=1)
        if not len(self.centroids):
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                num_terms == 0,
            ]
        similarities = tf_idf(counts, self.idf) @ self.centroids.T
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1)
        explained_ratio = num_terms / np.maximum(num_terms + self.scatter[nearest], 1)
        rejected = (num_terms == 0) | (scores < min_similarity * explained_ratio)
        return [
            np.where(num_terms > 0, self.languages[nearest], UNDETERMINED),
            scores,
            rejected,
        ]


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Compute at most ``k`` centroids with spherical k-means."""
    seed_indices = np.random.default_rng(0).permutation(len(vectors))[:k]
    centroids = vectors[seed_indices]
    for _ in range(_CLUSTERING_STEPS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = np.unique(nearest)[:, None] == nearest
        centroids = normalize_rows(membership.astype(np.float32) @ vectors)
    return centroids


def _estimate_scatter(vectors: np.ndarray) -> float:
    """Return the median leave-one-out scatter estimate across the examples."""
    total = vectors.sum(axis=0)
    dot_products = (vectors @ total).astype(np.float64) - 1
    rest_norms_squared = np.maximum(float(total @ total) - 2 * dot_products - 1, 1e-3)
    cosines_squared = np.clip(dot_products**2 / rest_norms_squared, 1e-6, 1)
    return float(
        np.median(np.count_nonzero(vectors, axis=1) * (1 / cosines_squared - 1))
    )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit centroids for each ``lang``, ignoring rows with a null label or no letters.

    Examples are sampled by id hash, capped at ``examples_per_language`` per language and
    ``max_examples`` in total, so that no single language dominates the sample.
    """
    docs = deduplicate_by_id(docs).select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sort_keys = [sampling_key(), "doc_id"]
    labelled = docs.where("label IS NOT NULL").select("doc_id", "label")
    label_counts = store(count_rows_by_key(labelled, "label"))
    with_counts = lookup_join(labelled, label_counts, "label", loads=label_counts)
    candidates = with_counts.where(
        is_sample_candidate(F.col("row_count"), examples_per_language)
    )
    ranked = top_n_per_group(candidates, ["label"], sort_keys, examples_per_language)
    sampled_ids = (
        ranked.orderBy("rank", *sort_keys).limit(max_examples).select("doc_id")
    )
    examples = TrainingSample(
        docs.join(F.broadcast(sampled_ids), "doc_id"), _count_ngrams, _NUM_FEATURES
    )

    centroids = [np.empty((0, _NUM_FEATURES), np.float32)]
    languages = []
    scatter = []
    for language in np.unique(examples.labels):
        vectors = examples.vectors(np.flatnonzero(examples.labels == language))
        centroids.append(_spherical_kmeans(vectors, centroids_per_language))
        languages += [language] * len(centroids[-1])
        scatter += [_estimate_scatter(vectors)] * len(centroids[-1])
    return LanguageModel(
        examples.idf, np.vstack(centroids), np.array(languages), np.array(scatter)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Predict each text's language from its nearest centroid, breaking ties alphabetically.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. A model
    with no centroids also labels all other texts ``und``, but does not reject them. Every input row
    gets a result, including rows with null or duplicate ids.

    Returns:
        ``doc_id``, ``lang_pred``, the cosine similarity as ``score``, and a ``rejected`` flag for
        texts that are too far from even the nearest centroid.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def classify_block(block: pa.RecordBatch) -> list:
        return [
            block["doc_id"],
            *model_broadcast.value.classify(block["text"], min_similarity),
        ]

    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    texts = docs.select(cast_id_to_long(), sanitize_text())
    return map_blocks(texts, classify_block, schema, _BLOCK_BYTES, DENSE_ROWS)


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop documents rejected by ``identify_languages``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs, identify_languages(docs, model, min_similarity).where("rejected")
    )
