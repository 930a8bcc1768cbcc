"""Score document quality with k-nearest neighbors in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import flatten_text_bytes, map_blocks
from gleanery.llm.corpus import deduplicate_by_id, cast_id_to_long, sanitize_text
from gleanery.llm.fingerprints import chain
from gleanery.llm.ragged import occurrences, offsets_to_segment_ids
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
from gleanery.llm.words import split_words
from gleanery.sources.scratch import materialize_with_count

MAX_EXAMPLES = 12_000
DIMENSIONS = 48
NEIGHBORS = 15
# Minimum score for a text to be classified as high quality.
THRESHOLD = 0.3

# Feature counts for words, the separators between words, and word shapes.
_WORD_TERMS = 3072
_GAP_TERMS = 960
_FORM_TERMS = 64
_NUM_FEATURES = _WORD_TERMS + _GAP_TERMS + _FORM_TERMS
# A word's first and last bytes are each classified as lowercase, uppercase, digit or other.
_BYTE_CLASS_PREDICATES = (bytes.islower, bytes.isupper, bytes.isdigit)
_BYTE_CLASSES = np.array(
    [
        [predicate(bytes([byte])) for predicate in _BYTE_CLASS_PREDICATES]
        for byte in range(256)
    ]
) @ np.arange(1, 4)
_POWER_ITERATIONS = 3
_FIT_ROWS = 512


def _count_terms(texts: pa.Array) -> np.ndarray:
    text_bytes, _ = flatten_text_bytes(texts)
    words, separators = split_words(texts)
    word_rows = offsets_to_segment_ids(words.bounds)

    # Word shape: case, whether it repeats the previous word, and whether the bigram occurred before.
    previous_hashes = np.roll(words.hashes, 1) * (np.diff(word_rows, prepend=-1) == 0)
    is_repeated_word = previous_hashes == words.hashes
    is_repeated_bigram = (
        occurrences(chain(previous_hashes, words.hashes), words.bounds) > 0
    )
    case_class = (
        _BYTE_CLASSES[text_bytes[words.starts]] * 4
        + _BYTE_CLASSES[text_bytes[words.ends - 1]]
    )
    feature_groups = [
        (word_rows, hash_to_buckets(words.hashes, _WORD_TERMS), _WORD_TERMS),
        (
            offsets_to_segment_ids(separators.bounds),
            hash_to_buckets(separators.hashes, _GAP_TERMS),
            _GAP_TERMS,
        ),
        (
            word_rows,
            case_class * 4 + is_repeated_word * 2 + is_repeated_bigram,
            _FORM_TERMS,
        ),
    ]
    return np.hstack(
        [
            count_terms(rows, terms, (len(texts), num_features))
            for rows, terms, num_features in feature_groups
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding a latent basis and the unit-length embeddings of labelled examples."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbors: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbors, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = normalize_rows(tf_idf(_count_terms(texts), self.idf) @ self.axes)
        similarities = embeddings @ self.examples.T
        cutoff_index = max(len(self.labels) - neighbors, 0)
        cutoff = np.partition(similarities, cutoff_index, axis=1)[:, [cutoff_index]]
        row_indices, neighbor_indices = np.nonzero(
            similarities >= np.maximum(cutoff, np.finfo(np.float32).tiny)
        )
        weights = similarities[row_indices, neighbor_indices].astype(np.float64)
        total_weight = np.bincount(row_indices, weights, len(texts))
        weighted_label_sum = np.bincount(
            row_indices, weights * self.labels[neighbor_indices], len(texts)
        )
        prior = np.full(len(texts), self.labels.mean())
        return np.divide(
            weighted_label_sum, total_weight, out=prior, where=total_weight > 0
        )


def _fit_latent_basis(
    examples: TrainingSample, index_batches: list[np.ndarray], dimensions: int
) -> np.ndarray:
    """Compute a basis for the span of the leading singular vectors using subspace iteration."""
    shape = (_NUM_FEATURES, min(dimensions, len(examples)))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        gram_product = sum(
            vectors.T @ (vectors @ basis)
            for vectors in map(examples.vectors, index_batches)
        )
        basis = np.linalg.qr(gram_product).Q
    return basis


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the latent space and embed the labelled texts in it.

    Args:
        labels: ``doc_id`` and ``label`` (0 for low quality, 1 for high). Null labels and labels
            with no matching document are ignored. Multiple labels for a document are averaged.
        max_examples: Maximum number of labelled documents to use, sampled by id hash. This bounds
            the model size, at ``4 * dimensions`` bytes per example.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    valid_labels = labels.where("label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_label = F.avg(F.col("label").cast("double")).alias("label")
    valid_labels, label_count = materialize_with_count(
        valid_labels.groupBy("doc_id").agg(mean_label)
    )
    candidates = valid_labels.where(is_sample_candidate(label_count, max_examples))
    sampled_labels = candidates.orderBy(sampling_key(), "doc_id").limit(max_examples)
    examples = TrainingSample(
        docs.join(F.broadcast(sampled_labels), "doc_id"), _count_terms, _NUM_FEATURES
    )
    index_batches = np.array_split(
        np.arange(len(examples)), len(examples) // _FIT_ROWS + 1
    )
    basis = _fit_latent_basis(examples, index_batches, dimensions)
    embeddings = np.vstack(
        [normalize_rows(examples.vectors(indices) @ basis) for indices in index_batches]
    )
    return QualityModel(examples.idf, basis, embeddings, examples.labels)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbors: int = NEIGHBORS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score documents in batches using a brute-force k-NN search over the model's examples.

    All examples tied with the k-th neighbor are included. A text with no similar examples, such as
    null or empty text, gets the mean training label, or 0.5 if the model has no examples. Every row
    is scored, including rows with null or duplicate ids.

    Returns:
        ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``, else 0).
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], model_broadcast.value.scores(batch["text"], neighbors)]

    texts = docs.select(cast_id_to_long(), sanitize_text())
    scored = map_blocks(
        texts, score_batch, "doc_id bigint, score double", max_rows=DENSE_ROWS
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
