"""Hashed TF-IDF vectors and size-bounded labelled samples for classifier training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import get_list_offsets, lists, map_blocks
from gleanery.llm.corpus import cast_id_to_long, sanitize_text
from gleanery.llm.ragged import offsets_to_segment_ids

# Maximum rows per block, kept small because the vectors are dense.
DENSE_ROWS = 128


def hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to term ids in ``[0, n_buckets)``."""
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def count_terms(
    rows: np.ndarray, term_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a document-term count matrix from the row index and term id of each occurrence."""
    counts = np.bincount(rows * shape[1] + term_ids, minlength=shape[0] * shape[1])
    return counts.reshape(shape).astype(np.float32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF vectors with square-root term frequency scaling."""
    return normalize_rows(np.sqrt(counts) * idf)


def sampling_key() -> Column:
    """Hash ``doc_id`` to a value between 0 and 1. The ids with the smallest keys are sampled."""
    return F.xxhash64("doc_id") / 2.0**64 + 0.5


def is_sample_candidate(population_size: Column | int, sample_size: int) -> Column:
    """Prefilter to about twice ``sample_size`` ids, so no task has to rank the full population."""
    return sampling_key() * population_size <= 2 * sample_size + 100


class TrainingSample:
    """Sparse term counts for a size-bounded sample, sorted by document id.

    Args:
        sample: rows with ``doc_id``, ``text`` and ``label``. Texts with no terms are dropped.
        vectorize: a function that returns the term count matrix for an array of texts.
        dim: the number of terms in the feature space.
    """

    def __init__(
        self, sample: DataFrame, vectorize: Callable[[pa.Array], np.ndarray], dim: int
    ):
        def to_sparse_counts(block: pa.RecordBatch) -> list:
            counts = vectorize(block["text"])
            rows, term_ids = np.nonzero(counts)
            nonempty_rows, row_starts = np.unique(rows, return_index=True)
            offsets = np.append(row_starts, len(rows))
            keys = block.select(["doc_id", "label"]).take(nonempty_rows).columns
            return [
                *keys,
                lists(term_ids, offsets),
                lists(counts[rows, term_ids], offsets),
            ]

        label_type = sample.schema["label"].dataType.simpleString()
        schema = f"doc_id bigint, label {label_type}, terms array<smallint>, counts array<float>"
        texts = sample.select(cast_id_to_long(), "label", sanitize_text())
        table = map_blocks(
            texts, to_sparse_counts, schema, max_rows=DENSE_ROWS
        ).toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])

        self.labels = table["label"].to_numpy()
        self._terms, self._counts = (
            table[name].combine_chunks() for name in ("terms", "counts")
        )
        doc_freq = np.zeros(dim, np.int64)
        np.add.at(doc_freq, self._terms.flatten().to_numpy(), 1)
        self.idf = (1 + np.log((1 + len(table)) / (1 + doc_freq))).astype(np.float32)

    def __len__(self) -> int:
        return len(self.labels)

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return dense TF-IDF vectors for the given row indices."""
        term_ids = self._terms.take(rows)
        counts = np.zeros((len(rows), len(self.idf)), np.float32)
        indices = (
            offsets_to_segment_ids(get_list_offsets(term_ids)),
            term_ids.flatten().to_numpy(),
        )
        counts[indices] = self._counts.take(rows).flatten().to_numpy()
        return tf_idf(counts, self.idf)
