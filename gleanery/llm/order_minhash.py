"""Order MinHash sketches of word shingles, a locality-sensitive hash for edit similarity.

The sketch follows Marcais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance", Bioinformatics 2019.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.alignment import edit_distance
from gleanery.llm.fingerprints import (
    HASH_MASK,
    POSITION_MASK,
    chain,
    hash_ngrams,
    mix64,
)
from gleanery.llm.ragged import lengths_to_offsets, occurrences, concat_ranges
from gleanery.llm.words import split_words

# Absorbs floating-point error when a product such as 0.8 * 35 should be a whole number.
TOLERANCE = 1e-6


class Shingles(NamedTuple):
    """Ordered shingle ``hashes`` for a batch of texts. Every text has at least one shingle.

    A ``labelled`` hash also encodes the shingle's occurrence number within its text. Labelled hashes
    are therefore unique per text, and their set overlap equals the multiset overlap of the shingles.
    """

    hashes: np.ndarray
    labelled: np.ndarray
    bounds: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a digest of each text's full shingle sequence."""
        spans = pairwise(self.bounds)
        return [
            blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in spans
        ]


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and sketching scheme for near-duplicate detection.

    Similarity is computed by aligning two shingle sequences and taking the fraction of alignment
    columns that are matches rather than insertions or deletions. For order-preserving edits this
    equals the Jaccard index of the shingles; reordering text lowers it.

    Each sketch collides with a probability of about ``similarity ** sketch_size``. With the
    defaults, fewer than one in ten million pairs at the threshold have no sketch in common.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    sketch_count: int = 32
    sketch_size: int = 4

    def matches_needed[Count](self, total_shingles: Count) -> Count:
        """Return the minimum match count for a near-duplicate pair. Accepts a number or a Column."""
        return (
            total_shingles * self.min_similarity / (1 + self.min_similarity) - TOLERANCE
        )

    def shingles(self, texts: pa.Array) -> Shingles:
        """Hash lowercase word n-grams. A text with too few words, or none, yields one shingle."""
        words, _ = split_words(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
        for row in np.flatnonzero(word_counts == 0):
            digest = blake2b(texts[row].as_py().encode(), digest_size=8).digest()
            padded_hashes[padded_offsets[row]] = int.from_bytes(digest)

        shingle_counts = np.diff(padded_offsets) - self.shingle_words + 1
        hashes = hash_ngrams(padded_hashes, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        occurrence_numbers = occurrences(hashes, offsets).view(np.uint64)
        return Shingles(hashes, mix64(chain(hashes, occurrence_numbers)), offsets)

    def sketches(self, shingles: Shingles) -> np.ndarray:
        """For each text and hash function, combine the smallest labelled hashes in text order."""
        positions = np.arange(len(shingles.labelled), dtype=np.uint64)
        multipliers = (
            mix64(mix64(np.arange(1, self.sketch_count + 1, dtype=np.uint64))) | 1
        )
        columns = []
        for multiplier in multipliers:
            hashes = shingles.labelled * multiplier
            keys = hashes & HASH_MASK | positions
            min_positions = []
            for _ in range(self.sketch_size):
                min_positions.append(
                    np.minimum.reduceat(keys, shingles.bounds[:-1]) & POSITION_MASK
                )
                keys[min_positions[-1]] |= HASH_MASK
            columns.append(reduce(chain, hashes[np.sort(min_positions, axis=0)]))
        return np.column_stack(columns).view(np.int64)

    def are_similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean mask of the pairs that banded alignment confirms as near duplicates."""
        encoded = pc.dictionary_encode(pa.concat_arrays([left, right]))
        hashes, labelled, offsets = self.shingles(encoded.dictionary)
        spans = [slice(start, end) for start, end in pairwise(offsets.tolist())]

        def is_similar(a: slice, b: slice) -> bool:
            total_shingles = len(hashes[a]) + len(hashes[b])
            max_distance = int(total_shingles - 2 * self.matches_needed(total_shingles))
            min_distance = len(
                np.setxor1d(labelled[a], labelled[b], assume_unique=True)
            )
            return (
                edit_distance(hashes[a], hashes[b], max_distance, min_distance)
                is not None
            )

        pairs = encoded.indices.to_numpy().reshape(2, -1).T.tolist()
        return np.array([is_similar(spans[a], spans[b]) for a, b in pairs], bool)
