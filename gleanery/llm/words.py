"""Tokenize a batch of texts into hashed words without allocating a string per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm.batches import flatten_text_bytes
from gleanery.llm.fingerprints import MULTIPLIER, chain

# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Spans(NamedTuple):
    """Byte ranges of ``data`` and their hashes. ``bounds`` holds each text's span offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _hash_spans(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of the bytes between adjacent boundaries."""
    powers = np.cumprod(np.full(len(data), MULTIPLIER))
    sums = np.add.reduceat(powers * data, boundaries[:-1])
    inverse = np.uint64(pow(int(MULTIPLIER), -len(data), 1 << 64))
    return chain(
        sums * powers[::-1][boundaries[:-1]] * inverse,
        np.diff(boundaries).astype(np.uint64),
    )


def split_words(texts: pa.Array) -> tuple[Spans, Spans]:
    """Split texts into word spans and separator spans, lowercasing ASCII letters."""
    raw_bytes, text_offsets = flatten_text_bytes(texts)
    data = _LOWERCASE_TABLE.take(raw_bytes)
    is_word_byte = _IS_WORD_BYTE.take(raw_bytes)
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    hashes = _hash_spans(data, boundaries)

    def select_spans(mask: np.ndarray) -> Spans:
        indices = np.flatnonzero(mask)
        starts = boundaries[indices]
        return Spans(
            data,
            starts,
            boundaries[indices + 1],
            hashes[indices],
            np.searchsorted(starts, text_offsets),
        )

    is_word = is_word_byte[boundaries[:-1]]
    return select_spans(is_word), select_spans(~is_word)
