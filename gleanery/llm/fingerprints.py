"""N-gram hashing and fingerprint selection by winnowing.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", SIGMOD 2003.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gleanery.llm.ragged import find_run_offsets

# An odd constant, 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Keys pack a hash into the high 32 bits and a position into the low 32, so the minimum gives both.
POSITION_MASK = np.uint64(0xFFFFFFFF)
HASH_MASK = ~POSITION_MASK
# Number of symbols hashed at a time, chosen to keep intermediate arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    mixed = values * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    combined = mix64(first)
    combined += second
    combined *= MULTIPLIER
    return combined


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The final halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each complete n-gram of ``ngram_size`` symbols."""
    return mix64(
        _rolling_reduce(symbols.astype(np.uint64, copy=False), ngram_size, chain)
    )


class Picks(NamedTuple):
    """Fingerprints, each with its text index, position and range of windows that selected it."""

    fingerprint: np.ndarray
    text: np.ndarray
    place: np.ndarray
    first_window: np.ndarray
    end_window: np.ndarray

    def where(self, mask: np.ndarray) -> "Picks":
        """Filter the fingerprints with a boolean mask."""
        return Picks(*(column[mask] for column in self))


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, ngram_size: int, window: int
) -> Picks:
    """Select the leftmost minimum n-gram hash in each sliding window of ``window`` symbols.

    Identical windows select the same n-gram, so texts that share a window share a fingerprint
    within it. Positions are relative to the start of ``symbols``.
    """
    window_count = len(symbols) - window + 1
    chunk_results = []
    for chunk_start in range(0, max(window_count, 1), _CHUNK_SIZE):
        hashes = hash_ngrams(
            symbols[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], ngram_size
        )
        keys = hashes & HASH_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _rolling_reduce(keys, window - ngram_size + 1, np.minimum)
        first_window = find_run_offsets(min_keys)[:-1]
        position = (min_keys[first_window] & POSITION_MASK).astype(np.int64)
        chunk_results.append(
            [
                hashes[position].view(np.int64),
                position + chunk_start,
                first_window + chunk_start,
            ]
        )

    selected = np.concatenate(chunk_results, axis=1)
    fingerprint, position, first_window = selected[
        :, find_run_offsets(selected[1])[:-1]
    ]
    text_index = np.searchsorted(offsets, position, "right") - 1
    end_window = np.minimum(
        np.append(first_window, window_count)[1:], offsets[text_index + 1] - window + 1
    )
    first_window = np.maximum(first_window, offsets[text_index])
    return Picks(fingerprint, text_index, position, first_window, end_window).where(
        first_window < end_window
    )
