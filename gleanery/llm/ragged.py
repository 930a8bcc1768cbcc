"""Ragged array helpers: segment ``i`` of a flat array is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def occurrences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element's value within its segment."""
    order = np.argsort(values, kind="stable")
    run_offsets = find_run_offsets(
        values[order], offsets_to_segment_ids(offsets)[order]
    )
    prior_counts = np.empty(len(values), np.int64)
    prior_counts[order] = np.arange(len(values)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return prior_counts
