"""Banded alignment of two hash sequences.

The diagonal band follows Ukkonen ("Algorithms for approximate string matching", 1985). Within it,
each column of the dynamic programming (DP) table is a bit vector, following Crochemore et al. ("A
fast and practical bit-vector algorithm for the longest common subsequence problem", 2001).
"""

import numpy as np

# Number of columns processed before the band shifts down the DP table.
_STRIP = 128
_NARROWEST_BAND = 64


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())


def _banded_edit_distance(rows: np.ndarray, columns: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise a value above ``band``."""
    length_diff = len(rows) - len(columns)
    margin = (band - length_diff) // 2
    # Bit i of ``deltas`` is set if row ``top + i`` extends the best alignment of the rows above.
    top = deltas = lcs_length = 0
    for start in range(0, len(columns), _STRIP):
        strip = columns[start : start + _STRIP]
        shift = max(start - margin, 0) - top
        lcs_length += (deltas & (1 << shift) - 1).bit_count()
        top += shift
        window = rows[top : start + len(strip) + length_diff + margin]
        window_mask = (1 << len(window)) - 1

        zero_deltas = deltas >> shift ^ window_mask
        match_masks = np.packbits(strip[:, None] == window, axis=1, bitorder="little")
        for match_mask in match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist():
            matches = zero_deltas & int.from_bytes(match_mask, "little")
            zero_deltas = (zero_deltas + matches | zero_deltas - matches) & window_mask
        deltas = zero_deltas ^ window_mask
    return len(rows) + len(columns) - 2 * (lcs_length + deltas.bit_count())


def edit_distance(
    a: np.ndarray, b: np.ndarray, limit: int, lower_bound: int = 0
) -> int | None:
    """Return the insertion/deletion edit distance, or None if it exceeds ``limit``.

    The band starts narrow and doubles, so runtime scales with the true distance times the length.

    Args:
        lower_bound: a known lower bound on the distance, used to skip bands that are too narrow.
    """
    lower_bound = max(lower_bound, abs(len(a) - len(b)))
    if lower_bound > limit:
        return None
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    shorter, longer = sorted([a, b], key=len)

    band = max(lower_bound, _NARROWEST_BAND // 2)
    while True:
        band = min(2 * band, limit)
        distance = _banded_edit_distance(longer, shorter, band)
        if distance <= band:
            return distance
        if band == limit:
            return None
