"""Find duplicate windows in a text shard using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed as in Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform", 2013, with
values capped at the window length.
"""

import numpy as np

from gleanery.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    ``symbols`` must end with a unique 0 sentinel. Each pass packs as many ranks from the previous
    pass as fit into a 64-bit sort key.
    """
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(symbols).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        if ranks_per_key * rank_bits + position_bits <= 64:
            # Sorting keys with positions in the low bits is several times faster than argsort.
            keys = np.sort(keys << position_bits | positions)
            order = (keys & (1 << position_bits) - 1).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])


class _RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform."""

    def __init__(self, bwt: np.ndarray):
        self.bounds = find_run_offsets(bwt)
        self.run_of_row = offsets_to_segment_ids(self.bounds)
        starts = self.bounds[:-1]
        run_symbols = bwt[self.bounds[:-1]]
        order = np.argsort(run_symbols, kind="stable")

        # LF mapping: a row plus its run's shift is the row of the suffix one position earlier.
        self.shifts = np.empty_like(starts)
        self.shifts[order] = (
            lengths_to_offsets(np.diff(self.bounds)[order])[:-1] - starts[order]
        )

        same_symbol = np.flatnonzero(np.diff(run_symbols[order]) == 0)
        self.previous_alike = np.full(len(run_symbols), -1)
        self.previous_alike[order[same_symbol + 1]] = order[same_symbol]
        self.next_alike = np.full(len(run_symbols), len(run_symbols))
        self.next_alike[order[same_symbol]] = order[same_symbol + 1]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map row intervals of distinct strings to those of their one-symbol left extensions."""
        first = self.run_of_row[low]
        last = self.run_of_row[high - 1]
        single_run = np.flatnonzero(first == last)
        multi_run = np.flatnonzero(first != last)
        single_run_shifts = self.shifts[first[single_run]]

        # A multi-run interval yields one new interval per symbol, from its first run to its last.
        n_runs = last[multi_run] - first[multi_run] + 1
        runs = concat_ranges(first[multi_run], n_runs)
        parents = np.repeat(multi_run, n_runs)
        starts = np.flatnonzero(self.previous_alike[runs] < first[parents])
        ends = np.flatnonzero(self.next_alike[runs] > last[parents])
        start_runs, end_runs = runs[starts], runs[ends]
        lows = (
            np.maximum(self.bounds[start_runs], low[parents[starts]])
            + self.shifts[start_runs]
        )
        highs = (
            np.minimum(self.bounds[end_runs + 1], high[parents[ends]])
            + self.shifts[end_runs]
        )

        # The new intervals are disjoint, so sorting pairs each start with its end.
        return (
            np.concatenate([low[single_run] + single_run_shifts, np.sort(lows)]),
            np.concatenate([high[single_run] + single_run_shifts, np.sort(highs)]),
        )


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Intervals are extended by breadth-first backward search. The first interval to end at a row sets
    that row's LCP value, so values are assigned in increasing order. Only intervals that set a
    value are extended further.

    Args:
        bwt: the Burrows-Wheeler transform, i.e. the symbol preceding each sorted suffix.
    """
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([len(bwt)])
    for prefix_length in range(limit):
        low, high = run_length_bwt.extend(low, high)
        unassigned = np.flatnonzero(lcp[high] == limit)
        low, high = low[unassigned], high[unassigned]
        lcp[high] = prefix_length
    return lcp[:-1]


def flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose ``length``-byte window is within one text and also occurs earlier."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(alphabet[data], np.uint16(0))
    order = build_suffix_array(symbols, length)
    group_starts = np.flatnonzero(build_lcp_array(symbols[order - 1], length) < length)

    is_window = np.zeros(len(symbols), bool)
    is_window[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    earliest = np.minimum.reduceat(
        np.where(is_window[order], order, len(data)), group_starts
    )
    is_window[earliest] = False
    return is_window[:-1]
