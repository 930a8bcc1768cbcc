"""Sequence packing from a length histogram, using dominance reduction and best-fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem", 1990. Items of equal length are interchangeable, so both steps operate on groups of
identical sequences. Time and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SlotAllocation(NamedTuple):
    """Slots in consecutive sequences: ``each`` equal-length items per sequence, from ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def _find_dominant_set(candidates: np.ndarray, free_space: int) -> list[int] | None:
    """Find the items that fill a bin's remaining space at least as well as any other set.

    Set A dominates set B if B can be partitioned so that each group is no longer than a distinct
    item of A. Swapping them then turns any optimal packing into one that uses A.

    Args:
        candidates: lengths of the items that fit, ascending, with at most three of each length.

    Returns:
        The item lengths, or None if no set of up to two items is known to dominate.
    """
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    rest = candidates[:-1]
    if longest == free_space:
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the longest preceding item that fits with it.
    pair_bounds = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired = np.flatnonzero(pair_bounds)
    if np.all(candidates[paired] + candidates[pair_bounds[paired] - 1] <= longest):
        return [longest]
    if not pair_bounds[-1]:
        return None
    alternatives = rest[pair_bounds[-1] :][:2]
    if len(alternatives) < 2 or alternatives.sum() > free_space:
        return [longest, int(rest[pair_bounds[-1] - 1])]
    return None


def extract_dominant_sets(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Remove sets that belong to an optimal packing from the histogram, longest item first.

    Removing items only eliminates alternatives, so a set stays dominant and is extracted as many
    times as the item counts allow.

    Args:
        counts: number of items of each length, from 0 to the capacity. Modified in place.

    Returns:
        For each set, its item counts by length and the number of sequences that use it.
    """
    capacity, dominant_sets = len(counts) - 1, []
    while True:
        previous_count = len(dominant_sets)
        for length in np.flatnonzero(counts)[::-1].tolist():
            free_space = capacity - length
            while counts[length]:
                candidate_lengths = np.arange(free_space + 1)
                available = np.minimum(
                    counts[: free_space + 1] - (candidate_lengths == length), 3
                )
                completion = _find_dominant_set(
                    np.repeat(candidate_lengths, available), free_space
                )
                if completion is None:
                    break
                pattern = Counter([length, *completion])
                num_sequences = int(
                    min(
                        counts[item_length] // per_sequence
                        for item_length, per_sequence in pattern.items()
                    )
                )
                for item_length, per_sequence in pattern.items():
                    counts[item_length] -= per_sequence * num_sequences
                dominant_sets.append((pattern, num_sequences))
        if len(dominant_sets) == previous_count:
            return dominant_sets


def _best_fit_decreasing(
    counts: np.ndarray, next_sequence: int
) -> list[SlotAllocation]:
    """Assign each item, longest first, to the sequence with the least free space that fits it."""
    capacity, plan = len(counts) - 1, []
    groups: list[tuple[int, int, int]] = (
        []
    )  # free space, first sequence, number of sequences
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index == len(groups):
                num_new = -(-remaining // (capacity // length))
                groups.append((capacity, next_sequence, num_new))
                next_sequence += num_new
            free_space, first_sequence, group_size = groups.pop(best_fit_index)
            per_sequence = min(free_space // length, remaining)
            num_used = min(group_size, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    first_sequence,
                    num_used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= num_used * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + num_used, group_size - num_used),
                )
    return plan


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate a slot for each item, sorted by length. Sequences are numbered consecutively from 0.

    Args:
        histogram: number of items of each length, from 1 to ``capacity``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan, next_sequence = [], 0
    for pattern, num_sequences in extract_dominant_sets(counts):
        offset = 0
        for length, per_sequence in pattern.items():
            plan.append(
                SlotAllocation(
                    length, next_sequence, num_sequences, per_sequence, offset
                )
            )
            offset += length * per_sequence
        next_sequence += num_sequences
    return sorted(plan + _best_fit_decreasing(counts, next_sequence))
