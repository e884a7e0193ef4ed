"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, so a plan only records how many sequences hold which lengths.
Plan size and planning time depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A number of ``sequences`` with identical ``contents``, given as (length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Extract the dominant sets, then pack the remaining pieces with best-fit decreasing."""
    dominant_patterns, remaining = extract_dominant_sets(histogram, capacity)
    return dominant_patterns + best_fit_decreasing(remaining, capacity)


def extract_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Apply the reduction of Martello and Toth (1990).

    Returns patterns that belong to an optimal packing and the histogram of the remaining pieces. Removing
    pieces only removes alternatives, so a dominant set is repeated as often as its piece counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns: list[PackingPattern] = []
    prev_num_patterns = -1
    while prev_num_patterns < len(patterns):
        prev_num_patterns = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length, capacity))
                is not None
            ):
                contents = Counter([length, *partners])
                num_sequences = min(
                    int(counts[size]) // num_pieces
                    for size, num_pieces in contents.items()
                )
                for size, num_pieces in contents.items():
                    counts[size] -= num_pieces * num_sequences
                patterns.append(
                    PackingPattern(
                        tuple(sorted(contents.items(), reverse=True)), num_sequences
                    )
                )
    return patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_partners(
    counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return the lengths of up to two pieces that are provably optimal to pack with one of ``length``, or None.

    They dominate an alternative if it can be partitioned into groups, each no longer than its matching partner.
    """
    free_space = capacity - length
    available_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    second_candidates = candidates[:-1][candidates[:-1] <= free_space - longest]
    second = int(second_candidates.max(initial=0))
    # An alternative pair is undominated only if both pieces exceed `second` and their sum exceeds `longest`.
    alternatives = candidates[candidates > second]
    partner_indices = (
        np.searchsorted(alternatives, free_space - alternatives, "right") - 1
    )
    has_partner = partner_indices > np.arange(len(alternatives))
    if np.any(
        alternatives[has_partner] + alternatives[partner_indices[has_partner]] > longest
    ):
        return None
    return [longest, second] if second else [longest]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence it fits, updating identical sequences in bulk."""
    bins = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (contents, num_sequences) = bins.pop(
                bisect_left(bins, (length,))
            )
            num_pieces = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // num_pieces)
            insort(
                bins,
                (
                    free_space - num_pieces * length,
                    PackingPattern((*contents, (length, num_pieces)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    bins,
                    (free_space, PackingPattern(contents, num_sequences - num_filled)),
                )
            remaining -= num_pieces * num_filled
    return [pattern for _, pattern in bins if pattern.contents]
