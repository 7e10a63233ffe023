"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

A plan is a list of patterns, each repeated as often as the piece counts allow. Plan size and
planning time are bounded by the sequence capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """A layout of ordered ``(length, num_pieces)`` runs, shared by ``times`` sequences."""

    runs: tuple[tuple[int, int], ...]
    times: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fill as many sequences as possible exactly, then pack the remaining pieces by best fit.

    On some inputs, exact fits consume small pieces that could have been packed with the residual
    ones. The plan is therefore compared with plain best fit, and the one with fewer sequences is
    returned.
    """
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    exact_patterns, residual = pack_exact_fit(counts, capacity)
    plans = [
        exact_patterns + pack_best_fit(residual, capacity),
        pack_best_fit(counts, capacity),
    ]
    return min(plans, key=lambda plan: sum(pattern.times for pattern in plan))


def pack_exact_fit(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return exact-fit patterns, built longest piece first, and the counts of unpacked pieces."""
    inventory = _PieceInventory(counts, capacity)
    patterns, residual = [], {}
    for first_length in sorted(counts, reverse=True):
        while inventory.counts[first_length]:
            if pieces := _find_exact_fit(inventory, first_length, capacity):
                repeats = int(
                    min(inventory.counts[length] // pieces[length] for length in pieces)
                )
                patterns.append(Pattern(tuple(pieces.items()), repeats))
                inventory.consume(
                    {length: pieces[length] * repeats for length in pieces}
                )
            else:
                residual[first_length] = int(inventory.counts[first_length])
                inventory.consume({first_length: residual[first_length]})
    return patterns, residual


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces into sequences using the best-fit decreasing heuristic."""
    # Identical sequences are grouped as (free_space, runs, repeats). Empty sequences sort last.
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, runs, repeats = groups.pop(bisect_left(groups, (length,)))
            num_pieces = min(free_space // length, remaining)
            num_used = min(repeats, remaining // num_pieces)
            insort(
                groups,
                (
                    free_space - num_pieces * length,
                    (*runs, (length, num_pieces)),
                    num_used,
                ),
            )
            if num_used < repeats:
                insort(groups, (free_space, runs, repeats - num_used))
            remaining -= num_pieces * num_used
    return [Pattern(runs, repeats) for _, runs, repeats in groups if runs]


class _PieceInventory:
    """Counts of unpacked pieces, with an index of the sums of up to three lengths.

    ``sums[k, total]`` counts the ways to write ``total`` as a sum of k available lengths. The table
    is indexed directly by total, so one lookup checks whether any lengths sum to the free space.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.sums = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for num_parts in range(_MAX_PARTS, 0, -1):
                self.sums[num_parts] += self._sums_using(length, num_parts)

    def consume(self, pieces: Mapping[int, int]) -> None:
        """Decrement the piece counts and remove exhausted lengths from the index."""
        for length, count in pieces.items():
            self.counts[length] -= count
            if not self.counts[length]:
                for num_parts in range(1, _MAX_PARTS + 1):
                    self.sums[num_parts] -= self._sums_using(length, num_parts)

    def complement(
        self, target: int, num_parts: int, selected: Counter
    ) -> Counter | None:
        """Return ``selected`` plus exactly ``num_parts`` available pieces that sum to ``target``.

        Prefers the most even split, which saves short pieces for nearly full sequences. Returns
        ``None`` if no such combination exists.
        """
        if not self.sums[num_parts, target]:
            return None
        if not num_parts:
            return selected
        lengths = np.arange(-(-target // num_parts), target + 1)
        is_feasible = (self.counts[lengths] > 0) & (
            self.sums[num_parts - 1, target - lengths] > 0
        )
        for length in map(int, lengths[is_feasible]):
            if self.counts[length] > selected[length]:
                if solution := self.complement(
                    target - length, num_parts - 1, selected + Counter([length])
                ):
                    return solution
        return None

    def _sums_using(self, length: int, num_parts: int) -> np.ndarray:
        """Count the sums that use ``length``. Index rows for fewer parts must exclude it."""
        ways = np.zeros(len(self.counts), np.int64)
        for k in range(1, min(num_parts, (len(ways) - 1) // length) + 1):
            ways[k * length :] += (
                comb(num_parts, k) * self.sums[num_parts - k, : -k * length]
            )
        return ways


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> Counter | None:
    """Find pieces that fill a sequence exactly, or return ``None``.

    If the free space has no exact complement, greedily add the longest pieces that fit and retry.
    """
    selected = Counter([first_length])
    free_space = capacity - first_length
    while True:
        for num_parts in range(_MAX_PARTS + 1):
            if solution := inventory.complement(free_space, num_parts, selected):
                return solution
        candidates = map(int, np.flatnonzero(inventory.counts[: free_space + 1])[::-1])
        length = next(
            (n for n in candidates if inventory.counts[n] > selected[n]), None
        )
        if length is None:
            return None
        num_available = int(inventory.counts[length]) - selected[length]
        num_pieces = min(num_available, max(1, free_space // length - _MAX_PARTS))
        selected[length] += num_pieces
        free_space -= num_pieces * length
