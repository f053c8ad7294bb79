"""Bin packing over a length histogram, using the linear grouping of de la Vega and Lueker (1981).

Pieces are identified only by their *rank* in descending length order, and bins with identical contents
are stored as runs of consecutive ids. Time, memory and plan size therefore depend on the capacity
and the number of groups, not on the number of pieces.
"""

import bisect
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_GROUP = 20


class Placement(NamedTuple):
    """Assigns ranks from ``first_rank`` up to the next placement, ``per_bin`` per bin, starting at ``first_bin``."""

    first_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_packing(
    counts: dict[int, int], capacity: int, large_piece_ratio: float, num_groups: int
) -> list[Placement]:
    """Return placements, sorted by rank, for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Pieces longer than ``large_piece_ratio`` of the capacity are divided into ``num_groups`` groups of equal
    cardinality and rounded up to their group's maximum length. The rounded sizes are packed optimally and
    replaced with the actual pieces. All remaining pieces are packed by best-fit decreasing.
    """
    bins = _OpenBins(counts, capacity)
    num_full = counts.get(capacity, 0)
    num_large = max(
        num_full,
        sum(
            count
            for length, count in counts.items()
            if length > large_piece_ratio * capacity
        ),
    )
    boundaries = sorted(
        {
            num_full + (num_large - num_full) * group // num_groups
            for group in range(num_groups + 1)
        }
    )
    cursors, ends = boundaries[:-1], boundaries[1:]

    sizes = [bins.length_at(rank) for rank in cursors]
    for configuration, num_bins in solve_bin_configurations(
        sizes, np.diff(boundaries), capacity
    ):
        first_ranks = []
        for group in configuration:
            first_ranks.append(cursors[group])
            cursors[group] += num_bins
        bins.substitute(first_ranks, num_bins)
    for start, stop in [
        (0, num_full),
        *zip(cursors, ends),
        (num_large, sum(counts.values())),
    ]:
        bins.best_fit(start, stop)
    return sorted(bins.placements)


def solve_bin_configurations(
    sizes: list[int], demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return bin configurations, as lists of group indices, with the number of bins that use each.

    Solves the Gilmore-Gomory linear program by the simplex method with knapsack-based column
    generation, then rounds down. Rounding leaves less than one bin per group unassigned.
    """
    if not sizes:
        return []
    basis = np.diag([capacity // size for size in sizes])
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin((inverse @ demands)[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering

    solution, remaining = [], demands.copy()
    for configuration, fractional_bins in zip(basis, inverse @ demands):
        used_groups = np.flatnonzero(configuration)
        num_bins = int(
            min(
                fractional_bins + 1e-6,
                (remaining[used_groups] // configuration[used_groups]).min(),
            )
        )
        if num_bins > 0:
            remaining -= num_bins * configuration
            solution.append(
                (np.repeat(used_groups, configuration[used_groups]).tolist(), num_bins)
            )
    return solution


def _solve_pricing_knapsack(
    sizes: list[int], prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack for one bin, returning the count of each size that maximizes total price."""
    best_values = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    max_price = 0.0
    for group in reversed(range(len(sizes))):
        # Sizes are sorted descending. Skip dominated sizes: those priced no higher than a smaller one.
        if prices[group] > max_price + _TOLERANCE:
            max_price, size = prices[group], sizes[group]
            for start in range(size, capacity + 1, size):
                block = slice(start, min(start + size, capacity + 1))
                candidate_values = (
                    best_values[start - size : block.stop - size] + max_price
                )
                last_group[block][candidate_values > best_values[block]] = group
                np.maximum(best_values[block], candidate_values, out=best_values[block])
    group_counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_group[free_space] >= 0:
        group_counts[last_group[free_space]] += 1
        free_space -= sizes[last_group[free_space]]
    return group_counts


class _OpenBins:
    """Tracks open bins as ``(first_bin, count)`` runs, keyed by remaining capacity."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._lengths = sorted(counts, reverse=True)
        self._ends = np.cumsum([counts[length] for length in self._lengths]).tolist()
        self._opened = 0
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._rooms: list[int] = []

    def length_at(self, rank: int) -> int:
        return self._lengths[bisect.bisect_right(self._ends, rank)]

    def substitute(self, first_ranks: list[int], num_bins: int) -> None:
        """Open ``num_bins`` bins, assigning piece ``rank + n`` to the n-th bin for each rank in ``first_ranks``."""
        breakpoints = {
            end - rank
            for rank in first_ranks
            for end in self._changes(rank, rank + num_bins)
        }
        for start, stop in pairwise([0, *sorted(breakpoints), num_bins]):
            used_space = 0
            for rank in first_ranks:
                self.placements.append(
                    Placement(rank + start, self._opened + start, 1, used_space)
                )
                used_space += self.length_at(rank + start)
            self._keep(self._capacity - used_space, self._opened + start, stop - start)
        self._opened += num_bins

    def best_fit(self, start: int, stop: int) -> None:
        """Assign each rank in ``[start, stop)`` to the fullest bin it fits in, opening a new bin if needed."""
        for rank, end in pairwise([start, *self._changes(start, stop), stop]):
            while rank < end:
                rank += self._fill_tightest(rank, end - rank)

    def _fill_tightest(self, rank: int, num_pending: int) -> int:
        """Fill one run of bins with up to ``num_pending`` equal-length pieces and return the number placed."""
        length = self.length_at(rank)
        index = bisect.bisect_left(self._rooms, length)
        needs_new_bin = index == len(self._rooms)
        free_space = self._capacity if needs_new_bin else self._rooms[index]
        per_bin = min(free_space // length, num_pending)
        first_bin, num_bins = (
            (self._opened, num_pending // per_bin)
            if needs_new_bin
            else self._runs[free_space].pop()
        )
        if needs_new_bin:
            self._opened += num_bins
        elif not self._runs[free_space]:
            del self._rooms[index]
        num_filled = min(num_bins, num_pending // per_bin)
        self.placements.append(
            Placement(rank, first_bin, per_bin, self._capacity - free_space)
        )
        self._keep(free_space, first_bin + num_filled, num_bins - num_filled)
        self._keep(free_space - per_bin * length, first_bin, num_filled)
        return num_filled * per_bin

    def _keep(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space and num_bins:
            if not self._runs[free_space]:
                bisect.insort(self._rooms, free_space)
            self._runs[free_space].append((first_bin, num_bins))

    def _changes(self, start: int, stop: int) -> list[int]:
        """Return the ranks strictly between ``start`` and ``stop`` where the piece length decreases."""
        return self._ends[
            bisect.bisect_right(self._ends, start) : bisect.bisect_left(
                self._ends, stop
            )
        ]
