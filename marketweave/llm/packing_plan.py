"""Plan sequence packing from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(LP) chooses how often to use each so that all pieces are packed into as few sequences as possible
(Gilmore and Gomory, 1961). It is solved by multiplicative weights: each length has a price, a
knapsack finds the most valuable configuration, and using it lowers the prices of its lengths (Garg
and Koenemann, 1998).

To keep the knapsack small, lengths are rounded up to a grid. Rounding the LP solution to whole
sequences of actual lengths frees some capacity, which is filled with the best-fitting pieces. The
running time depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Upper bound on the knapsack problem size: distinct sizes times grid cells.
_KNAPSACK_CELLS = 1 << 14
# Approximate number of steps to cover a size's demand, and the exponent of its total price decay.
_STEPS, _PRICE_FALL = 24, 3.0
_TARGET_FILL_RATIO = 0.999


@dataclass(frozen=True)
class SequenceRun:
    """``count`` sequences that each hold pieces of the same ``lengths``, longest first."""

    lengths: tuple[int, ...]
    count: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[SequenceRun]:
    """Return sequence runs that pack exactly the given number of pieces of each length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    finalized, runs = [], _solve_and_round(histogram, capacity) if histogram else []
    # Repack the pieces of underfilled sequences as a smaller LP, which allows a finer grid.
    while True:
        finalized += [
            run for run in runs if sum(run.lengths) >= _TARGET_FILL_RATIO * capacity
        ]
        underfilled = [
            run for run in runs if sum(run.lengths) < _TARGET_FILL_RATIO * capacity
        ]
        if (
            sum(run.count * (capacity - sum(run.lengths)) for run in underfilled)
            < capacity
        ):
            return finalized + underfilled
        runs = _solve_and_round(_count_pieces_by_length(underfilled), capacity)
        if _count_sequences(runs) > 0.999 * _count_sequences(underfilled):
            return finalized + min(underfilled, runs, key=_count_sequences)


def _count_sequences(runs: Sequence[SequenceRun]) -> int:
    return sum(run.count for run in runs)


def _count_pieces_by_length(runs: Sequence[SequenceRun]) -> Counter:
    histogram = Counter()
    for run in runs:
        for length in run.lengths:
            histogram[length] += run.count
    return histogram


def _solve_and_round(histogram: Mapping[int, int], capacity: int) -> list[SequenceRun]:
    pool, runs, cells = _PiecePool(histogram), [], capacity
    while (
        len({-(-length * cells // capacity) for length in histogram}) * cells
        > _KNAPSACK_CELLS
    ):
        cells //= 2
    demand = Counter()
    for length, count in histogram.items():
        demand[-(-length * cells // capacity)] += count

    residual = 0.0
    for sizes, usage in sorted(
        solve_configurations(+demand, cells).items(), reverse=True
    ):
        # Carry the rounding error forward to keep the cumulative error within 0.5.
        residual += usage - (rounded := round(residual + usage))
        runs += pool.fill(
            [size * capacity // cells for size in sizes[:-1]], rounded, capacity
        )
    return runs + pool.fill([], sum(histogram.values()), capacity)


def solve_configurations(
    demand: Mapping[int, int], capacity: int
) -> dict[tuple[int, ...], float]:
    """Return a near-optimal LP solution: the fractional usage count of each configuration."""
    sizes, required = np.array(sorted(demand.items())).T
    coverage, usage = np.zeros(len(sizes)), Counter()
    while (is_unmet := coverage < 1 - 1e-9).any():
        # Initial prices equal the sizes, which is optimal when sequences can be filled exactly.
        prices = sizes * np.exp(-_PRICE_FALL * coverage) * is_unmet
        counts = solve_knapsack(sizes, prices, capacity)
        used = np.flatnonzero(counts)
        step = (
            np.minimum(1 - coverage[used], 1 / _STEPS) * required[used] / counts[used]
        ).min()
        coverage += step * counts / required
        usage[tuple(np.repeat(sizes, counts)[::-1].tolist())] += float(step)
    return usage


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return the count per size. ``sizes`` must be ascending."""
    best = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        if price <= best[size]:
            continue
        # Binary decomposition: 0/1 items of 1, 2, 4, ... copies can represent any count.
        while size <= capacity:
            np.maximum(best[size:], best[:-size] + price, out=best[size:])
            size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while best[remaining] > 0:
        candidates = np.flatnonzero((sizes <= remaining) & (prices > 0))[::-1]
        chosen = candidates[
            (best[remaining - sizes[candidates]] + prices[candidates]).argmax()
        ]
        counts[chosen] += 1
        remaining -= sizes[chosen]
    return counts


class _PiecePool:
    """Pieces not yet assigned to a sequence, stored as a count per length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = +Counter(histogram)
        self._lengths = sorted(self._counts)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def fill(
        self, slot_sizes: Sequence[int], limit: int, capacity: int
    ) -> list[SequenceRun]:
        """Pack up to ``limit`` sequences, filling planned slots first, then any spare capacity."""
        runs = []
        while limit > 0 and self:
            selected, remaining = Counter(), capacity
            for slot_size in slot_sizes:
                remaining -= self._take(min(slot_size, remaining), selected)
            while length := self._take(remaining, selected):
                remaining -= length
            count = min(
                limit, *(self._counts[length] // n for length, n in selected.items())
            )
            for length, per_sequence in selected.items():
                self._counts[length] -= per_sequence * count
                if not self._counts[length]:
                    del self._lengths[bisect_right(self._lengths, length) - 1]
            runs.append(
                SequenceRun(tuple(sorted(selected.elements(), reverse=True)), count)
            )
            limit -= count
        return runs

    def _take(self, max_length: int, selected: Counter) -> int:
        """Add the longest piece that fits to ``selected``. Return its length, or 0 if none fits."""
        for index in range(bisect_right(self._lengths, max_length) - 1, -1, -1):
            length = self._lengths[index]
            if selected[length] < self._counts[length]:
                selected[length] += 1
                return length
        return 0
