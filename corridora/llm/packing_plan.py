"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The plan's size and cost depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern shared by ``sequences`` sequences.

    ``runs`` lists the (length, piece count) pairs in order, and ``room`` is the unused capacity.
    """

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack all pieces, given as a count per length, heuristically minimising the sequence count.

    In descending order, each length is matched with single pieces, then pairs and triples, that
    fill the remaining capacity exactly, while the counts allow. The remainder is packed by best
    fit. Pairs and triples can consume short pieces that best fit would have needed, and planning is
    cheap, so one plan is built per maximum combination size and the one with the fewest sequences
    is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plans = (_build_plan(counts, capacity, max_fillers) for max_fillers in (3, 2, 1))
    return min(plans, key=lambda layouts: sum(layout.sequences for layout in layouts))


def _build_plan(
    counts: Mapping[int, int], capacity: int, max_fillers: int
) -> list[Layout]:
    inventory = _PieceInventory(counts, capacity)
    layouts = []
    for sizes in (range(2), range(2, max_fillers + 1)):
        for length, size in product(sorted(counts, reverse=True), sizes):
            for fillers in inventory.combinations(capacity - length, size, length):
                if not inventory.counts[length]:
                    break
                required = Counter((length, *fillers))
                if sequences := inventory.take(required):
                    layouts.append(Layout(0, tuple(required.items()), sequences))
    return layouts + _best_fit(inventory.counts.tolist(), capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of up to three of their lengths.

    ``_ways[size, total]`` counts the ordered choices of ``size`` available lengths that sum to
    ``total``. A single lookup shows whether a gap can be filled and which length to start with.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts).tolist():
            self._reindex(length, 1)

    def combinations(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield tuples of ``size`` available lengths up to ``max_length`` that sum to ``total``.

        The most balanced come first, which conserves the short pieces that later gaps need most.
        """
        if not self._ways[size, total]:
            return
        if size == 0:
            yield ()
            return
        candidates = np.arange(-(-total // size), min(max_length, total) + 1)
        is_feasible = (self.counts[candidates] > 0) & (
            self._ways[size - 1, total - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self.combinations(total - first, size - 1, first):
                yield (first, *rest)

    def take(self, required: Counter) -> int:
        """Remove as many complete sets of ``required`` pieces as possible and return the count."""
        num_sets = min(
            int(self.counts[length]) // pieces for length, pieces in required.items()
        )
        for length, pieces in required.items():
            self.counts[length] -= num_sets * pieces
            if num_sets and not self.counts[length]:
                self._reindex(length, -1)
        return num_sets

    def _reindex(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign`` is 1) or remove it (``sign`` is -1).

        As a polynomial, row ``n`` is the n-th power of row 1, so this is a binomial expansion.
        """
        width = len(self.counts)
        for size, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) < width:
                    remainder_ways = self._ways[size - power, : width - shift]
                    self._ways[size, shift:] += (
                        coefficient * sign**power * remainder_ways
                    )


def _best_fit(counts: list[int], capacity: int) -> list[Layout]:
    """Pack pieces using best-fit decreasing, updating identical sequences as a batch."""
    layouts: list[Layout] = []
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            best_index = bisect_left(layouts, (length,))
            is_new = best_index == len(layouts)
            room, runs, sequences = (
                (capacity, (), remaining) if is_new else layouts.pop(best_index)
            )
            pieces = min(room // length, remaining)
            num_filled = min(sequences, remaining // pieces)
            remaining -= num_filled * pieces
            insort(
                layouts,
                Layout(room - pieces * length, (*runs, (length, pieces)), num_filled),
            )
            if num_filled < sequences and not is_new:
                insort(layouts, Layout(room, runs, sequences - num_filled))
    return layouts
