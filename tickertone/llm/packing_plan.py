"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

The histogram has at most `capacity` entries, and each step exhausts a length or leaves fewer than
four pieces of it. Planning time and plan size therefore depend on the capacity, not the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A sequence layout of `(length, copies)` runs, repeated `sequences` times."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class _SumIndex:
    """Tracks the remaining pieces and the number of ways 1, 2 or 3 lengths sum to each total."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(histogram)] = list(histogram.values())
        singles = (self.stock > 0).astype(np.int64)
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], singles)[: capacity + 1])

    def exact_fill(self, first_length: int, gap: int) -> Counter | None:
        """Return `first_length` plus the fewest pieces (up to 3) that sum to `gap`, or None."""
        for num_pieces in range(4):
            for lengths in self._sums(gap, num_pieces, first_length):
                combination = Counter((first_length, *lengths))
                if all(
                    self.stock[length] >= copies
                    for length, copies in combination.items()
                ):
                    return combination
        return None

    def _sums(
        self, total: int, num_pieces: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to `total`, even splits first to save short pieces."""
        if not self._ways[num_pieces][total]:
            return
        if num_pieces == 0:
            yield ()
            return
        candidates = np.arange(-(-total // num_pieces), min(max_length, total) + 1)
        is_feasible = (self.stock[candidates] > 0) & (
            self._ways[num_pieces - 1][total - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._sums(total - first, num_pieces - 1, first):
                yield (first, *rest)

    def consume(self, combination: Counter) -> Pattern:
        """Apply a combination as many times as the remaining pieces allow."""
        num_sequences = int(
            min(self.stock[length] // copies for length, copies in combination.items())
        )
        for length, copies in combination.items():
            self.stock[length] -= num_sequences * copies
            if not self.stock[length]:
                self._forget(length)
        return Pattern(tuple(combination.items()), num_sequences)

    def _forget(self, length: int) -> None:
        """Remove the combinations that use `length` once, twice or three times from the index."""

        def shift(counts: np.ndarray, copies: int) -> np.ndarray:
            return np.pad(counts, (copies * length, 0))[: len(counts)]

        empty, singles, pairs, triples = self._ways
        singles -= shift(empty, 1)
        pairs -= 2 * shift(singles, 1) + shift(empty, 2)
        triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(empty, 3)


def _best_fit(piece_counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Run best-fit decreasing on groups of identical sequences rather than one at a time."""
    by_gap = [(capacity, Pattern((), int(piece_counts.sum())))]
    for length in np.flatnonzero(piece_counts)[::-1].tolist():
        remaining = int(piece_counts[length])
        while remaining:
            gap, (runs, num_sequences) = by_gap.pop(bisect_left(by_gap, (length,)))
            copies = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            insort(
                by_gap,
                (gap - copies * length, Pattern((*runs, (length, copies)), num_filled)),
            )
            if num_filled < num_sequences:
                insort(by_gap, (gap, Pattern(runs, num_sequences - num_filled)))
            remaining -= num_filled * copies
    return [pattern for _, pattern in by_gap if pattern.runs]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns with exactly `histogram[length]` pieces of each length from 1 to `capacity`.

    In descending order of length, each piece is combined with up to three others that fill its
    sequence exactly. The remaining pieces are then packed with best-fit decreasing.
    """
    index = _SumIndex(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while index.stock[length] and (
            combination := index.exact_fill(length, capacity - length)
        ):
            patterns.append(index.consume(combination))
    return patterns + _best_fit(index.stock, capacity)
