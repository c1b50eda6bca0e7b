"""An FM-index over a sequence of integers: wavelet-tree ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Counts and locates patterns in ``text``, an array of integers of at least 1.

    Searches are vectorised: many patterns advance together, one symbol a step.
    """

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.concatenate((text, [0])).astype(np.int64)
        order = suffix_order(text)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))  # rows that start with a smaller symbol
        self.levels: list[tuple[int, int, np.ndarray]] = []
        rest = text[order - 1]
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bit = (rest >> shift) & 1
            self.levels.append((shift, int(len(bit) - bit.sum()), np.concatenate(([0], np.cumsum(bit)))))
            rest = np.concatenate((rest[bit == 0], rest[bit == 1]))
        self.sampled = np.concatenate(([0], np.cumsum(order % every == 0)))
        self.samples = order[order % every == 0]
        self.size = len(text)

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``row`` in the last column."""
        low = np.zeros_like(row)
        for shift, zeros, ones in self.levels:
            up = (symbol >> shift) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return row - low

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one position earlier."""
        at, low, symbol = row, np.zeros_like(row), np.zeros_like(row)
        for shift, zeros, ones in self.levels:
            up = ones[at + 1] > ones[at]
            symbol |= up.astype(np.int64) << shift
            at = np.where(up, zeros + ones[at], at - ones[at])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return self.before[symbol] + at - low

    def search(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the patterns ``symbols[start : start + length]``, last symbol first."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size, np.int64)
        for step in range(int(length.max(initial=0))):
            live = np.flatnonzero((length > step) & (low < high))
            if not len(live):
                break
            symbol = symbols[start[live] + length[live] - 1 - step]
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = (self.before[symbol] + self._rank(symbol, x[live]) for x in (low, high))
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of the ranges the number of its range and its position in the text."""
        count = np.maximum(0, high - low)
        which = np.repeat(np.arange(len(low)), count)
        row = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        position, steps = np.zeros(len(row), np.int64), 0
        todo = np.arange(len(row))
        while len(todo):
            here = self.sampled[row + 1] > self.sampled[row]
            position[todo[here]] = self.samples[self.sampled[row[here]]] + steps
            todo, row, steps = todo[~here], self._previous(row[~here]), steps + 1
        return which, position
