"""An FM-index over a sequence of integer symbols, in numpy.

The sequence is made of runs; symbol 0 ends each run and never matches. The
index keeps the Burrows-Wheeler transform as a wavelet matrix (one bit vector
with cumulative counts per bit of a symbol) and a sample of suffix positions.
Many phrases are searched at once, from their last symbol to their first.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by prefix doubling. Every 0 counts
    as a symbol of its own, so no comparison goes beyond a run."""
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    order, step = np.argsort(rank, kind="stable"), 1
    while True:
        ordered = rank[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        rank = rank * (n + 1) + after
        order, step = np.argsort(rank, kind="stable"), step * 2


class FMIndex:
    def __init__(self, symbols: np.ndarray, sample: int = 16):
        """``symbols`` must end with 0."""
        order = suffix_order(symbols)
        last = symbols[order - 1]  # position -1 is the final 0
        counts = np.bincount(symbols)
        self.before = np.cumsum(counts) - counts  # suffixes that begin with a smaller symbol
        self.bits = max(1, int(symbols.max()).bit_length())
        self.levels, self.zeros = [], []
        column = last
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.zeros.append(len(ones) - int(ones.sum()))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        # Run starts are sampled too: their preceding symbol is no word to step over.
        kept = (order % sample == 0) | (last == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first ``upto`` places of the transform."""
        start, end = np.zeros_like(upto), upto
        for level, zeros, bit in zip(self.levels, self.zeros, range(self.bits - 1, -1, -1)):
            one = ((symbol >> bit) & 1).astype(bool)
            a, b = level[start], level[end]
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start

    def symbol_at(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        for level, zeros in zip(self.levels, self.zeros):
            one = level[row + 1] - level[row]
            found = found * 2 + one
            row = np.where(one == 1, zeros + level[row], row - level[row])
        return found

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range [low, high) of the suffixes that begin with each phrase.
        Phrases are right-aligned rows; ``sizes`` has their lengths."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept) - 1, np.int64)
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((sizes >= k) & (high > low))
            symbol = phrases[live, -k]
            here = symbol < len(self.before)
            high[live[~here]] = low[live[~here]]
            live, symbol = live[here], symbol[here]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of each suffix: steps back to the next sampled one."""
        rows, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        todo = np.arange(len(rows))
        while len(todo):
            known = self.kept[rows + 1] > self.kept[rows]
            out[todo[known]] = self.positions[self.kept[rows[known]]] + steps
            todo, rows = todo[~known], rows[~known]
            symbol = self.symbol_at(rows)
            rows, steps = self.before[symbol] + self.rank(symbol, rows), steps + 1
        return out
