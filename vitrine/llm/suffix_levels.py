"""A family of suffix arrays that grows batch by batch.

A level keeps a text and the starts of its suffixes, sorted by their first
``length`` bytes. A new batch is sorted and compared within itself, then merged
step by step against every level there is, which finds all matches of
``length`` bytes. Levels of equal size class are joined into one of the next,
so a suffix is moved about as often as the logarithm of the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class _Level:
    text: np.ndarray
    starts: np.ndarray  # in the order of their suffixes
    numbers: np.ndarray  # of the starts, over all batches


class SuffixLevels:
    def __init__(self, length: int):
        self.length, self.levels, self.count, self.found = length, [], 0, []

    def _windows(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        rows = np.lib.stride_tricks.sliding_window_view(text, self.length)[starts]
        return np.ascontiguousarray(rows).view(f"S{self.length}").ravel()

    def add(self, text: np.ndarray, starts: np.ndarray) -> None:
        """Takes the suffixes of ``text`` (uint8) at ``starts``; each has ``length`` bytes at least."""
        if not len(starts):
            return
        windows = self._windows(text, starts)
        order = np.argsort(windows, kind="stable")
        windows, numbers = windows[order], order + self.count
        self.count += len(starts)
        same = windows[1:] == windows[:-1]
        self.found += [numbers[1:][same], numbers[:-1][same]]
        new = _Level(text, starts[order], numbers)
        for level in self.levels:
            at = np.searchsorted(known := self._windows(level.text, level.starts), windows)
            hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == windows)
            self.found += [numbers[hit], level.numbers[at[hit]]]
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2].starts).bit_length() <= len(self.levels[-1].starts).bit_length():
            self.levels[-2:] = [self._merged(*self.levels[-2:])]

    def _merged(self, a: _Level, b: _Level) -> _Level:
        """One level of both. Of equal suffixes, all known as matches by now, one stays."""
        own, other = self._windows(a.text, a.starts), self._windows(b.text, b.starts)
        place = np.searchsorted(own, other, side="right") + np.arange(len(other))
        rest = np.ones(len(own) + len(other), bool)
        rest[place] = False
        starts, numbers = np.empty(len(rest), np.int64), np.empty(len(rest), np.int64)
        windows = np.empty(len(rest), own.dtype)
        for to, at, of, seen in ((rest, a.starts, a.numbers, own), (place, b.starts + len(a.text), b.numbers, other)):
            starts[to], numbers[to], windows[to] = at, of, seen
        keep = np.append(True, windows[1:] != windows[:-1])
        return _Level(np.concatenate([a.text, b.text]), starts[keep], numbers[keep])

    def matched(self) -> np.ndarray:
        """Of each start, in the order given: does another one begin with the same ``length`` bytes?"""
        out = np.zeros(self.count, bool)
        for numbers in self.found:
            out[numbers] = True
        return out
