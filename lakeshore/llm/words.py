"""Per-worker word tables: work that depends on a word alone is done once for each distinct word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


class WordTable(dict):
    """Numbers words as they are first looked up, and remembers which of them are new.

    ``rows(words)`` gives the number of every word. The words first seen since
    the last call of ``take_new`` wait there for their values to be computed.
    The table belongs to one Python worker, whose owner starts a fresh one
    between texts once it is ``full``, by words or by bytes. That bounds its
    memory; results never depend on what it holds.
    """

    def __init__(self, capacity: int = 400_000, byte_capacity: int = 20_000_000):
        super().__init__()
        self.capacity, self.byte_capacity = capacity, byte_capacity
        self.bytes = 0
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.bytes += len(word)
        self.new.append(word)
        return number

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> list[bytes]:
        new, self.new = self.new, []
        return new

    @property
    def full(self) -> bool:
        return len(self) >= self.capacity or self.bytes >= self.byte_capacity


@lru_cache(maxsize=1)
def held(make, model):
    """``make(model)``, kept for the next tasks of this Python worker.

    A worker keeps one such object at a time, whatever jobs it serves, so the
    word tables of earlier jobs do not add up in its memory.
    """
    return make(model)


class Slices:
    """A growing list of integer runs, kept in one flat array."""

    def __init__(self, dtype):
        self.flat = np.empty(1 << 16, dtype)
        self.starts = np.zeros(1 << 16, np.int64)
        self.count = 0

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Add runs of the given lengths, whose values follow one another."""
        used, need = int(self.starts[self.count]), self.count + len(lengths) + 1
        if used + len(values) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * (used + len(values)))
        if need > len(self.starts):
            self.starts = np.resize(self.starts, 2 * need)
        self.flat[used:used + len(values)] = values
        self.starts[self.count + 1:need] = used + np.cumsum(lengths)
        self.count = need - 1

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.starts[rows + 1] - self.starts[rows]

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The runs of ``rows``, one after the other."""
        first = self.starts[rows]
        lengths = self.starts[rows + 1] - first
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(first - (ends - lengths), lengths) + np.arange(total)]
