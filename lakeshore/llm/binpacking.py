"""Bin packing of item lengths by linear grouping, configurations and best fit.

Works on a histogram of lengths, whose size is bounded by the capacity and not
by the number of items. The result says where each run of equal items goes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GROUPS = 48
#: Items longer than this part of a bin are grouped and configured; the others fill gaps.
LARGE = 1 / 8


class Placement(NamedTuple):
    """Items ``first`` to ``first + count - 1`` of one length go into bins from ``bin`` on, ``each`` side by side from ``offset``."""

    length: int
    first: int
    count: int
    bin: int
    each: int
    offset: int


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size fill one bin with the greatest worth (an unbounded knapsack)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i, size in enumerate(sizes):
        for _ in range(capacity // size):
            more = value[:-size] + worth[i]
            better = more > value[size:] + 1e-12
            if not better.any():
                break
            value[size:][better], last[size:][better] = more[better], i
    counts, at = np.zeros(len(sizes), np.int64), capacity
    while last[at] >= 0:
        counts[last[at]] += 1
        at -= sizes[last[at]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Bin contents and how often to use each, from the linear relaxation by column generation.

    Uses are rounded down, so up to one bin for each size is left to pack.
    """
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(columns.T, np.ones(len(sizes)))
        found = _best_configuration(sizes, worth, capacity)
        if found @ worth <= 1 + 1e-7:
            break
        uses, change = np.linalg.solve(columns, demand), np.linalg.solve(columns, found)
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        columns[:, int(ratio.argmin())] = found
    uses = np.linalg.solve(columns, demand)
    return [(columns[:, i].round().astype(np.int64), int(u + 1e-6)) for i, u in enumerate(uses) if u >= 1]


class _Runs:
    """Items of one group, longest first, handed out as runs of equal length."""

    def __init__(self):
        self.runs: list[list[int]] = []  # length, first item, count

    def take(self, count: int):
        while count and self.runs:
            length, first, held = self.runs[0]
            used = min(count, held)
            if used == held:
                self.runs.pop(0)
            else:
                self.runs[0] = [length, first + used, held - used]
            count -= used
            yield length, first, used


def _grouped(counts: np.ndarray, least: int, groups: int) -> list[_Runs]:
    """Items longer than ``least``, longest first, in groups of equal cardinality."""
    total = int(counts[least + 1:].sum())
    per_group = max(1, -(-total // groups))
    out, room = [], 0
    for length in range(len(counts) - 1, least, -1):
        first, left = 0, int(counts[length])
        while left:
            if not room:
                out.append(_Runs())
                room = per_group
            used = min(left, room)
            out[-1].runs.append([length, first, used])
            first, left, room = first + used, left - used, room - used
    return out


def pack(counts: np.ndarray, groups: int = GROUPS) -> list[Placement]:
    """Pack ``counts[n]`` items of every length ``n`` into bins of capacity ``len(counts) - 1``."""
    capacity = len(counts) - 1
    placements: list[Placement] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free space: runs of bins (first, count)
    open_gaps = np.zeros(capacity + 1, bool)
    bins = 0

    def leave(free: int, first: int, count: int) -> None:
        if count and free:
            gaps.setdefault(free, []).append((first, count))
            open_gaps[free] = True

    large = _grouped(counts, int(capacity * LARGE), groups)
    if large:
        sizes = np.array([g.runs[0][0] for g in large])  # lengths count as their group's longest
        demand = np.array([sum(r[2] for r in g.runs) for g in large], float)
        for content, uses in configurations(sizes, demand, capacity):
            filled = [(bins, uses, 0)]  # runs of bins with the same content so far: first, count, used
            for group, items in enumerate(content):
                for _ in range(items):
                    filled = list(_add(filled, large[group], uses, placements))
            for first, count, used in filled:
                leave(capacity - used, first, count)
            bins += uses

    rest = [run for g in large for run in g.runs]
    rest += [[n, 0, int(counts[n])] for n in range(int(capacity * LARGE), 0, -1) if counts[n]]
    for length, first, left in rest:  # best fit, longest first
        while left:
            free = length + int(open_gaps[length:].argmax())
            if not open_gaps[free]:
                new = -(-left // (capacity // length))
                leave(capacity, bins, new)
                bins, free = bins + new, capacity
            start, count = gaps[free].pop()
            open_gaps[free] = bool(gaps[free])
            each = min(free // length, left)
            used = min(count, left // each)
            placements.append(Placement(length, first, used * each, start, each, capacity - free))
            leave(free - each * length, start, used)
            leave(free, start + used, count - used)
            first, left = first + used * each, left - used * each
    return placements


def _add(filled, group: _Runs, bins: int, placements: list[Placement]):
    """Give each of ``bins`` bins the next item of a group; splits runs of bins where the item length changes."""
    queue = list(group.take(bins))
    for start, count, used in filled:
        while count and queue:
            length, first, items = queue.pop(0)
            taken = min(count, items)
            if taken < items:
                queue.insert(0, (length, first + taken, items - taken))
            placements.append(Placement(length, first, taken, start, 1, used))
            yield start, taken, used + length
            start, count = start + taken, count - taken
        if count:
            yield start, count, used
