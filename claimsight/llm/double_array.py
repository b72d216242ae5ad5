"""A trie in two arrays, for sequences of dense whole numbers.

Node ``s`` has its child for number ``c`` at slot ``base[s] + c``, and that slot
belongs to ``s`` if ``check`` says so. The children of different nodes interleave,
so both arrays stay about as long as the trie has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class DoubleArray:
    """All prefixes of many sequences; slot 0 is the empty one."""

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray):
        """``numbers`` holds the sequences one after another, ``lengths`` how long each is."""
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = 0
        self._low, self._top = 1, 1
        self._numbers, self._lengths = numbers, lengths
        width = int(numbers.max(initial=0)) + 1
        for _, which, parents, turns in self._levels():
            moves = np.unique(parents * width + turns)
            self._place(*np.divmod(moves, width))

    def _levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth: the sequences that reach it, where they come from, and the number that takes them there."""
        starts = np.cumsum(self._lengths) - self._lengths
        at, alive, depth = np.zeros(len(self._lengths), np.int64), np.arange(len(self._lengths)), 0
        while len(alive := alive[self._lengths[alive] > depth]):
            turns = self._numbers[starts[alive] + depth]
            depth += 1
            yield depth, alive, at[alive], turns
            at[alive] = self.base[at[alive]] + turns

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each depth: the sequences that reach it and the slots where they then are."""
        for depth, which, parents, turns in self._levels():
            slots = self.base[parents] + turns
            assert (self.check[slots] == parents).all()
            yield depth, which, slots

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        reach = 2 * count + 64
        while True:
            self._reserve(self._low + reach)
            free = np.flatnonzero(self.check[self._low:self._low + reach] < 0)
            if len(free) >= count:
                return free[:count] + self._low
            reach *= 2

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give each parent a base at which the slots of all its children are free."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(first, append=len(parents))
        for i in np.flatnonzero(count > 1)[np.argsort(-count[count > 1], kind="stable")]:
            children = turns[first[i]:first[i] + count[i]]
            offsets = children - children[0]
            tries = self._free(max(1, min(256, (1 << 16) // len(children))))
            self._reserve(max(int(tries[-1]), self._top) + int(offsets[-1]) + 1)
            fits = (self.check[tries[:, None] + offsets] < 0).all(axis=1)
            slots = (tries[fits.argmax()] if fits.any() else self._top) + offsets
            self._take(parents[first[i]], slots, children[0])
        single = first[count == 1]
        if len(single):
            slots = self._free(len(single))
            self._take(parents[single], slots, turns[single])
            self._low = int(slots[-1]) + 1

    def _take(self, parent: np.ndarray, slots: np.ndarray, turn: np.ndarray) -> None:
        self.check[slots] = parent
        self.base[parent] = slots[0] - turn if np.ndim(parent) == 0 else slots - turn
        self._top = max(self._top, int(slots[-1]) + 1)
