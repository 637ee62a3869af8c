"""A priority queue that keeps a bounded number of entries in memory."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator


class SpillingQueue:
    """Least entry first. Beyond ``most`` entries, all in memory are written to a sorted run on disk.

    Runs are nameless temporary files of the task, as those of a sort: they go
    with the task, and a repeated task writes its own.
    """

    def __init__(self, most: int):
        self.most, self.heap, self.heads = most, [], []  # heads: the first entry of each run, and the rest

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.most:
            run = tempfile.TemporaryFile()
            for e in sorted(self.heap):
                pickle.dump(e, run)
            run.seek(0)
            self.heap = []
            self._advance(len(self.heads), _entries(run))

    def _advance(self, nr: int, run: Iterator[tuple]) -> None:
        entry = next(run, None)
        if entry is not None:
            heapq.heappush(self.heads, (entry, nr, id(run), run))

    def peek(self) -> tuple | None:
        """The least entry, None if there is none."""
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            return self.heads[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        """Remove the least entry."""
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            entry, nr, _, run = heapq.heappop(self.heads)
            self._advance(nr, run)
            return entry
        return heapq.heappop(self.heap)


def _entries(run) -> Iterator[tuple]:
    with run:
        while True:
            try:
                yield pickle.load(run)
            except EOFError:
                return
