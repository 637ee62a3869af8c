"""A set of equally long sequences as a double-array trie, searched at many places at once.

A state is a slot of two arrays. Its child for a symbol lies ``base[state] + symbol``
slots from the start, if ``parent`` names the state there. One step is
a few array lookups, so numpy takes it for all positions of many texts together.
"""

from __future__ import annotations

import numpy as np


#: Places that a node with several children tries before it gets fresh slots.
TRIES = 256


class DoubleArrayTrie:
    """``paths`` holds a sequence of integers in each row; ``row[state]`` is the row that ends in a state."""

    def __init__(self, paths: np.ndarray):
        self.symbols, codes = np.unique(paths, return_inverse=True)
        codes = codes.reshape(paths.shape)
        width = len(self.symbols)
        node, nodes, edges = np.zeros(len(paths), np.int64), 1, []
        for level in range(paths.shape[1]):
            links, at = np.unique(node * width + codes[:, level], return_inverse=True)
            edges.append(np.column_stack([links // width, links % width, nodes + np.arange(len(links))]))
            node, nodes = nodes + at, nodes + len(links)
        self._place(np.concatenate(edges), nodes, width)
        self.row = np.full(len(self.parent), -1)
        self.row[self.slot_of[node]] = np.arange(len(paths))
        del self.slot_of

    def _place(self, edges: np.ndarray, nodes: int, width: int) -> None:
        """Give each node a base so that no two children share a slot: nodes with many children first, in gaps if they fit."""
        edges = edges[np.argsort(edges[:, 0], kind="stable")]
        owners, first, count = np.unique(edges[:, 0], return_index=True, return_counts=True)
        used = np.zeros(2 * width + len(edges) + 2, bool)
        used[0] = True  # the root
        base, slot_of, end = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), 1
        random = np.random.default_rng(0)
        for k in np.argsort(-count, kind="stable")[:(count > 1).sum()]:
            mine = edges[first[k]:first[k] + count[k]]
            at = random.integers(0, end, TRIES)
            fits = ~used[at[:, None] + mine[:, 1]].any(1) if count[k] < width / 8 else np.zeros(1, bool)
            base[owners[k]] = at[fits.argmax()] if fits.any() else end
            slot_of[mine[:, 2]] = base[owners[k]] + mine[:, 1]
            used[slot_of[mine[:, 2]]] = True
            end = max(end, int(slot_of[mine[-1, 2]]) + 1)
            if end + width > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
        free = np.flatnonzero(~used)
        single = edges[first[count == 1]]
        more = np.arange(len(used), len(used) + len(single))
        slot_of[single[:, 2]] = np.concatenate([free, more])[:len(single)]  # a single child fits anywhere
        base[single[:, 0]] = slot_of[single[:, 2]] - single[:, 1]
        size = int(slot_of.max()) + 1
        self.base, self.parent, self.slot_of = np.zeros(size, np.int64), np.full(size, -1), slot_of
        self.base[slot_of] = base
        self.parent[slot_of[edges[:, 2]]] = slot_of[edges[:, 0]]

    def codes(self, values: np.ndarray) -> np.ndarray:
        """The symbol of each value, -1 for values that are in no sequence."""
        at = np.minimum(np.searchsorted(self.symbols, values), len(self.symbols) - 1)
        return np.where(self.symbols[at] == values, at, -1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states that follow; -1 where there is none."""
        to = self.base[states] + codes
        inside = (to >= 0) & (to < len(self.parent)) & (codes >= 0) & (states >= 0)
        to = np.where(inside, to, 0)
        return np.where(inside & (self.parent[to] == states), to, -1)
