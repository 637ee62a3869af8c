"""Linear-chain conditional random fields in numpy: scores of transitions
between labels on top of a score for each label at each place."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def marginals(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray,
              weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sequences padded to one length: the probability of each label at each
    place, the expected number of each transition, and each sequence's log partition sum.

    ``scores`` is sequences x places x labels; ``moves`` from label x to label.
    ``weights`` tells how much a transition of each sequence counts (1 if not given).
    """
    n, length, _ = scores.shape
    order = np.argsort(-sizes, kind="stable")  # the longest first, so that the others can stop early
    sizes = sizes[order]
    weights = np.ones(n) if weights is None else weights[order]
    scores = np.ascontiguousarray(scores[order].transpose(1, 2, 0))  # sequences last: numpy adds along them fast
    running = np.searchsorted(-sizes, -np.arange(1, length + 1), side="right")  # longer or equal
    forward, backward, moves = np.zeros_like(scores), np.zeros_like(scores), moves[:, :, None]
    forward[0] = scores[0]
    for t in range(1, length):
        k = running[t]
        forward[t, :, :k] = scores[t, :, :k] + _log_sum(forward[t - 1, :, None, :k] + moves, 0)
    for t in range(length - 2, -1, -1):
        k = running[t + 1]
        backward[t, :, :k] = _log_sum(moves + (scores[t + 1, :, :k] + backward[t + 1, :, :k])[None], 1)
    total = _log_sum(forward[np.maximum(sizes - 1, 0), :, np.arange(n)], 1)
    on = np.arange(length)[:, None] < sizes
    single = np.exp(np.where(on[:, None], forward + backward - total, -np.inf))
    expected = np.zeros(moves.shape[:2])
    for t in range(1, length):
        k = running[t]
        pair = forward[t - 1, :, None, :k] + moves + (scores[t, :, :k] + backward[t, :, :k])[None] - total[:k]
        expected += np.exp(pair) @ weights[:k]
    back = np.argsort(order)
    return single.transpose(2, 0, 1)[back], expected, total[back]


def best_path(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Viterbi labels of many sequences that lie one after another.

    ``scores`` is places x labels, ``starts`` the first place of each (non-empty) sequence.
    Sequences advance together, the longest first, so that short ones cost no padding.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    back = np.zeros(scores.shape, np.int8)
    best = scores[starts].copy() if len(starts) else np.zeros((0, scores.shape[1]))
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")  # longer or equal
    for t in range(1, len(running)):
        k = running[t]
        through = best[:k, :, None] + moves
        back[starts[:k] + t] = through.argmax(1)
        best[:k] = through.max(1) + scores[starts[:k] + t]
    path = np.zeros(len(scores), np.int64)
    label = best.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        k = running[t]
        path[starts[:k] + t] = label[:k]
        label[:k] = back[starts[:k] + t, label[:k]]
    return path
