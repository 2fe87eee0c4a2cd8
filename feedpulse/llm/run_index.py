"""A run-length index of repetitive text: where does a string of some length stand twice?

The index is the Burrows-Wheeler transform of a text, cut into runs of equal letters.
Only at the ends of runs is it stored how far two neighbouring suffixes agree. Between
two such samples the agreement shrinks by one byte with each byte read, so one pass
over the text gives the matching statistics of every place: the longest string that
starts there and also somewhere else.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number each."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(text), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and each one's rank by its first 8, 16, 32, ... bytes.

    Ranks are doubled in length until all differ; suffixes that already stand alone are not sorted again.
    """
    n, words = len(text), _words(text)
    order = np.argsort(words)
    ranked = words[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order], rank[n] = start, -1
    ranks, width = [], 8
    while True:
        ranks.append(rank.astype(np.int32))
        alone = np.append(new[1:], True) & new
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order, ranks
        part = order[tied]
        key = (rank[part] << 32) + rank[np.minimum(part + width, n)] + 1
        by = np.argsort(key)
        part, key = part[by], key[by]
        fresh = np.append(True, key[1:] != key[:-1])
        order[tied], new[tied] = part, fresh
        rank[part] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        width *= 2


def agreement(text: np.ndarray, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, from the ranks of both."""
    n, total = len(text), np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        total += (rank[np.minimum(a + total, n)] == rank[np.minimum(b + total, n)]) * (8 << level)
    padded = np.append(text, np.zeros(8, dtype=np.uint8))
    same = np.ones(len(a), dtype=bool)
    for _ in range(7):
        same &= padded[np.minimum(a + total, n)] == padded[np.minimum(b + total, n)]
        total += same
    return np.minimum(total, n - np.maximum(a, b))


def repeated_until(text: np.ndarray) -> np.ndarray:
    """For every place, the end of the longest string that starts there and also somewhere else in ``text``.

    The last byte of ``text`` must not be zero.
    """
    order, ranks = suffix_order(text)
    before = np.where(order > 0, text[order - 1], 256)
    ends = np.flatnonzero(before[1:] != before[:-1])  # a run's last suffix; the next run starts after it
    a, b = order[ends], order[ends + 1]
    common = agreement(text, ranks, a, b)
    until = np.zeros(len(text), dtype=np.int64)
    until[a] = a + common
    until[b] = np.maximum(until[b], b + common)
    return np.maximum.accumulate(until)
