"""Pairs of similar sets within one block, found by walking two trees of set signatures together.

A leaf holds a bitmap of one set's hashes; a node above holds the OR of its children's bitmaps and
the range of their sizes. Two nodes are left out, with everything under them, as soon as no set under
the one can overlap enough with any set under the other. Runs inside tasks, on blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 4096


class SignatureTree:
    """Tree over sorted hash arrays; `order` tells which set each leaf holds."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i]))))
        bitmaps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for leaf, i in enumerate(self.order):
            marks = np.zeros(bits, dtype=bool)
            marks[sets[i] & np.uint64(bits - 1)] = True
            bitmaps[leaf] = np.packbits(marks).view(np.uint64)
        sizes = np.array([len(sets[i]) for i in self.order])
        #: How many hashes at most share another one's bit, so that a common bit can stand for them too.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(bitmaps) > 1:
            groups = np.arange(0, len(bitmaps), FANOUT)
            _, low, high, hidden = self.levels[-1]
            bitmaps = np.bitwise_or.reduceat(bitmaps, groups, axis=0)
            self.levels.append((bitmaps, np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups),
                                np.maximum.reduceat(hidden, groups)))


def bitmap_bits(largest: int) -> int:
    """Bits of a bitmap: some sixteen for each hash of the largest set, from 256 to 32768."""
    return 1 << min(15, max(8, (16 * largest - 1).bit_length()))


def possible_pairs(one: SignatureTree, other: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of set pairs that may have a Jaccard similarity of `percent` or more, in slices.

    With the same tree twice, each pair comes once.
    """
    same = one is other
    height = max(len(one.levels), len(other.levels)) - 1
    level = lambda tree, at: tree.levels[min(at, len(tree.levels) - 1)]
    stack = [(height, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while stack:
        at, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack += [(at, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        (bits_a, low_a, high_a, hidden_a), (bits_b, low_b, high_b, hidden_b) = level(one, at), level(other, at)
        near = (high_a[a] * 100 >= percent * low_b[b]) & (high_b[b] * 100 >= percent * low_a[a])
        a, b = a[near], b[near]
        overlap = np.bitwise_count(bits_a[a] & bits_b[b]).sum(axis=1) + np.minimum(hidden_a[a], hidden_b[b])
        enough = overlap * (100 + percent) >= percent * (low_a[a] + low_b[b])
        a, b = a[enough], b[enough]
        if not at:
            if same:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield one.order[a], other.order[b]
            continue
        a, b = _children(one, at, a, b)
        b, a = _children(other, at, b, a)
        if same:
            a, b = a[a <= b], b[a <= b]
        stack.append((at - 1, a, b))


def _children(tree: SignatureTree, at: int, nodes: np.ndarray, others: np.ndarray):
    """Replace nodes of level `at` by their children; a tree that is lower than `at` stays at its root."""
    if at >= len(tree.levels):
        return nodes, others
    below = len(tree.levels[at - 1][0])
    children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    keep = children < below
    return children[keep], np.repeat(others, FANOUT)[keep]


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted arrays of distinct hashes."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    common = int((other[np.minimum(at, len(other) - 1)] == one).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)
