"""A hierarchical index over 64-bit fingerprints in Gray-code order.

Neighbours in Gray order differ in few bits, so a run of them shares many. The
index sorts fingerprints by Gray rank and groups runs of ``FANOUT`` entries
into nodes, level by level. A node keeps the bits that all its fingerprints
share; a child keeps only what it shares beyond its parent. A search walks
from the top with the differences counted so far, and drops a whole node as
soon as they exceed the allowed distance. Nothing within the distance is
missed.

Everything is numpy on arrays, many queries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
#: Pairs of a query and a node held at once, which bounds the memory of a search.
FRONTIER = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level(NamedTuple):
    """Nodes of one level: the bits each adds to its parent's, as a mask and their values."""

    mask: np.ndarray
    bits: np.ndarray


class GrayIndex:
    def __init__(self, codes: np.ndarray):
        """``codes``: unsigned 64-bit fingerprints, in any order."""
        self.order = np.argsort(gray_rank(codes), kind="stable")
        low = high = codes[self.order]
        shared = [(np.full(len(low), ~np.uint64(0)), low)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            shared.append((~(low ^ high), low))
        self.levels = []
        for k, (mask, bits) in enumerate(shared):
            if k + 1 < len(shared):
                mask = mask & ~np.repeat(shared[k + 1][0], FANOUT)[: len(mask)]
            self.levels.append(Level(mask, bits & mask))
        self.levels.reverse()

    def search(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(query positions, code positions)`` of all pairs at most ``distance`` bits apart, in blocks."""
        top = len(self.levels[0].mask)
        if not top or not len(queries):
            return
        step = max(1, FRONTIER // top)
        for start in range(0, len(queries), step):
            query = np.repeat(np.arange(start, min(start + step, len(queries))), top)
            node = np.tile(np.arange(top), len(query) // top)
            yield from self._descend(queries, distance, 0, query, node, np.zeros(len(query), np.uint8))

    def _descend(self, queries, distance, depth, query, node, differences):
        level = self.levels[depth]
        differences = differences + np.bitwise_count((queries[query] ^ level.bits[node]) & level.mask[node])
        near = differences <= distance
        query, node, differences = query[near], node[near], differences[near]
        if depth + 1 == len(self.levels):
            yield query, self.order[node]
            return
        below = len(self.levels[depth + 1].mask)
        for start in range(0, len(query), FRONTIER // FANOUT):
            part = slice(start, start + FRONTIER // FANOUT)
            child = (node[part, None] * FANOUT + np.arange(FANOUT)).ravel()
            there = child < below
            yield from self._descend(
                queries,
                distance,
                depth + 1,
                np.repeat(query[part], FANOUT)[there],
                child[there],
                np.repeat(differences[part], FANOUT)[there],
            )


def linked_groups(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the smallest item that it is linked with, directly or through others."""
    root = np.arange(n)
    for a, b in pairs:
        a, b = root[a], root[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (higher := root[root] != root).any():
                root[higher] = root[root[higher]]
            a, b = root[a], root[b]
    return root
