"""Greedy pair merging over a linked list, driven by a heap of candidate pairs."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_pairs(symbols: list, find: Callable) -> int:
    """Merge neighbours in place, lowest rank first and leftmost among equals.

    ``find(left, right)`` returns ``(rank, merged symbol)``, or None if the two never
    merge.  Symbols swallowed by a merge become None.  Returns the number of merges,
    so ``len(symbols)`` minus that is the number of tokens left.  Every merge adds at
    most two candidates, which keeps n symbols at O(n log n).
    """
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = []
    for i in range(end - 1):
        if found := find(symbols[i], symbols[i + 1]):
            heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
    heapify(heap)
    merges = 0
    while heap:
        _, i, left, right, merged = heappop(heap)
        j = after[i]
        if j >= end or symbols[i] != left or symbols[j] != right:
            continue  # one of the two was merged with another neighbour meanwhile
        symbols[i], symbols[j] = merged, None
        merges += 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if found := find(merged, symbols[k]):
                heappush(heap, (found[0], i, merged, symbols[k], found[1]))
        if (h := before[i]) >= 0 and (found := find(symbols[h], merged)):
            heappush(heap, (found[0], h, symbols[h], merged, found[1]))
    return merges
