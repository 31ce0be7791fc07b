"""Multiway number partitioning by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq


def balanced_parts(sizes: list[int], ways: int) -> list[list[int]]:
    """Deal the items over ``ways`` parts of nearly equal total size.

    Returns the item numbers of each part that isn't empty.  Every item starts
    as a partial partition of its own.  The two partial partitions with the
    largest imbalance are merged so that the heaviest parts of one meet the
    lightest of the other, until one partition is left.
    """
    if not sizes:
        return []
    # A partition is its parts as (total, items), heaviest first; empty parts are left out.
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        alone = ways - len(two)
        merged = one[:alone] + two[:ways - len(one)]
        merged += [(a + b, (x, y)) for (a, x), (b, y) in zip(one[alone:], reversed(two[ways - len(one):]))] if alone < len(one) else []
        merged.sort(key=lambda part: -part[0])
        lightest = merged[-1][0] if len(merged) == ways else 0
        heapq.heappush(heap, (lightest - merged[0][0], turn, merged))
        turn += 1
    return [_flat(items) for _, items in heap[0][2]]


def _flat(items: tuple) -> list[int]:
    found, open_ = [], [items]
    while open_:
        for x in open_.pop():
            if isinstance(x, tuple):
                open_.append(x)
            else:
                found.append(x)
    return sorted(found)
