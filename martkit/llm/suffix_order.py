"""Suffix arrays in linear grouping steps, without recursion.

First, suffixes are grouped by their Lyndon prefix, the longest one that is
smaller than all its own suffixes.  Groups are taken from the greatest down; every
member points at the nearest earlier suffix in a smaller group, and suffixes that
are pointed at leave their group for a new one just above it.  Then one pass
from the smallest suffix up puts the members of every group in order.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix of a sequence of numbers, smallest suffix first; a prefix comes before what it begins."""
    previous, group = _lyndon_groups(symbols)
    order, free = [0] * len(group), list(range(len(group)))
    order[0] = len(symbols)
    for rank in range(len(group)):
        # All suffixes whose Lyndon prefix ends where this one starts come next in their groups.
        start = order[rank]
        at, stop = start - 1, previous[start]
        while at != stop:
            place = free[group[at]]
            free[group[at]] = place + 1
            order[place] = at
            at = previous[at]
    return np.array(order[1:], dtype=np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Previous smaller suffix (-1: none) and group of every suffix, the empty one included; a group is named by its first rank."""
    keys = np.append(symbols, symbols.min(initial=0) - 1)
    by_key = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[by_key], prepend=keys[by_key[0]] - 1))
    sizes = np.diff(first, append=len(keys))
    groups, places, counts = (np.zeros(len(keys), np.int64) for _ in range(3))
    groups[by_key], places[by_key], counts[first] = np.repeat(first, sizes), np.arange(len(keys)), sizes
    ranked, group, place, size = by_key.tolist(), groups.tolist(), places.tolist(), counts.tolist()
    previous = [-1] * len(keys)

    def split(old: int, leaving: list[int]) -> None:
        if len(leaving) == size[old]:
            return
        new = old + size[old]
        for suffix in leaving:
            new -= 1
            other, hole = ranked[new], place[suffix]
            ranked[hole], place[other] = other, hole
            ranked[new], place[suffix] = suffix, new
        size[old] -= len(leaving)
        size[new] = len(leaving)
        for suffix in leaving:
            group[suffix] = new

    end = len(keys)
    while end:
        current = group[ranked[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(ranked[current:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= current:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        # Those followed by more members of this group are greater, so they leave first.
        leaving: dict[tuple[int, int], list[int]] = {}
        for suffix, times in pointed.items():
            leaving.setdefault((-times, group[suffix]), []).append(suffix)
        for (_, old), suffixes in sorted(leaving.items()) if len(leaving) > 1 else leaving.items():
            split(old, suffixes)
        end = current
    return previous, group
