"""Steady segment numbers over refits: the best one-to-one matching of new to old segments."""

from __future__ import annotations


def best_matching(common: list[list[int]]) -> list[int]:
    """The number that each new segment takes over, so that most customers keep theirs.

    ``common[new][old]`` counts the customers in both; there are as many new as old
    segments.  Goes through the new segments one by one and keeps the best total for
    every set of numbers given away, so 2^k sets are looked at, not k! orders.
    """
    best = {0: (0, [])}
    for row in common:
        following: dict[int, tuple[int, list[int]]] = {}
        for taken, (total, numbers) in best.items():
            for old, customers in enumerate(row):
                if not taken >> old & 1:
                    state = taken | 1 << old
                    if state not in following or following[state][0] < total + customers:
                        following[state] = (total + customers, [*numbers, old])
        best = following
    return next(iter(best.values()))[1]
