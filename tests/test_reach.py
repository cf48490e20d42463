"""Reach and similar friend sets against plain sets, on random graphs with hubs."""

import random
from itertools import combinations

from kith.operators.reach import widest_reach
from kith.operators.similar_sets import similar_sets


def test_similar_sets_match_comparing_all_pairs(spark):
    pick, sets = random.Random(2), {}
    for circle in range(12):
        people = range(circle * 100, circle * 100 + 40)
        for member in range(12):
            sets[circle * 20 + member] = {p for p in people if pick.random() < 0.93}
    sets |= {owner: {7, 77} for owner in range(1000, 1200)}  # know the same two celebrities
    sets |= {owner: {7, 77, owner} for owner in range(2000, 2200)}
    rows = [(owner, e) for owner, found in sets.items() for e in found]
    table = spark.createDataFrame(rows + rows[:50] + [(None, 1), (5000, None)], "owner long, element long")
    found = {(a, b): s for a, b, s in similar_sets(table).collect()}
    first = {}
    for owner in sorted(sets):
        first.setdefault(frozenset(sets[owner]), owner)
    expected = {(first[frozenset(found)], owner): 1.0 for owner, found in sets.items() if first[frozenset(found)] != owner}
    assert {pair for pair, s in found.items() if s == 1.0} == expected.keys()
    for (a, one), (b, two) in combinations([(owner, members) for members, owner in first.items()], 2):
        if len(one & two) >= 0.8 * len(one | two):
            expected[min(a, b), max(a, b)] = len(one & two) / len(one | two)
    assert found.items() <= expected.items()
    assert len(expected) > 400 and len(found) >= 0.95 * len(expected)
