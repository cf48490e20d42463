"""List intersection, repeats included, against plain counters."""

import random
from collections import Counter, defaultdict

from kith.functions.lists import common_count, multiset_intersect
from kith.operators.mutual import differing_lists


def random_lists(n, seed):
    pick = random.Random(seed)
    return [[pick.randrange(5) for _ in range(pick.randrange(1, 7))] for _ in range(n)]


def test_intersection_keeps_repeats_in_the_order_of_the_first_list(spark):
    rows = list(zip(random_lists(80, 1), random_lists(80, 2))) + [([], [1]), ([1, 1], [])]
    table = spark.createDataFrame(rows, "a array<long>, b array<long>")
    for row in table.select("a", "b", multiset_intersect("a", "b").alias("both"), common_count("a", "b").alias("n")).collect():
        left, expected = Counter(row.b), []
        for value in row.a:
            if left[value]:
                left[value] -= 1
                expected.append(value)
        assert (row.both, row.n) == (expected, len(expected))


def test_differing_lists_show_what_they_agree_on(spark):
    rows = [(i % 30, friends) for i, friends in enumerate(random_lists(80, 3))]
    rows += rows[:10] + [(100, [1, 2]), (100, [2, 1]), (101, [7]), (101, [7])]
    lists = defaultdict(set)
    for user, friends in rows:
        lists[user].add(tuple(friends))
    expected = {}
    for user, own in lists.items():
        if len(own) > 1:
            counts = [Counter(friends) for friends in own]
            least = {v: min(c[v] for c in counts) for c in counts for v in c}
            agreed = sorted(Counter(least).elements())
            expected[user] = (len(own), agreed, sorted(v for v in least if max(c[v] for c in counts) > least[v]))
    found = differing_lists(spark.createDataFrame(rows, "user_id long, friends array<long>")).collect()
    assert {row.user_id: (row.lists, row.agreed, row.disputed) for row in found} == expected and expected[100] == (2, [1, 2], [])
