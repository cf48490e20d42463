"""Plain-Python models of the list-based and graph semantics, for checking
the Spark operators on small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce


def filed_lists(rows):
    filed = defaultdict(set)
    for owner, friends in rows:
        for f in friends:
            filed[(min(owner, f), max(owner, f))].add(tuple(friends))
    return filed


def _inter(lists):
    return sum(reduce(lambda a, b: a & b, (Counter(x) for x in lists)).values())


def mutual_all(rows):
    return {(p[0], p[1], _inter(s)) for p, s in filed_lists(rows).items()}


def mutual_paired(rows):
    out = set()
    for p, s in filed_lists(rows).items():
        s = list(s)
        for i in range(len(s)):
            for j in range(len(s)):
                if i != j:
                    out.add((p[0], p[1], _inter([s[i], s[j]])))
    return out


def graph(rows):
    adj = defaultdict(set)
    for owner, friends in rows:
        for f in friends:
            if f != owner:
                adj[owner].add(f)
                adj[f].add(owner)
    return adj


def edges(adj):
    return {(a, b) for a in adj for b in adj[a] if a < b}
