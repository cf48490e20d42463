import random
from collections import deque

from pyspark.sql import functions as F

from kith.operators import graph, iterative
from tests.models import edges as model_edges
from tests.models import graph as model_graph


def _random_graph(rng, n, m, hub=None):
    pairs = set()
    while len(pairs) < m:
        a, b = rng.randrange(n), rng.randrange(n)
        if a != b:
            pairs.add((min(a, b), max(a, b)))
    if hub is not None:
        for v in range(n):
            if v != hub and rng.random() < 0.5:
                pairs.add((min(hub, v), max(hub, v)))
    return sorted(pairs)


def _edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "user1 bigint, user2 bigint")


def test_triangles_and_common_counts(spark):
    rng = random.Random(3)
    pairs = _random_graph(rng, 30, 70, hub=5)
    adj = model_graph([(a, [b]) for a, b in pairs])
    e = _edges_df(spark, pairs)
    tris = graph.triangles(e)
    expected_common = {(a, b): len(adj[a] & adj[b]) for a, b in model_edges(adj)}
    got_common = {(r.user1, r.user2): r.common for r in graph.edge_common_counts(e, tris).collect()}
    assert got_common == expected_common
    expected_t = {v: sum(1 for x in adj[v] for y in adj[v] if x < y and y in adj[x]) for v in adj}
    got_t = {r.user_id: r.triangles for r in graph.vertex_triangle_counts(e, tris).collect()}
    assert got_t == expected_t
    assert tris.count() * 3 == sum(expected_t.values())


def test_components_bfs_and_cores(spark):
    rng = random.Random(11)
    pairs = _random_graph(rng, 40, 30) + [(100, 101), (101, 102), (102, 103), (103, 104)]
    adj = model_graph([(a, [b]) for a, b in pairs])
    e = _edges_df(spark, pairs)

    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for w in adj[todo.popleft()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for v in seen:
            comp[v] = min(seen)
    got = {r.user_id: r.component for r in iterative.connected_components(e).collect()}
    assert got == comp

    source = min(adj)
    dist, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    assert {r.user_id: r.hops for r in iterative.bfs_hops(e, source).collect()} == dist

    core, remaining = {}, {v: set(n) for v, n in adj.items()}
    k = 0
    while remaining:
        k = max(k, min(len(n) for n in remaining.values()))
        low = [v for v, n in remaining.items() if len(n) <= k]
        for v in low:
            core[v] = k
            for w in remaining.pop(v):
                if w in remaining:
                    remaining[w].discard(v)
    assert {r.user_id: r.core for r in iterative.core_numbers(e).collect()} == core


def test_pagerank_fixed_point(spark):
    rng = random.Random(5)
    pairs = _random_graph(rng, 25, 60, hub=0)
    adj = model_graph([(a, [b]) for a, b in pairs])
    nodes = sorted(adj)
    rank = {v: 1 / len(nodes) for v in nodes}
    for _ in range(300):
        rank = {v: 0.15 / len(nodes) + 0.85 * sum(rank[u] / len(adj[u]) for u in adj[v]) for v in nodes}
    got = {r.user_id: r.rank for r in iterative.pagerank(_edges_df(spark, pairs)).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-6 * rank[v]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_label_propagation_finds_planted_groups_around_a_hub(spark):
    groups = [range(100 * g, 100 * g + 8) for g in range(1, 7)]
    pairs = [(a, b) for g in groups for a in g for b in g if a < b and (a + b) % 5]
    pairs += [(1, a) for g in groups for a in g]  # 1 is a friend of everyone
    pairs += [(groups[i][0], groups[i + 1][3]) for i in range(5)]
    got = {r.user_id: r.community for r in iterative.label_propagation(_edges_df(spark, pairs)).collect()}
    found = [{got[a] for a in g} for g in groups]
    assert all(len(labels) == 1 for labels in found)
    assert len(set.union(*found)) == len(groups)


def test_components_of_a_long_chain_and_a_large_hub(spark):
    pairs = [(i, i + 1) for i in range(10, 700)] + [(1000, i) for i in range(1001, 4000)]
    got = {r.user_id: r.component for r in iterative.connected_components(_edges_df(spark, pairs)).collect()}
    assert got == {i: 10 for i in range(10, 701)} | {i: 1000 for i in range(1000, 4000)}


def _circles(edges):
    """Each user's friends grouped by who is connected without that user, in plain Python."""
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    rows = set()
    for user, friends in around.items():
        left = set(friends)
        while left:
            circle, waiting = set(), [min(left)]
            while waiting:
                at = waiting.pop()
                if at in left:
                    left.remove(at)
                    circle.add(at)
                    waiting.extend(around[at] & left)
            rows |= {(user, f, min(circle), len(circle)) for f in circle}
    return rows


def test_friend_circles(spark):
    rng = random.Random(5)
    hub = {(0, i) for i in range(1, 40)}
    edges = hub | {tuple(sorted(rng.sample(range(1, 40), 2))) for _ in range(60)}
    table = spark.createDataFrame(sorted(edges), "user1 bigint, user2 bigint")
    found = iterative.friend_circles(table).select("user_id", "friend_id", "circle", "circle_size")
    assert {tuple(r) for r in found.collect()} == _circles(edges)
    assert iterative.friend_circles(table.limit(0)).count() == 0
