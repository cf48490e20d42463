"""Iterative algorithms over the friend graph G.

A round joins the edges with the state of their ends and reduces the result by
vertex.  Once the state is too large to broadcast, each round shuffles the edges
once.  Rounds go on until nothing changes any more.  Each round's state is written
to the shared work folder, which keeps the plan short and lets a lost executor's
part be read again; earlier rounds' files are deleted.

Per-vertex reductions are plain aggregates (min, sum, max of a struct), which
Spark combines map-side, so a hub vertex never gathers its neighbourhood in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kith.operators.graph import both_directions, edge_common_counts, triangles, vertex_degrees
from kith.session import Rounds, cut_lineage


def directed_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(src, dst)``, materialised."""
    return cut_lineage(both_directions(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(user_id, component)`` with the component's smallest id as its label.

    Alternates two steps until the edges form stars around the smallest ids:
    each vertex hands its larger neighbours, then its smaller ones and itself, to
    the smallest vertex it knows.  Every component keeps its connections
    throughout, and long chains collapse in a logarithmic number of rounds.  A
    round's minima are combined map-side, so a hub's neighbours never have to
    meet in one task.  Ids may be of any type that has an order.
    """
    rounds = Rounds(edges.sparkSession, "components")
    links = rounds.keep(
        edges.select(F.greatest("user1", "user2").alias("user_id"), F.least("user1", "user2").alias("root"))
        .where("user_id != root")
        .distinct()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("user_id"), F.col("user_id").alias("root")))
        lowest = both.groupBy("user_id").agg(F.least(F.min("root"), F.col("user_id")).alias("low"))
        larger = both.where("root > user_id").join(lowest, "user_id")
        links = rounds.keep(
            larger.select(F.col("root").alias("user_id"), F.col("low").alias("root")).distinct()
        )
        lowest = links.groupBy("user_id").agg(F.min("root").alias("low"))
        smaller = links.join(lowest, "user_id")
        links = rounds.keep(
            smaller.select(F.col("root").alias("user_id"), F.col("low").alias("root"))
            .where("user_id != root")
            .unionByName(lowest.select("user_id", F.col("low").alias("root")))
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id", "root"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("root").alias("user_id"), "root").distinct()
    return links.unionByName(roots).select("user_id", F.col("root").alias("component"))


def friend_circles(edges: DataFrame) -> DataFrame:
    """``(user_id, friend_id, circle, circle_size)``: each user's friends, sorted into circles.

    A user's circles are the components of the graph between their friends, the
    user left out, named by their smallest id.  Two friends of u are friends of each
    other exactly when the three form a triangle, so all users' circles are the
    components of one graph whose vertices are (user, friend) pairs.
    """
    corners = triangles(edges)
    around = [
        corners.select(F.struct(F.col(u).alias("user_id"), F.col(v).alias("friend_id")).alias("user1"),
                       F.struct(F.col(u).alias("user_id"), F.col(w).alias("friend_id")).alias("user2"))
        for u, v, w in (("a", "b", "c"), ("b", "a", "c"), ("c", "a", "b"))
    ]
    linked = connected_components(around[0].unionByName(around[1]).unionByName(around[2])).select(
        "user_id.*", F.col("component.friend_id").alias("circle")
    )
    friends = both_directions(edges).select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
    named = friends.join(linked, ["user_id", "friend_id"], "left").withColumn("circle", F.coalesce("circle", "friend_id"))
    sizes = named.groupBy("user_id", "circle").agg(F.count(F.lit(1)).alias("circle_size"))
    return named.join(sizes, ["user_id", "circle"]).select("user_id", "friend_id", "circle", "circle_size")


def bfs_hops(edges: DataFrame, source: int) -> DataFrame:
    """``(user_id, hops)``: shortest-path length from ``source`` to each reachable vertex."""
    directed, rounds, fronts = directed_edges(edges), Rounds(edges.sparkSession, "hops"), Rounds(edges.sparkSession, "front")
    start = directed.where(F.col("src") == F.lit(source)).select(F.col("src").alias("user_id")).limit(1)
    visited = rounds.keep(start.withColumn("hops", F.lit(0)))
    frontier, depth = visited, 0
    while not frontier.isEmpty():
        depth += 1
        reached = (
            directed.join(frontier.select(F.col("user_id").alias("src")), "src")
            .select(F.col("dst").alias("user_id"))
            .distinct()
            .join(visited, "user_id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = fronts.keep(reached)
        visited = rounds.keep(visited.unionByName(frontier))
    return visited


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, check_every: int = 5
) -> DataFrame:
    """``(user_id, rank)``: stationary PageRank of G, ranks summing to 1.

    Every vertex of G has an edge, so there are no dangling vertices.  Power
    iteration stops when the largest change of a rank, relative to the rank,
    falls below ``tolerance`` (checked every ``check_every`` rounds).
    """
    directed = directed_edges(edges)
    deg = directed.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    n = deg.count()
    out = cut_lineage(directed.join(deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    ranks = cut_lineage(deg.select(F.col("src").alias("user_id"), F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    rounds, delta = Rounds(edges.sparkSession, "ranks"), 1.0
    while delta >= tolerance:
        for _ in range(check_every):
            before = ranks
            ranks = rounds.keep(
                out.join(before.withColumnRenamed("user_id", "src"), "src")
                .groupBy(F.col("dst").alias("user_id"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("w"))).alias("rank"))
            )
        change = F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
        delta = ranks.join(before.withColumnRenamed("rank", "old"), "user_id").agg(change).first()[0] or 0.0
    return ranks


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(user_id, core)``: the k-core number of every vertex.

    Each vertex starts at its degree and repeatedly lowers its estimate to the
    h-index of its neighbours' estimates (capped by its own); the fixed point
    is the core number.  Neighbour values are first counted per
    (vertex, value) -- an aggregate combined map-side -- so a vertex sees the
    distinct values around it, not each neighbour.
    """
    directed, rounds = directed_edges(edges), Rounds(edges.sparkSession, "cores")
    est = rounds.keep(vertex_degrees(edges).select("user_id", F.col("degree").cast("int").alias("core"), F.lit(True).alias("changed")))
    by_value = Window.partitionBy("user_id").orderBy(F.col("value").desc())
    while not est.where("changed").isEmpty():
        around = (
            directed.join(est.select(F.col("user_id").alias("src"), F.col("core").alias("value")), "src")
            .groupBy(F.col("dst").alias("user_id"), "value")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        reached = around.withColumn("at_least", F.sum("c").over(by_value))
        h = reached.groupBy("user_id").agg(F.max(F.least("value", "at_least")).cast("int").alias("h"))
        est = rounds.keep(
            est.join(h, "user_id").select("user_id", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("changed"))
        )
    return est.select("user_id", "core")


# Rounds after which label propagation gives up; groups settle within some tens.
MOST_LABEL_ROUNDS = 500


def label_propagation(edges: DataFrame) -> DataFrame:
    """``(user_id, community)`` by label propagation until no vertex wants to move.

    A vertex adopts the label with the most weight among its neighbours.  A
    neighbour weighs as much as the two share friends, relative to all friends they
    have, so a hub that knows everyone has next to no say.  A vertex keeps its label
    unless another has more weight, and ties between others go by a hash of the
    label.  In each round a random half of the vertices moves, as neighbours that
    move at once could swap labels for ever.
    """
    degrees = vertex_degrees(edges)
    ends = [degrees.select(F.col("user_id").alias(f"user{i}"), F.col("degree").alias(f"d{i}")) for i in (1, 2)]
    alike = (F.col("common") + 1) / (F.col("d1") + F.col("d2") - F.col("common"))
    # Whole-number weights make sums, and with them ties, independent of their order.
    weighted = edge_common_counts(edges).join(ends[0], "user1").join(ends[1], "user2").select(
        "user1", "user2", F.ceil(alike * 1_000_000).alias("weight")
    )
    links = cut_lineage(
        weighted.select(F.col("user1").alias("src"), F.col("user2").alias("dst"), "weight").unionByName(
            weighted.select(F.col("user2").alias("src"), F.col("user1").alias("dst"), "weight")
        )
    )
    rounds = Rounds(edges.sparkSession, "labels")
    labels = rounds.keep(
        links.select(F.col("src").alias("user_id")).distinct().select("user_id", F.col("user_id").alias("label"), F.lit(True).alias("restless"))
    )
    for round_no in range(MOST_LABEL_ROUNDS):
        if labels.where("restless").isEmpty():
            return labels.select("user_id", F.col("label").alias("community"))
        votes = (
            links.join(labels.select(F.col("user_id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("user_id"), "label")
            .agg(F.sum("weight").alias("weight"))
        )
        own = labels.select("user_id", F.col("label").alias("own"))
        best = votes.join(own, "user_id").groupBy("user_id", "own").agg(
            F.max(F.struct("weight", F.xxhash64("label").alias("tie"), "label")).alias("top"),
            F.coalesce(F.max(F.when(F.col("label") == F.col("own"), F.col("weight"))), F.lit(0)).alias("kept"),
        )
        restless = F.col("top.weight") > F.col("kept")
        moves = restless & (F.pmod(F.xxhash64("user_id", F.lit(round_no)), F.lit(2)) == 0)
        labels = rounds.keep(
            best.select("user_id", F.when(moves, F.col("top.label")).otherwise(F.col("own")).alias("label"), restless.alias("restless"))
        )
    raise RuntimeError(f"communities did not settle within {MOST_LABEL_ROUNDS} rounds")
