"""The friend graph G and neighbourhood computations on it.

G is undirected with no self-loops: {a, b} is an edge when a lists b or b
lists a in any adjacency row.  Its vertices are the users with at least one
edge.  Edges are kept once, as ``(user1, user2)`` with ``user1 < user2``.

Triangles are listed with the degree-ordered method: every edge points from
its lower-ranked end to its higher-ranked end, ranking by (degree, id).  A
vertex then has at most about sqrt(2m) out-neighbours, so the two-step paths
joined below number O(m^1.5) in total, and a hub (a user with a large share of
all users as friends) never fans its whole neighbourhood out into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed ``(user_id, friend_id)``: who lists whom.

    Repeats inside or across lines collapse; self-listings are kept.
    """
    return (
        adjacency.select("user_id", F.explode("friends").alias("friend_id"))
        .distinct()
    )


def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """Edges of G once each, as ``(user1, user2)`` with ``user1 < user2``."""
    pairs = adjacency.select("user_id", F.explode("friends").alias("friend_id")).where(
        F.col("user_id") != F.col("friend_id")
    )
    return pairs.select(
        F.least("user_id", "friend_id").alias("user1"),
        F.greatest("user_id", "friend_id").alias("user2"),
    ).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Each edge in both directions, as ``(src, dst)``."""
    return edges.select(F.col("user1").alias("src"), F.col("user2").alias("dst")).unionByName(
        edges.select(F.col("user2").alias("src"), F.col("user1").alias("dst"))
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)`` for every vertex of G."""
    return (
        both_directions(edges)
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def vertices(edges: DataFrame) -> DataFrame:
    """``(user_id)`` of every vertex of G."""
    return (
        edges.select(F.col("user1").alias("user_id"))
        .unionByName(edges.select(F.col("user2").alias("user_id")))
        .distinct()
    )


def oriented_edges(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Each edge once as ``(src, dst)`` from lower to higher (degree, id) rank."""
    deg = degrees if degrees is not None else vertex_degrees(edges)
    d1 = deg.select(F.col("user_id").alias("user1"), F.col("degree").alias("d1"))
    d2 = deg.select(F.col("user_id").alias("user2"), F.col("degree").alias("d2"))
    e = edges.join(d1, "user1").join(d2, "user2")
    first_lower = (F.col("d1") < F.col("d2")) | (
        (F.col("d1") == F.col("d2")) & (F.col("user1") < F.col("user2"))
    )
    return e.select(
        F.when(first_lower, F.col("user1")).otherwise(F.col("user2")).alias("src"),
        F.when(first_lower, F.col("user2")).otherwise(F.col("user1")).alias("dst"),
    )


def triangles(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Every triangle of G once, as ``(a, b, c)`` in increasing rank order.

    Paths a->b->c over oriented edges are closed by checking a->c.
    """
    up = oriented_edges(edges, degrees)
    first = up.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = up.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    closing = up.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    return first.join(second, "b").join(closing, ["a", "c"], "left_semi").select("a", "b", "c")


def triangle_edges(tris: DataFrame) -> DataFrame:
    """For each triangle, its three edges with the opposite vertex.

    Columns ``(user1, user2, other)`` with ``user1 < user2``.
    """
    sides = F.explode(
        F.array(
            F.struct(F.col("a").alias("x"), F.col("b").alias("y"), F.col("c").alias("o")),
            F.struct(F.col("b").alias("x"), F.col("c").alias("y"), F.col("a").alias("o")),
            F.struct(F.col("a").alias("x"), F.col("c").alias("y"), F.col("b").alias("o")),
        )
    ).alias("s")
    return tris.select(sides).select(
        F.least("s.x", "s.y").alias("user1"),
        F.greatest("s.x", "s.y").alias("user2"),
        F.col("s.o").alias("other"),
    )


def edge_common_counts(edges: DataFrame, tris: DataFrame | None = None) -> DataFrame:
    """``(user1, user2, common)`` for every edge of G, zero included.

    ``common`` is the number of vertices adjacent to both ends, which is the
    number of triangles on the edge.
    """
    t = tris if tris is not None else triangles(edges)
    counts = triangle_edges(t).groupBy("user1", "user2").agg(F.count(F.lit(1)).alias("common"))
    return edges.join(counts, ["user1", "user2"], "left").select(
        "user1", "user2", F.coalesce(F.col("common"), F.lit(0)).cast("bigint").alias("common")
    )


def vertex_triangle_counts(edges: DataFrame, tris: DataFrame | None = None) -> DataFrame:
    """``(user_id, triangles)`` for every vertex of G, zero included."""
    t = tris if tris is not None else triangles(edges)
    per = (
        t.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return vertices(edges).join(per, "user_id", "left").select(
        "user_id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
