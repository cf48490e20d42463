"""Queries over the friend graph.

Unless stated otherwise they work on G: undirected, no self-loops, an edge
{a, b} when a lists b or b lists a in any parsed adjacency row, vertices the
users with at least one edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.operators import graph, iterative
from kith.operators.link_prediction import LinkModel, unlinked_pairs
from kith.operators.mutual import differing_lists
from kith.operators.reach import second_degree_estimates, widest_reach as _widest_reach
from kith.operators.similar_sets import similar_sets
from kith.operators.topk import top_k, top_k_per_group
from kith.operators.two_steps import TwoSteps
from kith.plans import inputs
from kith.session import cut_lineage
from kith.sources.adjacency import PARSED, parse_adjacency
from kith.sources.tables import read_table, table_path
from kith.sources.text import read_lines


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Typed adjacency rows ``(user_id, friends)``, one per line that parses."""
    return inputs.adjacency(spark, folder)


def rejected_friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that yields no adjacency row, with kind skipped or rejected."""
    return (
        inputs.classified_lines(spark, folder)
        .where(F.col("status") != PARSED)
        .select("line", F.col("status").alias("kind"))
    )


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed ``(user_id, friend_id)``: who lists whom, self-listings kept."""
    return graph.listed_edges(inputs.adjacency(spark, folder))


def _listed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Listed edges grouped by unordered pair, with how many directions are listed."""
    listed = graph.listed_edges(inputs.adjacency(spark, folder))
    return listed.groupBy(
        F.least("user_id", "friend_id").alias("user1"),
        F.greatest("user_id", "friend_id").alias("user2"),
    ).agg(
        F.count(F.lit(1)).alias("directions"),
        F.first("user_id").alias("lister"),
    )


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each unordered listed pair once, ``both_sides`` when listed from both ends."""
    return _listed_pairs(spark, folder).select(
        "user1", "user2",
        ((F.col("directions") == 2) | (F.col("user1") == F.col("user2"))).alias("both_sides"),
    )


def one_sided_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, friend_id)`` listed by the user but not listed back."""
    one = _listed_pairs(spark, folder).where(
        (F.col("directions") == 1) & (F.col("user1") != F.col("user2"))
    )
    return one.select(
        F.col("lister").alias("user_id"),
        F.when(F.col("lister") == F.col("user1"), F.col("user2")).otherwise(F.col("user1")).alias("friend_id"),
    )


def user_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with an adjacency row: lines, listed entries, and degree in G."""
    adj = inputs.adjacency(spark, folder)
    per_user = adj.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("friends")).alias("listed")
    )
    deg = graph.vertex_degrees(graph.undirected_edges(adj))
    return per_user.join(deg, "user_id", "left").select(
        "user_id",
        F.col("lines").cast("bigint"),
        F.col("listed").cast("bigint"),
        F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("friends"),
    )


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices of G have each degree."""
    deg = graph.vertex_degrees(inputs.graph_edges(spark, folder))
    return deg.groupBy(F.col("degree").cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("users")
    )


def mutual_friend_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge of G, the sorted set of vertices adjacent to both ends."""
    edges = inputs.graph_edges(spark, folder)
    sides = graph.triangle_edges(graph.triangles(edges))
    sets = sides.groupBy("user1", "user2").agg(F.sort_array(F.collect_list("other")).alias("common"))
    return edges.join(sets, ["user1", "user2"], "left").select(
        "user1", "user2",
        F.coalesce(F.col("common"), F.array().cast("array<bigint>")).alias("common"),
    )


def edge_commons(spark: SparkSession, folder: str) -> DataFrame:
    """``(user1, user2, common)`` for every edge of G."""
    return graph.edge_common_counts(inputs.graph_edges(spark, folder))


def mutual_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of edges of G with each count of shared friends, zero included."""
    return edge_commons(spark, folder).groupBy("common").agg(F.count(F.lit(1)).alias("edges"))


def pair_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge of G with its shared-friend count and both users' profiles.

    Inner joins: a missing profile drops the edge, a repeated one adds rows.
    """
    m = inputs.members(spark, folder)
    p1 = m.select(
        F.col("user_id").alias("user1"),
        F.col("firstname").alias("user1_firstname"),
        F.col("lastname").alias("user1_lastname"),
        F.col("address").alias("user1_address"),
    )
    p2 = m.select(
        F.col("user_id").alias("user2"),
        F.col("firstname").alias("user2_firstname"),
        F.col("lastname").alias("user2_lastname"),
        F.col("address").alias("user2_address"),
    )
    return edge_commons(spark, folder).join(p1, "user1").join(p2, "user2").select(
        "user1", "user2", "common",
        "user1_firstname", "user1_lastname", "user1_address",
        "user2_firstname", "user2_lastname", "user2_address",
    )


def closest_friends_per_user(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each user's k neighbours sharing the most friends (ties to the smaller id)."""
    c = edge_commons(spark, folder)
    directed = c.select(F.col("user1").alias("user_id"), F.col("user2").alias("friend_id"), "common").unionByName(
        c.select(F.col("user2").alias("user_id"), F.col("user1").alias("friend_id"), "common")
    )
    ranked = top_k_per_group(directed, ["user_id"], k, [F.col("common").desc(), F.col("friend_id")])
    return ranked.select("user_id", F.col("rank").cast("int"), "friend_id", "common")


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of triangles of G."""
    tris = graph.triangles(inputs.graph_edges(spark, folder))
    return tris.agg(F.count(F.lit(1)).cast("bigint").alias("triangles"))


def triangles_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex of G, the number of triangles through it."""
    return graph.vertex_triangle_counts(inputs.graph_edges(spark, folder))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex: degree, triangles and local clustering 2t / (d (d - 1))."""
    edges = inputs.graph_edges(spark, folder)
    deg = graph.vertex_degrees(edges)
    tri = graph.vertex_triangle_counts(edges)
    d = F.col("degree")
    return deg.join(tri, "user_id").select(
        "user_id",
        d.cast("bigint").alias("degree"),
        "triangles",
        F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).alias("coefficient"),
    )


def jaccard_top_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k edges whose ends have the most similar neighbour sets."""
    edges = inputs.graph_edges(spark, folder)
    deg = graph.vertex_degrees(edges)
    c = graph.edge_common_counts(edges)
    scored = (
        c.join(deg.select(F.col("user_id").alias("user1"), F.col("degree").alias("d1")), "user1")
        .join(deg.select(F.col("user_id").alias("user2"), F.col("degree").alias("d2")), "user2")
        .select(
            "user1", "user2",
            (F.col("common") / (F.col("d1") + F.col("d2") - F.col("common"))).alias("jaccard"),
        )
    )
    order = [F.col("jaccard").desc(), F.col("user1"), F.col("user2")]
    best = top_k(scored, k, *order)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user1", "user2", "jaccard"
    )


def members_without_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct member ids that are not vertices of G."""
    ids = inputs.members(spark, folder, "user_id").distinct()
    return ids.join(graph.vertices(inputs.graph_edges(spark, folder)), "user_id", "left_anti")


def friends_without_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of G with no members row."""
    v = graph.vertices(inputs.graph_edges(spark, folder))
    return v.join(inputs.members(spark, folder, "user_id"), "user_id", "left_anti")


def duplicate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Member ids with several rows: row count and distinct profile versions."""
    m = inputs.members(spark, folder)
    return (
        m.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("firstname", "lastname", "address")).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex of G, the smallest id of its connected component."""
    return iterative.connected_components(inputs.graph_edges(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per component of G: its label, vertex count and edge count."""
    edges = inputs.graph_edges(spark, folder)
    comp = iterative.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    edge_counts = (
        edges.join(comp.withColumnRenamed("user_id", "user1"), "user1")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return sizes.join(edge_counts, "component", "left").select(
        "component", "size", F.coalesce(F.col("edges"), F.lit(0)).alias("edges")
    )


def hops_from_user(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Shortest-path hops from ``source`` (default: the smallest vertex id)."""
    edges = inputs.graph_edges(spark, folder)
    if source is None:
        first = edges.agg(F.min("user1").alias("s")).first()["s"]
        if first is None:
            return spark.createDataFrame([], "user_id bigint, hops int")
        source = int(first)
    return iterative.bfs_hops(edges, source)


def pagerank_users(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of every vertex of G."""
    return iterative.pagerank(inputs.graph_edges(spark, folder))


def k_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every vertex of G."""
    return iterative.core_numbers(inputs.graph_edges(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Community label of every vertex by synchronous label propagation."""
    return iterative.label_propagation(inputs.graph_edges(spark, folder))


def circle_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the second friend network, whose users sit in circles."""
    return graph.undirected_edges(parse_adjacency(read_table(spark, folder, "circle_lines", "line")))


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    """The circles among each user's friends, in the second friend network."""
    return iterative.friend_circles(circle_edges(spark, folder))


def second_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex of G, the number of users exactly two steps away, zero included."""
    return TwoSteps(inputs.graph_edges(spark, folder)).counts()


def approx_second_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users are exactly two steps away from each vertex of G."""
    return second_degree_estimates(inputs.graph_edges(spark, folder))


def widest_reach(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users who together reach the most people through their friends."""
    return _widest_reach(inputs.graph_edges(spark, folder), k)


def similar_users(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs ``(user1, user2, similarity)`` with much the same friends, in the second friend network."""
    friends = graph.both_directions(circle_edges(spark, folder))
    pairs = similar_sets(friends.select(F.col("src").alias("owner"), F.col("dst").alias("element")), threshold)
    return pairs.select(F.col("owner1").alias("user1"), F.col("owner2").alias("user2"), "similarity")


def likely_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Unlinked users of the second friend network with a common friend, and the chance that they are friends."""
    edges = cut_lineage(circle_edges(spark, folder))
    return LinkModel(edges).scores(unlinked_pairs(edges))


def friend_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """People you may know: each user's k non-friends with the most shared friends."""
    return TwoSteps(inputs.graph_edges(spark, folder)).recommended(k)


def friend_list_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users filed with different friend lists: what all of them agree on, and what they don't."""
    return differing_lists(inputs.adjacency(spark, folder))


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored friend lines, one row per line, as a single ``line`` column."""
    return read_lines(spark, table_path(folder, "friend_lines"))


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """Member profiles as ``(user_id, firstname, lastname, address)``."""
    return inputs.members(spark, folder)
