"""Queries on a friend list longer than a pattern may nest, made up for the test."""

import pytest

from kith.plans import graph_queries, mutual_queries

FRIENDS = 20_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """User 1 has all others as friends, and 2 and 3 know each other; 0 and 1 have profiles."""
    folder = str(tmp_path_factory.mktemp("long-list"))
    everyone = ",".join(str(i) for i in range(2, FRIENDS + 2))
    lines = [(f"1\t{everyone}",), ("1\t2",), ("2\t1,3",)]
    for network in ("friend_lines", "circle_lines"):
        spark.createDataFrame(lines, "line string").write.parquet(f"{folder}/{network}.parquet")
    members = [(0, "A", "B", "C"), (1, "D", "E", "F")]
    spark.createDataFrame(members, "user_id long, firstname string, lastname string, address string").write.parquet(f"{folder}/members.parquet")
    return folder


@pytest.mark.parametrize("query, rows", [
    (graph_queries.approx_second_degree_counts, FRIENDS + 1),
    (graph_queries.closest_friends_per_user, FRIENDS + 5),
    (graph_queries.component_sizes, 1),
    (graph_queries.clustering_coefficients, FRIENDS + 1),
    (graph_queries.connected_components, FRIENDS + 1),
    (graph_queries.degree_distribution, 3),
    (graph_queries.friend_circles, 2 * (FRIENDS + 1)),
    (graph_queries.friend_list_conflicts, 1),
    (graph_queries.friend_pairs, FRIENDS + 1),
    (graph_queries.friend_recommendations, 10 * FRIENDS),
    (graph_queries.friends_without_profiles, FRIENDS),
    (graph_queries.hops_from_user, FRIENDS + 1),
    (graph_queries.jaccard_top_pairs, 100),
    (graph_queries.k_core_numbers, FRIENDS + 1),
    (graph_queries.label_propagation_communities, FRIENDS + 1),
    (graph_queries.members_without_friends, 1),
    (graph_queries.mutual_count_histogram, 2),
    (graph_queries.one_sided_friendships, FRIENDS),
    (graph_queries.mutual_friend_sets, FRIENDS + 1),
    (mutual_queries.mutual_friends_paired, 2),
    (mutual_queries.mutual_friends_all, FRIENDS + 1),
])
def test_rows_with_a_long_friend_list(spark, tables, query, rows):
    assert query(spark, tables).count() == rows
