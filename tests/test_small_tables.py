"""Queries over a few rows whose results are worked out by hand."""

from datetime import datetime

import pytest

from kith.plans import approximate, graph_queries, review_queries
from kith.streaming import queries as streaming

LINES = ["1\t2,3", "2\t1,3", "3\t1", "4\t5"]
MEMBERS = [(1, "Ann"), (2, "Ben"), (3, "Cem"), (4, "Dee"), (9, "Eve")]
VENUES = [
    ("b1", "1 Main St Palo Alto, CA 94301", "List(Cafes)"),
    ("b1", "1 Main St Palo Alto, CA 94301", "List(Cafes)"),
    ("b2", "2 Oak St San Jose, CA 95110", "List(Bars)"),
]
# The third rating is padded and the fourth is not a number.
REVIEWS = [
    ("r1", "u1", "b1", "4.0", 1),
    ("r2", "u1", "b2", "2.0", 1),
    ("r3", "u2", "b1", " 5.0 ", 1),
    ("r4", "u2", "b1", "five", 2),
    ("r5", "u3", "b3", None, 2),
    ("r6", None, "b1", "3.0", 2),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    reviews = [(*r[:4], datetime(2020, 1, r[4], 12), datetime(2020, 1, 3, i)) for i, r in enumerate(REVIEWS)]
    for name, rows, schema in [
        ("friend_lines", [(line,) for line in LINES], "line string"),
        ("members", [(i, n, "Doe", "1 Elm St") for i, n in MEMBERS],
         "user_id long, firstname string, lastname string, address string"),
        ("venues", VENUES, "business_id string, full_address string, categories string"),
        ("reviews", reviews,
         "review_id string, user_id string, business_id string, stars string, posted_at timestamp, loaded_at timestamp"),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = [
    (graph_queries.friend_edges, "user_id friend_id", [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (4, 5)]),
    (graph_queries.degree_distribution, "degree users", [(1, 2), (2, 3)]),
    (graph_queries.mutual_count_histogram, "common edges", [(0, 1), (1, 3)]),
    (graph_queries.friends_without_profiles, "user_id", [(5,)]),
    (graph_queries.component_sizes, "component size edges", [(1, 3, 3), (4, 2, 1)]),
    (graph_queries.triangle_count, "triangles", [(1,)]),
    (graph_queries.triangles_per_user, "user_id triangles", [(1, 1), (2, 1), (3, 1), (4, 0), (5, 0)]),
    (graph_queries.scan_text_lines, "line", [(line,) for line in LINES]),
    (graph_queries.read_users, "user_id firstname", MEMBERS),
    (review_queries.read_businesses, "business_id full_address categories", VENUES),
    (review_queries.distinct_venues, "business_id full_address categories", VENUES[1:]),
    (review_queries.venues_in_place, "business_id", [("b1",), ("b1",)]),
    (review_queries.rejected_reviews, "review_id", [("r4",), ("r5",)]),
    (review_queries.unlisted_business_reviews, "business_id reviews", [("b3", 1)]),
    (review_queries.place_business_ratings, "business_id n mean", [("b1", 3, 4.0)]),
    (review_queries.business_review_counts, "business_id reviews rated parsed",
     [("b1", 4, 4, 3), ("b2", 1, 1, 1), ("b3", 1, 0, 0)]),
    (review_queries.business_star_totals, "business_id total n mean", [("b1", 12.0, 3, 4.0), ("b2", 2.0, 1, 2.0)]),
    (review_queries.user_mean_stars, "user_id average n", [("u1", 3.0, 2), ("u2", 5.0, 1)]),
    (approximate.approx_star_median, "business_id median", [("b1", 4.0), ("b2", 2.0)]),
    (streaming.stream_business_review_counts, "business_id reviews", [("b1", 4), ("b2", 1), ("b3", 1)]),
    (streaming.stream_daily_review_counts, "reviews", [(3,), (3,)]),
    (streaming.stream_user_rating_in_place, "user_id average", [("u1", 4.0), ("u2", 5.0)]),
    (streaming.stream_top_businesses, "business_id reviews", [("b1", 4), ("b2", 1), ("b3", 1)]),
    (streaming.stream_adjacency_ingest, "user_id friends", [(1, [2, 3]), (2, [1, 3]), (3, [1]), (4, [5])]),
]


@pytest.mark.parametrize("query, columns, expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_result(spark, tables, query, columns, expected):
    found = query(spark, tables).select(*columns.split()).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
