"""Each query checked against its SQL statement of the result, over the sf0.01 tables."""

import pytest

from kith.plans import (
    approximate,
    graph_queries,
    graph_sql,
    inputs,
    mutual_queries,
    rating_models,
    review_queries,
    review_sql,
)
from tests.oracle import duckdb_rows, same_rows, spark_rows

CASES = {
    "read_adjacency": (graph_queries.read_adjacency, graph_sql.READ_ADJACENCY_SQL),
    "rejected_friend_lines": (graph_queries.rejected_friend_lines, graph_sql.REJECTED_FRIEND_LINES_SQL),
    "friend_pairs": (graph_queries.friend_pairs, graph_sql.FRIEND_PAIRS_SQL),
    "one_sided_friendships": (graph_queries.one_sided_friendships, graph_sql.ONE_SIDED_FRIENDSHIPS_SQL),
    "user_degrees": (graph_queries.user_degrees, graph_sql.USER_DEGREES_SQL),
    "mutual_friend_sets": (graph_queries.mutual_friend_sets, graph_sql.MUTUAL_FRIEND_SETS_SQL),
    "closest_friends_per_user": (graph_queries.closest_friends_per_user, graph_sql.CLOSEST_FRIENDS_PER_USER_SQL),
    "jaccard_top_pairs": (graph_queries.jaccard_top_pairs, graph_sql.JACCARD_TOP_PAIRS_SQL),
    "pair_profiles": (graph_queries.pair_profiles, graph_sql.PAIR_PROFILES_SQL),
    "clustering_coefficients": (graph_queries.clustering_coefficients, graph_sql.CLUSTERING_COEFFICIENTS_SQL),
    "members_without_friends": (graph_queries.members_without_friends, graph_sql.MEMBERS_WITHOUT_FRIENDS_SQL),
    "duplicate_profiles": (graph_queries.duplicate_profiles, graph_sql.DUPLICATE_PROFILES_SQL),
    "mutual_friends_all": (mutual_queries.mutual_friends_all, graph_sql.MUTUAL_FRIENDS_ALL_SQL),
    "mutual_friends_paired": (mutual_queries.mutual_friends_paired, graph_sql.MUTUAL_FRIENDS_PAIRED_SQL),
    "top_pairs_paired": (mutual_queries.top_pairs_paired, graph_sql.TOP_PAIRS_PAIRED_SQL),
    "top_pairs_all": (mutual_queries.top_pairs_all, graph_sql.TOP_PAIRS_ALL_SQL),
    "second_degree_counts": (graph_queries.second_degree_counts, graph_sql.SECOND_DEGREE_COUNTS_SQL),
    "friend_recommendations": (graph_queries.friend_recommendations, graph_sql.FRIEND_RECOMMENDATIONS_SQL),
    "businesses_reviewed_together": (review_queries.businesses_reviewed_together, review_sql.BUSINESSES_REVIEWED_TOGETHER_SQL),
    "recommended_businesses": (review_queries.recommended_businesses, review_sql.RECOMMENDED_BUSINESSES_SQL),
    "read_reviews": (review_queries.read_reviews, review_sql.READ_REVIEWS_SQL),
    "venue_conflicts": (review_queries.venue_conflicts, review_sql.VENUE_CONFLICTS_SQL),
    "review_history": (review_queries.review_history, review_sql.REVIEW_HISTORY_SQL),
    "yearly_rating_changes": (review_queries.yearly_rating_changes, review_sql.YEARLY_RATING_CHANGES_SQL),
    "ratings_at_review_time": (review_queries.ratings_at_review_time, review_sql.RATINGS_AT_REVIEW_TIME_SQL),
    "review_bursts": (review_queries.review_bursts, review_sql.REVIEW_BURSTS_SQL),
    "latest_reviews": (review_queries.latest_reviews, review_sql.LATEST_REVIEWS_SQL),
    "duplicate_review_ids": (review_queries.duplicate_review_ids, review_sql.DUPLICATE_REVIEW_IDS_SQL),
    "top_businesses_join_first": (review_queries.top_businesses_join_first, review_sql.TOP_BUSINESSES_JOIN_FIRST_SQL),
    "top_businesses_limit_first": (review_queries.top_businesses_limit_first, review_sql.TOP_BUSINESSES_LIMIT_FIRST_SQL),
    "user_rating_in_place": (review_queries.user_rating_in_place, review_sql.USER_RATING_IN_PLACE_SQL),
    "user_rating_in_place_sql": (review_queries.user_rating_in_place_sql, review_sql.USER_RATING_IN_PLACE_SQL),
    "user_rating_in_place_dedup": (review_queries.user_rating_in_place_dedup, review_sql.USER_RATING_IN_PLACE_DEDUP_SQL),
    "top_businesses_per_category": (review_queries.top_businesses_per_category, review_sql.TOP_BUSINESSES_PER_CATEGORY_SQL),
    "category_review_counts": (review_queries.category_review_counts, review_sql.CATEGORY_REVIEW_COUNTS_SQL),
    "zip_review_counts": (review_queries.zip_review_counts, review_sql.ZIP_REVIEW_COUNTS_SQL),
    "late_review_share": (review_queries.late_review_share, review_sql.LATE_REVIEW_SHARE_SQL),
    "monthly_business_reviews": (review_queries.monthly_business_reviews, review_sql.MONTHLY_BUSINESS_REVIEWS_SQL),
    "star_histogram_per_business": (review_queries.star_histogram_per_business, review_sql.STAR_HISTOGRAM_PER_BUSINESS_SQL),
    "top_rated_businesses": (review_queries.top_rated_businesses, review_sql.TOP_RATED_BUSINESSES_SQL),
    "reviewer_activity": (review_queries.reviewer_activity, review_sql.REVIEWER_ACTIVITY_SQL),
    "rating_baseline_biases": (rating_models.rating_baseline_biases, review_sql.RATING_BASELINE_BIASES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, medium, name):
    query, sql = CASES[name]
    ok, diff = same_rows(spark_rows(query(spark, medium)), duckdb_rows(medium, sql))
    assert ok, diff


def test_approximate_bounds(spark, medium):
    exact = {r[0]: r[1] for r in duckdb_rows(
        medium, "SELECT business_id, count(DISTINCT user_id) FROM reviews GROUP BY business_id")}
    est = {r.business_id: r.estimate for r in approximate.approx_distinct_reviewers(spark, medium).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        assert abs(est[b] - n) <= max(0.05 * n, 2 if n < 40 else 0)

    total = duckdb_rows(medium, "SELECT count(*) FROM reviews")[0][0]
    counts = dict(duckdb_rows(medium, "SELECT business_id, count(*) FROM reviews GROUP BY 1"))
    heavy = {r.business_id: r.estimate for r in approximate.approx_heavy_hitter_businesses(spark, medium).collect()}
    assert {b for b, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[b] >= 0.009 * total and abs(heavy[b] - counts[b]) <= 0.001 * total for b in heavy)


def test_sample_laws(spark, medium):
    sample = approximate.sample_reviews_per_business(spark, medium)
    got = {r.business_id: r[1] for r in sample.groupBy("business_id").count().collect()}
    counts = dict(duckdb_rows(medium, "SELECT business_id, count(*) FROM reviews GROUP BY 1"))
    assert got == {b: min(n, 5) for b, n in counts.items()}
    assert sample.exceptAll(inputs.reviews(spark, medium)).count() == 0
