"""Queries over venues and landed reviews.

Stars are text as landed; a value counts as a rating when, trimmed, it is a
plain decimal number (see :mod:`kith.functions.ratings`).  Aggregations over
reviews are written before any join to venues, so the join sees one row per
business instead of one per review, and a venue that draws a large share of
all reviews is combined map-side rather than shuffled row by row.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.functions.places import DEFAULT_PLACE, category_list, in_place, zip_code
from kith.functions.ratings import parse_stars
from kith.functions.times import utc_date, utc_month, utc_year
from kith.operators import audiences
from kith.operators.history import review_versions
from kith.operators.point_in_time import ratings_when_written
from kith.operators.topk import top_k, top_k_per_group
from kith.plans import inputs
from kith.session import cut_lineage
from kith.sources.reviews import REVIEW_COLUMNS, rejected_reviews as _rejected, typed_reviews

USER_RATING_IN_PLACE_SQL = resources.files("kith.plans").joinpath("user_rating_in_place.sql").read_text()


def _rated(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Review rows whose stars parse, as ``(business_id, r, *extra)``."""
    r = inputs.reviews(spark, folder, "business_id", "stars", *extra)
    return r.select("business_id", parse_stars("stars").alias("r"), *extra).where(F.col("r").isNotNull())


def _place_venues(spark: SparkSession, folder: str, place: str) -> DataFrame:
    v = inputs.venues(spark, folder)
    return v.where(in_place("full_address", place))


def _review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(business_id, reviews)``: review rows per business, repeats included."""
    return (
        inputs.reviews(spark, folder, "business_id")
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review row with stars as a double (null when it does not parse)."""
    return typed_reviews(inputs.reviews(spark, folder))


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows whose stars are missing or not a number, unchanged."""
    return _rejected(inputs.reviews(spark, folder))


def distinct_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Venue rows with identical repeats collapsed."""
    return inputs.venues(spark, folder).distinct()


def venue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids listed with two or more differing sets of details."""
    return (
        inputs.venues(spark, folder)
        .groupBy("business_id")
        .agg(
            F.count_distinct(F.struct("full_address", "categories")).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("versions") >= 2)
    )


def latest_review_rows(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the delivery with the greatest loaded_at.

    ``max_by`` is an aggregate, so repeated deliveries are combined map-side.
    """
    payload = F.struct(*[F.col(c) for c in REVIEW_COLUMNS])
    return (
        reviews.groupBy("review_id")
        .agg(F.max_by(payload, F.col("loaded_at")).alias("row"))
        .select("row.*")
    )


def latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every review, later loads replacing earlier ones."""
    return latest_review_rows(inputs.reviews(spark, folder))


def unlisted_business_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review counts of business ids with no venue row."""
    listed = inputs.venues(spark, folder, "business_id")
    return _review_counts(spark, folder).join(listed, "business_id", "left_anti")


def duplicate_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids delivered more than once: rows, content versions, loads."""
    r = inputs.reviews(spark, folder)
    return (
        r.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("user_id", "business_id", "stars", "posted_at")).alias("versions"),
            F.count_distinct("loaded_at").alias("loads"),
        )
        .where(F.col("rows") >= 2)
    )


def most_reviewed_listed(reviews: DataFrame, venues: DataFrame, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses among those listed, with their details.

    Counts are taken over all reviews first (combined map-side, so a venue
    with a large share of reviews costs one partial count per task), then
    joined to the distinct venue rows; an id with two venue versions takes
    two slots.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("number_rated"))
    joined = venues.distinct().join(counts, "business_id")
    order = [
        F.col("number_rated").desc(), F.col("business_id"),
        F.col("full_address").asc_nulls_first(), F.col("categories").asc_nulls_first(),
    ]
    return top_k(joined, k, *order).select("business_id", "number_rated", "full_address", "categories")


def most_rated_then_listed(reviews: DataFrame, venues: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the most non-null ratings, then their venue rows.

    The limit comes before the join: an unlisted id keeps its slot and is
    lost in the join, and every venue version of a kept id is returned.  The
    k-row side has a fixed size, so it is broadcast.
    """
    rated = reviews.groupBy("business_id").agg(F.count("stars").alias("number_rated"))
    best = top_k(rated, k, F.col("number_rated").desc(), F.col("business_id"))
    joined = venues.join(F.broadcast(best), "business_id").distinct()
    return joined.orderBy(
        F.col("number_rated").desc(), "business_id",
        F.col("full_address").asc_nulls_first(), F.col("categories").asc_nulls_first(),
    ).select("business_id", "full_address", "categories", "number_rated")


def mean_rating_in_place(reviews: DataFrame, venues: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars over reviews of businesses in ``place``.

    Every matching venue row counts every review of its id (a repeated venue row
    weights its reviews twice).  The matching venues are reduced to an id and its
    weight first, so reviews are filtered by place before any of them is shuffled
    by reviewer.  Adaptive execution broadcasts the venues when their measured size
    allows, otherwise the join shuffles and splits a skewed business.
    """
    rated = reviews.select("business_id", "user_id", parse_stars("stars").alias("r")).where(
        F.col("r").isNotNull() & F.col("user_id").isNotNull()
    )
    places = venues.where(in_place("full_address", place)).groupBy("business_id").agg(F.count(F.lit(1)).alias("weight"))
    return (
        rated.join(places, "business_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("r") * F.col("weight")) / F.sum("weight")).alias("average"))
    )


def mean_rating_in_place_sql(
    spark: SparkSession, reviews: DataFrame, venues: DataFrame, place: str = DEFAULT_PLACE,
    businesses_view: str = "businesses", reviews_view: str = "reviews",
) -> DataFrame:
    """The same means through named views and SQL, the place a query parameter."""
    venues.createOrReplaceTempView(businesses_view)
    reviews.createOrReplaceTempView(reviews_view)
    sql = USER_RATING_IN_PLACE_SQL
    if businesses_view != "businesses" or reviews_view != "reviews":
        sql = sql.replace("FROM businesses", f"FROM {businesses_view}").replace(
            "FROM reviews", f"FROM {reviews_view}"
        )
    return spark.sql(sql, args={"place": place})


def top_businesses_join_first(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-reviewed listed businesses with address and categories."""
    return most_reviewed_listed(inputs.reviews(spark, folder, "business_id"), inputs.venues(spark, folder), k)


def top_businesses_limit_first(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k ids with the most non-null ratings, then their venue rows."""
    return most_rated_then_listed(
        inputs.reviews(spark, folder, "business_id", "stars"), inputs.venues(spark, folder), k
    )


def user_rating_in_place(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars over reviews of businesses in ``place``."""
    return mean_rating_in_place(
        inputs.reviews(spark, folder, "business_id", "user_id", "stars"), inputs.venues(spark, folder), place
    )


def user_rating_in_place_sql(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars in ``place``, through named views and SQL."""
    return mean_rating_in_place_sql(spark, inputs.reviews(spark, folder), inputs.venues(spark, folder), place)


def place_business_ratings(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Mean stars of each business in ``place``, each business counted once."""
    per_business = _rated(spark, folder).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r").alias("mean")
    )
    places = _place_venues(spark, folder, place).select("business_id")
    return per_business.join(places, "business_id", "left_semi").select("business_id", "n", "mean")


def user_rating_in_place_dedup(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars in ``place``, each business counted once."""
    rated = _rated(spark, folder, "user_id").where(F.col("user_id").isNotNull())
    places = _place_venues(spark, folder, place).select("business_id").distinct()
    return (
        rated.join(places, "business_id", "left_semi")
        .groupBy("user_id")
        .agg(F.avg("r").alias("average"), F.count(F.lit(1)).alias("n"))
    )


def venues_in_place(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Venue rows whose address contains ``place``, ignoring case."""
    return _place_venues(spark, folder, place)


def _business_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(category, business_id)`` named by any venue row."""
    v = inputs.venues(spark, folder, "business_id", "categories")
    return v.select(F.explode(category_list("categories")).alias("category"), "business_id").distinct()


def top_businesses_per_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most-reviewed listed businesses of every category."""
    cats = _business_categories(spark, folder)
    scored = cats.join(_review_counts(spark, folder), "business_id", "left").select(
        "category", "business_id", F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews")
    )
    ranked = top_k_per_group(scored, ["category"], k, [F.col("reviews").desc(), F.col("business_id")])
    return ranked.select("category", F.col("rank").cast("int"), "business_id", "reviews")


def category_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: distinct businesses having it, and their review rows."""
    cats = _business_categories(spark, folder)
    scored = cats.join(_review_counts(spark, folder), "business_id", "left")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def zip_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per postal code: distinct listed businesses and their review rows."""
    v = inputs.venues(spark, folder, "business_id", "full_address")
    zips = v.select(zip_code("full_address").alias("zip"), "business_id").where(F.col("zip").isNotNull()).distinct()
    scored = zips.join(_review_counts(spark, folder), "business_id", "left")
    return scored.groupBy("zip").agg(
        F.count(F.lit(1)).alias("venues"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def late_review_share(spark: SparkSession, folder: str, late_hours: int = 72) -> DataFrame:
    """Per UTC load day: rows, rows written more than ``late_hours`` before loading, share."""
    r = inputs.reviews(spark, folder, "posted_at", "loaded_at")
    late = (F.unix_micros("loaded_at") - F.unix_micros("posted_at")) > F.lit(late_hours * 3_600_000_000)
    return (
        r.groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, F.lit(1))).alias("late"),
        )
        .withColumn("share", F.col("late") / F.col("rows"))
    )


def monthly_business_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows per business and UTC month of writing."""
    r = inputs.reviews(spark, folder, "business_id", "posted_at").where(F.col("posted_at").isNotNull())
    return r.groupBy("business_id", utc_month("posted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def business_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per business: review rows, rows with stars text, rows whose stars parse."""
    r = inputs.reviews(spark, folder, "business_id", "stars")
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.count(parse_stars("stars")).alias("parsed"),
    )


def business_star_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per business with a parsed rating: sum, count and mean."""
    return (
        _rated(spark, folder)
        .groupBy("business_id")
        .agg(F.sum("r").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def user_mean_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: mean of parsed stars over all businesses, and the count."""
    rated = _rated(spark, folder, "user_id").where(F.col("user_id").isNotNull())
    return rated.groupBy("user_id").agg(F.avg("r").alias("average"), F.count(F.lit(1)).alias("n"))


def star_histogram_per_business(spark: SparkSession, folder: str) -> DataFrame:
    """Per business: how many ratings equal each whole star value 1 to 5."""
    r = inputs.reviews(spark, folder, "business_id", "stars").select("business_id", parse_stars("stars").alias("r"))
    return r.groupBy("business_id").agg(
        *[F.count(F.when(F.col("r") == float(k), F.lit(1))).alias(f"stars_{k}") for k in range(1, 6)]
    )


def top_rated_businesses(
    spark: SparkSession, folder: str, min_ratings: int = 20, k: int = 10
) -> DataFrame:
    """The k listed businesses with the highest mean among those with enough ratings."""
    per_business = _rated(spark, folder).groupBy("business_id").agg(
        F.avg("r").alias("mean"), F.count(F.lit(1)).alias("n")
    )
    listed = inputs.venues(spark, folder, "business_id")
    eligible = per_business.where(F.col("n") >= min_ratings).join(listed, "business_id", "left_semi")
    order = [F.col("mean").desc(), F.col("n").desc(), F.col("business_id")]
    best = top_k(eligible, k, *order)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "business_id", "mean", "n")


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: review rows, distinct businesses, first and last writing time."""
    r = inputs.reviews(spark, folder, "user_id", "business_id", "posted_at").where(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )


def read_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Venue records as ``(business_id, full_address, categories)``, all text."""
    return inputs.venues(spark, folder)


def review_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each review with the period in which it was current."""
    return review_versions(inputs.reviews(spark, folder))


def yearly_rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars of each business per year, beside those of its previous rated year.

    Reviews count once, as last corrected.  The window sees one row per business
    and year, so a popular business is no larger than others.
    """
    current = latest_reviews(spark, folder).select(
        "business_id", utc_year("posted_at").alias("year"), parse_stars("stars").alias("r")
    )
    yearly = (
        current.where("year is not null and r is not null")
        .groupBy("business_id", "year")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("r").alias("mean_stars"))
    )
    before = F.lag("mean_stars").over(Window.partitionBy("business_id").orderBy("year"))
    return yearly.withColumn("previous_mean", before)


def ratings_at_review_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each review with the ratings of its business and reviewer known when it was written."""
    return ratings_when_written(inputs.reviews(spark, folder))


def busiest_weeks(reviews: DataFrame) -> DataFrame:
    """Per business, the seven days with most of its reviews, and the mean stars in them and at other times.

    Reviews are first summed by business and day, so a popular business comes down to a row a day.
    Ties go to the earliest day.
    """
    days = (
        reviews.where(F.col("posted_at").isNotNull())
        .groupBy("business_id", utc_date("posted_at").alias("last_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(parse_stars("stars")).alias("rated"), F.sum(parse_stars("stars")).alias("stars"))
    )
    week = Window.partitionBy("business_id").orderBy(F.unix_date("last_day")).rangeBetween(-6, 0)
    sums = [F.sum(c).over(week).alias(f"week_{c}") for c in ("n", "rated", "stars")]
    best = F.max_by(F.struct("last_day", "week_n", "week_rated", "week_stars"), F.struct("week_n", -F.unix_date("last_day")))
    found = days.select("*", *sums).groupBy("business_id").agg(
        best.alias("best"), *[F.sum(c).alias(c) for c in ("n", "rated", "stars")]
    )
    others = F.col("rated") - F.col("best.week_rated")
    other_stars = F.col("stars") - F.coalesce("best.week_stars", F.lit(0.0))
    return found.select(
        "business_id", "best.last_day", F.col("best.week_n").alias("burst_reviews"), F.col("n").alias("reviews"),
        F.when(F.col("best.week_rated") > 0, F.col("best.week_stars") / F.col("best.week_rated")).alias("burst_mean"),
        F.when(others > 0, other_stars / others).alias("other_mean"),
    )


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When reviews of each business piled up, each review counted once with its current values."""
    return busiest_weeks(latest_review_rows(inputs.reviews(spark, folder)))


def _uses(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.reviews(spark, folder, F.col("business_id").alias("item"), F.col("user_id").alias("user"))


def businesses_reviewed_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """People who reviewed this also reviewed: each business's k others with the most overlapping reviewers."""
    return audiences.most_overlapping(_uses(spark, folder), k).select(
        F.col("item").alias("business_id"), "rank", F.col("other").alias("other_id"), "common", "overlap"
    )


def recommended_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Businesses that each reviewer may want to try, with the reviewed one that led to each."""
    uses = _uses(spark, folder)
    similar = cut_lineage(audiences.most_overlapping(uses, 5))
    return audiences.recommended(uses, similar, k).select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("business_id"), "votes", "because_of"
    )
