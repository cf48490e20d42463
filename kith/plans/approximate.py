"""Approximate and sampling queries over reviews.

Sketch sizes are chosen so that the stated error bounds hold with a wide
margin: HyperLogLog at 1% relative standard deviation (2^14 registers, about
0.8% in practice) and percentile summaries at 1/10000 rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ratings import parse_stars
from kith.operators.topk import top_k_per_group
from kith.plans import inputs


def approx_distinct_reviewers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per business: estimated number of distinct non-null reviewers.

    A sketch grows with its reviewers up to a fixed size, and a task holds few of
    them at a time, so its memory does not grow with the number of businesses.
    """
    r = inputs.reviews(spark, folder, "business_id", "user_id")
    # 2^p registers have a relative error of about 1.04 / sqrt(2^p).
    precision = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    reviewers = F.hll_sketch_agg("user_id", F.lit(precision))
    return r.groupBy("business_id").agg(F.hll_sketch_estimate(reviewers).cast("double").alias("estimate"))


def approx_star_median(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per business with a parsed rating: an approximate median of the ratings."""
    r = inputs.reviews(spark, folder, "business_id", "stars").select(
        "business_id", parse_stars("stars").alias("r")
    ).where(F.col("r").isNotNull())
    return r.groupBy("business_id").agg(F.percentile_approx("r", 0.5, accuracy).alias("median"))


def approx_heavy_hitter_businesses(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Businesses with at least ``share`` of all review rows, with their counts.

    Per-business counts are one map-side-combined aggregation, so the shuffle
    carries at most one partial count per business and task; the threshold is
    a scalar subquery over the total, evaluated once.  The counts are exact,
    which is within any stated error.
    """
    r = inputs.reviews(spark, folder, "business_id")
    total = r.select(F.count(F.lit(1))).scalar()
    counts = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "business_id", F.col("n").cast("double").alias("estimate")
    )


def sample_reviews_per_business(spark: SparkSession, folder: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to k review rows per business, drawn uniformly without replacement.

    Each row gets an independent uniform key and the k smallest keys per
    business are kept: the group limit is applied before the shuffle, so a
    business with a large share of all reviews sends only k rows per task.
    """
    r = inputs.reviews(spark, folder).withColumn("_key", F.rand(seed))
    picked = top_k_per_group(r, ["business_id"], k, [F.col("_key")], rank_name="_rank")
    return picked.drop("_key", "_rank")
