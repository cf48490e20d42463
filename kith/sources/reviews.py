"""Landed review rows and their typed form.

Stars arrive as text.  A value parses when, trimmed of surrounding white
space, it is a plain decimal number; everything else (null, empty, ``five``)
is set aside by :func:`rejected_reviews`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ratings import parse_stars
from kith.functions.text import split_fields
from kith.sources.text import is_table_path, read_lines

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "posted_at", "loaded_at")

REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars string, "
    "posted_at timestamp, loaded_at timestamp"
)


def read_reviews_raw(spark: SparkSession, path: str) -> DataFrame:
    """Reviews with stars kept as text.

    Text input uses ``review_id::user_id::business_id::stars`` and has no
    timestamps, so those columns are null.
    """
    if is_table_path(path):
        return spark.read.parquet(path).select(*REVIEW_COLUMNS)
    fields = split_fields("line", "::")
    return read_lines(spark, path).select(
        F.get(fields, 0).alias("review_id"),
        F.get(fields, 1).alias("user_id"),
        F.get(fields, 2).alias("business_id"),
        F.get(fields, 3).alias("stars"),
        F.lit(None).cast("timestamp").alias("posted_at"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """All review rows with ``stars`` as a double (null when it does not parse)."""
    return reviews.withColumn("stars", parse_stars("stars"))


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose stars do not parse, with the original text."""
    return reviews.where(parse_stars("stars").isNull())


def write_typed_reviews(
    spark: SparkSession, reviews_path: str, typed_path: str, rejected_path: str
) -> None:
    """Ingest reviews: every row typed to one table, unparsable ratings to another."""
    raw = read_reviews_raw(spark, reviews_path)
    typed_reviews(raw).write.mode("errorifexists").parquet(typed_path)
    rejected_reviews(raw).write.mode("errorifexists").parquet(rejected_path)
