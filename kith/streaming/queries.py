"""Streaming queries over a tables folder, run until all current input is processed.

Each function streams the stored table (``reviews`` or ``friend_lines``)
with an available-now trigger into fresh folders under the shared work
folder, waits for the stream to finish and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from kith.operators.upsert import read_current
from kith.plans import inputs
from kith.session import scratch_path
from kith.sources.tables import table_path
from kith.streaming import adjacency as adj_stream
from kith.streaming import reviews as rev_stream


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return rev_stream.review_stream(spark, table_path(folder, "reviews"))


def stream_business_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "business-review-counts")
    rev_stream.start_business_review_counts(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    return _read(spark, out, "business_id string, reviews bigint")


def stream_daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "daily-review-counts")
    rev_stream.start_daily_review_counts(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    return _read(spark, out, "day date, reviews bigint")


def stream_windowed_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "windowed-counts")
    rev_stream.start_windowed_counts(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    return _read(spark, out, "window_start timestamp, window_end timestamp, reviews bigint, batch_id int").drop("batch_id")


def stream_user_rating_in_place(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "user-rating-in-place")
    rev_stream.start_user_rating_in_place(
        _reviews(spark, folder), inputs.venues(spark, folder), out, ckpt, available_now=True
    ).awaitTermination()
    return _read(spark, out, "user_id string, average double")


def stream_top_businesses(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "top-businesses")
    rev_stream.start_top_businesses(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    return _read(spark, out, "rank int, business_id string, reviews bigint")


def stream_dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "dedup-reviews")
    rev_stream.start_dedup_reviews(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    return _read(spark, out, rev_stream.REVIEW_SCHEMA + ", batch_id int").drop("batch_id")


def stream_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "latest-reviews")
    rev_stream.start_latest_reviews(_reviews(spark, folder), out, ckpt, available_now=True).awaitTermination()
    try:
        return read_current(spark, out)
    except AnalysisException:
        return spark.createDataFrame([], rev_stream.REVIEW_SCHEMA)


def stream_adjacency_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "adjacency-ingest")
    adjacency, quarantine, ckpt = f"{base}/adjacency", f"{base}/quarantine", f"{base}/checkpoint"
    lines = adj_stream.line_stream(spark, table_path(folder, "friend_lines"))
    adj_stream.start_adjacency_ingest(lines, adjacency, quarantine, ckpt, available_now=True).awaitTermination()
    return _read(spark, adjacency, "user_id bigint, friends array<bigint>, batch_id int").select("user_id", "friends")
