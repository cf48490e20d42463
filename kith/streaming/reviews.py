"""Streaming jobs over arriving review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kith.functions.places import DEFAULT_PLACE, in_place
from kith.functions.ratings import parse_stars
from kith.functions.times import utc_date
from kith.operators.upsert import upsert_latest
from kith.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA
from kith.streaming.sources import parquet_stream


def review_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Review rows arriving as Parquet files under ``path`` (a folder or file)."""
    return parquet_stream(spark, path, REVIEW_SCHEMA, files_per_trigger).select(*REVIEW_COLUMNS)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_business_review_counts(
    reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Running review rows per business; the result table is rewritten each batch.

    The state holds one count per business; each batch writes the full
    (complete-mode) result, so a replayed batch rewrites the same table.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    return _start(counts, "complete", _overwrite(output), checkpoint, available_now)


def start_daily_review_counts(
    reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Review rows per UTC day of writing; late rows are added to their own day."""
    days = (
        reviews.where(F.col("posted_at").isNotNull())
        .groupBy(utc_date("posted_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return _start(days, "complete", _overwrite(output), checkpoint, available_now)


def start_windowed_counts(
    reviews: DataFrame, output: str, checkpoint: str, lateness: str = "1 day",
    window: str = "1 hour", available_now: bool = False,
) -> StreamingQuery:
    """Hourly counts by writing time; an hour closes once ``lateness`` has passed after it.

    A closed hour is written once and never changes, and its state is dropped.  Hours still open
    are not in the table yet.  A review that is loaded after its hour has closed is not counted.
    Lateness is judged by the review's own load time, so the counts do not depend on how the rows are
    divided into batches, as long as loads arrive in order or less than a window apart.
    """
    # The window on top of the lateness leaves room for reviews loaded just before their hour closes.
    slack = f"{lateness} {window}"
    in_time = F.col("loaded_at") <= F.window("posted_at", window)["end"] + F.expr(f"INTERVAL {lateness}")
    counts = (
        reviews.select("posted_at", "loaded_at", in_time.alias("in_time"))
        .withWatermark("posted_at", slack)
        .where("in_time")
        .groupBy(F.window("posted_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reviews")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return _start(counts, "append", write, checkpoint, available_now)


def start_user_rating_in_place(
    reviews: DataFrame, venues: DataFrame, output: str, checkpoint: str,
    place: str = DEFAULT_PLACE, available_now: bool = False,
) -> StreamingQuery:
    """Each reviewer's mean stars in ``place``, joining arriving reviews to the venue list.

    The venue table is static; every matching venue row joins every review of
    its id.  State keeps a sum and count per reviewer.
    """
    places = venues.where(in_place("full_address", place)).select("business_id")
    rated = reviews.select("business_id", "user_id", parse_stars("stars").alias("r")).where(
        F.col("r").isNotNull() & F.col("user_id").isNotNull()
    )
    means = (
        rated.join(places, "business_id")
        .groupBy("user_id")
        .agg(F.sum("r").alias("total"), F.count(F.lit(1)).alias("n"))
        .select("user_id", (F.col("total") / F.col("n")).alias("average"))
    )
    return _start(means, "complete", _overwrite(output), checkpoint, available_now)


def start_top_businesses(
    reviews: DataFrame, output: str, checkpoint: str, k: int = 10, available_now: bool = False
) -> StreamingQuery:
    """A top-k of businesses by review rows, rewritten after each batch."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))

    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Window

        order = [F.col("reviews").desc(), F.col("business_id")]
        best = batch.orderBy(*order).limit(k)
        best.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "business_id", "reviews"
        ).write.mode("overwrite").parquet(output)

    return _start(counts, "complete", write, checkpoint, available_now)


def start_dedup_reviews(
    reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Pass each review id through once: its earliest delivery, never again.

    A streaming aggregation keeps, per review id, the earliest delivery and
    the first and last micro-batch times it was seen (``current_timestamp``
    is the batch time, restored when a batch is replayed).  In update mode a
    batch outputs the ids it touched; those first seen in this very batch are
    new and are written under the batch's own folder, so a replay rewrites
    the same rows instead of adding them.  The state lives in the checkpointed
    state store, so seen ids survive restarts.
    """
    columns = list(REVIEW_COLUMNS)
    stamped = reviews.withColumn("_batch_time", F.current_timestamp())
    seen = stamped.groupBy("review_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("loaded_at")).alias("row"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("row.*")
        new.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return _start(seen, "update", write, checkpoint, available_now)


def start_latest_reviews(
    reviews: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Upsert every batch into the current-reviews table keyed by review_id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, table, key="review_id", order="loaded_at")

    return _start(reviews, "append", merge, checkpoint, available_now)
