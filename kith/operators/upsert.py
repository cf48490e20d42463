"""Keeping a current table with one row per key, merged from arriving rows.

Arriving rows are appended, so a small batch costs only its own size.  Reading
resolves the current row of each key: the one with the greatest order value, and
among equals the one that arrived last.  Rows without an order value lose to those
that have one.  Merging the same rows again leaves the current rows unchanged, so a
replayed batch is harmless.  ``compact`` copies the current rows to a new table once
the old versions outweigh them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVED = "arrived_at"


def latest_per_key(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (an aggregate, combined map-side)."""
    # A struct is never null, so rows count even where all their order values are.
    latest = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.struct(*order))
    return rows.groupBy(key).agg(latest.alias("_row")).select("_row.*")


def upsert_latest(updates: DataFrame, table_path: str, key: str, order: str) -> None:
    """Merge ``updates`` into the current table at ``table_path``, which is created if missing."""
    new = latest_per_key(updates, key, order).withColumn(ARRIVED, F.current_timestamp())
    new.write.mode("append").parquet(table_path)


def read_current(spark: SparkSession, table_path: str, key: str = "review_id", order: str = "loaded_at") -> DataFrame:
    """The current row of each key."""
    return latest_per_key(spark.read.parquet(table_path), key, order, ARRIVED).drop(ARRIVED)


def compact(spark: SparkSession, table_path: str, new_path: str, key: str = "review_id", order: str = "loaded_at") -> None:
    """Copy only the current rows to a new table, which can then take over."""
    latest_per_key(spark.read.parquet(table_path), key, order, ARRIVED).write.parquet(new_path)
