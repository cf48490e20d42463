"""Streaming ingest of adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kith.sources.adjacency import PARSED, classify_adjacency_lines
from kith.streaming.sources import parquet_stream


def line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Adjacency lines arriving as Parquet files (a ``line`` column) under ``path``."""
    return parquet_stream(spark, path, "line string", files_per_trigger).select("line")


def start_adjacency_ingest(
    lines: DataFrame, adjacency: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append parsed rows to the adjacency table and bad lines to a quarantine table.

    Each batch is written under its own ``batch_id`` partition with overwrite,
    so a batch replayed after a restart replaces its own output instead of
    repeating it, and the checkpoint keeps committed batches from re-running.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_adjacency_lines(batch).withColumn("batch_id", F.lit(batch_id))
        opts = {"partitionOverwriteMode": "dynamic"}
        (
            classified.where(F.col("status") == PARSED)
            .select("user_id", "friends", "batch_id")
            .write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(adjacency)
        )
        (
            classified.where(F.col("status") != PARSED)
            .select("line", F.col("status").alias("kind"), "batch_id")
            .write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(quarantine)
        )

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
