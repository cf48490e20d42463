"""Reading line-oriented inputs, whether stored as text files or as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per input line, in a single string column named ``column``.

    Text files (any Hadoop-readable path or glob) are read with
    ``spark.read.text``; a ``.parquet`` path is read as a table whose first
    string column holds the lines.
    """
    if is_table_path(path):
        df = spark.read.parquet(path)
        first = next(f.name for f in df.schema.fields if f.dataType.simpleString() == "string")
        return df.select(F.col(first).alias(column))
    return spark.read.text(path).select(F.col("value").alias(column))
