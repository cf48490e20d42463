"""Opening stored tables as streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path``; a single file streams from its folder.

    The streaming file source watches a folder, so for a one-file table the
    folder is watched with a filter on the file's name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        return reader.parquet(hpath.getParent().toString())
    return reader.parquet(path)
