"""Locating and reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str | Column) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` if given.

    Selecting the columns right at the scan lets the Parquet reader prune the
    rest (the plan's ReadSchema lists only what the query uses).
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
