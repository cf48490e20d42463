"""Member profiles and venue records, from tables or delimited text.

Text layouts: members are ``user_id,firstname,lastname,address`` (fields past
the fourth are ignored); venues are ``business_id::full_address::categories``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.text import parse_id, split_fields
from kith.sources.text import is_table_path, read_lines

MEMBER_COLUMNS = ("user_id", "firstname", "lastname", "address")
VENUE_COLUMNS = ("business_id", "full_address", "categories")


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Profiles as ``(user_id bigint, firstname, lastname, address)``."""
    if is_table_path(path):
        return spark.read.parquet(path).select(*MEMBER_COLUMNS)
    fields = split_fields("line", ",")
    return read_lines(spark, path).select(
        parse_id(F.get(fields, 0)).alias("user_id"),
        F.get(fields, 1).alias("firstname"),
        F.get(fields, 2).alias("lastname"),
        F.get(fields, 3).alias("address"),
    )


def read_venues(spark: SparkSession, path: str) -> DataFrame:
    """Venues as ``(business_id, full_address, categories)``, all text."""
    if is_table_path(path):
        return spark.read.parquet(path).select(*VENUE_COLUMNS)
    fields = split_fields("line", "::")
    return read_lines(spark, path).select(
        F.get(fields, 0).alias("business_id"),
        F.get(fields, 1).alias("full_address"),
        F.get(fields, 2).alias("categories"),
    )
