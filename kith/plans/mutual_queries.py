"""The mutual-friend questions over filed friend lists, and the top pairs.

``mode="all"`` counts over every list filed under a pair (a pair listed by
one side only gets that list's length); ``mode="paired"`` gives one row per
distinct count between two different filed lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.operators.mutual import mutual_counts
from kith.plans import inputs
from kith.session import cut_lineage

PROFILE_COLUMNS = [
    "count",
    "user1_firstname", "user1_lastname", "user1_address",
    "user2_firstname", "user2_lastname", "user2_address",
]


def mutual_friends_all(spark: SparkSession, folder: str) -> DataFrame:
    """``(user1, user2, count)`` for every pair with a filed list."""
    return mutual_counts(inputs.adjacency(spark, folder), mode="all")


def mutual_friends_paired(spark: SparkSession, folder: str) -> DataFrame:
    """``(user1, user2, count)``: distinct counts over two different filed lists."""
    return mutual_counts(inputs.adjacency(spark, folder), mode="paired")


def top_pairs_with_profiles(counts: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """The k best pair rows with both users' names and addresses, in rank order.

    The limit comes before the profile joins, so a missing profile leaves
    fewer than k rows and a repeated profile adds rows.  The k rows and their at
    most 2 * k ids have a fixed size, so they are broadcast: the members table is
    filtered where it is read, and only profiles of the best pairs are joined.
    """
    order = [F.col("count").desc(), F.col("user1"), F.col("user2")]
    best = counts.orderBy(*order).limit(k)
    ranked = cut_lineage(best.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    ids = ranked.select(F.explode(F.array("user1", "user2")).alias("user_id"))
    members = members.join(F.broadcast(ids), "user_id", "left_semi")
    p1 = members.select(
        F.col("user_id").alias("user1"),
        F.col("firstname").alias("user1_firstname"),
        F.col("lastname").alias("user1_lastname"),
        F.col("address").alias("user1_address"),
    )
    p2 = members.select(
        F.col("user_id").alias("user2"),
        F.col("firstname").alias("user2_firstname"),
        F.col("lastname").alias("user2_lastname"),
        F.col("address").alias("user2_address"),
    )
    joined = p1.join(F.broadcast(ranked), "user1").join(p2, "user2")
    return joined.orderBy("rank", *PROFILE_COLUMNS[1:]).select(*PROFILE_COLUMNS)


def top_pairs_all(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k pairs of the list-based count, with both profiles."""
    return top_pairs_with_profiles(mutual_friends_all(spark, folder), inputs.members(spark, folder), k)


def top_pairs_paired(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k rows of the paired count, with both profiles."""
    return top_pairs_with_profiles(mutual_friends_paired(spark, folder), inputs.members(spark, folder), k)
