"""Loading the inputs every query starts from, with only the needed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.graph import undirected_edges
from kith.sources.adjacency import classify_adjacency_lines, parse_adjacency
from kith.sources.tables import read_table


def friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lines", "line")


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Typed adjacency rows parsed from the stored friend lines."""
    return parse_adjacency(friend_lines(spark, folder))


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return classify_adjacency_lines(friend_lines(spark, folder))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the friend graph G, once each with ``user1 < user2``."""
    return undirected_edges(adjacency(spark, folder))


def members(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "members", *(columns or ("user_id", "firstname", "lastname", "address")))


def venues(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "venues", *(columns or ("business_id", "full_address", "categories")))


def reviews(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    cols = columns or ("review_id", "user_id", "business_id", "stars", "posted_at", "loaded_at")
    return read_table(spark, folder, "reviews", *cols)
