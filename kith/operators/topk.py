"""Ranking helpers: global top-k and top-k within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``, sorted.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows and only those reach the final merge, so no full sort or
    single-task gather of the input happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken
    by ``order`` itself for a unique ranking).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a huge group (a hub user, a popular category) sends at most k
    rows per map task instead of all of its rows to one reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
