"""How many people users reach through their friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.graph import both_directions, vertex_degrees
from kith.session import Rounds

# Sketches of 2^14 registers count distinct users with a standard error below 1 %,
# and sets of up to some 1,500 users almost exactly.
PRECISION = 14


def second_degree_estimates(edges: DataFrame, precision: int = PRECISION) -> DataFrame:
    """``(user_id, estimate)``: about how many users are exactly two steps away, zero included.

    Each user hands a sketch of their friends to every friend, who merges what
    arrives.  The merged sketch counts everyone within two steps, so the user and the direct
    friends are taken off.  A sketch grows with the friends in it up to a fixed size,
    so a hub sends each friend some kilobytes instead of its whole list.
    """
    directed = both_directions(edges)
    friends = directed.groupBy("src").agg(
        F.hll_sketch_agg("dst", F.lit(precision)).alias("friends"), F.count(F.lit(1)).alias("degree")
    )
    within_two = directed.join(friends.select("src", "friends"), "src").groupBy(F.col("dst").alias("user_id")).agg(
        F.hll_union_agg("friends").alias("met"), F.count(F.lit(1)).alias("degree")
    )
    # Friends who know none of the other friends are in no list but the user's own.
    own = friends.select(F.col("src").alias("user_id"), "friends")
    everyone = F.hll_sketch_estimate(F.hll_union("met", "friends"))
    beyond = (everyone - 1 - F.col("degree")).cast("double")
    return within_two.join(own, "user_id").select("user_id", F.greatest(beyond, F.lit(0.0)).alias("estimate"))


def widest_reach(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, user_id, added, reached)``: up to ``k`` users who together reach the most people.

    A user reaches themself and all friends.  Users are chosen one after another, each
    time the one who reaches most people that nobody chosen reaches yet; ties go to the
    smaller id.  After each choice the people reached are taken out of the graph's table, so
    it only shrinks, and what each user would add is a plain count.
    """
    spark, rounds = edges.sparkSession, Rounds(edges.sparkSession, "reach")
    themselves = vertex_degrees(edges).select(F.col("user_id").alias("src"), F.col("user_id").alias("dst"))
    open_ = rounds.keep(both_directions(edges).unionByName(themselves))
    chosen, reached = [], 0
    while len(chosen) < k:
        added = open_.groupBy("src").agg(F.count(F.lit(1)).alias("added"))
        best = added.orderBy(F.col("added").desc(), "src").first()
        if best is None:
            break
        reached += best["added"]
        chosen.append((len(chosen) + 1, best["src"], best["added"], reached))
        if len(chosen) < k:
            now = open_.where(F.col("src") == best["src"]).select("dst")
            open_ = rounds.keep(open_.join(now, "dst", "left_anti").select("src", "dst"))
    return spark.createDataFrame(chosen, "rank int, user_id bigint, added bigint, reached bigint")
