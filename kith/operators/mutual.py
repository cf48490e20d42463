"""Mutual-friend counts over filed friend lists.

Each adjacency row (u, L) files its whole list L under the unordered pair
{u, f} for every friend f in L.  S(p) is the set of distinct lists filed under
pair p; lists are equal only when equal element by element, in order.  The
multiset intersection of lists keeps each value min(count in each) times.

* ``mode="all"``: one row per pair, count = size of the multiset intersection
  of every list in S(p).  A pair with one list gets that list's length.
* ``mode="paired"``: for every two different lists A, B in S(p), the size of
  their multiset intersection; one row per distinct count.  Pairs with fewer
  than two lists give no row.

The direct way ships every list to every pair it is filed under, which costs
the sum of squared list lengths and puts a hub's whole list into thousands of
rows.  Here no list is copied per pair:

1. Lists are told apart by a 128-bit content hash.  Each list is exploded once
   into its filings, which also say how often the friend and the owner occur in
   the list, so a pair's own ids need no lookup.
2. A pair with one list takes its length.
3. When both ends filed lists under p = {a, b}, a value x other than a and b
   can only be common if x is adjacent to both a and b in the friend graph,
   i.e. {a, b, x} is a triangle.  Triangles come from the degree-ordered
   listing in :mod:`kith.operators.graph`, then each candidate x is looked up
   in the lists of both ends.
4. When only one end filed lists (one-sided listing, self-listing), they are
   all that user's own lines; their intersections are computed once per
   distinct set of lines, not per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.graph import triangle_edges, triangles
from kith.session import cut_lineage

PAIR = ["user1", "user2"]
# The two halves of a list's content hash.
LIST = ["h1", "h2"]


def _filings(adjacency: DataFrame) -> DataFrame:
    """``(owner, h1, h2, n, own, friend, cnt)``: each distinct list under each friend in it.

    ``n`` is the list's length, ``own`` and ``cnt`` how often it holds its owner and
    the friend.  Written once, as several branches of each count read it.
    """
    lists = adjacency.select(
        F.col("user_id").alias("owner"),
        F.xxhash64("friends").alias("h1"),
        F.xxhash64(F.lit(1), "friends").alias("h2"),
        F.size("friends").alias("n"),
        "friends",
    ).dropDuplicates(["owner", *LIST])
    own = F.size(F.filter("friends", lambda f: f == F.col("owner"))).alias("own")
    entries = lists.select("owner", *LIST, "n", own, "friends").select(
        "owner", *LIST, "n", "own", F.explode("friends").alias("friend")
    )
    return cut_lineage(
        entries.groupBy("owner", *LIST, "n", "own", "friend").agg(F.count(F.lit(1)).alias("cnt"))
    )


def _by_pair(filings: DataFrame) -> DataFrame:
    """Filings with their pair, and how often the list holds each of the pair's ids (c1, c2)."""
    owner_first = F.col("owner") <= F.col("friend")
    return filings.select(
        F.least("owner", "friend").alias("user1"),
        F.greatest("owner", "friend").alias("user2"),
        "owner", *LIST, "n",
        F.when(owner_first, F.col("own")).otherwise(F.col("cnt")).alias("c1"),
        F.when(owner_first, F.col("cnt")).otherwise(F.col("own")).alias("c2"),
    )


def _pair_stats(filed: DataFrame) -> DataFrame:
    """Per pair: whether it has several lists and two owners, one list's length, its ids in common."""
    several = (F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))
    return filed.groupBy(*PAIR).agg(
        several.alias("several"),
        (F.min("owner") != F.max("owner")).alias("two_owners"),
        F.min("n").alias("n"),
        (F.min("c1") + F.min("c2")).alias("ends"),
    )


def _candidates(pairs: DataFrame) -> DataFrame:
    """``(user1, user2, x)``: each pair of friends with every friend of both."""
    edges = pairs.where("user1 != user2").select(*PAIR)
    return triangle_edges(triangles(edges)).select(*PAIR, F.col("other").alias("x"))


def _single_owner_counts(filed: DataFrame, filings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Intersection size over all lists of pairs whose several lists share one owner.

    Computed once per distinct set of an owner's lists, then joined back.
    """
    sets = (
        filed.join(pairs, PAIR, "left_semi")
        .groupBy(*PAIR, "owner")
        .agg(F.sort_array(F.collect_set(F.struct(*LIST))).alias("lists"))
    )
    members = sets.select("owner", "lists").distinct().select(
        "owner", "lists", F.explode("lists").alias("l")
    ).select("owner", "lists", "l.*")
    sizes = (
        members.join(filings, ["owner", *LIST])
        .groupBy("owner", "lists", "friend")
        .agg(F.count(F.lit(1)).alias("holding"), F.min("cnt").alias("least"))
        .where(F.col("holding") == F.size("lists"))
        .groupBy("owner", "lists")
        .agg(F.sum("least").alias("count"))
    )
    return sets.join(sizes, ["owner", "lists"]).select(*PAIR, "count")


def mutual_counts_all(adjacency: DataFrame) -> DataFrame:
    """``(user1, user2, count)``: one row per pair with a filed list."""
    filings = _filings(adjacency)
    filed = _by_pair(filings)
    stats = cut_lineage(_pair_stats(filed))

    both = stats.where("several and two_owners").select(*PAIR)
    held = filings.select("owner", *LIST, F.col("friend").alias("x"), "cnt")
    common = (
        _candidates(stats)
        .join(filed.join(both, PAIR, "left_semi").select(*PAIR, "owner", *LIST), PAIR)
        .join(held, ["owner", *LIST, "x"], "left")
        .groupBy(*PAIR, "x")
        .agg(F.min(F.coalesce("cnt", F.lit(0))).alias("least"))
        .groupBy(*PAIR)
        .agg(F.sum("least").alias("inner"))
    )
    one_owner = stats.where("several and not two_owners").select(*PAIR)
    count = F.when(F.col("several"), F.col("ends") + F.coalesce("inner", F.lit(0))).otherwise(F.col("n"))
    return (
        stats.where("two_owners or not several")
        .join(common, PAIR, "left")
        .select(*PAIR, count.cast("bigint").alias("count"))
        .unionByName(_single_owner_counts(filed, filings, one_owner))
    )


def _differ(left: str, right: str) -> Column:
    return (F.col(f"{left}1") != F.col(f"{right}1")) | (F.col(f"{left}2") != F.col(f"{right}2"))


def mutual_counts_paired(adjacency: DataFrame) -> DataFrame:
    """``(user1, user2, count)``: distinct counts over two different filed lists."""
    filings = _filings(adjacency)
    filed = _by_pair(filings)

    # Two lists from different ends: A filed by user1, B filed by user2.
    def end(which: str, name: str) -> DataFrame:
        return filed.where((F.col("owner") == F.col(which)) & (F.col("user1") != F.col("user2"))).select(
            *PAIR, F.col("h1").alias(f"{name}1"), F.col("h2").alias(f"{name}2"),
            F.col("c1").alias(f"{name}_c1"), F.col("c2").alias(f"{name}_c2"),
        )

    def held(which: str, name: str) -> DataFrame:
        return filings.select(
            F.col("owner").alias(which), F.col("friend").alias("x"),
            F.col("h1").alias(f"{name}1"), F.col("h2").alias(f"{name}2"), F.col("cnt").alias(f"{name}_cnt"),
        )

    list_pairs = end("user1", "a").join(end("user2", "b"), PAIR).where(_differ("a", "b")).select(
        *PAIR, "a1", "a2", "b1", "b2",
        (F.least("a_c1", "b_c1") + F.least("a_c2", "b_c2")).alias("ends"),
    )
    lists = [*PAIR, "a1", "a2", "b1", "b2"]
    inner = (
        _candidates(filed.select(*PAIR).distinct())
        .join(held("user1", "a"), ["user1", "x"])
        .join(held("user2", "b"), ["user2", "x"])
        .groupBy(*lists)
        .agg(F.sum(F.least("a_cnt", "b_cnt")).alias("inner"))
    )
    cross = list_pairs.join(inner, lists, "left").select(
        *PAIR, (F.col("ends") + F.coalesce("inner", F.lit(0))).alias("count")
    )

    # Two different lines of the same user that share a value x: both are
    # filed under {owner, x}.  Only users with several distinct lists take part.
    several = (F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))
    owners = filings.groupBy("owner").agg(several.alias("several")).where("several").select("owner")
    own = filings.join(owners, "owner", "left_semi")
    line = lambda name: own.select(
        "owner", "friend", F.struct(*LIST).alias(name), F.col("cnt").alias(f"{name}_cnt")
    )
    shared = line("a").join(line("b"), ["owner", "friend"]).where("a < b")
    sizes = shared.groupBy("owner", "a", "b").agg(F.sum(F.least("a_cnt", "b_cnt")).alias("count"))
    same = shared.join(sizes, ["owner", "a", "b"]).select(
        F.least("owner", "friend").alias("user1"), F.greatest("owner", "friend").alias("user2"), "count"
    )
    return cross.unionByName(same).distinct()


def mutual_counts(adjacency: DataFrame, mode: str = "paired") -> DataFrame:
    """Mutual-friend counts per pair; ``mode`` is ``"paired"`` or ``"all"``."""
    if mode == "all":
        return mutual_counts_all(adjacency)
    if mode == "paired":
        return mutual_counts_paired(adjacency)
    raise ValueError(f"mode must be 'all' or 'paired', not {mode!r}")


def differing_lists(adjacency: DataFrame) -> DataFrame:
    """``(user_id, lists, agreed, disputed)`` of users with two or more different lists.

    ``agreed`` holds each id as often as the list that holds it least often, ``disputed`` the ids that
    some list holds more often.  Ids are counted per list, so no list is compared with another.
    """
    known = adjacency.select("user_id", "friends").distinct()
    several = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    name = F.struct(F.xxhash64("friends"), F.xxhash64("friends", F.lit("second")), F.size("friends"))
    entries = known.join(several, "user_id").select("user_id", "lists", name.alias("list"), F.explode("friends").alias("id"))
    times = entries.groupBy("user_id", "lists", "list", "id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    everywhere = F.when(F.count(F.lit(1)) == F.col("lists"), F.min("n")).otherwise(0)
    per_id = times.groupBy("user_id", "lists", "id").agg(everywhere.alias("least"), F.max("n").alias("most"))
    return per_id.groupBy("user_id", "lists").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("id", F.col("least"))))).alias("agreed"),
        F.sort_array(F.collect_list(F.when(F.col("most") > F.col("least"), F.col("id")))).alias("disputed"),
    )
