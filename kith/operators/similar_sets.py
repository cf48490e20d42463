"""Finding owners of similar sets without comparing all pairs.

Each set is reduced to a row of minima of its hashed elements.  Two sets agree in a minimum
with a probability equal to their similarity, the part of their joint elements that both
have.  Sets that agree in a whole band of minima are compared in full.

Equal sets are treated as one, however many owners they have.  Sets of fewer than
``threshold / (1 - threshold)`` elements can only be similar when equal, so they are in no band;
otherwise the many users who know only the same few celebrities would meet there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.session import cut_lineage

# With 14 bands of 6 minima, sets of similarity 0.8 meet with a probability of 0.985.
BANDS, BAND_ROWS = 14, 6

# Sets are compared in full if this part of their minima agree; at a similarity of 0.8 all but one in 10,000 do.
LIKELY = 0.63


def similar_sets(entries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(owner1, owner2, similarity)`` with ``owner1 < owner2``, for sets of at least this similarity.

    ``entries`` has ``owner`` and ``element``; repeats and rows with a null count for nothing.  Owners of
    equal sets are each linked with the smallest of them, at 1.0.  Different sets are linked
    once, by the smallest owner of each.  Every similarity is exact.
    """
    entries = cut_lineage(entries.select("owner", "element").dropna().distinct())
    minima = [f"m{i}" for i in range(BANDS * BAND_ROWS)]
    identity = ["size", "sum", "xor"]
    sets = entries.groupBy("owner").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.xxhash64("element", F.lit("sum")).cast("decimal(20,0)")).alias("sum"),
        F.bit_xor(F.xxhash64("element", F.lit("xor"))).alias("xor"),
        *[F.min(F.hash("element", F.lit(i))).alias(m) for i, m in enumerate(minima)],
    )
    sets = cut_lineage(sets.select("owner", *identity, F.array(*minima).alias("minima")))
    first = sets.groupBy(*identity).agg(F.min("owner").alias("first"), F.any_value("minima").alias("minima"))
    equal = (
        sets.select("owner", *identity).join(first.select("first", *identity), identity).where("owner > first")
        .select(F.col("first").alias("owner1"), F.col("owner").alias("owner2"), F.lit(1.0).alias("similarity"))
    )
    # A set of n elements that lacks one of another's n + 1 has a similarity of n / (n + 1).
    large = cut_lineage(first.where(F.col("size") + 1 >= threshold * (F.col("size") + 2)).select("first", "size", "minima"))
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("minima", b * BAND_ROWS + 1, BAND_ROWS)) for b in range(BANDS)])
    banded = large.select("first", "size", "minima", F.explode(bands).alias("band"))
    one, two = ([F.col(c).alias(f"{c}{i}") for c in ("first", "size", "minima")] for i in (1, 2))
    agreeing = F.size(F.filter(F.zip_with("minima1", "minima2", lambda a, b: a == b), lambda same: same))
    pairs = (
        banded.select("band", *one).join(banded.select("band", *two), "band")
        .where("first1 < first2")
        .where(F.least("size1", "size2") >= threshold * F.greatest("size1", "size2"))
        .where(agreeing >= LIKELY * len(minima))
        .select("first1", "first2", "size1", "size2").distinct()
    )
    common = (
        pairs.join(entries.withColumnRenamed("owner", "first1"), "first1")
        .join(entries.withColumnRenamed("owner", "first2"), ["first2", "element"])
        .groupBy("first1", "first2", "size1", "size2").agg(F.count(F.lit(1)).alias("common"))
    )
    similarity = F.col("common") / (F.col("size1") + F.col("size2") - F.col("common"))
    different = common.select(F.col("first1").alias("owner1"), F.col("first2").alias("owner2"), similarity.alias("similarity"))
    return equal.unionByName(different.where(F.col("similarity") >= threshold))
