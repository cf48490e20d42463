"""Exact top-k search by inner product with the three-phase uniform threshold.

A score is a sum of local scores, one for each slice of the dimensions, and each
slice keeps its own list.  The search takes three phases:

1. Every list names its best local scores.  The full scores of these candidates
   give the k-th best so far, t.
2. The cutoff t / slices goes back to the lists.  A vector whose local scores are
   all below it cannot reach t, so each list returns only what is at or above it.
3. The full scores of the vectors returned are resolved exactly and ranked.

Vectors and queries are packed into blocks of bounded size, and every query block
meets every vector block once per slice.  Equal vectors are searched once, however
many ids share them, and stand for their k + 1 smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import cut_lineage

SLICES = 2
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 2048

# Stands for scores that no 64-bit integer holds; a result with one is an error.
TOO_LARGE = 2**63 - 1

FOUND = "query long, vector long, score long"


def _bound(queries: np.ndarray, vectors: np.ndarray) -> float:
    """No sum of products is larger than this."""
    largest = [float(np.abs(rows.astype(float)).max(initial=0)) for rows in (queries, vectors)]
    return largest[0] * largest[1] * max(1, queries.shape[1])


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in the fastest type that holds every sum.

    One that does not fit a 64-bit integer comes out as ``TOO_LARGE`` or its negative.
    """
    bound = _bound(queries, vectors)
    if bound < 2**53:
        kind = np.float32 if bound < 2**24 else np.float64
        return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -TOO_LARGE, TOO_LARGE).astype(np.int64)


def local_scores(queries: pd.Series, vectors: pd.Series, slices: int) -> list[np.ndarray]:
    """Each slice's scores of all its vectors for all queries."""
    queries, vectors = np.stack(queries), np.stack(vectors)
    if _bound(queries, vectors) >= 2**62:  # parts of a sum may be larger than the sum: keep it in one list
        whole = products(queries, vectors)
        return [whole] + [np.zeros_like(whole)] * (slices - 1)
    return [
        products(queries[:, columns], vectors[:, columns])
        for columns in np.array_split(np.arange(queries.shape[1]), slices)
    ]


def resolved(lists: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Full scores of single pairs, looked up in every list."""
    return sum(scores[rows, columns] for scores in lists)


def best_of(rows: np.ndarray, scores: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, ties to the lower ``order``."""
    ranked = np.lexsort((order, -scores, rows))
    rows = rows[ranked]
    first = np.searchsorted(rows, rows)
    return ranked[np.arange(len(rows)) - first < k]


def _blocks(vectors: DataFrame, size: int, names: tuple[str, str, str]) -> DataFrame:
    """Vectors gathered in blocks of about ``size``, chosen by a hash of their number."""
    block, numbers, rows = names
    count = max(1, math.ceil(vectors.count() / size))
    placed = vectors.withColumn(block, F.pmod(F.xxhash64("vector", F.lit(block)), F.lit(count)).cast("int"))
    packed = placed.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("vector", "components"))).alias("all"))
    return packed.select(block, F.col("all.vector").alias(numbers), F.col("all.components").alias(rows))


def search(queries: DataFrame, vectors: DataFrame, k: int, slices: int = SLICES) -> DataFrame:
    """The ``k`` best vectors of each query as ``(query, vector, score)``.

    Both tables hold ``vector`` (a number without repeats) and ``components`` (whole
    numbers, as many in every row).  Ties go to the smaller number; for fewer than
    ``k`` vectors all are returned.
    """
    of_queries = cut_lineage(_blocks(queries, QUERIES_PER_BLOCK, ("q_block", "q_ids", "q_rows")))
    of_vectors = cut_lineage(_blocks(vectors, VECTORS_PER_BLOCK, ("v_block", "v_ids", "v_rows")))
    q_blocks = of_queries.count()
    # Every query block is to meet every vector block: the latter are dealt out to each number.
    dealt = of_vectors.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, q_blocks - 1)))))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Phase 1: what each list names as its best, with full scores."""
        for batch in batches:
            for unit in batch.itertuples():
                lists = local_scores(unit.q_rows, unit.v_rows, slices)
                most = min(k, len(unit.v_ids))
                named = np.concatenate([np.argpartition(-x, most - 1, axis=1)[:, :most] for x in lists], axis=1)
                pairs = np.unique(np.arange(len(named))[:, None] * len(unit.v_ids) + named)
                yield best_pairs(unit, lists, *np.divmod(pairs, len(unit.v_ids)))

    def from_cutoff(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Phases 2 and 3: what the lists hold from the cutoff on, with full scores."""
        for batch in batches:
            for unit in batch.itertuples():
                lists = local_scores(unit.q_rows, unit.v_rows, slices)
                known = {} if unit.t_ids is None else dict(zip(unit.t_ids, unit.t_scores))
                reached = np.array([[known.get(q, -(2**63) + 1)] for q in unit.q_ids], dtype=np.int64)
                cutoff = -(-reached // slices)
                yield best_pairs(unit, lists, *np.nonzero(np.logical_or.reduce([x >= cutoff for x in lists])))

    def best_pairs(unit, lists: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
        scores, vectors = resolved(lists, rows, columns), np.array(unit.v_ids)[columns]
        best = best_of(rows, scores, vectors, k)
        return pd.DataFrame({"query": np.array(unit.q_ids)[rows[best]], "vector": vectors[best], "score": scores[best]})

    ranking = Window.partitionBy("query").orderBy(F.col("score").desc(), "vector")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    first = dealt.join(of_queries, "q_block").select("q_ids", "q_rows", "v_ids", "v_rows").mapInPandas(candidates, FOUND)
    reached = ranked(first).where(F.col("rank") == k).select("query", "score")
    q_count = F.lit(max(1, q_blocks))
    cutoffs = (
        reached.withColumn("q_block", F.pmod(F.xxhash64("query", F.lit("q_block")), q_count).cast("int"))
        .groupBy("q_block")
        .agg(F.collect_list(F.struct("query", "score")).alias("all"))
        .select("q_block", F.col("all.query").alias("t_ids"), F.col("all.score").alias("t_scores"))
    )
    with_cutoffs = cut_lineage(of_queries.join(cutoffs, "q_block", "left"))
    second = dealt.join(with_cutoffs, "q_block").drop("q_block", "v_block").mapInPandas(from_cutoff, FOUND)
    return ranked(second).select("query", "vector", "score")


def whole_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component x; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best among all other vectors.

    ``vectors`` has ``vec_id``, ``components`` (whole numbers or null) and the flag
    ``is_query``.  Rows with a null in the first two take no part.  Shorter vectors
    count as ending in zeros.  Ties go to the smaller ``vec_id``.  A score among the results that
    no 64-bit integer holds raises an error.
    """
    known = vectors.dropna(subset=["vec_id", "components"])
    length = known.agg(F.max(F.size("components"))).first()[0] or 1
    padding = F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(length) - F.size("components"), F.lit(0)))
    known = cut_lineage(known.select("vec_id", F.coalesce("is_query", F.lit(False)).alias("is_query"), F.concat("components", padding).alias("components")))
    # A query's own id is among its results, so one more than k is looked for.
    same = Window.partitionBy("components").orderBy("vec_id")
    smallest = cut_lineage(known.drop("is_query").withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1))
    classes = smallest.where("n = 1").select(F.col("vec_id").alias("vector"), "components")
    members = smallest.join(classes, "components").select("vector", "vec_id")
    asked = known.where("is_query").join(classes, "components").select(F.col("vector").alias("query"), F.col("vec_id").alias("query_id"))
    queries = classes.join(asked.select(F.col("query").alias("vector")).distinct(), "vector", "left_semi")
    by_class = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    found = (
        search(queries, classes, k + 1).join(members, "vector")
        .withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k + 1)
    )
    # Leaving out the query itself moves up those behind it.
    own = asked.join(found, "query")
    own_place = F.max(F.when(F.col("vec_id") == F.col("query_id"), F.col("place"))).over(Window.partitionBy("query_id"))
    refused = F.raise_error(F.lit("an inner product does not fit a 64-bit integer")).cast("long")
    rank = F.col("place") - F.when(F.col("place") > F.coalesce(own_place, F.lit(k + 2)), 1).otherwise(0)
    return (
        own.withColumn("rank", rank.cast("int")).where((F.col("vec_id") != F.col("query_id")) & (F.col("rank") <= k))
        .select("query_id", "rank", "vec_id", F.when(F.abs("score") < TOO_LARGE, F.col("score")).otherwise(refused).alias("score"))
    )
