"""Rating prediction from star ratings.

Training rows are review rows with a reviewer id and a parsed rating,
repeats included.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.functions.ratings import parse_stars
from kith.plans import inputs
from kith.session import Rounds, cut_lineage


def training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, business_id, r)`` for every rated review row."""
    r = inputs.reviews(spark, folder, "user_id", "business_id", "stars")
    return r.select("user_id", "business_id", parse_stars("stars").alias("r")).where(
        F.col("r").isNotNull() & F.col("user_id").isNotNull()
    )


def baseline_offsets(train: DataFrame, business_reg: float = 25.0, user_reg: float = 10.0):
    """``(mu, b_i, b_u)``: the global mean (one number, as a literal) and the
    business and user offset tables.

    b_i = sum(r - mu) / (business_reg + |R_i|);
    b_u = sum(r - mu - b_i) / (user_reg + |R_u|).
    The offsets are aggregates; the business offsets (one row per business)
    are joined back to the rows to fit the user offsets.
    """
    mu = F.lit(train.agg(F.avg("r")).first()[0])
    b_i = train.groupBy("business_id").agg(
        (F.sum(F.col("r") - mu) / (F.lit(business_reg) + F.count(F.lit(1)))).alias("b_i")
    )
    b_u = (
        train.join(b_i, "business_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("r") - mu - F.col("b_i")) / (F.lit(user_reg) + F.count(F.lit(1)))).alias("b_u"))
    )
    return mu, b_i, b_u


def with_baseline(pairs: DataFrame, mu, b_i: DataFrame, b_u: DataFrame) -> DataFrame:
    """Add ``baseline = mu + b_i + b_u`` to pairs; unseen ids get a zero offset."""
    return (
        pairs.join(b_i, "business_id", "left")
        .join(b_u, "user_id", "left")
        .withColumn("baseline", mu + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0)))
        .drop("b_i", "b_u")
    )


def baseline_predictions(train: DataFrame, business_reg: float = 25.0, user_reg: float = 10.0) -> DataFrame:
    """Global mean plus regularised business and user offsets, per rated pair."""
    mu, b_i, b_u = baseline_offsets(train, business_reg, user_reg)
    pairs = train.select("user_id", "business_id").distinct()
    return with_baseline(pairs, mu, b_i, b_u).select(
        "user_id", "business_id", F.col("baseline").alias("predicted")
    )


def rating_baseline_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline prediction for every rated (user, business) pair."""
    return baseline_predictions(training_ratings(spark, folder))


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Distinct ids with their numbers 0..n-1 in the column ``{name}_ix``.

    The ids are written once, so every later read gives an id the same number.
    Each partition counts from the total of those before it; that table of totals
    has one row per partition, so it is broadcast.
    """
    at = F.monotonically_increasing_id()
    placed = cut_lineage(ids.select(name).distinct().select(name, at.alias("at")))
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.select(name, (F.col("start") + within).cast("int").alias(f"{name}_ix"))


def factor_predictions(
    ratings: DataFrame, rank: int = 8, iterations: int = 10, reg: float = 0.1, holdout: float = 0.1, seed: int = 7
) -> DataFrame:
    """``(user_id, business_id, stars, predicted, held_out)`` for every rated pair.

    Repeated ratings of a pair are averaged.  A pseudo-random share ``holdout`` of the
    pairs takes no part in training.  The baseline (mean, business and user offsets)
    comes first, then alternating least squares factorises what it leaves.  As much
    again is kept from the factors to learn how far to trust them: they are scaled by
    the weight that fits those pairs best, which is near 0 where ratings have no
    structure beyond the offsets.  The shares go by a hash of the pair, so every
    branch of the plan and every retried task sees the same split.  The ratings are read
    once and kept as compact tables in the shared work folder.
    """
    kept = Rounds(ratings.sparkSession, "ratings")
    draw = F.pmod(F.xxhash64("user_id", "business_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    pairs = kept.keep(ratings.groupBy("user_id", "business_id").agg(F.avg("r").alias("stars")))
    split = pairs.withColumn(
        "part", F.when(draw < holdout, "held out").when(draw < 2 * holdout, "weight").otherwise("factors")
    )
    train = split.where("part != 'held out'").select("user_id", "business_id", F.col("stars").alias("r"))
    data = kept.keep(
        # Joins by the same id follow each other, so the pairs are shuffled once for each.
        with_baseline(split.join(_numbered(pairs, "business_id"), "business_id"), *baseline_offsets(train))
        .join(_numbered(pairs, "user_id"), "user_id")
        .withColumn("residual", F.col("stars") - F.col("baseline"))
    )
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="user_id_ix", itemCol="business_id_ix",
        ratingCol="residual", coldStartStrategy="nan", seed=seed,
    )
    scored = als.fit(data.where("part = 'factors'")).transform(data).withColumn(
        "factors", F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction").cast("double"))
    )
    fit = scored.where("part = 'weight'").agg(
        F.sum(F.col("factors") * F.col("residual")).alias("along"), F.sum(F.col("factors") ** 2).alias("size")
    ).first()
    weight = min(1.0, max(0.0, fit["along"] / fit["size"])) if fit["size"] else 0.0
    return scored.select(
        "user_id", "business_id", "stars",
        (F.col("baseline") + F.lit(weight) * F.col("factors")).alias("predicted"),
        (F.col("part") == "held out").alias("held_out"),
    )


def rating_matrix_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline plus latent factors for every rated pair, a tenth of them held out."""
    return factor_predictions(training_ratings(spark, folder))
